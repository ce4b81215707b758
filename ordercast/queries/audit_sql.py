"""DuckDB SQL for :mod:`ordercast.queries.audit`. Observations have the columns item, micros and target."""

from ordercast.queries.terms_sql import (
    demand,
    finite_or_null_sql,
    parse_number_sql,
    parse_timestamp_sql,
)


def _observations_sql(table: str, item: str, time: str, target: str) -> str:
    return f"SELECT {item} AS item, epoch_us({time}::TIMESTAMP) AS micros, {finite_or_null_sql(target)} AS target FROM {table}"


_SERIES_STATISTICS_CTES = """
series AS (SELECT * FROM observations WHERE item IS NOT NULL AND micros IS NOT NULL),
gaps AS (
    SELECT item, micros, row_number() OVER in_time AS row_no, micros - lag(micros) OVER in_time AS gap
    FROM series WINDOW in_time AS (PARTITION BY item ORDER BY micros)
),
cadence AS (
    SELECT item, count(*) AS n_rows, CASE WHEN count(*) >= 3 THEN max(usual) / 1e6 END AS frequency_seconds,
           coalesce(avg((abs(gap - usual) < 1e6)::INTEGER), 1) AS regularity
    FROM gaps JOIN (SELECT item, quantile_cont(gap::DOUBLE, 0.5) AS usual FROM gaps GROUP BY item) USING (item)
    GROUP BY item
),
votes AS (
    SELECT round_even(frequency_seconds, 0)::BIGINT AS seconds, count(*) AS n
    FROM cadence WHERE frequency_seconds IS NOT NULL GROUP BY 1
),
dominant AS (SELECT first(seconds ORDER BY n DESC, seconds) AS step_seconds FROM votes),
offsets AS (
    SELECT item, micros - min(micros) OVER (PARTITION BY item) AS since_start,
           (SELECT nullif(step_seconds, 0) * 1000000 FROM dominant) AS step
    FROM series
),
coverage AS (
    SELECT item, (SELECT step_seconds FROM dominant) AS step_seconds, max(since_start) // max(step) + 1 AS n_expected,
           CASE WHEN max(step) > 0 THEN count(DISTINCT since_start) FILTER (since_start % step = 0) END AS n_present,
           n_present / n_expected AS coverage
    FROM offsets GROUP BY item HAVING count(*) >= 2
),
quartiles AS (
    SELECT item, quantile_cont(target, 0.25) AS q1, quantile_cont(target, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM series GROUP BY item
),
outliers AS (
    SELECT item, count(*) AS n_rows, q1, q3, lower_fence, upper_fence,
           count(*) FILTER (q1 <> q3 AND target NOT BETWEEN lower_fence AND upper_fence) / count(*) AS outlier_rate
    FROM series JOIN quartiles USING (item) GROUP BY item, q1, q3, lower_fence, upper_fence
),
lengths AS (
    SELECT count(*) AS n_items, coalesce(min(n_rows), 0) AS length_min,
           coalesce(floor(quantile_cont(n_rows, 0.25)), 0)::BIGINT AS length_p25,
           coalesce(floor(quantile_cont(n_rows, 0.5)), 0)::BIGINT AS length_median
    FROM cadence
)
"""

_FEED_OBSERVATIONS = _observations_sql("demand_feed", "sku", "event_time", "units_sold")
_FEED_CTES = f"WITH observations AS ({_FEED_OBSERVATIONS}), {_SERIES_STATISTICS_CTES}"

SERIES_LENGTHS = f"{_FEED_CTES} SELECT * FROM lengths"
SERIES_REGULARITY = f"{_FEED_CTES} SELECT item AS sku, * EXCLUDE (item) FROM cadence"
CALENDAR_COVERAGE = f"{_FEED_CTES} SELECT item AS sku, * EXCLUDE (item) FROM coverage"
SERIES_OUTLIER_RATE = f"{_FEED_CTES} SELECT item AS sku, * EXCLUDE (item) FROM outliers"

TIME_GAPS = f"""{_FEED_CTES}
SELECT item AS sku, row_no, make_timestamp(micros) AS event_time, gap / 1e6 AS gap_seconds FROM gaps
"""

DOMINANT_FREQUENCY = f"""{_FEED_CTES}
SELECT (SELECT step_seconds FROM dominant) AS frequency_seconds,
       coalesce(max(n), 0) AS n_matching, coalesce(sum(n), 0)::BIGINT AS n_rated
FROM votes
"""

MISSING_PERIODS = f"""{_FEED_CTES},
grid AS (
    SELECT item, min(micros) AS start, unnest(generate_series(min(micros), max(micros), 86400000000)) AS micros
    FROM series GROUP BY item
)
SELECT item AS sku, make_timestamp(micros) AS expected_time, (micros - start) // 86400000000 AS period_no
FROM grid ANTI JOIN series USING (item, micros)
"""

FIRST_READINGS = f"""
SELECT row_number() OVER (ORDER BY sku NULLS LAST, event_time, units_sold NULLS LAST)::INTEGER AS row_no, *
FROM (SELECT sku, event_time, {finite_or_null_sql("units_sold")} AS units_sold FROM demand_feed WHERE event_time IS NOT NULL)
QUALIFY row_no <= 10
"""

REGULAR_DAILY_FEED = f"""
WITH days AS (
    SELECT sku, event_time::DATE AS order_date, sum({demand("units_sold")}) AS quantity, count(*) AS n_readings,
           count(*) - count(*) FILTER (isfinite(units_sold) AND units_sold >= 0) AS n_repaired
    FROM (SELECT DISTINCT * FROM demand_feed) WHERE sku IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
),
calendar AS (
    SELECT sku, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM days GROUP BY sku
)
SELECT sku, order_date, coalesce(quantity, 0) AS quantity, coalesce(n_readings, 0) AS n_readings,
       coalesce(n_repaired, 0) AS n_repaired
FROM calendar LEFT JOIN days USING (sku, order_date)
"""

TARGET_PROFILE = f"""
WITH typed AS (SELECT skuname, {parse_timestamp_sql("orderdate")} AS moment, {parse_number_sql("noofpitems")} AS target FROM po_export)
SELECT count(*) AS n_rows, (SELECT count(*) FROM typed WHERE moment IS NULL) AS dropped_time,
       min(moment) AS first_time, max(moment) AS last_time, count(DISTINCT skuname) AS n_items,
       count(*) FILTER (target < 0) AS negatives, avg((target IS NULL)::INTEGER) AS missing_rate,
       true AS target_was_cast
FROM typed WHERE moment IS NOT NULL
"""

_ROLES = {
    "demand_feed": ("sku", "event_time", "units_sold"),
    "demand_records": ("product_id", "order_date", "quantity"),
    "model_forecasts": ("product_id", "ds", "yhat"),
    "events": ("user_id", "ts", "value"),
}


def _role_labels_sql(table: str) -> str:
    item, time, target = _ROLES[table]
    return f"'{table}' AS table_name, '{item}' AS item_col, '{time}' AS time_col, '{target}' AS target_col"


INFERRED_ROLES = (
    "".join(
        f"SELECT {_role_labels_sql(table)}, count(*) AS n_usable FROM ({_observations_sql(table, *roles)}) "
        "WHERE COLUMNS(*) IS NOT NULL UNION ALL\n"
        for table, roles in _ROLES.items()
    )
    + "SELECT 'po_lines', NULL, 'entered_on', 'orderdate', NULL"
)

_READINESS_CHECKS = """
list_filter([
    CASE WHEN n_items >= 50 OR length_median >= 100 THEN 'enough_data' END,
    CASE WHEN length_median >= 24 THEN 'enough_history' END,
    CASE WHEN missing_rate <= 0.05 THEN 'low_missing' END,
    CASE WHEN negatives = 0 THEN 'no_negatives' END,
    CASE WHEN regularity >= 0.8 OR has_frequency THEN 'regular_frequency' END
], lambda flag: flag IS NOT NULL) AS flags,
len(flags) / 5 AS score,
CASE WHEN len(flags) >= 3 THEN 'ready' WHEN len(flags) = 2 THEN 'needs_preprocessing' ELSE 'not_ready' END AS verdict,
list_filter([
    CASE WHEN missing_rate > 0 THEN 'impute' END,
    CASE WHEN negatives > 0 THEN 'clip' END,
    CASE WHEN regularity < 0.8 THEN 'resample' END,
    CASE WHEN length_median < 24 THEN 'more_history' END,
    CASE WHEN n_items < 10 THEN 'more_items' END
], lambda step: step IS NOT NULL) AS advice
"""


def _readiness_report_sql(table: str, *roles: str) -> str:
    return f"""
    WITH observations AS ({_observations_sql(table, *roles)}), {_SERIES_STATISTICS_CTES},
    figures AS (
        SELECT count(micros) AS n_rows, count(*) - count(micros) AS dropped_time,
               (SELECT n_items FROM lengths) AS n_items,
               count(micros) FILTER (target < 0) AS negatives,
               avg((target IS NULL)::INTEGER) FILTER (micros IS NOT NULL) AS missing_rate,
               (SELECT length_min FROM lengths) AS length_min,
               (SELECT length_p25 FROM lengths) AS length_p25,
               (SELECT length_median FROM lengths) AS length_median,
               (SELECT step_seconds FROM dominant) AS frequency_seconds,
               (SELECT coalesce(median(c.regularity), 1) FROM cadence c) AS regularity,
               (SELECT median(c.coverage) FROM coverage c) AS coverage,
               (SELECT coalesce(median(o.outlier_rate), 0) FROM outliers o) AS outlier_rate,
               (SELECT step_seconds IS NOT NULL FROM dominant) AS has_frequency
        FROM observations
    )
    SELECT * EXCLUDE (has_frequency), {_READINESS_CHECKS} FROM figures
    """


READINESS_REPORT = _readiness_report_sql("demand_records", *_ROLES["demand_records"])
EXPORT_READINESS = _readiness_report_sql(
    "po_export",
    "skuname",
    f"({parse_timestamp_sql('orderdate')})",
    parse_number_sql("noofpitems"),
)

READINESS_OF_FEED_AND_EVENTS = "UNION ALL\n".join(
    f"SELECT {_role_labels_sql(table)}, * FROM ({_readiness_report_sql(table, *_ROLES[table])})\n"
    for table in ("demand_feed", "events")
)

_SUPPLIER_SERIES = "struct_pack(supplier := coalesce(supplier, 'No Supplier'), product_id := product_id)"

READINESS_BY_SUPPLIER = f"""
WITH observations AS ({_observations_sql("demand_records", _SUPPLIER_SERIES, "order_date", "quantity")}),
{_SERIES_STATISTICS_CTES},
of_series AS (
    SELECT item.supplier AS supplier, count(*) AS n_items, floor(quantile_cont(n_rows, 0.5))::BIGINT AS length_median,
           median(regularity) AS regularity, max(n_rows) >= 3 AS has_frequency
    FROM cadence GROUP BY 1
),
of_rows AS (
    SELECT item.supplier AS supplier, avg((target IS NULL)::INTEGER) AS missing_rate,
           count(*) FILTER (target < 0) AS negatives
    FROM observations GROUP BY 1
)
SELECT supplier, n_items, length_median, missing_rate, negatives, regularity, {_READINESS_CHECKS}
FROM of_series JOIN of_rows USING (supplier)
"""

GUESSED_ROLES_AND_FIRST_LINES = """
SELECT row_number() OVER (ORDER BY skuname, entered_on, ponumber, orderdate, suppliername, noofpitems, pack)::INTEGER
           AS row_no,
       'skuname' AS item_col, 'entered_on' AS time_col, 'orderdate' AS target_col,
       ['time_from_type', 'target_from_type'] AS notes, *
FROM (SELECT * REPLACE (CASE WHEN isfinite(orderdate) THEN orderdate END AS orderdate) FROM po_lines)
WHERE entered_on IS NOT NULL
QUALIFY row_no <= 10
"""
