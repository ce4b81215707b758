"""Data quality queries that assess forecasting readiness."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import feed, readiness
from ordercast.operators.resample import regularize
from ordercast.operators.roles import Roles, describe_roles, extract_observations
from ordercast.plans.audit import audit_table, run_audit_job
from ordercast.queries.catalog import table
from ordercast.queries.records import store_demand_table
from ordercast.schema import PLACEHOLDERS
from ordercast.session import scratch_path

_FEED_ROLES = Roles(item="sku", time="event_time", target="units_sold")
_EXPORT_ROLES = Roles(item="skuname", time="orderdate", target="noofpitems")
_ROLE_OVERRIDES = {"events": Roles(item="user_id")}
_SECONDS_PER_DAY = 86_400


def readiness_report(spark: SparkSession, data: str) -> DataFrame:
    """Audit the stored demand table and return its statistics, score, verdict and advice."""
    report = run_audit_job(
        spark, store_demand_table(spark, data), scratch_path(spark, "readiness")
    )
    return report.select(readiness.REPORT_COLUMNS)


def readiness_any_table(spark: SparkSession, data: str) -> DataFrame:
    """Audit the feed and events tables using inferred or overridden column roles."""

    def audit(df: DataFrame, overrides: Roles) -> DataFrame:
        report = audit_table(df, scratch_path(spark, "readiness"), overrides)
        return report.select("columns_used.*", *readiness.REPORT_COLUMNS)

    return _describe_tables(spark, data, ["demand_feed", "events"], audit)


def audit_notes_preview(spark: SparkSession, data: str) -> DataFrame:
    """Audit the order lines and return the inferred column roles with the report's preview of ten full rows."""
    report = audit_table(
        table(spark, data, "po_lines"),
        scratch_path(spark, "readiness"),
        Roles(item="skuname"),
    )
    preview = report.select(
        "columns_used", "notes", F.posexplode("first_rows").alias("place", "row")
    )
    return preview.select(
        (F.col("place") + 1).alias("row_no"), "columns_used.*", "notes", "row.*"
    )


def export_readiness(spark: SparkSession, data: str) -> DataFrame:
    """Audit the raw text export to assess its quality before cleaning or loading."""
    return readiness.readiness_report(table(spark, data, "po_export"), _EXPORT_ROLES)


def readiness_by_supplier(spark: SparkSession, data: str) -> DataFrame:
    """Return a verdict per supplier, showing whose products are ready for forecasting."""
    records = table(spark, data, "demand_records").fillna(
        {"supplier": PLACEHOLDERS["supplier"]}
    )
    return readiness.readiness_by(
        records, Roles("product_id", "order_date", "quantity"), "supplier"
    )


def infer_roles(spark: SparkSession, data: str) -> DataFrame:
    """Infer the item, time and target columns of five tables, and count the rows usable in an audit."""
    table_names = [
        "demand_feed",
        "demand_records",
        "model_forecasts",
        "po_lines",
        "events",
    ]
    return _describe_tables(spark, data, table_names, describe_roles)


def target_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile the text export: valid timestamps, distinct items, and missing and negative quantities."""
    return readiness.target_profile(table(spark, data, "po_export"), _EXPORT_ROLES)


def series_lengths(spark: SparkSession, data: str) -> DataFrame:
    """Return the feed's series count and series length statistics."""
    return readiness.series_lengths(_load_feed_observations(spark, data))


def sample_head(spark: SparkSession, data: str) -> DataFrame:
    """Return the feed's first ten observations, ordered by item and time."""
    return _rename_to_feed_columns(
        readiness.sample_head(_load_feed_observations(spark, data))
    )


def time_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Return each observation's row number within its series and the seconds since the previous one."""
    return _rename_to_feed_columns(_load_feed(spark, data).gaps())


def series_regularity(spark: SparkSession, data: str) -> DataFrame:
    """Return the sampling interval and regularity of each series."""
    return _rename_to_feed_columns(_load_feed(spark, data).cadence())


def dominant_frequency(spark: SparkSession, data: str) -> DataFrame:
    """Return the most common sampling interval across series."""
    return feed.dominant_frequency(_load_feed(spark, data).cadence())


def missing_periods(spark: SparkSession, data: str) -> DataFrame:
    """List the missing daily observations in each series."""
    return _rename_to_feed_columns(
        _load_feed(spark, data).missing_periods(_SECONDS_PER_DAY)
    )


def calendar_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Compute the calendar coverage of each series at the feed's dominant interval."""
    series = _load_feed(spark, data)
    return _rename_to_feed_columns(
        series.coverage(feed.dominant_step(series.cadence()))
    )


def series_outlier_rate(spark: SparkSession, data: str) -> DataFrame:
    """Return the IQR fences of each series and the fraction of observations outside them."""
    return _rename_to_feed_columns(_load_feed(spark, data).outlier_rates())


def regularize_feed(spark: SparkSession, data: str) -> DataFrame:
    """Resample the feed into gap-free, non-negative daily series."""
    return regularize(
        table(spark, data, "demand_feed"),
        _FEED_ROLES.item,
        _FEED_ROLES.time,
        _FEED_ROLES.target,
    )


def _load_feed_observations(spark: SparkSession, data: str) -> DataFrame:
    return extract_observations(table(spark, data, "demand_feed"), _FEED_ROLES)


def _load_feed(spark: SparkSession, data: str) -> feed.Feed:
    return feed.Feed.of(_load_feed_observations(spark, data))


def _rename_to_feed_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(vars(_FEED_ROLES))


def _describe_tables(
    spark: SparkSession,
    data: str,
    table_names: list[str],
    describe: Callable[[DataFrame, Roles], DataFrame],
) -> DataFrame:
    summaries = (
        describe(table(spark, data, name), _ROLE_OVERRIDES.get(name, Roles())).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in table_names
    )
    return reduce(DataFrame.unionByName, summaries)
