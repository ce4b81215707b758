"""Calendar, holiday, lag and rolling features for demand series."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.functions.parsing import finite_or_null
from ordercast.functions.periods import end_of_period, period_number
from ordercast.operators.resample import repartition_by_series, zero_fill
from ordercast.schema import DEMAND, Series, require_columns
from ordercast.settings import FeatureSettings

# Feature settings are stored in this column's metadata under this key. Parquet preserves the metadata.
_DESCRIBED_COLUMN = "rolling_mean"
_SETTINGS_KEY = "feature_settings"


def get_feature_table_columns(
    settings: FeatureSettings = FeatureSettings(), series: Series = DEMAND
) -> list[str]:
    """Return the column names of a stored feature table."""
    return [*series.keys, series.time, series.target, *settings.columns]


def get_feature_settings(
    features_df: DataFrame, default: FeatureSettings = FeatureSettings()
) -> FeatureSettings:
    """Return the settings stored in a feature table's metadata, or ``default`` if there are none."""
    settings_json = next(
        (
            f.metadata.get(_SETTINGS_KEY)
            for f in features_df.schema
            if f.name == _DESCRIBED_COLUMN
        ),
        None,
    )
    return FeatureSettings(**json.loads(settings_json)) if settings_json else default


def add_calendar_features(
    df: DataFrame, holidays_df: DataFrame, country: str, time_col: str
) -> DataFrame:
    """Add ``month``, ``year``, ``quarter`` and ``is_holiday``. The holiday flag matches the exact date only."""
    require_columns(holidays_df, ["country", "holiday_date"], "holidays")
    holiday_dates_df = (
        holidays_df.filter(F.col("country") == country)
        .select(F.col("holiday_date").alias("_day_off"))
        .distinct()
    )
    # Safe to broadcast at any scale: there is at most one row per calendar day.
    joined_df = df.join(
        F.broadcast(holiday_dates_df), F.col(time_col) == F.col("_day_off"), "left"
    )
    return joined_df.withColumns(
        {
            "month": F.month(time_col),
            "year": F.year(time_col),
            "quarter": F.quarter(time_col),
            "is_holiday": F.col("_day_off").isNotNull().cast("int"),
        }
    ).drop("_day_off")


def add_features(
    demand_df: DataFrame,
    holidays_df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    series: Series = DEMAND,
) -> DataFrame:
    """Compute features for each row of ``demand_df``. Lags and windows are measured in rows, not periods.

    Features are never null: missing lags and rolling statistics over incomplete windows default to 0.
    """
    require_columns(demand_df, [*series.keys, series.time, series.target], "demand")
    target = F.col(series.target)
    window_end = 0 if settings.include_current else -1
    rolling_window = series.ordered.rowsBetween(
        window_end - settings.window + 1, window_end
    )
    is_full_window = F.count(target).over(rolling_window) == settings.window
    window_features = {
        f"lag_{n}": F.lag(target, n).over(series.ordered)
        for n in range(1, settings.lags + 1)
    }
    window_features["rolling_mean"] = F.when(
        is_full_window, F.avg(target).over(rolling_window)
    )
    window_features["rolling_std"] = F.when(
        is_full_window, F.stddev_samp(target).over(rolling_window)
    )
    df = repartition_by_series(demand_df, series).withColumn(
        series.target, finite_or_null(target.cast("double"))
    )
    df = df.withColumns(
        {name: F.coalesce(value, F.lit(0.0)) for name, value in window_features.items()}
    )
    df = add_calendar_features(df, holidays_df, settings.country, series.time)
    features_df = df.withMetadata(
        _DESCRIBED_COLUMN, {_SETTINGS_KEY: settings.to_json()}
    )
    return features_df.select(get_feature_table_columns(settings, series))


def add_series_span(
    totals_df: DataFrame, period: str, series: Series = DEMAND
) -> DataFrame:
    """Add ``span``, the number of periods from a series' first to its last, including gaps."""
    period_index = period_number(F.col(series.time), period)
    span = (
        F.max(period_index).over(series.whole)
        - F.min(period_index).over(series.whole)
        + 1
    )
    return repartition_by_series(totals_df, series).withColumn("span", span)


def build_feature_table(
    totals_df: DataFrame,
    holidays_df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    series: Series = DEMAND,
) -> DataFrame:
    """Drop short series, zero-fill the rest and add features. Reuses the shuffle from :func:`add_series_span`."""
    eligible_df = totals_df.filter(F.col("span") >= settings.min_periods).select(
        *series.keys, series.time, series.target
    )
    return add_features(
        zero_fill(eligible_df, settings.period, series), holidays_df, settings, series
    )


def collect_series_tails(
    history_df: DataFrame, tail_size: int, series: Series = DEMAND
) -> DataFrame:
    """Collect each series' last ``tail_size`` observations into ``tail`` as (``day``, ``value``), newest first."""
    recency_rank = F.row_number().over(series.whole.orderBy(F.desc(series.time)))
    observation = F.struct(
        F.col(series.time).alias("day"),
        finite_or_null(F.col(series.target)).alias("value"),
    )
    return (
        history_df.withColumn("_age", recency_rank)
        .filter(F.col("_age") <= tail_size)
        .groupBy(*series.keys)
        .agg(F.sort_array(F.collect_list(observation), asc=False).alias("tail"))
    )


def explode_horizon(
    df: DataFrame, last_date: Column, horizon: int, period: str
) -> DataFrame:
    """Explode each row to one per ``step`` up to ``horizon``. ``ds`` ends the ``step``-th period after ``last_date``."""
    if horizon < 1:
        raise SettingsError("horizon must be at least 1")
    steps_df = df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps_df.withColumn(
        "ds", end_of_period(last_date, period, ahead=F.col("step"))
    )


def generate_future_periods(
    history_df: DataFrame,
    horizon: int = 3,
    period: str = "month",
    series: Series = DEMAND,
) -> DataFrame:
    """Return each series' next ``horizon`` period end dates, paired with its last ``horizon`` observations."""
    tails_df = collect_series_tails(history_df, horizon, series)
    observation = F.get("tail", horizon - F.col("step"))
    return explode_horizon(tails_df, F.col("tail")[0]["day"], horizon, period).select(
        *series.keys,
        "step",
        "ds",
        observation["day"].alias("tail_date"),
        observation["value"].alias(f"tail_{series.target}"),
    )
