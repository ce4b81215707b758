"""Resampling of order lines and readings into gap-free series of period totals."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.functions.parsing import finite_or_null, non_negative
from ordercast.functions.periods import end_of_period, period_end, period_number
from ordercast.schema import DEMAND, Series
from ordercast.session import get_task_count_for_bytes
from ordercast.sources.tables import estimate_input_bytes

# Compressed order lines expand more than 100x once they are zero-filled by day and sorted.
INPUT_BYTES_PER_TASK = 4 * 2**20


def aggregate_by_period(
    lines_df: DataFrame, period: str, *extra_aggs: Column, series: Series = DEMAND
) -> DataFrame:
    """Sum the target per series and period, labelled by the period's last day, with any ``extra`` aggregates.

    Missing targets add nothing. The sum is combined before the shuffle. After it a product has one row per
    period, however many lines it had, so the later windows meet no hot keys.
    """
    period_label = end_of_period(F.col(series.time), period).alias(series.time)
    total = F.sum(F.coalesce(finite_or_null(F.col(series.target)), F.lit(0)))
    return lines_df.groupBy(*series.keys, period_label).agg(
        total.alias(series.target), *extra_aggs
    )


def aggregate_daily_demand(lines_df: DataFrame) -> DataFrame:
    """Aggregate order lines per product and day: total quantity, line count and alphabetically first supplier."""
    return aggregate_by_period(
        lines_df,
        "day",
        F.count("*").alias("n_lines"),
        F.min("supplier").alias("supplier"),
    )


def zero_fill(
    totals_df: DataFrame,
    period: str,
    series: Series = DEMAND,
    counters: Sequence[str] = (),
) -> DataFrame:
    """Add rows for the missing periods between each series' first and last period.

    In added rows, the target and ``counters`` are 0 and other columns are forward-filled. Each row is
    exploded over the gap that follows it, which avoids joining a calendar table.
    """
    current_period = period_number(F.col(series.time), period)
    gap_end = F.coalesce(
        F.lead(current_period).over(series.ordered) - 1, current_period
    )
    filled_df = totals_df.withColumns({"_own": current_period, "_until": gap_end})
    filled_df = filled_df.withColumn("_period", F.explode(F.sequence("_own", "_until")))
    is_observed = F.col("_period") == F.col("_own")
    filled_cols = {
        name: F.when(is_observed, F.col(name)).otherwise(0)
        for name in (series.target, *counters)
    }
    return filled_df.withColumns(
        {series.time: period_end(F.col("_period"), period), **filled_cols}
    ).select(totals_df.columns)


def repartition_by_series(
    df: DataFrame, series: Series = DEMAND, n_partitions: int | None = None
) -> DataFrame:
    """Repartition by series key across all cores, ahead of operations that greatly expand the data.

    By default, ``n_partitions`` scales with the input file size to keep the data per task bounded.
    Spark skips the shuffle if the partitioning already matches. Call this before the first window; otherwise
    that window's shuffle replaces it and adaptive query execution (AQE) coalesces the small partitions again.
    """
    n_partitions = n_partitions or get_task_count_for_bytes(
        df.sparkSession, estimate_input_bytes(df), INPUT_BYTES_PER_TASK
    )
    return df.repartition(n_partitions, *series.keys)


def resample(lines_df: DataFrame, period: str, series: Series = DEMAND) -> DataFrame:
    """Return zero-filled totals per series and period."""
    return zero_fill(
        repartition_by_series(
            aggregate_by_period(lines_df, period, series=series), series
        ),
        period,
        series,
    )


def resample_grains(
    lines_df: DataFrame, periods: Sequence[str], series: Series = DEMAND
) -> DataFrame:
    """Resample to each of ``periods`` as :func:`resample` does, labelling the rows with their ``grain``.

    All grains share one shuffle of subtotals, pre-aggregated over date ranges that cross no period boundary.
    """
    bucket_end = F.array_min(
        F.array(*(end_of_period(F.col(series.time), period) for period in periods))
    )
    subtotals_df = repartition_by_series(
        aggregate_by_period(
            lines_df.withColumn(series.time, bucket_end), "day", series=series
        ),
        series,
    )
    grain_dfs = (
        zero_fill(
            aggregate_by_period(subtotals_df, period, series=series), period, series
        ).select(F.lit(period).alias("grain"), "*")
        for period in periods
    )
    return reduce(DataFrame.unionByName, grain_dfs)


def regularize(
    feed_df: DataFrame, item_col: str, time_col: str, target_col: str
) -> DataFrame:
    """Convert timestamped readings into gap-free, non-negative daily series, dropping exact duplicate rows.

    ``n_readings`` counts each day's rows, and ``n_repaired`` counts those with a missing or negative value.
    """
    value = F.col(target_col)
    readings_df = feed_df.dropna(subset=[item_col, time_col]).distinct()
    readings_df = readings_df.select(
        item_col,
        F.col(time_col).cast("date").alias("order_date"),
        non_negative(value).alias("quantity"),
        F.coalesce(finite_or_null(value) < 0, F.lit(True)).alias("repaired"),
    )
    series = Series(keys=(item_col,))
    count_aggs = [
        F.count("*").alias("n_readings"),
        F.count_if("repaired").alias("n_repaired"),
    ]
    daily_df = aggregate_by_period(readings_df, "day", *count_aggs, series=series)
    return zero_fill(daily_df, "day", series, counters=("n_readings", "n_repaired"))
