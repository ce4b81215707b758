"""Outlier detection using interquartile range (IQR) fences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.functions.parsing import finite_or_null
from ordercast.operators.grouping import Grouping
from ordercast.operators.quantiles import distribution, quantile
from ordercast.schema import DEMAND, Series
from ordercast.session import materialize

# Distance from the quartiles to the fences in IQRs, and the minimum row count required to compute fences.
IQR_MULTIPLIER = 1.5
MIN_ROWS_FOR_FENCES = 3

CLEANED, OUTLIERS = SUBSETS = ("cleaned", "outliers")


def compute_iqr_fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Return the ``lower_fence`` and ``upper_fence`` column expressions."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def classify_outlier_side(value: Column) -> Column:
    """Return ``low`` or ``high`` for a value strictly outside its row's fences, otherwise null."""
    return F.when(value < F.col("lower_fence"), "low").when(
        value > F.col("upper_fence"), "high"
    )


def split_outliers(df: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Add each series' fences and a ``subset`` label: ``cleaned`` within the fences, ``outliers`` otherwise.

    Rows of a series without fences cannot be confirmed as inliers, so they are also labelled ``outliers``.
    """
    quartiles = F.percentile(series.target, [0.25, 0.75]).over(series.whole)
    has_min_rows = F.count("*").over(series.whole) >= MIN_ROWS_FOR_FENCES
    df = df.withColumn("_quartiles", F.when(has_min_rows, quartiles))
    df = df.withColumns(
        compute_iqr_fences(F.col("_quartiles")[0], F.col("_quartiles")[1])
    ).drop("_quartiles")
    is_inlier = F.col(series.target).between(F.col("lower_fence"), F.col("upper_fence"))
    return df.withColumn("subset", F.when(is_inlier, CLEANED).otherwise(OUTLIERS))


def compute_group_fences(
    df: DataFrame, grouping: Grouping, value_col: str, min_values: int = 1
) -> DataFrame:
    """Compute exact fences for each group with at least ``min_values`` finite values."""
    distribution_df = distribution(
        df.withColumn(value_col, finite_or_null(F.col(value_col))), grouping, value_col
    )
    quartiles = distribution_df.filter(F.col("group_rows") >= min_values).groupBy(
        *grouping.keys
    )
    quartiles = quartiles.agg(
        quantile(value_col, 0.25).alias("q1"), quantile(value_col, 0.75).alias("q3")
    )
    return quartiles.withColumns(compute_iqr_fences(F.col("q1"), F.col("q3"))).drop(
        "q1", "q3"
    )


def select_outliers(
    df: DataFrame, fences_df: DataFrame, grouping: Grouping, value_col: str
) -> DataFrame:
    """Return rows whose ``value_col`` is finite and outside their group's fences, adding the fences and ``side``."""
    classified_df = grouping.join(df, fences_df).withColumn(
        "side", classify_outlier_side(finite_or_null(F.col(value_col)))
    )
    return classified_df.filter(F.col("side").isNotNull())


def find_line_outliers(
    lines_df: DataFrame, key: str = "product_id", value_col: str = "quantity"
) -> DataFrame:
    """Return order lines whose value is an outlier for their product. Handles skewed product keys."""
    lines_df = lines_df.filter(F.col(key).isNotNull())
    grouping = Grouping.measure(lines_df, [key])
    return select_outliers(
        lines_df,
        materialize(compute_group_fences(lines_df, grouping, value_col)),
        grouping,
        value_col,
    )
