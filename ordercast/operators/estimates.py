"""Sketch-based estimates for profiling order data that is too large for exact statistics.

Sketches have a fixed size and are merged before the shuffle, so high-volume products do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.operators.outliers import compute_iqr_fences

# 2^13 HyperLogLog registers give distinct counts a standard error near 1%. Quantile rank error is at most 0.1%.
_DISTINCT_PRECISION = 13
_QUANTILE_ACCURACY = 1000


def estimate_supplier_item_counts(lines_df: DataFrame) -> DataFrame:
    """Return the line count and approximate distinct product and order counts per supplier and year."""
    grouped = lines_df.dropna(subset=["supplier", "order_date"]).groupBy(
        "supplier", F.year("order_date").alias("year")
    )
    return grouped.agg(
        F.count("*").alias("n_lines"),
        _approx_count_distinct("product_id").alias("n_products"),
        _approx_count_distinct("order_number").alias("n_orders"),
    )


def estimate_quantity_fences(lines_df: DataFrame) -> DataFrame:
    """Estimate line quantity quartiles and IQR outlier fences per product."""
    quartiles = F.percentile_approx("quantity", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    return (
        lines_df.dropna(subset=["product_id", "quantity"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                quartiles[i].alias(name)
                for i, name in enumerate(("q1", "median_quantity", "q3"))
            ),
        )
        .withColumns(compute_iqr_fences(F.col("q1"), F.col("q3")))
    )


def estimate_order_profile(lines_df: DataFrame) -> DataFrame:
    """Return a single-row profile of the order lines.

    Line and product counts are exact. Order days per product and the median quantity are approximate.
    """
    lines_df = lines_df.dropna(subset=["product_id", "order_date"])
    day_quantiles = F.percentile_approx(
        F.col("days").cast("double"), [0.25, 0.5], _QUANTILE_ACCURACY
    )
    product_stats = F.struct(
        F.count("*").alias("n_items"),
        day_quantiles[0].alias("days_p25"),
        day_quantiles[1].alias("days_median"),
    )
    product_stats_df = (
        lines_df.groupBy("product_id")
        .agg(_approx_count_distinct("order_date").alias("days"))
        .agg(product_stats)
    )
    totals_df = lines_df.agg(
        F.count("*").alias("n_lines"),
        F.avg(F.isnull("quantity").cast("int")).alias("missing_rate"),
        F.count_if(F.col("quantity") < 0).alias("negatives"),
        F.percentile_approx("quantity", 0.5, _QUANTILE_ACCURACY).alias(
            "median_quantity"
        ),
    )
    totals_df = totals_df.withColumn("products", product_stats_df.scalar())
    return totals_df.select(
        "n_lines", "missing_rate", "negatives", "products.*", "median_quantity"
    )


def _approx_count_distinct(column: str) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings and does not support dates.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _DISTINCT_PRECISION))
