"""Order lines from a normalised warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_warehouse_order_lines(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame, supplier: DataFrame
) -> DataFrame:
    """Inner join line items to orders, parts and suppliers, and select the five standard order columns.

    There are no broadcast hints because all four tables grow. Spark broadcasts small tables automatically
    and otherwise shuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    return (
        lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(part, F.col("l_partkey") == F.col("p_partkey"))
        .join(supplier, F.col("l_suppkey") == F.col("s_suppkey"))
        .select(
            F.col("l_orderkey").alias("order_number"),
            F.col("o_orderdate").alias("order_date"),
            F.col("p_name").alias("product_id"),
            F.col("s_name").alias("supplier"),
            F.col("l_quantity").alias("quantity"),
        )
    )
