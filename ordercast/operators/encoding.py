"""Label encoding for categorical columns, fitted on training data only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.operators.grouping import Grouping

UNKNOWN_CODE = 0


def index_distinct_values(df: DataFrame, column: str, *partition_by: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` with their zero-based ``position`` in sort order.

    Numbering restarts for each ``partition_by`` group. Large groups are indexed in parallel across tasks.
    """
    distinct_df = df.select(*partition_by, column).dropna(subset=[column]).distinct()
    indexed_df = Grouping.measure(df, partition_by).positions(distinct_df, [column])
    return indexed_df.select(
        *partition_by, column, F.col("rows_before").cast("int").alias("position")
    )


def fit_label_encoding(train_df: DataFrame, column: str) -> DataFrame:
    """Build a lookup table mapping each training value of ``column`` to a one-based ``code`` in sort order."""
    return index_distinct_values(train_df, column).select(
        column, (F.col("position") + 1).alias("code")
    )


def apply_label_encoding(
    df: DataFrame, codes_df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Encode ``column`` as ``output_column``. Nulls and unseen values map to ``UNKNOWN_CODE``."""
    encoded_df = Grouping.measure(df, [column]).join(
        df, codes_df.withColumnRenamed("code", output_column), "left"
    )
    return encoded_df.select(
        *df.columns, F.coalesce(output_column, F.lit(UNKNOWN_CODE)).alias(output_column)
    )
