"""Deduplication by key and change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls rank lowest.

    The remaining columns break ties, so the result does not depend on row order. Spark reduces each key
    to one row per task before the shuffle, so hot keys do not cause skew.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    if not order_by and not tiebreakers:
        return df.distinct()
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_last, (*order_by, *tiebreakers))
    )
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys added or changed in ``new_df``, comparing ``columns`` with null-safe equality.

    The result includes ``change_type``, the ``old`` and ``new`` structs, and the names of the ``changed_columns``.
    """
    joined_df = new_df.select(*keys, F.struct(*columns).alias("new")).join(
        old_df.select(*keys, F.struct(*columns).alias("old")), list(keys), "left"
    )
    before, after = F.col("old"), F.col("new")
    changed_names = [
        F.when(before.isNotNull() & ~before[name].eqNullSafe(after[name]), name)
        for name in columns
    ]
    return joined_df.withColumns(
        {
            "change_type": F.when(before.isNull(), "added").otherwise("changed"),
            "changed_columns": F.array_compact(F.array(*changed_names)),
        }
    ).filter(before.isNull() | (F.size("changed_columns") > 0))
