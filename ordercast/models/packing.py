"""Pack each series into one row, so that Spark can explode it by fold and trial and distribute the fits evenly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.functions.parsing import finite_or_null
from ordercast.operators.folds import compute_fold_bounds
from ordercast.operators.resample import repartition_by_series
from ordercast.schema import DEMAND, Series
from ordercast.settings import FoldSettings


def pack_series(
    df: DataFrame, feature_cols: Sequence[str] = (), series: Series = DEMAND
) -> DataFrame:
    """Collect each series into ``rows``, an array of (``ds``, ``actual``, ``inputs``) structs in time order.

    The array has at most one entry per date, so its size does not grow with the table.
    """
    row_struct = F.struct(
        F.col(series.time).alias("ds"),
        F.col(series.target).cast("double").alias("actual"),
        F.array(*feature_cols).cast("array<double>").alias("inputs"),
    )
    return (
        repartition_by_series(df, series)
        .groupBy(*series.keys)
        .agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
    )


def pack_training_series(
    df: DataFrame,
    feature_cols: Sequence[str] = (),
    folds: FoldSettings = FoldSettings(),
    series: Series = DEMAND,
) -> DataFrame:
    """Apply :func:`pack_series` to rows with a finite target, dropping series that are too short to train on."""
    packed_df = pack_series(
        df.filter(finite_or_null(F.col(series.target)).isNotNull()),
        feature_cols,
        series,
    )
    return packed_df.filter(F.size("rows") >= folds.shortest_series)


def split_folds(
    packed_df: DataFrame, folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Return one row per series and ``fold``, with its ``train`` and ``test`` rows and the series' ``n_rows``."""
    bounds_df = packed_df.select(
        "*",
        F.size("rows").alias("n_rows"),
        F.inline(compute_fold_bounds(F.size("rows"), folds)),
    )
    splits = {
        "train": F.slice("rows", 1, "n_train"),
        "test": F.slice("rows", F.col("n_train") + 1, "n_test"),
    }
    return bounds_df.withColumns(splits).drop("rows", "n_train", "n_test")


def unpack_series(
    packed_df: DataFrame, keep_cols: Sequence[str], rows_col: str, **predictions: Column
) -> DataFrame:
    """Explode ``rows_col`` into one row per element, with its predictions and all its fields except ``inputs``.

    A series without a model has a null prediction array. Its rows are kept, with null predictions.
    """
    fields = [
        name
        for name in packed_df.schema[rows_col].dataType.elementType.names
        if name != "inputs"
    ]
    array_cols = {name: F.col(rows_col)[name] for name in fields}
    array_cols |= {
        name: F.coalesce(values, F.array()) for name, values in predictions.items()
    }
    return packed_df.withColumns(array_cols).select(
        *keep_cols, F.inline(F.arrays_zip(*array_cols))
    )


def rows_with_target(rows: Column) -> Column:
    """Filter packed rows to those with a finite target."""
    return F.filter(rows, lambda row: finite_or_null(row["actual"]).isNotNull())


def extract_epoch_days(rows: Column) -> Column:
    """Return the dates of packed rows as days since the Unix epoch."""
    return F.transform(rows["ds"], lambda day: F.unix_date(day))


def flatten_features(rows: Column) -> Column:
    """Flatten the features of packed rows into a single row-major array."""
    return F.flatten(rows["inputs"])
