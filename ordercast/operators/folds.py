"""Series trainability checks and expanding-window cross-validation folds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.parsing import finite_or_null
from ordercast.schema import DEMAND, Series
from ordercast.settings import FoldSettings

# Minimum number of non-null target values required to fit a model.
MIN_TARGETS = 2

TRAINABLE = "trainable"


def compute_test_size(n_rows: Column, settings: FoldSettings) -> Column:
    """Return the number of test rows in each fold of a series."""
    return F.greatest(F.floor(n_rows * settings.test_share), F.lit(1))


def compute_fold_bounds(n_rows: Column, settings: FoldSettings) -> Column:
    """Return a series' folds as an array of (``fold``, ``n_train``, ``n_test``) structs.

    Test windows are consecutive, and the last one ends at the final row. Folds with too few training
    rows are dropped without renumbering the rest.
    """
    n_test = compute_test_size(n_rows, settings).cast("int")
    folds = F.transform(
        F.sequence(F.lit(0), F.lit(settings.n_folds - 1)),
        lambda fold: F.struct(
            fold.alias("fold"),
            (n_rows - (settings.n_folds - fold) * n_test).cast("int").alias("n_train"),
            n_test.alias("n_test"),
        ),
    )
    return F.filter(folds, lambda fold: fold["n_train"] >= MIN_TARGETS)


def assign_folds(
    df: DataFrame, settings: FoldSettings = FoldSettings(), series: Series = DEMAND
) -> DataFrame:
    """Explode each row to one per fold that uses it, adding ``row_no``, ``fold`` and ``fold_role``.

    Rows with a null target count toward fold sizes, but each fold needs ``MIN_TARGETS`` non-null training targets.
    """
    target = F.col(series.target)
    row_no = F.col("row_no")
    full_window = series.ordered.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = df.withColumns(
        {
            series.target: finite_or_null(target),
            "row_no": F.row_number().over(series.ordered),
        }
    )
    min_train_rows = F.nth_value(
        F.when(target.isNotNull(), row_no), MIN_TARGETS, ignoreNulls=True
    )
    return (
        numbered_df.withColumns(
            {
                "_rows": F.count("*").over(full_window),
                "_enough_from": min_train_rows.over(full_window),
            }
        )
        .filter(F.col("_rows") >= settings.shortest_series)
        .select("*", F.inline(compute_fold_bounds(F.col("_rows"), settings)))
        .filter(
            (F.col("n_train") >= F.col("_enough_from"))
            & (row_no <= F.col("n_train") + F.col("n_test"))
        )
        .withColumn(
            "fold_role", F.when(row_no <= F.col("n_train"), "train").otherwise("test")
        )
        .select(*df.columns, "row_no", "fold", "fold_role")
    )


def check_series_trainability(
    df: DataFrame, settings: FoldSettings = FoldSettings(), series: Series = DEMAND
) -> DataFrame:
    """Return each series' size, ``status`` (trainable, or the reason it is not), test size and fold count."""
    n_rows = F.col("n_rows")
    status = (
        F.when(n_rows < settings.min_rows, "too_few_rows")
        .when(n_rows <= settings.n_folds, "too_few_for_folds")
        .when(F.col("n_targets") < MIN_TARGETS, "too_few_targets")
        .when(F.size(compute_fold_bounds(n_rows, settings)) == 0, "too_few_for_folds")
        .otherwise(TRAINABLE)
    )
    is_trainable = F.col("status") == TRAINABLE
    return (
        df.groupBy(*series.keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(finite_or_null(F.col(series.target))).alias("n_targets"),
        )
        .withColumn("status", status)
        .withColumn(
            "test_rows",
            F.when(is_trainable, compute_test_size(n_rows, settings)).otherwise(0),
        )
        .withColumn(
            "n_folds",
            F.when(
                is_trainable, F.size(compute_fold_bounds(n_rows, settings))
            ).otherwise(0),
        )
    )
