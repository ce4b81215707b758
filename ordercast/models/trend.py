"""Per-series least-squares linear trend, used as a baseline for more complex models. Uses no Python UDFs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordercast.functions.metrics import error_metrics, zero_if_negligible
from ordercast.functions.parsing import finite_or_null
from ordercast.operators.folds import assign_folds
from ordercast.schema import DEMAND, Series
from ordercast.settings import FoldSettings


def fit_trends(
    history_df: DataFrame, folds: FoldSettings = FoldSettings(), series: Series = DEMAND
) -> DataFrame:
    """Fit a linear trend per series and return its ``intercept`` at ``first_date``, daily ``slope`` and error metrics."""
    df = _add_linear_fit(
        _filter_finite_targets(history_df, series),
        F.col(series.target),
        series.whole,
        series,
    )
    trends_df = df.groupBy(*series.keys).agg(
        F.count("*").alias("n_rows"),
        F.min(series.time).alias("first_date"),
        F.max("intercept").alias("intercept"),
        F.max("slope").alias("slope"),
        *error_metrics(F.col("error")),
    )
    return _zero_negligible_values(
        trends_df.filter(F.col("n_rows") >= folds.shortest_series),
        "intercept",
        "slope",
        "mae",
        "rmse",
    )


def backtest_trends(
    history_df: DataFrame, folds: FoldSettings = FoldSettings(), series: Series = DEMAND
) -> DataFrame:
    """Fit a linear trend to the training rows of each series and fold, and compute error metrics at the test dates."""
    is_train = F.col("fold_role") == "train"
    df = assign_folds(_filter_finite_targets(history_df, series), folds, series)
    df = _add_linear_fit(
        df,
        F.when(is_train, F.col(series.target)),
        Window.partitionBy(*series.keys, "fold"),
        series,
    )
    metrics_df = df.groupBy(*series.keys, "fold").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        *error_metrics(F.when(~is_train, F.col("error"))),
    )
    return _zero_negligible_values(metrics_df, "mae", "rmse")


def _filter_finite_targets(history_df: DataFrame, series: Series) -> DataFrame:
    df = history_df.select(*series.keys, series.time, series.target)
    return df.filter(finite_or_null(F.col(series.target)).isNotNull())


def _add_linear_fit(
    df: DataFrame, train_target: Column, window: WindowSpec, series: Series
) -> DataFrame:
    """Fit a line to the non-null ``train_target`` values per window, adding its coefficients and each row's ``error``."""
    day = F.col("day")
    coefficients = {
        "intercept": F.regr_intercept(train_target, day).over(window),
        "slope": F.regr_slope(train_target, day).over(window),
    }
    return (
        df.withColumn("day", F.datediff(series.time, F.min(series.time).over(window)))
        .withColumns(coefficients)
        .withColumn(
            "error", F.col(series.target) - F.col("intercept") - F.col("slope") * day
        )
    )


def _zero_negligible_values(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: zero_if_negligible(F.col(name)) for name in columns})
