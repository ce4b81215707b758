"""Trend and seasonality model for packed series. Series that fail to fit get a null model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ordercast.models import curve
from ordercast.models.arrays import to_arrays, to_lists
from ordercast.models.attempts import FIT_RESULT_SCHEMA, Attempt, to_struct_array
from ordercast.models.packing import extract_epoch_days, split_folds, unpack_series
from ordercast.schema import DEMAND, Series
from ordercast.settings import FoldSettings

_DOUBLE_ARRAY = ArrayType(DoubleType())


def n_changepoints(n_rows: Column) -> Column:
    """Return the maximum number of trend changepoints for a series with ``n_rows`` rows."""
    return F.least(F.floor(n_rows / 2), F.lit(curve.MAX_CHANGEPOINTS)).cast("int")


def attempt(rows: Column, n_rows: Column | None = None) -> Column:
    """Fit a model to packed ``rows`` and return a struct with the ``model`` or an ``error``.

    When fitting a fold, ``n_rows`` is the length of the full series.
    """
    return _fit(
        extract_epoch_days(rows),
        rows["actual"],
        n_changepoints(F.size(rows) if n_rows is None else n_rows),
    )


def fit(rows: Column, n_rows: Column | None = None) -> Column:
    """Return the model fitted by :func:`attempt`, or null if fitting fails."""
    return attempt(rows, n_rows)["model"]


def fold_predictions() -> Column:
    """Fit on ``train`` and predict ``test`` for each row returned by :func:`split_folds`."""
    train = F.col("train")
    return _fit_and_predict(
        extract_epoch_days(train),
        train["actual"],
        n_changepoints(F.col("n_rows")),
        extract_epoch_days(F.col("test")),
    )


def predict(model: Column, rows: Column) -> Column:
    """Predict the target at the date of each packed row."""
    return _components(model, extract_epoch_days(rows))["yhat"]


def decompose(fitted_df: DataFrame, series: Series = DEMAND) -> DataFrame:
    """Unpack each series into rows with the ``trend`` and ``seasonal`` components of its ``seasonal_model``."""
    components_df = fitted_df.withColumns(
        {
            "parts": _components(
                F.col("seasonal_model"), extract_epoch_days(F.col("rows"))
            ),
            "n_changepoints": n_changepoints(F.size("rows")),
        }
    )
    columns = {name: F.col("parts")[name] for name in ("trend", "seasonal", "yhat")}
    return unpack_series(
        components_df, [*series.keys, "n_changepoints"], "rows", **columns
    )


def backtest(
    packed_df: DataFrame, folds: FoldSettings = FoldSettings(), series: Series = DEMAND
) -> DataFrame:
    """Return each test row with its ``fold`` and the ``yhat`` of a model trained only on rows before that fold."""
    return unpack_series(
        split_folds(packed_df, folds),
        [*series.keys, "fold"],
        "test",
        yhat=fold_predictions(),
    )


def _try_fit_batch(
    days: pa.Array, targets: pa.Array, changepoints: pa.Array
) -> Iterator[Attempt]:
    for fit_args in zip(to_arrays(days), to_arrays(targets), changepoints.to_pylist()):
        try:
            with np.errstate(over="raise", invalid="raise"):
                result = Attempt(curve.fit_model(*fit_args))
        except Exception as error:
            result = Attempt.failed_with(error)
        yield result


@F.arrow_udf(FIT_RESULT_SCHEMA)
def _fit(days: pa.Array, targets: pa.Array, changepoints: pa.Array) -> pa.Array:
    return to_struct_array(_try_fit_batch(days, targets, changepoints))


@F.arrow_udf(_DOUBLE_ARRAY)
def _fit_and_predict(
    days: pa.Array, targets: pa.Array, changepoints: pa.Array, test_days: pa.Array
) -> pa.Array:
    fits_with_days = zip(
        _try_fit_batch(days, targets, changepoints), to_arrays(test_days)
    )
    return to_lists(
        [
            model and np.add(*curve.predict_components(model, fold_days))
            for (model, _), fold_days in fits_with_days
        ]
    )


@F.arrow_udf(
    StructType(
        [StructField(name, _DOUBLE_ARRAY) for name in ("trend", "seasonal", "yhat")]
    )
)
def _components(models: pa.Array, days: pa.Array) -> pa.Array:
    components = [
        model and curve.predict_components(model, series_days)
        for model, series_days in zip(models.to_pylist(), to_arrays(days))
    ]
    columns = {
        "trend": [pair and pair[0] for pair in components],
        "seasonal": [pair and pair[1] for pair in components],
        "yhat": [pair and pair[0] + pair[1] for pair in components],
    }
    return pa.StructArray.from_arrays(
        [to_lists(values) for values in columns.values()], list(columns)
    )
