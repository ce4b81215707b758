"""Boosted trees over packed series: fitting, backtesting, tuning and recursive forecasts.

A series that cannot be fitted gets a null model and null predictions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ordercast.errors import SettingsError
from ordercast.models import trees
from ordercast.models.arrays import lengths, to_arrays, to_lists, to_matrix
from ordercast.models.attempts import FIT_RESULT_SCHEMA, Attempt, to_struct_array
from ordercast.models.packing import flatten_features, split_folds, unpack_series
from ordercast.operators.changes import get_latest_per_key
from ordercast.operators.evaluation import compute_backtest_errors
from ordercast.operators.resample import repartition_by_series
from ordercast.schema import DEMAND, Series
from ordercast.settings import (
    FeatureSettings,
    FoldSettings,
    SearchSettings,
    TreeSettings,
)

_DOUBLE_ARRAY = ArrayType(DoubleType())
_SETTING_NAMES = [field.name for field in fields(TreeSettings)]

# Series are fitted together in groups of about this many rows, which bounds a task's memory.
_ROWS_PER_GROUP = 100_000

# Backtests do not retain the fitted trees, so larger groups fit in the same memory.
_ROWS_PER_BACKTEST_GROUP = 300_000


def params(settings: TreeSettings = TreeSettings()) -> Column:
    """Return tree settings as a literal struct. For per-series settings, use any struct column with these fields."""
    return F.struct(
        *(F.lit(value).alias(name) for name, value in asdict(settings).items())
    )


def try_fit(rows: Column, settings: Column) -> Column:
    """Fit packed ``rows`` and return a struct with either the ``model`` or an ``error``."""
    return _fit(flatten_features(rows), rows["actual"], settings)


def fit(rows: Column, settings: Column) -> Column:
    """Return the model from :func:`try_fit`, or null if fitting fails."""
    return try_fit(rows, settings)["model"]


def predict(model: Column, rows: Column) -> Column:
    """Predict the target of each packed row from its features."""
    return _predict(model, flatten_features(rows), F.size(rows))


def forecast(
    model: Column,
    future_rows: Column,
    recent_targets: Column,
    features: FeatureSettings,
) -> Column:
    """Forecast recursively, feeding each prediction into the features of later steps.

    ``future_rows`` holds the packed future rows with their calendar features, and ``recent_targets`` the last
    known targets, oldest first. The model must have been fitted on features that exclude the current row.
    """
    if features.include_current:
        raise SettingsError(
            "a forecast cannot use features that contain the target of their own row"
        )
    lags, window = features.lags, features.window

    def forecast_series(
        model: bytes, calendar: np.ndarray, history: np.ndarray
    ) -> np.ndarray:
        for row in calendar:
            window_values = history[-window:]
            rolling_stats = [
                window_values.mean(),
                window_values.std(ddof=1) if window > 1 else 0.0,
            ]
            inputs = np.nan_to_num(
                np.concatenate([row, history[::-1][:lags], rolling_stats])
            )
            history = np.append(history, trees.predict(model, inputs[None]))
        return history[-len(calendar) :]

    @F.arrow_udf(_DOUBLE_ARRAY)
    def recursive_forecast(
        models: pa.Array,
        calendars: pa.Array,
        n_steps: pa.Array,
        recent_targets: pa.Array,
    ) -> pa.Array:
        histories = to_matrix(recent_targets, max(lags, window), align_right=True)
        rows = zip(
            models.to_pylist(), _to_matrices(calendars, n_steps.to_numpy()), histories
        )
        return to_lists(
            [
                model and forecast_series(model, calendar, history)
                for model, calendar, history in rows
            ]
        )

    return recursive_forecast(
        model, flatten_features(future_rows), F.size(future_rows), recent_targets
    )


def predict_fold(settings: Column) -> Column:
    """Fit on ``train`` and predict ``test`` for each row of :func:`split_folds`.

    The model stays within the task, which avoids transferring it for every fold of every trial.
    """
    train, test = F.col("train"), F.col("test")
    return _fit_and_predict(
        flatten_features(train),
        train["actual"],
        settings,
        flatten_features(test),
        F.size(test),
    )


def backtest(
    packed_df: DataFrame, keep_cols: Sequence[str], folds: FoldSettings = FoldSettings()
) -> DataFrame:
    """Return every test row with its ``fold`` and ``yhat``, using each series' settings from the ``params`` column."""
    return unpack_series(
        split_folds(packed_df, folds),
        [*keep_cols, "fold"],
        "test",
        yhat=predict_fold(F.col("params")),
    )


def sample_trial_settings(
    search: SearchSettings = SearchSettings(),
) -> list[TreeSettings]:
    """Draw a seeded Latin hypercube sample: split each range into one stratum per trial and sample each once."""
    rng = np.random.default_rng(search.seed)
    n_trials = search.n_trials

    def sample_unit_interval() -> np.ndarray:
        return (rng.permutation(n_trials) + rng.random(n_trials)) / n_trials

    def sample_ints(low: int, high: int) -> list[int]:
        return (low + sample_unit_interval() * (high - low + 1)).astype(int).tolist()

    def sample_log_uniform(low: float, high: float) -> list[float]:
        return (low * (high / low) ** sample_unit_interval()).tolist()

    n_estimators = sample_ints(*search.n_estimators)
    learning_rates = sample_log_uniform(*search.learning_rate)
    return list(
        map(
            TreeSettings,
            n_estimators,
            learning_rates,
            sample_ints(*search.max_depth),
            sample_ints(*search.min_child_weight),
        )
    )


def tune(
    packed_df: DataFrame,
    search: SearchSettings = SearchSettings(),
    folds: FoldSettings = FoldSettings(),
    series: Series = DEMAND,
) -> DataFrame:
    """Return one row per series and trial, with its ``params``, backtest ``mae`` and ``rmse``, and ``is_best``."""
    trials = F.posexplode(F.array(*map(params, sample_trial_settings(search)))).alias(
        "trial_no", "params"
    )
    keys = [*series.keys, "trial_no", "params"]
    # Fitting costs far more than shuffling the rows, so repartition by series and trial to balance the tasks.
    trials_df = repartition_by_series(
        packed_df.select(*series.keys, "rows", trials), series.within("trial_no")
    )
    # Batched fits are fastest when they share the same leaf size, number of trees and series length.
    trials_df = trials_df.sortWithinPartitions(
        "params.min_child_weight", "trial_no", F.size("rows")
    )
    metrics_df = compute_backtest_errors(backtest(trials_df, keys, folds), keys)
    rank = F.row_number().over(
        series.whole.orderBy(F.asc_nulls_last("mae"), "trial_no")
    )
    return metrics_df.withColumn("is_best", rank == 1).drop("n_folds")


def with_logged_settings(
    packed_df: DataFrame,
    best_trials_df: DataFrame,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Add the ``trial_id`` and ``params`` of the best trial from each product's latest search.

    A product gets a null ``trial_id`` and default settings if that trial is missing or outside the search ranges.
    """
    latest_df = get_latest_per_key(
        best_trials_df.select("product_id", "run_id", "trial_id", "params"),
        ["product_id"],
        ["run_id"],
    )
    for name in _SETTING_NAMES:
        latest_df = latest_df.filter(
            F.col("params")[name].between(*getattr(search, name))
        )
    joined_df = packed_df.join(latest_df.drop("run_id"), "product_id", "left")
    return joined_df.withColumn("params", F.coalesce("params", params()))


def _to_matrices(inputs: pa.Array, n_rows: np.ndarray) -> list[np.ndarray]:
    return [
        values.reshape(count, -1) for values, count in zip(to_arrays(inputs), n_rows)
    ]


def _groups(
    inputs: pa.Array,
    targets: pa.Array,
    settings: pa.Array,
    n_rows: int,
    *extra_cols: list,
) -> Iterator[tuple]:
    """Yield inputs, targets, settings and ``extra_cols`` for consecutive series, about ``n_rows`` rows per group."""
    sizes = lengths(targets)
    x = _to_matrices(inputs, sizes)
    y = to_arrays(targets)
    settings_matrix = np.column_stack(
        [settings.field(name).to_numpy(zero_copy_only=False) for name in _SETTING_NAMES]
    )
    for group in np.array_split(
        np.arange(len(y)), min(len(y), sizes.sum() // n_rows + 1)
    ):
        yield tuple(
            column[group[0] : group[-1] + 1]
            for column in (x, y, settings_matrix, *extra_cols)
        )


def _try_fit_group(
    inputs: list[np.ndarray], targets: list[np.ndarray], settings: np.ndarray
) -> list[Attempt]:
    """Fit a group of series. On error, bisect the group recursively to isolate the failing series."""
    try:
        models = trees.fit_models(inputs, targets, settings)
    except Exception as error:
        if len(targets) == 1:
            return [Attempt.failed_with(error)]
        halves = slice(len(targets) // 2), slice(len(targets) // 2, None)
        return [
            result
            for half in halves
            for result in _try_fit_group(inputs[half], targets[half], settings[half])
        ]

    def get_failure_reason(target: np.ndarray) -> str:
        return (
            "overflow_or_unusable_settings"
            if np.isfinite(target).all()
            else "missing_target"
        )

    return [
        Attempt(model, None if model else get_failure_reason(target))
        for model, target in zip(models, targets)
    ]


def _backtest_group(
    inputs: list, targets: list, settings: np.ndarray, test_inputs: list
) -> list[np.ndarray | None]:
    """Fit a group and predict on ``test_inputs``. As in :func:`_try_fit_group`, errors are isolated per series."""
    group = inputs, targets, settings, test_inputs
    try:
        return trees.fit_and_predict(*group)
    except Exception:
        if len(targets) == 1:
            return [None]
        halves = slice(len(targets) // 2), slice(len(targets) // 2, None)
        return [
            yhat
            for half in halves
            for yhat in _backtest_group(*(column[half] for column in group))
        ]


@F.arrow_udf(FIT_RESULT_SCHEMA)
def _fit(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    # Models are far larger than their series, so yield each group before fitting the next to limit memory use.
    for batch in batches:
        for group in _groups(*batch, _ROWS_PER_GROUP):
            yield to_struct_array(_try_fit_group(*group))


@F.arrow_udf(_DOUBLE_ARRAY)
def _predict(models: pa.Array, inputs: pa.Array, n_rows: pa.Array) -> pa.Array:
    rows = zip(models.to_pylist(), _to_matrices(inputs, n_rows.to_numpy()))
    return to_lists([model and trees.predict(model, x) for model, x in rows])


@F.arrow_udf(_DOUBLE_ARRAY)
def _fit_and_predict(
    inputs: pa.Array,
    targets: pa.Array,
    settings: pa.Array,
    test_inputs: pa.Array,
    n_test: pa.Array,
) -> pa.Array:
    groups = _groups(
        inputs,
        targets,
        settings,
        _ROWS_PER_BACKTEST_GROUP,
        _to_matrices(test_inputs, n_test.to_numpy()),
    )
    return to_lists([yhat for group in groups for yhat in _backtest_group(*group)])
