"""Tests for executor-side numerical routines, checked against naive reference implementations."""

import numpy as np
import pytest

from ordercast.models import boosted, curve, trees
from ordercast.models.boosted import sample_trial_settings
from ordercast.settings import SearchSettings
from tests.support import month_end


def naive_tree_predictions(x, residual, depth, min_leaf):
    """Return the in-sample predictions of a single tree fitted by exhaustive split search."""

    def score_leaf(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    all_rows = np.ones(len(x), bool)
    splits = [column <= threshold for column in x.T for threshold in column]
    splits = [
        left
        for left in splits
        if min(left.sum(), (~left).sum()) >= min_leaf and depth > 0
    ]
    left = max(
        splits, key=lambda left: score_leaf(left) + score_leaf(~left), default=None
    )
    predictions = np.full(len(x), residual.sum() / (len(x) + 1))
    if left is not None and score_leaf(left) + score_leaf(~left) > score_leaf(all_rows):
        for child_mask in (left, ~left):
            predictions[child_mask] = naive_tree_predictions(
                x[child_mask], residual[child_mask], depth - 1, min_leaf
            )
    return predictions


@pytest.fixture(scope="module")
def problems():
    rng = np.random.default_rng(0)
    inputs = [
        np.column_stack([rng.integers(0, 4, n), rng.normal(size=n), np.zeros(n)])
        for n in (2, 5, 17, 30, 30)
    ]
    targets = [
        10.0**power * (x[:, 0] + rng.normal(size=len(x)))
        for power, x in enumerate(inputs)
    ]
    return (
        inputs,
        targets,
        np.array(
            [
                [3, 0.5, 3, 1],
                [4, 0.3, 2, 3],
                [6, 0.1, 10, 1],
                [5, 0.3, 3, 4],
                [2, 1, 1, 1],
            ]
        ),
    )


def test_trees_match_exhaustive_split_search(problems):
    for model, x, y, (n_trees, learning_rate, depth, min_leaf) in zip(
        trees.fit_models(*problems), *problems
    ):
        expected = np.full(len(y), y.mean())
        for _ in range(int(n_trees)):
            expected += learning_rate * naive_tree_predictions(
                x, y - expected, depth, min_leaf
            )
        assert trees.predict(model, x) == pytest.approx(expected, abs=1e-7 * np.ptp(y))


def test_batch_fit_matches_individual_fits(problems):
    individual_models = [
        trees.fit_models([x], [y], settings[None])[0]
        for x, y, settings in zip(*problems)
    ]
    assert trees.fit_models(*problems) == individual_models


def test_batch_fit_isolates_constant_overflowing_and_misconfigured_series():
    x = np.arange(4.0)[:, None]
    valid_settings = [10, 0.1, 3, 1]
    targets = [
        np.full(4, 0.1),
        np.array([1e308, -1e308, 1e308, 0]),
        np.arange(4.0),
        np.arange(4.0),
    ]
    constant_model, overflow_model, misconfigured_model, valid_model = trees.fit_models(
        [x] * 4,
        targets,
        np.array([valid_settings, valid_settings, [np.nan] * 4, valid_settings]),
    )
    assert trees.predict(constant_model, x).tolist() == [0.1] * 4
    assert overflow_model is None and misconfigured_model is None
    assert (
        valid_model
        == trees.fit_models([x], targets[-1:], np.array([valid_settings]))[0]
    )


MONTHS = np.arange(72)
DAYS = np.array([month_end(month) for month in range(72)], "datetime64[D]").astype(int)
SEASON = 30 * np.sin(MONTHS * np.pi / 6)
TREND = 200 + (DAYS - DAYS[0]) / 20


def fit_five_year_components(observed):
    return curve.predict_components(curve.fit_model(DAYS[:60], observed[:60], 25), DAYS)


@pytest.mark.parametrize("spike", [0, 300])
def test_curve_recovers_trend_and_seasonality_despite_outlier(spike):
    trend, seasonality = fit_five_year_components(
        TREND + SEASON + spike * (MONTHS == 20)
    )
    assert trend == pytest.approx(TREND, abs=1) and seasonality == pytest.approx(
        SEASON, abs=1
    )
    assert seasonality[12:] == pytest.approx(seasonality[:-12])


def test_outlier_is_downweighted_only_while_curve_outperforms_linear_fit(monkeypatch):
    observed = TREND + SEASON + 900 * (MONTHS == 20)

    def squared_error(prediction):
        return np.sum((observed - prediction)[:60] ** 2)

    robust_fit = sum(fit_five_year_components(observed))
    linear_fit = np.polyval(np.polyfit(DAYS[:60], observed[:60], 1), DAYS)
    assert (
        squared_error(robust_fit)
        <= squared_error(linear_fit)
        < squared_error(TREND + SEASON)
    )
    monkeypatch.setattr(curve, "_REWEIGHTINGS", 0)
    unweighted_fit = sum(fit_five_year_components(observed))
    assert (
        np.abs(robust_fit - TREND - SEASON).mean()
        < 0.5 * np.abs(unweighted_fit - TREND - SEASON).mean()
    )


def test_hyperparameter_trials_are_distinct_and_cover_search_space():
    trials = sample_trial_settings()
    search_space = SearchSettings()
    assert len(set(trials)) == 20 and trials == sample_trial_settings()
    for name in ("n_estimators", "learning_rate", "max_depth", "min_child_weight"):
        low, high = getattr(search_space, name)
        assert all(low <= getattr(trial, name) <= high for trial in trials)
    assert {trial.max_depth for trial in trials} == set(range(3, 11))
    assert sum(trial.learning_rate < (0.01 * 0.3) ** 0.5 for trial in trials) == 10


@pytest.mark.parametrize("missing", [np.nan, np.inf, -np.inf])
def test_non_finite_features_do_not_affect_other_series(missing):
    settings = np.tile([20, 0.3, 4, 1], (4, 1))
    for seed in range(20):
        rng = np.random.default_rng(seed)
        inputs = rng.normal(size=(4, 12, 3))
        targets = rng.normal(size=(4, 12))
        baseline_models = trees.fit_models(list(inputs), list(targets), settings)
        inputs[1, rng.integers(12, size=3), rng.integers(3, size=3)] = missing
        refitted_models = trees.fit_models(list(inputs), list(targets), settings)
        assert [refitted_models[n] for n in (0, 2, 3)] == [
            baseline_models[n] for n in (0, 2, 3)
        ]
        assert np.var(
            targets[1] - trees.predict(refitted_models[1], inputs[1])
        ) < 0.1 * np.var(targets[1])


def test_split_search_skips_redundant_features():
    rng = np.random.default_rng(0)
    month = np.arange(24) % 12
    x = np.column_stack(
        [month, month // 3, np.zeros(24), month % 2, rng.normal(size=24)]
    )
    y = rng.normal(size=24)
    settings = np.array([[1, 1, 4, 1]])
    assert trees._Booster([x], [y], settings).features.tolist() == [0, 3, 4]
    expected = y.mean() + naive_tree_predictions(x, y - y.mean(), 4, 1)
    assert trees.predict(trees.fit_models([x], [y], settings)[0], x) == pytest.approx(
        expected, abs=1e-7
    )


def test_models_are_unchanged_in_large_batch_with_one_long_series(problems):
    inputs, targets, settings = problems
    long_series = np.random.default_rng(0).normal(size=(300, 4))
    batch = (
        [long_series[:, :3], *inputs * 200],
        [long_series[:, 3], *targets * 200],
        np.vstack([[1, 1, 2, 5], *[settings] * 200]),
    )
    long_series_model, *other_models = trees.fit_models(*batch)
    assert other_models == trees.fit_models(*problems) * 200
    expected = long_series[:, 3].mean() + naive_tree_predictions(
        long_series[:, :3], long_series[:, 3] - long_series[:, 3].mean(), 2, 5
    )
    assert trees.predict(long_series_model, long_series[:, :3]) == pytest.approx(
        expected, abs=1e-7
    )


def test_fit_and_predict_matches_stored_model_predictions(problems):
    inputs, targets, settings = problems
    targets = [np.full(2, np.nan), np.full(5, 0.1), *targets[2:]]
    batch = (inputs, targets, settings * [30, 1, 1, 1])
    test_inputs = [x[::2] + 0.1 for x in inputs]
    failed_prediction, *predictions = trees.fit_and_predict(*batch, test_inputs)
    expected = [
        trees.predict(model, x).tolist()
        for model, x in zip(trees.fit_models(*batch)[1:], test_inputs[1:])
    ]
    assert (
        failed_prediction is None
        and [values.tolist() for values in predictions] == expected
    )


def test_backtest_error_is_isolated_to_failing_series(problems):
    test_inputs = [*problems[0][:3], None, problems[0][4]]
    assert [
        values is None for values in boosted._backtest_group(*problems, test_inputs)
    ] == [False, False, False, True, False]
