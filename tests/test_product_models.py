"""Tests for per-product models: out-of-sample accuracy, save/load round trips and edge-case series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordercast.errors import SettingsError, UnsafeOutputError
from ordercast.models import boosted, ensemble, trees
from ordercast.models.packing import pack_training_series
from ordercast.operators.features import add_features
from ordercast.operators.folds import assign_folds
from ordercast.plans import forecasting, retraining, tuned_forecast
from ordercast.plans.outcomes import train_without_imputation
from ordercast.plans.training import run_training_job
from ordercast.queries import evaluation_sql, features, models
from ordercast.queries.catalog import table, table_path
from ordercast.schema import DEMAND
from ordercast.settings import BlendWeights, FeatureSettings, SearchSettings
from ordercast.sources.model_store import ModelStore
from tests.support import (
    assert_rows,
    month_end,
    make_monthly_history,
    make_empty_holidays,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    make_df,
)

PAST_ONLY = FeatureSettings(include_current=False)
SEASONAL_SERIES = [50 + 20 * np.sin(month * np.pi / 6) + month for month in range(30)]


def compute_absolute_error(pdf, prediction="yhat", actual="actual"):
    return (pdf[actual] - pdf[prediction]).abs()


@pytest.fixture(scope="module")
def known(spark, data):
    history = table(spark, data, "monthly_history").dropna()
    return history.withColumn("long", F.count("*").over(DEMAND.whole) >= 48)


@pytest.fixture(scope="module")
def baselines(known):
    """Return each fold's test rows with mean (``mean``) and linear trend (``line``) baselines fit on its training rows."""
    test_folds = []
    for _, fold in (
        assign_folds(known)
        .withColumn("day", F.unix_date("order_date"))
        .toPandas()
        .groupby(["product_id", "fold"])
    ):
        train = fold[fold.fold_role == "train"]
        test = fold[fold.fold_role == "test"]
        linear_trend = np.polyval(np.polyfit(train.day, train.quantity, 1), test.day)
        test_folds.append(test.assign(mean=train.quantity.mean(), line=linear_trend))
    return pd.concat(test_folds).rename(
        columns={"order_date": "ds", "quantity": "actual"}
    )


@pytest.mark.parametrize(
    "query, baseline, share",
    [
        (models.seasonal_backtest, "line", 0.6),
        (models.boosted_backtest, "mean", 0.8),
        (models.ensemble_backtest, "mean", 0.6),
    ],
)
def test_backtests_beat_their_baseline(spark, data, baselines, query, baseline, share):
    predictions = query(spark, data).toPandas()
    joined = predictions.merge(baselines, on=["product_id", "fold", "ds", "actual"])
    assert (
        len(joined) == len(predictions) == len(baselines)
        and np.isfinite(joined.yhat).all()
    )
    assert (
        compute_absolute_error(joined[joined.long]).mean()
        < share * compute_absolute_error(joined[joined.long], baseline).mean()
    )


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_seasonal_fit_limits_changepoints_and_is_no_worse_than_linear_fit(
    spark, request, tables
):
    fitted = (
        models.seasonal_fit(spark, request.getfixturevalue(tables))
        .withColumn("day", F.unix_date("order_date"))
        .toPandas()
    )
    assert np.allclose(fitted.yhat, fitted.trend + fitted.seasonal)
    for _, series in fitted.sort_values("day").groupby("product_id"):
        linear_trend = np.polyval(
            np.polyfit(series.day, series.quantity, 1), series.day
        )
        assert ((series.quantity - series.yhat) ** 2).sum() <= (
            (series.quantity - linear_trend) ** 2
        ).sum() + 1e-6
        is_changepoint = (
            np.abs(np.diff(np.diff(series.trend) / np.diff(series.day))) > 1e-9
        )
        assert len(series) >= 4 and is_changepoint.sum() <= series.n_changepoints.iloc[
            0
        ] == min(25, len(series) // 2)


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_boosted_fit_explains_most_variance_per_series(spark, request, tables):
    for _, series in (
        models.boosted_fit(spark, request.getfixturevalue(tables))
        .toPandas()
        .groupby("product_id")
    ):
        assert (
            (series.quantity - series.yhat) ** 2
        ).mean() <= 0.25 * series.quantity.var(ddof=0)


def test_tuning_marks_lowest_mae_trial_as_best(spark, data, baselines):
    trials = models.tune_boosted(spark, data).toPandas()
    assert all(
        sorted(trial_numbers) == list(range(20))
        for _, trial_numbers in trials.groupby("product_id").trial_no
    )
    best_trials = trials.sort_values(["mae", "trial_no"]).groupby("product_id").head(1)
    assert set(best_trials.index) == set(trials[trials.is_best].index)
    long_series = baselines[baselines.long]
    assert (
        best_trials[best_trials.product_id.isin(long_series.product_id)].mae.mean()
        < 0.6 * compute_absolute_error(long_series, "mean").mean()
    )


def test_training_series_are_distributed_across_partitions(spark, data):
    packed = pack_training_series(
        features.build_history_features(spark, data), FeatureSettings().columns
    )
    assert packed.select(F.spark_partition_id()).distinct().count() >= 6


def test_backtest_uses_latest_valid_tuning_result(spark, awkward_data):
    _, expected = run_sql(
        awkward_data,
        f"""SELECT product_id, CASE WHEN n_estimators >= 50 THEN trial_id END FROM ({evaluation_sql.BEST_TRIALS})
            WHERE subset = 'cleaned' QUALIFY run_id = max(run_id) OVER (PARTITION BY product_id)""",
    )
    trial_by_product = dict(
        collect_sorted_rows(
            models.boosted_backtest(spark, awkward_data)
            .select("product_id", "trial_id")
            .distinct()
        )
    )
    assert trial_by_product == {
        product: dict(expected).get(product) for product in trial_by_product
    }
    assert None in trial_by_product.values() and any(trial_by_product.values())


def test_supports_per_product_tree_hyperparameters(spark):
    packed = pack_training_series(
        add_features(
            make_monthly_history(spark, weak=SEASONAL_SERIES, strong=SEASONAL_SERIES),
            make_empty_holidays(spark),
        ),
        PAST_ONLY.columns,
    )
    params = boosted.params().withField(
        "n_estimators", F.when(F.col("product_id") == "weak", 1).otherwise(100)
    )
    scores = (
        ensemble.score(ensemble.fit(packed, params)).toPandas().set_index("product_id")
    )
    assert (
        compute_absolute_error(scores.loc["strong"], "boosted").mean()
        < 0.1 * compute_absolute_error(scores.loc["weak"], "boosted").mean()
    )


def test_forecasts_beat_last_value_baseline(spark, data, known, folder):
    ranked_df = known.withColumn(
        "age", F.row_number().over(DEMAND.whole.orderBy(F.desc("order_date")))
    )
    forecasts = forecasting.forecast_history(
        ranked_df.where("age > 3"), table(spark, data, "public_holidays"), folder
    ).toPandas()
    actuals = ranked_df.where("long").toPandas()
    holdout = forecasts.merge(
        actuals.rename(columns={"order_date": "ds", "quantity": "actual"})
    )
    holdout["last"] = holdout.product_id.map(
        actuals[actuals.age == 4].set_index("product_id").quantity
    )
    assert (
        len(holdout) > 45
        and compute_absolute_error(holdout).mean()
        < 0.9 * compute_absolute_error(holdout, "last").mean()
    )


def test_recursive_forecast_uses_previous_step_predictions(spark, folder):
    values = [*SEASONAL_SERIES, None, 70]
    forecasts = forecasting.forecast_history(
        make_monthly_history(spark, a=values),
        make_empty_holidays(spark),
        folder,
        horizon=5,
    )
    steps = forecasts.orderBy("step").collect()
    assert [row["ds"] for row in steps] == [
        month_end(len(values) + offset) for offset in range(5)
    ]
    extended = add_features(
        make_monthly_history(spark, a=values + [row["boosted"] for row in steps]),
        make_empty_holidays(spark),
        PAST_ONLY,
    )
    scores = forecasting.score_features(
        extended.where(F.col("order_date") >= steps[0]["ds"]), f"{folder}/models"
    )
    assert_rows(scores.drop("actual"), collect_sorted_rows(forecasts.drop("step")))


def test_forecast_handles_constant_short_and_single_model_series(spark, folder):
    history = make_monthly_history(
        spark, flat=[7.3] * 5, short=[1, 2, None, 3], wave=SEASONAL_SERIES
    )
    holidays = make_empty_holidays(spark)
    forecasts = forecasting.forecast_history(
        history, holidays, folder, weights=BlendWeights(0.2, 0.8)
    ).toPandas()
    assert np.allclose(
        forecasts.yhat, 0.2 * forecasts.boosted + 0.8 * forecasts.seasonal
    )
    assert np.allclose(
        forecasts[forecasts.product_id == "flat"][["seasonal", "boosted"]], 7.3
    )
    assert set(forecasts.product_id) == {"flat", "wave"}
    assert_rows(spark.read.parquet(f"{folder}/without_model"), [("short",)])

    for model_type, missing_type in (("seasonal", "boosted"), ("boosted", "seasonal")):
        saved_models = spark.read.parquet(f"{folder}/models").where(
            F.col("model_type") == model_type
        )
        predictions = (
            ensemble.forecast(history, saved_models, holidays, PAST_ONLY)
            .where("product_id = 'wave'")
            .toPandas()
        )
        assert (
            predictions[missing_type].isna().all()
            and (predictions.yhat == predictions[model_type]).all()
        )


def test_saving_and_loading_models_preserves_predictions(spark, small_data):
    scores = models.score_saved_models(spark, small_data)
    assert {
        row["count"]
        for row in scores.where("is_new").groupBy("product_id").count().collect()
    } == {3}
    in_sample_scores = scores.where("NOT is_new").drop("is_new")
    train_df = features.build_history_features(spark, small_data).join(
        in_sample_scores, ["product_id", "order_date"], "left_semi"
    )
    assert collect_sorted_rows(in_sample_scores) == collect_sorted_rows(
        ensemble.score(ensemble.fit(pack_training_series(train_df, PAST_ONLY.columns)))
    )


def test_orders_to_forecast_produces_plausible_values(spark, data):
    forecasts = models.orders_to_forecast(spark, data).toPandas()
    monthly = features.monthly_features(spark, data).toPandas()
    q1, q3 = (
        monthly.groupby("product_id").quantity.transform("quantile", quantile)
        for quantile in (0.25, 0.75)
    )
    cleaned = monthly[
        monthly.quantity.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    ]
    product_stats = (
        cleaned.groupby("product_id")
        .quantity.agg(["min", "max", "mean", "size"])
        .query("size >= 4")
    )
    assert len(forecasts) == 3 * len(product_stats)
    joined = forecasts.join(product_stats, on="product_id")
    tolerance = joined["max"] - joined["min"] + 1e-9
    assert joined.boosted.between(
        joined["min"] - tolerance, joined["max"] + tolerance
    ).all()
    assert joined.yhat.corr(joined["mean"]) > 0.9


def test_restart_reuses_completed_stages(spark, small_data, folder, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    paths = (
        table_path(small_data, "po_lines"),
        table_path(small_data, "public_holidays"),
        folder,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ensemble, "forecast", interrupt)
        forecasting.run_forecast_job(spark, *paths)
    with monkeypatch.context() as patch:
        patch.setattr(forecasting, "run_feature_job", interrupt)
        patch.setattr(forecasting, "fit_models", interrupt)
        resumed = forecasting.run_forecast_job(spark, *paths)
    assert collect_sorted_rows(resumed) == collect_sorted_rows(
        models.orders_to_forecast(spark, small_data)
    )
    with pytest.raises(UnsafeOutputError, match="other settings"):
        forecasting.run_forecast_job(spark, *paths, horizon=6)


def test_series_are_trained_independently(spark, small_data, folder):
    def train(df, run_name):
        df.write.parquet(f"{folder}/{run_name}/features")
        return run_training_job(
            spark,
            f"{folder}/{run_name}/features",
            f"{folder}/{run_name}",
            search=SearchSettings(3),
        )

    features_df = features.build_history_features(spark, small_data)
    all_results = train(features_df, "together")
    product_filter = (
        F.col("product_id")
        == all_results.orderBy(F.desc("n_rows")).first()["product_id"]
    )
    assert collect_sorted_rows(
        train(features_df.where(product_filter), "alone")
    ) == collect_sorted_rows(all_results.where(product_filter))


def test_training_isolates_failures_per_series(spark, folder):
    history = make_monthly_history(
        spark,
        flat=[2] * 6,
        wave=SEASONAL_SERIES,
        three=[1, 2, 3],
        one=[1],
        blank=[None] * 4,
        huge=[1e200, -1e200] * 3,
    )
    add_features(history, make_empty_holidays(spark)).write.parquet(
        f"{folder}/features"
    )
    results = run_training_job(
        spark, f"{folder}/features", folder, search=SearchSettings(n_trials=2), run_id=7
    )
    assert_rows(
        results.select("product_id", "subset", "status", F.col("blend_rmse") < 1e-9),
        [
            ("flat", "cleaned", "trained", True),
            ("wave", "cleaned", "trained", False),
            ("three", "cleaned", "too_few_for_folds", None),
            ("one", "outliers", "too_few_rows", None),
            ("blank", "outliers", "too_few_targets", None),
            ("huge", "cleaned", "failed", None),
        ],
    )
    assert spark.read.parquet(f"{folder}/metrics/run_id=7").count() == 2 * 6
    assert ("cleaned", "trained", 2, 36) in collect_sorted_rows(
        spark.read.parquet(f"{folder}/runs/run_id=7").drop("trained_at")
    )

    results = run_training_job(
        spark,
        f"{folder}/features",
        folder,
        search=SearchSettings(1, n_estimators=(2, 2)),
    )
    assert ModelStore(spark, f"{folder}/models").read().count() == 2 * 2 * 2
    scores = forecasting.run_scoring_job(
        spark, f"{folder}/features", f"{folder}/models", f"{folder}/scores"
    )
    wave_scores = scores.where("product_id = 'wave'").toPandas()
    assert compute_absolute_error(wave_scores).mean() == pytest.approx(
        results.where("product_id = 'wave'").first()["blend_mae"]
    )


def test_only_changed_products_are_retrained(spark, folder):
    retraining.retrain_changed(
        make_monthly_history(
            spark,
            grown=SEASONAL_SERIES[:-1],
            same=[4] * 5,
            fixed=[1, 2, 3, 4],
            young=[1, 2, 3],
        ),
        f"{folder}/a",
        1,
    )
    history = make_monthly_history(
        spark,
        grown=SEASONAL_SERIES,
        same=[4] * 5,
        fixed=[1, 9, 3, 4],
        young=[1, 2, 3, 4],
    )
    for _ in range(2):
        registry = retraining.retrain_changed(history, f"{folder}/a", run_no=2)
    assert registry.read().count() == 6
    incremental_df = retraining.forecast_next_month(registry)
    assert_rows(
        incremental_df.select("product_id", "model_version", "run_no", "ds"),
        [
            ("grown", 2, 2, month_end(30)),
            ("same", 1, 1, month_end(5)),
            ("fixed", 2, 2, month_end(4)),
            ("young", 1, 2, month_end(4)),
        ],
    )
    full_retrain_df = retraining.forecast_next_month(
        retraining.retrain_changed(history, f"{folder}/b", run_no=1)
    )
    assert collect_sorted_rows(
        incremental_df.select("product_id", "yhat")
    ) == collect_sorted_rows(full_retrain_df.select("product_id", "yhat"))


def test_new_month_retrains_only_products_with_new_data(spark, data):
    _, expected = run_sql(
        data,
        """WITH known AS (SELECT * FROM monthly_history WHERE isfinite(quantity)),
           products AS (SELECT product_id, count(*) AS n, max(order_date) AS latest FROM known GROUP BY 1)
           SELECT product_id, 1 + (changed AND n > 4)::INTEGER, 1 + changed::INTEGER, n, latest
           FROM (SELECT *, latest = max(latest) OVER () AS changed FROM products) WHERE n >= 4""",
    )
    assert_rows(models.retrain_changed_series(spark, data).drop("ds", "yhat"), expected)


def test_seasonal_fit_reduces_linear_fit_mae_by_25_percent_on_long_series(spark, data):
    fitted = (
        models.seasonal_fit(spark, data)
        .withColumn("day", F.unix_date("order_date"))
        .toPandas()
    )
    long_series = [
        series for _, series in fitted.groupby("product_id") if len(series) >= 48
    ]
    linear_trends = (
        np.polyval(np.polyfit(series.day, series.quantity, 1), series.day)
        for series in long_series
    )
    with_baseline = pd.concat(
        series.assign(line=trend) for series, trend in zip(long_series, linear_trends)
    )
    assert (
        compute_absolute_error(with_baseline, actual="quantity").mean()
        <= 0.75 * compute_absolute_error(with_baseline, "line", "quantity").mean()
    )


def test_backtest_reports_mean_fold_errors_per_product(spark, folder):
    rows = [
        ("a", 0, 5.0, 2.0),
        ("a", 1, 1.0, 2.0),
        ("a", 1, 9.0, 2.0),
        ("b", 0, 1.0, 1.0),
    ]
    forecasting.save_backtest(
        make_df(spark, rows, "product_id string, fold int, actual double, yhat double"),
        folder,
    )
    assert_rows(
        spark.read.parquet(f"{folder}/errors"), [("a", 2, 3.5, 4.0), ("b", 1, 0.0, 0.0)]
    )


def test_restart_raises_when_orders_were_appended(spark, small_data, folder):
    lines = table(spark, small_data, "po_lines")
    paths = (
        f"{folder}/lines",
        table_path(small_data, "public_holidays"),
        f"{folder}/run",
    )
    lines.where("orderdate < 45292").write.parquet(paths[0])
    forecasting.run_forecast_job(spark, *paths)
    lines.where("orderdate >= 45292").write.mode("append").parquet(paths[0])
    with pytest.raises(UnsafeOutputError, match="inputs"):
        forecasting.run_forecast_job(spark, *paths)


def test_missing_features_of_one_product_leave_all_other_models_byte_identical(
    spark, folder
):
    def train(df, run_name):
        df.write.parquet(f"{folder}/{run_name}/features")
        run_training_job(
            spark,
            f"{folder}/{run_name}/features",
            f"{folder}/{run_name}",
            search=SearchSettings(2),
        )
        saved_models = ModelStore(spark, f"{folder}/{run_name}/models").read().collect()
        return {
            (model.product_id, model.subset, model.model_type): model.payload
            for model in saved_models
        }

    features_df = add_features(
        make_monthly_history(
            spark, **{f"p{n}": np.roll(SEASONAL_SERIES, n) for n in range(30)}
        ),
        make_empty_holidays(spark),
    )
    should_corrupt = (F.col("product_id") == "p3") & (F.col("month") % 3 == 0)
    invalid_values = {"lag_1": None, "lag_2": float("nan"), "rolling_std": float("inf")}
    before = train(features_df, "sound")
    corrupted_df = features_df.withColumns(
        {
            name: F.when(should_corrupt, value).otherwise(features_df[name])
            for name, value in invalid_values.items()
        }
    )
    after = train(corrupted_df, "damaged")
    assert [key for key in before if before[key] != after[key]] == [
        ("p3", "cleaned", "boosted")
    ]


def test_partial_failure_saves_successful_model_and_records_failure_reason(
    spark, folder
):
    add_features(
        make_monthly_history(spark, wave=SEASONAL_SERIES), make_empty_holidays(spark)
    ).write.parquet(f"{folder}/features")
    invalid_search = SearchSettings(1, learning_rate=(2, 2))
    result = run_training_job(
        spark, f"{folder}/features", folder, search=invalid_search
    ).first()
    assert (result.status, result.boosted_mae) == (
        "trained",
        None,
    ) and result.blend_mae < result.seasonal_mae
    assert_rows(
        ModelStore(spark, f"{folder}/models").read().select("model_type"),
        [("seasonal",)],
    )
    failures = spark.read.parquet(f"{folder}/failures")
    assert_rows(
        failures, [("cleaned", "wave", "boosted", "overflow_or_unusable_settings")]
    )


def test_unexpected_exception_fails_only_affected_series(monkeypatch):
    original_fit_models = trees.fit_models

    def fail_on_13(inputs, targets, settings):
        if any(13 in target for target in targets):
            raise MemoryError("made up for the test")
        return original_fit_models(inputs, targets, settings)

    monkeypatch.setattr(trees, "fit_models", fail_on_13)
    targets = list(np.arange(20.0).reshape(5, 4))
    results = boosted._try_fit_group(
        [target[:, None] for target in targets],
        targets,
        np.tile([5, 0.3, 2, 1], (5, 1)),
    )
    assert [error for _, error in results] == [
        None,
        None,
        None,
        "MemoryError: made up for the test",
        None,
    ]
    assert all(bool(model) != bool(error) for model, error in results)


def test_training_without_imputation_reports_every_model_outcome(spark, folder):
    edge_cases = {
        "two": [1, 2],
        "three": [1, 2, 3],
        "late": [None, None, 1, 2],
        "gap": [*SEASONAL_SERIES, None],
    }
    history = make_monthly_history(
        spark, **edge_cases, **{f"sound{n}": SEASONAL_SERIES for n in range(20)}
    )
    outcomes = train_without_imputation(
        add_features(history, make_empty_holidays(spark)), folder
    )
    skip_reasons = {
        "two": "too_few_rows",
        "three": "too_few_for_folds",
        "late": "no_valid_fold",
    }
    weights = {"seasonal": 0.3, "boosted": 0.7}
    expected = [
        (product, model_type, "skipped", reason, 0.0)
        for product, reason in skip_reasons.items()
        for model_type in weights
    ]
    expected += [("gap", "boosted", "failed", "missing_target", 0.0)]
    trained = [("gap", "seasonal", "trained", None, 1.0)]
    trained += [
        (f"sound{n}", model_type, "trained", None, weight)
        for n in range(20)
        for model_type, weight in weights.items()
    ]
    assert_rows(outcomes.drop("rmse", "blend_rmse"), expected + trained)
    assert_rows(
        spark.read.parquet(f"{folder}/models").select("product_id", "model_type"),
        [row[:2] for row in trained],
    )
    pdf = outcomes.toPandas()
    assert (
        pdf.rmse.notna() == (pdf.status == "trained")
    ).all() and pdf.rmse.max() < np.std(SEASONAL_SERIES)
    assert (pdf[pdf.weight == 1].rmse == pdf[pdf.weight == 1].blend_rmse).all()
    assert not (
        pdf.blend_rmse
        > (pdf.weight * pdf.rmse).groupby(pdf.product_id).transform("sum")
    ).any()


def test_tuned_forecasts_from_saved_models_beat_last_value_baseline(
    spark, data, known, folder, monkeypatch
):
    ranked_df = known.withColumn(
        "age", F.row_number().over(DEMAND.whole.orderBy(F.desc("order_date")))
    )
    paths = f"{folder}/history", table_path(data, "public_holidays")
    ranked_df.where("age > 3").write.parquet(paths[0])
    tuned_df = tuned_forecast.run_tuned_forecast_job(spark, *paths, folder)
    actuals = ranked_df.where("long").toPandas()
    forecasts = tuned_df.toPandas()
    holdout = forecasts.merge(
        actuals.rename(columns={"order_date": "ds", "quantity": "actual"})
    )
    holdout["last"] = holdout.product_id.map(
        actuals[actuals.age == 4].set_index("product_id").quantity
    )
    assert (
        len(holdout) > 45
        and compute_absolute_error(holdout).mean()
        < 0.9 * compute_absolute_error(holdout, "last").mean()
    )
    assert (
        forecasts.n_estimators.nunique() > 3
        and np.isfinite(forecasts.backtest_mae).all()
    )

    monkeypatch.setattr(ensemble, "fit", None)
    rerun_df = tuned_forecast.run_stored_forecast_job(
        spark, *paths, f"{folder}/models", f"{folder}/again"
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        tuned_df.select(rerun_df.columns)
    )
    with pytest.raises(SettingsError, match="were fitted on features"):
        forecasting.score_features(
            features.feature_matrix(spark, data), f"{folder}/models", settings=PAST_ONLY
        )


def test_tuning_batches_trials_by_hyperparameters(spark):
    rows = [
        ("A", month_end(month), float(quantity))
        for month, quantity in enumerate(SEASONAL_SERIES)
    ]
    history = make_df(
        spark, rows, "product_id string, order_date date, quantity double"
    )
    packed = pack_training_series(
        add_features(history, make_empty_holidays(spark), PAST_ONLY), PAST_ONLY.columns
    )
    assert "min_child_weight ASC" in get_physical_plan(boosted.tune(packed))


def test_forecast_partition_count_scales_with_saved_model_size(
    spark, folder, monkeypatch
):
    rows = [
        (f"p{n}", month_end(month), float(n + value))
        for n in range(6)
        for month, value in enumerate(SEASONAL_SERIES)
    ]
    history = make_df(
        spark, rows, "product_id string, order_date date, quantity double"
    )
    fitted = forecasting.fit_models(
        add_features(history, make_empty_holidays(spark), PAST_ONLY), PAST_ONLY
    )
    fitted.write.parquet(f"{folder}/models")
    args = (
        history,
        spark.read.parquet(f"{folder}/models"),
        make_empty_holidays(spark),
        PAST_ONLY,
    )
    default_df = ensemble.forecast(*args)
    monkeypatch.setattr(
        ensemble, "MODEL_BYTES_PER_TASK", ensemble.estimate_input_bytes(args[1]) // 10
    )
    repartitioned_df = ensemble.forecast(*args)
    assert (
        default_df.rdd.getNumPartitions(),
        repartitioned_df.rdd.getNumPartitions(),
    ) == (8, 16)
    assert_rows(repartitioned_df, collect_sorted_rows(default_df))
