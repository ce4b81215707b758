"""Training without imputation, with a report of each model's outcome."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.counters import observe_counts
from ordercast.models import ensemble
from ordercast.models.packing import rows_with_target, pack_series
from ordercast.operators.evaluation import MODEL_TYPES
from ordercast.operators.features import get_feature_settings
from ordercast.operators.folds import MIN_TARGETS, compute_fold_bounds
from ordercast.schema import DEMAND
from ordercast.session import materialize
from ordercast.settings import BlendWeights, FoldSettings
from ordercast.sources.tables import save_parquet

log = logging.getLogger(__name__)

_KEYS = list(DEMAND.keys)


def train_without_imputation(
    features: DataFrame,
    output_dir: str,
    folds: FoldSettings = FoldSettings(),
    weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Fit both models per product without imputation, and write ``models`` and ``outcomes`` to ``output_dir``.

    The outcomes have one row per product and model: its ``status``, the ``reason`` if it was skipped or failed,
    its ``weight`` in the blend, and the in-sample RMSE of the model and the blend. The seasonal model ignores missing
    quantities, while the boosted model fails on them; the remaining model then gets the full weight.
    """
    settings = get_feature_settings(features)
    packed = pack_series(features, settings.columns).withColumn(
        "skipped", _get_skip_reason(F.col("rows"), folds)
    )
    fitted = materialize(ensemble.fit(packed.filter(F.isnull("skipped"))))
    save_parquet(ensemble.to_model_rows(fitted, settings), f"{output_dir}/models")

    scored = ensemble.score(
        fitted.withColumn("rows", rows_with_target(F.col("rows"))), weights
    )
    residuals = {name: F.col("actual") - F.col(name) for name in (*MODEL_TYPES, "yhat")}
    errors = scored.groupBy(*_KEYS).agg(
        *(F.sqrt(F.avg(e * e)).alias(f"{name}_rmse") for name, e in residuals.items())
    )
    attempted = fitted.select(
        *_KEYS, *(f"{model_type}_error" for model_type in MODEL_TYPES)
    ).join(errors, _KEYS)
    series = attempted.unionByName(
        packed.select(*_KEYS, "skipped").dropna(), allowMissingColumns=True
    )

    per_model = F.inline(
        F.array(
            *(_build_outcome_struct(model_type, weights) for model_type in MODEL_TYPES)
        )
    )
    outcomes = series.select(*_KEYS, per_model, F.col("yhat_rmse").alias("blend_rmse"))
    outcomes, counts = observe_counts(outcomes, failed=F.col("status") == "failed")
    stored = save_parquet(outcomes, f"{output_dir}/outcomes")
    if counts["failed"]:
        log.warning(
            "%d models failed; the reasons are in %s/outcomes",
            counts["failed"],
            output_dir,
        )
    return stored


def _get_skip_reason(rows: Column, folds: FoldSettings) -> Column:
    def has_enough_targets(fold: Column) -> Column:
        return (
            F.size(rows_with_target(F.slice(rows, 1, fold["n_train"]))) >= MIN_TARGETS
        )

    return (
        F.when(F.size(rows) < folds.min_rows, "too_few_rows")
        .when(F.size(rows) <= folds.n_folds, "too_few_for_folds")
        .when(
            ~F.exists(compute_fold_bounds(F.size(rows), folds), has_enough_targets),
            "no_valid_fold",
        )
    )


def _build_outcome_struct(model_type: str, weights: BlendWeights) -> Column:
    reason = F.coalesce("skipped", f"{model_type}_error")
    status = (
        F.when(F.isnotnull("skipped"), "skipped")
        .when(reason.isNotNull(), "failed")
        .otherwise("trained")
    )
    any_model_failed = F.coalesce(
        *(f"{model}_error" for model in MODEL_TYPES)
    ).isNotNull()
    weight = (
        F.when(reason.isNotNull(), 0.0)
        .when(any_model_failed, 1.0)
        .otherwise(getattr(weights, model_type))
    )
    fields = {
        "model_type": F.lit(model_type),
        "status": status,
        "reason": reason,
        "weight": weight,
    }
    return F.struct(
        *(value.alias(name) for name, value in fields.items()),
        F.col(f"{model_type}_rmse").alias("rmse"),
    )
