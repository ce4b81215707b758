"""The command line: one subcommand per job. Every field of a job's settings is an option."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from ordercast.errors import OrdercastError
from ordercast.models.global_model import GlobalModel
from ordercast.operators.roles import Roles
from ordercast.plans import (
    audit,
    daily_forecast,
    features,
    forecasting,
    global_forecast,
    intake,
    outcomes,
    records,
    retraining,
    training,
    tuned_forecast,
)
from ordercast.plans.incremental_features import IncrementalFeatures
from ordercast.schema import DEMAND, Series
from ordercast.session import build_session
from ordercast.settings import (
    BlendWeights,
    FeatureSettings,
    FoldSettings,
    NetworkSettings,
    SearchSettings,
    WindowSettings,
)
from ordercast.sources.by_suffix import read_table
from ordercast.sources.feature_store import FeatureTable
from ordercast.sources.filesystem import require_disjoint_paths
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.order_files import UPLOAD_SCHEMA
from ordercast.streaming import demand, forecasts, monitoring, orders
from ordercast.streaming.runtime import backlog_bytes, read_stream

log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job and return the exit status, which is 1 if it cannot work with its input, output or settings."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordercast").setLevel(options.log_level)
    try:
        spark = spark or build_session()
        require_disjoint_paths(
            spark,
            [getattr(options, name) for name in options.reads],
            [getattr(options, "folder", None)],
        )
        options.run(spark, options)
    except OrdercastError as error:
        log.error("%s", error)
        return 1
    return 0


def _land(spark, options):
    """Copy new uploads into the raw area."""
    intake.run_landing_job(spark, options.source, options.raw_area)


def _load_files(spark, options):
    """Load uploaded workbooks and CSV files into a demand table."""
    intake.run_order_file_job(
        spark, options.source, _build_table_config(options), options.intake
    )


def _daily_records(spark, options):
    """Scrub a text export into calendar-complete CSV records."""
    records.run_daily_records_job(spark, options.export, options.output)


def _store(spark, options):
    """Upsert records and corrections into a demand table, creating it if it is absent."""
    records.run_store_job(
        spark, options.records, _build_table_config(options), options.updates
    )


def _audit(spark, options):
    """Judge whether a stored table is fit for forecasting."""
    audit.run_audit_job(
        spark,
        _build_table_config(options),
        options.output,
        _build_settings(Roles, options),
    )


def _features(spark, options):
    """Build the feature table of order lines."""
    features.run_feature_job(
        spark,
        options.lines,
        options.holidays,
        options.output,
        _build_settings(FeatureSettings, options),
    )


def _workbook_features(spark, options):
    """Build the feature table of a folder or table of order workbooks."""
    paths = options.workbooks, options.holidays, options.output, options.intake
    features.run_workbook_feature_job(
        spark, *paths, _build_settings(FeatureSettings, options)
    )


def _merge_lines(spark, options):
    """Merge new order lines into an incrementally kept feature table."""
    holidays = read_table(spark, options.holidays)
    settings = _build_settings(FeatureSettings, options)
    IncrementalFeatures.open_or_create(options.folder, holidays, settings).merge_lines(
        read_table(spark, options.lines)
    )


def _train(spark, options):
    """Tune, backtest, fit and store two models per product and subset."""
    settings = (
        _build_settings(kind, options)
        for kind in (FoldSettings, SearchSettings, BlendWeights, FeatureSettings)
    )
    training.run_training_job(spark, options.features, options.output, *settings)


def _train_unrepaired(spark, options):
    """Fit both models per product without imputing, and record what became of each."""
    settings = _build_settings(FoldSettings, options), _build_settings(
        BlendWeights, options
    )
    outcomes.train_without_imputation(
        features.read_features(spark, options.features), options.folder, *settings
    )


def _tune(spark, options):
    """Tune, fit and store two models per product on past-only features."""
    settings = (
        _build_settings(kind, options)
        for kind in (SearchSettings, FoldSettings, FeatureSettings)
    )
    tuned_forecast.run_tuning_job(
        spark, options.history, options.holidays, options.models, *settings
    )


def _forecast_stored(spark, options):
    """Forecast each product from stored models, without fitting."""
    paths = options.history, options.holidays, options.models, options.folder
    settings = _build_settings(BlendWeights, options), _build_settings(
        FeatureSettings, options
    )
    tuned_forecast.run_stored_forecast_job(spark, *paths, options.horizon, *settings)


def _retrain(spark, options):
    """Retrain and register the products whose monthly history changed."""
    require_disjoint_paths(spark, [options.history], [options.registry])
    retraining.retrain_changed(
        read_table(spark, options.history), options.registry, options.run_no
    )


def _forecast(spark, options):
    """Go from order lines to a stored forecast per product."""
    settings = _build_settings(BlendWeights, options), _build_settings(
        FeatureSettings, options
    )
    forecasting.run_forecast_job(
        spark,
        options.lines,
        options.holidays,
        options.folder,
        options.horizon,
        *settings,
    )


def _score(spark, options):
    """Score a feature table with stored per-product models."""
    settings = _build_settings(BlendWeights, options), _build_settings(
        FeatureSettings, options
    )
    forecasting.run_scoring_job(
        spark, options.features, options.models, options.output, *settings
    )


def _train_global(spark, options):
    """Train, evaluate and register one quantile model for all products."""
    settings = _build_settings(WindowSettings, options), _build_settings(
        NetworkSettings, options
    )
    global_forecast.run_global_training_job(
        spark,
        _build_demand_source(options),
        options.folder,
        options.registry,
        *settings,
        options.model_name,
        options.model_version,
    )


def _score_global(spark, options):
    """Forecast every product's next days with a saved global model."""
    global_forecast.run_global_scoring_job(
        spark, _build_demand_source(options), options.model, options.output
    )


def _forecast_daily(spark, options):
    """Go from a text export through the audit and the global model to daily demand ranges."""
    settings = _build_settings(WindowSettings, options), _build_settings(
        NetworkSettings, options
    )
    daily_forecast.run_daily_forecast_job(
        spark, options.export, options.folder, _build_table_config(options), *settings
    )


def _stream_files(spark, options):
    """Load each distinct uploaded file once, as uploads arrive."""
    uploads = read_stream(spark, options.inbox, UPLOAD_SCHEMA)
    orders.ingest_order_files(uploads, options.folder, options.interval).finish()


def _stream_export(spark, options):
    """Scrub arriving export rows, and quarantine those without a usable date."""
    export = read_stream(spark, options.inbox, orders.EXPORT_SCHEMA)
    orders.scrub_orders(export, options.folder, options.interval).finish()


def _stream_demand(spark, options):
    """Keep daily demand current from arriving order lines."""
    lines = read_stream(spark, options.inbox, orders.ORDER_LINE_SCHEMA)
    orders.maintain_daily_demand(
        lines, options.folder, options.interval, backlog_bytes(spark, options.inbox)
    ).finish()


def _stream_features(spark, options):
    """Keep a feature table current from arriving order lines."""
    lines = read_stream(spark, options.inbox, orders.ORDER_LINE_SCHEMA)
    holidays = read_table(spark, options.holidays)
    settings = _build_settings(FeatureSettings, options)
    backlog = backlog_bytes(spark, options.inbox)
    orders.maintain_features(
        lines, holidays, options.folder, settings, options.interval, backlog
    ).finish()


def _stream_updates(spark, options):
    """Apply arriving corrections to a demand table."""
    updates = read_stream(spark, options.inbox, demand.UPDATE_SCHEMA)
    table = KeyedTable.open(spark, _build_table_config(options).path)
    demand.upsert_records(updates, table, options.folder, options.interval).finish()


def _stream_forecasts(spark, options):
    """Apply arriving corrections to a demand table, and keep a saved global model's forecasts current."""
    updates = read_stream(spark, options.inbox, demand.UPDATE_SCHEMA)
    table = KeyedTable.open(spark, _build_table_config(options).path)
    model = GlobalModel.load(spark, options.model)
    forecasts.refresh_forecasts(
        updates, table, model, options.folder, options.interval
    ).finish()


def _stream_alerts(spark, options):
    """Raise an alert for each arriving update outside its product's historical fences."""
    updates = read_stream(spark, options.inbox, demand.UPDATE_SCHEMA)
    demand.alert_on_outliers(
        updates, read_table(spark, options.history), options.folder, options.interval
    ).finish()


def _stream_history(spark, options):
    """Keep each product's latest days ready for the global model."""
    days = read_stream(spark, options.inbox, demand.RECORD_SCHEMA)
    demand.maintain_recent_history(
        days, options.folder, _build_settings(WindowSettings, options), options.interval
    ).finish()


def _stream_health(spark, options):
    """Monitor an arriving feed per item and week."""
    feed = read_stream(spark, options.inbox, monitoring.FEED_SCHEMA)
    monitoring.monitor_feed_health(
        feed, options.folder, interval=options.interval
    ).finish()


def _stream_errors(spark, options):
    """Track forecast accuracy as predictions and actuals arrive."""
    forecasts = read_stream(spark, options.inbox, monitoring.FORECAST_SCHEMA)
    actuals = read_stream(spark, options.actuals, monitoring.HISTORY_SCHEMA)
    monitoring.track_forecast_errors(
        forecasts, actuals, options.folder, options.interval
    ).finish()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordercast", description="Demand analytics and forecasting on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        name: str, run, paths: str, *settings: type, owns_folder: bool = False
    ) -> argparse.ArgumentParser:
        """A job that is handed tables cannot compare paths itself. If it ``owns_folder``, that is done for it."""
        command = jobs.add_parser(name, help=run.__doc__, description=run.__doc__)
        inputs = [path for path in paths.split() if path not in ("root", "folder")]
        command.set_defaults(run=run, reads=inputs if owns_folder else [])
        for path in paths.split():
            command.add_argument(path)
        for kind in settings:
            _add_options(
                command.add_argument_group(kind.__name__), kind, skip=paths.split()
            )
        return command

    job("land", _land, "source raw_area")
    job("load-files", _load_files, "source root intake", FeatureTable)
    job("daily-records", _daily_records, "export output")
    job("store", _store, "records root", FeatureTable).add_argument("--updates")
    job("audit", _audit, "root output", FeatureTable, Roles)
    job("features", _features, "lines holidays output", FeatureSettings)
    job(
        "workbook-features",
        _workbook_features,
        "workbooks holidays output intake",
        FeatureSettings,
    )
    job(
        "merge-lines",
        _merge_lines,
        "lines holidays folder",
        FeatureSettings,
        owns_folder=True,
    )
    job(
        "train",
        _train,
        "features output",
        FoldSettings,
        SearchSettings,
        BlendWeights,
        FeatureSettings,
    )
    job("retrain", _retrain, "history registry").add_argument(
        "--run-no", type=int, required=True
    )
    job(
        "train-unrepaired",
        _train_unrepaired,
        "features folder",
        FoldSettings,
        BlendWeights,
        owns_folder=True,
    )
    job(
        "tune",
        _tune,
        "history holidays models",
        SearchSettings,
        FoldSettings,
        FeatureSettings,
    )
    for command in (
        job(
            "forecast",
            _forecast,
            "lines holidays folder",
            BlendWeights,
            FeatureSettings,
        ),
        job(
            "forecast-stored",
            _forecast_stored,
            "history holidays models folder",
            BlendWeights,
            FeatureSettings,
        ),
    ):
        command.add_argument("--horizon", type=int, default=3)
    job("score", _score, "features models output", BlendWeights, FeatureSettings)

    job(
        "forecast-daily",
        _forecast_daily,
        "export root folder",
        FeatureTable,
        WindowSettings,
        NetworkSettings,
    )
    train = job(
        "train-global",
        _train_global,
        "root folder registry",
        FeatureTable,
        WindowSettings,
        NetworkSettings,
    )
    train.add_argument("--model-name", default=global_forecast.MODEL_NAME)
    train.add_argument("--model-version", default=global_forecast.MODEL_VERSION)
    for command in (
        train,
        job("score-global", _score_global, "root model output", FeatureTable),
    ):
        command.add_argument("--fallback", help="a file to read if the table is absent")
        command.add_argument("--item", default=DEMAND.keys[0])
        command.add_argument("--time", default=DEMAND.time)
        command.add_argument("--target", default=DEMAND.target)
        command.add_argument("--attributes", nargs="*", default=["supplier"])

    stream = partial(job, owns_folder=True)
    for command in (
        stream("stream-files", _stream_files, "inbox folder"),
        stream("stream-export", _stream_export, "inbox folder"),
        stream("stream-demand", _stream_demand, "inbox folder"),
        stream(
            "stream-features",
            _stream_features,
            "inbox holidays folder",
            FeatureSettings,
        ),
        stream("stream-updates", _stream_updates, "inbox root folder", FeatureTable),
        stream(
            "stream-forecasts",
            _stream_forecasts,
            "inbox root model folder",
            FeatureTable,
        ),
        stream("stream-alerts", _stream_alerts, "inbox history folder"),
        stream("stream-history", _stream_history, "inbox folder", WindowSettings),
        stream("stream-health", _stream_health, "inbox folder"),
        stream("stream-errors", _stream_errors, "inbox actuals folder"),
    ):
        command.add_argument(
            "--interval",
            help="keep running, e.g. '1 minute'; by default stop once caught up",
        )
    return parser


def _add_options(group, kind: type, skip: Sequence[str]) -> None:
    for field in fields(kind):
        if field.name in skip:
            continue
        if isinstance(field.default, bool):
            form = {"action": argparse.BooleanOptionalAction}
        elif isinstance(field.default, tuple):
            form = {
                "nargs": 2,
                "type": type(field.default[0]),
                "metavar": ("LOW", "HIGH"),
            }
        else:
            form = {"type": str if field.default is None else type(field.default)}
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="default: %(default)s",
            **form,
        )


def _build_settings(kind: type, options: argparse.Namespace):
    return kind(**{field.name: getattr(options, field.name) for field in fields(kind)})


def _build_table_config(options: argparse.Namespace) -> FeatureTable:
    return _build_settings(FeatureTable, options)


def _build_demand_source(options: argparse.Namespace) -> global_forecast.DemandSource:
    series = Series((options.item,), options.time, options.target)
    return global_forecast.DemandSource(
        _build_table_config(options),
        options.fallback,
        series,
        tuple(options.attributes),
    )
