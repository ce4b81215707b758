"""Feature job that builds and writes a zero-filled demand feature table from order lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.counters import observe_counts
from ordercast.operators.cleaning import (
    is_complete,
    parse_order_lines,
    extract_workbook_order_lines,
)
from ordercast.operators.features import (
    build_feature_table,
    get_feature_table_columns,
    get_feature_settings,
    add_series_span,
)
from ordercast.operators.resample import aggregate_by_period
from ordercast.schema import DEMAND, require_columns
from ordercast.settings import FeatureSettings
from ordercast.sources.by_suffix import read_table
from ordercast.sources.filesystem import require_disjoint_paths
from ordercast.sources.order_files import OrderFiles, read_uploads
from ordercast.sources.tables import read_parquet, save_parquet

log = logging.getLogger(__name__)


def run_feature_job(
    spark: SparkSession,
    lines_path: str,
    holidays_path: str,
    output_path: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build features from the order lines at ``lines_path`` and write them to ``output_path``."""
    require_disjoint_paths(spark, [lines_path, holidays_path], [output_path])
    return build_features(
        read_table(spark, lines_path),
        read_table(spark, holidays_path),
        output_path,
        settings,
    )


def run_workbook_feature_job(
    spark: SparkSession,
    workbooks: str | DataFrame,
    holidays_path: str,
    output_path: str,
    intake_path: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Build features from a folder or table of order workbooks.

    Workbooks that are corrupt, lack a header or contain text dates are skipped and listed under ``intake_path``.
    """
    require_disjoint_paths(
        spark,
        [workbooks, holidays_path],
        [output_path, f"{intake_path}/rows", f"{intake_path}/refused"],
    )
    order_files = OrderFiles.scan(
        read_uploads(spark, workbooks), only="xlsx"
    ).refusing_text_dates()
    lines_df = extract_workbook_order_lines(
        order_files.set_aside_refused(intake_path).typed_lines
    )
    return build_features(
        lines_df, read_table(spark, holidays_path), output_path, settings
    )


def build_features(
    raw_lines_df: DataFrame,
    holidays_df: DataFrame,
    output_path: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Clean, aggregate and featurize order lines in one pass, overwrite ``output_path`` and log what was dropped."""
    parsed_df = parse_order_lines(raw_lines_df)
    lines_df, input_counts = observe_counts(parsed_df, complete=is_complete(parsed_df))
    lines_df, deduplicated_counts = observe_counts(
        lines_df.filter(is_complete(parsed_df)).distinct()
    )
    totals_df = add_series_span(
        aggregate_by_period(lines_df, settings.period), settings.period
    )
    totals_df = totals_df.withColumn(
        "opens", F.col(DEMAND.time) == F.min(DEMAND.time).over(DEMAND.whole)
    )
    totals_df, product_counts = observe_counts(
        totals_df, skipped=F.col("opens") & (F.col("span") < settings.min_periods)
    )
    features_df = save_parquet(
        build_feature_table(totals_df, holidays_df, settings), output_path
    )
    if not deduplicated_counts["rows"]:
        log.warning("no order line is readable and complete; %s is empty", output_path)
        return features_df
    log.info(
        "read %d order lines, dropped %d as unreadable or incomplete and %d as repeated; skipped %d short products",
        input_counts["rows"],
        input_counts["rows"] - input_counts["complete"],
        input_counts["complete"] - deduplicated_counts["rows"],
        product_counts["skipped"],
    )
    return features_df


def read_features(
    spark: SparkSession, path: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Read a stored feature table, raising an error that lists any missing columns.

    The required columns come from the settings in the table's metadata, falling back to ``settings``.
    """
    features_df = read_parquet(spark, path)
    return require_columns(
        features_df,
        get_feature_table_columns(get_feature_settings(features_df, settings)),
        f"features at {path}",
    )
