"""Incremental feature table updates that rebuild only the products affected by incoming order lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.periods import end_of_period
from ordercast.operators.cleaning import is_complete, parse_order_lines
from ordercast.operators.features import build_feature_table, add_series_span
from ordercast.operators.resample import aggregate_by_period
from ordercast.session import scratch_path
from ordercast.settings import FeatureSettings
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.tables import parse_schema, save_parquet

_KEY = ["product_id", "order_date"]
_TOTALS_SCHEMA = "product_id string, order_date date, quantity double"


@dataclass(frozen=True)
class IncrementalFeatures:
    """Maintains three keyed tables in one folder: ingested order lines, their period totals, and features.

    Each step recomputes its rows from the upstream table instead of incrementing stored values. Merges are
    therefore idempotent and safe to retry after an interruption.
    """

    folder: str
    holidays: DataFrame
    settings: FeatureSettings
    totals: KeyedTable
    features: KeyedTable

    @classmethod
    def open_or_create(
        cls,
        folder: str,
        holidays: DataFrame,
        settings: FeatureSettings = FeatureSettings(),
    ) -> "IncrementalFeatures":
        """Open the tables in ``folder``, creating empty ones if they do not exist."""
        spark = holidays.sparkSession
        totals = KeyedTable.open_or_create(
            spark,
            f"{folder}/totals",
            parse_schema(_TOTALS_SCHEMA),
            _KEY,
            bucket_by=_KEY[0],
        )
        schema = build_feature_table(
            add_series_span(totals.read(), settings.period), holidays, settings
        ).schema
        features = KeyedTable.open_or_create(spark, f"{folder}/features", schema, _KEY)
        return cls(folder, holidays, settings, totals, features)

    def merge_lines(self, raw_lines: DataFrame) -> DataFrame:
        """Merge new, late-arriving or duplicate order lines and return the products whose features were rebuilt."""
        parsed = parse_order_lines(raw_lines)
        period = self.settings.period
        batch = parsed.filter(is_complete(parsed))
        # Writing the affected periods to a table gives Spark their size, so it can broadcast them when small.
        affected_periods = save_parquet(
            aggregate_by_period(batch, period).select(*_KEY),
            scratch_path(batch.sparkSession, "touched"),
        )
        # Stored lines are sorted by date, so this lower bound skips history that the batch cannot affect.
        cutoff_date = affected_periods.agg(
            end_of_period(F.min("order_date"), period, ahead=-1)
        ).first()[0]
        after_cutoff = F.col("order_date") > F.lit(cutoff_date).cast("date")

        lines = KeyedTable.open_or_create(
            batch.sparkSession,
            f"{self.folder}/lines",
            batch.schema,
            batch.columns,
            insert_only=True,
        )
        lines.insert(batch.distinct(), among=after_cutoff, sort_by=["order_date"])
        by_period = lines.read(after_cutoff).withColumn(
            "order_date", end_of_period(F.col("order_date"), period)
        )
        return self.merge_totals(
            aggregate_by_period(
                by_period.join(affected_periods, _KEY, "left_semi"), period
            )
        )

    def merge_totals(self, updated_totals: DataFrame) -> DataFrame:
        """Upsert period totals and return the products whose features were rebuilt."""
        products = (
            self.totals.upsert(updated_totals, unique=True)
            .select("product_id")
            .distinct()
        )
        totals = self.totals.read(self.totals.near(products)).join(
            products, "product_id", "left_semi"
        )
        history = add_series_span(totals, self.settings.period)
        self.features.upsert(
            build_feature_table(history, self.holidays, self.settings), unique=True
        )
        return products
