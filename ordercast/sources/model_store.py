"""Tables of fitted models: a store of named models and a registry of model versions.

Both require a unique ``model_id``, the :data:`MODEL_KEY` columns, ``trained_at`` and ``payload``, and
preserve any extra columns. Rows with an existing ``model_id`` are skipped, so writes are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.functions.naming import model_name
from ordercast.operators.changes import get_latest_per_key
from ordercast.operators.grouping import Grouping
from ordercast.schema import require_columns
from ordercast.session import materialize
from ordercast.sources.keyed_table import KeyedTable

MODEL_KEY = ("subset", "product_id", "model_type")
_REQUIRED_COLUMNS = ("model_id", *MODEL_KEY, "trained_at", "payload")


@dataclass(frozen=True)
class ModelStore:
    """Models with a readable ``model_name``, partitioned by subset. Duplicate names do not overwrite each other."""

    spark: SparkSession
    path: str

    def save(self, models: DataFrame) -> None:
        """Insert the models that are not already stored."""
        name = model_name(F.col("product_id"), F.col("model_type"), F.col("trained_at"))
        named_models = require_columns(models, _REQUIRED_COLUMNS, "models").withColumn(
            "model_name", name
        )
        KeyedTable.open_or_create(
            self.spark,
            self.path,
            named_models.schema,
            ["model_id"],
            partition_by=["subset"],
            insert_only=True,
        ).insert(named_models)

    def read(self) -> DataFrame:
        """Return all stored models."""
        # Empty partition values are read back as null. A subset is never null, so restore the empty string.
        return KeyedTable.open(self.spark, self.path).read().fillna({"subset": ""})

    def latest(self) -> DataFrame:
        """Return the most recently trained model for each subset, product and model type."""
        models = self.read()
        latest = get_latest_per_key(
            models.select("model_id", *MODEL_KEY, "trained_at"),
            MODEL_KEY,
            ["trained_at"],
        )
        return models.join(latest, "model_id", "left_semi")

    def inventory(self) -> DataFrame:
        """List each model's payload size and checksum, and the number of models in its subset with that name."""
        models = self.read()
        by_name = Grouping.measure(models, ["subset", "model_name"])
        stats = F.octet_length("payload").cast("long").alias("n_bytes"), F.sha2(
            "payload", 256
        ).alias("sha256")
        inventory = by_name.attach(
            models.select("model_id", *by_name.keys, *stats), n_same_name=F.count("*")
        )
        return inventory.select(
            "model_id", *by_name.keys, "n_same_name", "n_bytes", "sha256"
        )


@dataclass(frozen=True)
class ModelRegistry:
    """Version history of all models. ``is_new`` is true for versions assigned here and false for imported ones."""

    table: KeyedTable

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ModelRegistry":
        """Open the existing registry at ``path``."""
        return cls(KeyedTable.open(spark, path))

    @classmethod
    def open_or_create(cls, path: str, like: DataFrame) -> "ModelRegistry":
        """Open or create the registry at ``path``, deriving its schema from ``like``."""
        version_columns = {
            "model_version": F.lit(None).cast("int"),
            "is_new": F.lit(False),
        }
        schema = (
            require_columns(like, _REQUIRED_COLUMNS, "models")
            .withColumns(version_columns)
            .schema
        )
        return cls(
            KeyedTable.open_or_create(
                like.sparkSession, path, schema, ["model_id"], insert_only=True
            )
        )

    def adopt(self, models: DataFrame) -> None:
        """Import models, preserving their existing ``model_version``."""
        self.table.insert(models.withColumn("is_new", F.lit(False)))

    def register(self, models: DataFrame) -> None:
        """Assign each new model the next version for its key, ordered by ``trained_at`` and then ``model_id``."""
        # Compute versions from the metadata columns only, and join the large payloads back at the end.
        registered = self.table.read()
        candidates = models.select("model_id", *MODEL_KEY, "trained_at")
        new_models = materialize(candidates.join(registered, "model_id", "left_anti"))
        by_model = Grouping.measure(new_models, MODEL_KEY)
        max_versions = registered.groupBy(*MODEL_KEY).agg(
            F.max("model_version").alias("highest")
        )
        ranked = by_model.join(
            by_model.positions(new_models, ["trained_at", "model_id"]),
            max_versions,
            "left",
        )
        version = F.coalesce("highest", F.lit(0)) + F.col("rows_before") + 1
        versions = ranked.select(
            "model_id",
            version.cast("int").alias("model_version"),
            F.lit(True).alias("is_new"),
        )
        self.table.insert(models.drop("model_version").join(versions, "model_id"))

    def read(self) -> DataFrame:
        """Return all versions. ``is_latest`` flags each key's highest version, breaking ties by max ``model_id``."""
        models = self.table.read()
        sort_key = F.struct("model_version", "model_id")
        with_max = Grouping.measure(models, MODEL_KEY).attach(
            models, _top=F.max(sort_key)
        )
        return with_max.withColumn("is_latest", sort_key == F.col("_top")).drop("_top")

    def latest(self) -> DataFrame:
        """Return the latest version of each model."""
        return self.read().filter("is_latest").drop("is_latest")
