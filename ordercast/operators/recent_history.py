"""Fixed-size summaries of each product's recent history that support incremental merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.functions.parsing import non_negative
from ordercast.schema import DEMAND
from ordercast.settings import WindowSettings


def summarize_history(
    records_df: DataFrame, window_settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return each product's first and last dates, latest non-null supplier and trailing daily ``history``.

    Duplicate records for a day resolve to the highest quantity, so merging is idempotent.
    """
    order_date = F.col("order_date")
    origin_date = F.col("origin_date")
    daily_df = (
        records_df.groupBy("product_id", order_date)
        .agg(
            F.max(non_negative(F.col("quantity"))).alias("quantity"),
            F.max("supplier").alias("supplier"),
        )
        .withColumn("age", F.datediff(F.max(order_date).over(DEMAND.whole), order_date))
    )
    supplier_date = F.when(F.col("supplier").isNotNull(), order_date)
    recent_entries = F.collect_list(
        F.when(F.col("age") < window_settings.history, F.struct("age", "quantity"))
    )
    products_df = daily_df.groupBy("product_id").agg(
        F.min(order_date).alias("first_date"),
        F.max(order_date).alias("origin_date"),
        F.max(supplier_date).alias("supplier_date"),
        F.max_by("supplier", supplier_date).alias("supplier"),
        F.map_from_entries(recent_entries).alias("by_age"),
    )
    ages = F.sequence(
        F.least(
            F.datediff(origin_date, "first_date"), F.lit(window_settings.history - 1)
        ),
        F.lit(0),
        F.lit(-1),
    )
    history = F.transform(
        ages, lambda age: F.coalesce(F.try_element_at("by_age", age), F.lit(0.0))
    )
    return products_df.withColumn("history", history).drop("by_age")


def summaries_to_records(summaries_df: DataFrame) -> DataFrame:
    """Expand summaries into a compact set of records from which :func:`summarize_history` reproduces them."""

    def build_record(order_date: Column, quantity: Column, supplier: Column) -> Column:
        return F.struct(
            order_date.alias("order_date"),
            supplier.alias("supplier"),
            quantity.alias("quantity"),
        )

    zero_quantity = F.lit(0.0)
    null_supplier = F.lit(None).cast("string")
    start_date = F.date_sub("origin_date", F.size("history") - 1)
    history_records = F.transform(
        "history",
        lambda quantity, i: build_record(
            F.date_add(start_date, i), quantity, null_supplier
        ),
    )
    first_record = build_record(F.col("first_date"), zero_quantity, null_supplier)
    marker_records = F.array(
        first_record,
        build_record(F.col("supplier_date"), zero_quantity, F.col("supplier")),
    )
    return summaries_df.select(
        "product_id", F.inline(F.concat(history_records, marker_records))
    ).dropna(subset=["order_date"])


def select_model_inputs(
    summaries_df: DataFrame, window_settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return the summaries of products with enough history for the global model."""
    inputs_df = summaries_df.select("product_id", "origin_date", "supplier", "history")
    return inputs_df.withColumn("history_length", F.size("history")).filter(
        F.size("history") >= window_settings.min_history
    )
