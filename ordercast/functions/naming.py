"""Names, ids and timestamps for saved models."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordercast.functions.parsing import trim


def model_name(product: Column, model_type: Column, trained_at: Column) -> Column:
    """Build the name ``<product>_<type>_<yyyyMMdd_HHmmss>``, sanitizing the product for use in a file name.

    Names can collide across products, so use them only as labels, never as keys.
    """
    safe_product = F.regexp_replace(trim(product), r"[^\p{L}\p{N}_-]", "_")
    # Avoid date_format, which converts through the session time zone and shifts times that fall in a DST gap.
    timestamp_suffix = F.translate(
        F.substring_index(trained_at.cast("string"), ".", 1), " -:", "_"
    )
    return F.concat_ws("_", safe_product, model_type, timestamp_suffix)


def model_id(*columns: str) -> Column:
    """Hash the columns that identify a fitted model into an id that is stable across reruns."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it does not change when a plan is re-executed."""
    return F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")
