"""Model fit results. Errors are returned as values, so one series cannot fail a task shared with others."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

FIT_RESULT_SCHEMA = StructType(
    [StructField("model", BinaryType()), StructField("error", StringType())]
)


class Attempt(NamedTuple):
    """The result of one fit: either a serialized model or an error message."""

    model: bytes | None
    error: str | None = None

    @classmethod
    def failed_with(cls, error: Exception) -> "Attempt":
        """Create a failed result from the type and message of an unexpected exception."""
        return cls(None, f"{type(error).__name__}: {error}")


def to_struct_array(results: Iterable[Attempt]) -> pa.Array:
    """Convert fit results to an Arrow struct array matching :data:`FIT_RESULT_SCHEMA`."""
    return pa.array(
        list(results), pa.struct([("model", pa.binary()), ("error", pa.string())])
    )
