"""Column names shared by all jobs, and the column specification for time series tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordercast.errors import SchemaError

# Required order file headers, mapped to their standard column names.
ORDER_HEADERS = {
    "PONumber": "order_number",
    "OrderDate": "order_date",
    "SkuName": "product_id",
    "SupplierName": "supplier",
    "NoOfPItems": "quantity",
}

# Default values for missing identifiers in a demand record.
PLACEHOLDERS = {
    "product_id": "No Product",
    "order_number": "No Order",
    "supplier": "No Supplier",
}

RECORD_KEY = ("order_date", "product_id")
RECORD_COLUMNS = (*RECORD_KEY, "order_number", "supplier", "quantity")


@dataclass(frozen=True)
class Series:
    """Key, time and target columns of a long-format table with at most one row per series and date.

    Series length is bounded by the date range regardless of table size, so a whole series can safely
    be processed in one task. Raw order lines and feeds have no such bound, so they are either
    aggregated first or processed with :class:`ordercast.operators.grouping.Grouping`.
    """

    keys: tuple[str, ...] = ("product_id",)
    time: str = "order_date"
    target: str = "quantity"

    @property
    def whole(self) -> WindowSpec:
        """Unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by ascending time."""
        return self.whole.orderBy(self.time)

    @property
    def so_far(self) -> WindowSpec:
        """Expanding window from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def within(self, *columns: str) -> "Series":
        """Return a copy with ``columns`` prepended to the series keys."""
        return replace(self, keys=(*columns, *self.keys))


DEMAND = Series()


def standard_name(header: str) -> str:
    """Trim ``header`` and map it to its standard name if it is a known order header or its lowercase form."""
    header = header.strip()
    return next(
        (
            name
            for known_header, name in ORDER_HEADERS.items()
            if header in (known_header, known_header.lower())
        ),
        header,
    )


def require_columns(
    df: DataFrame, required: Iterable[str], label: str = "input"
) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` listing all missing columns. Does not trigger a Spark job."""
    missing_columns = [name for name in required if name not in df.columns]
    if missing_columns:
        raise SchemaError(
            f"{label} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def column_named(name: str) -> Column:
    """Return an escaped reference to an external column whose name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
