"""Inference of a table's item, time and target columns from its schema."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from ordercast.errors import SchemaError
from ordercast.functions.parsing import TIME_TYPES, parse_number, parse_timestamp
from ordercast.schema import column_named, require_columns

# The column names recognised for each role, in priority order.
ITEM_NAMES = "item_id item id series_id product_id product sku sku_id pm_id seller_sku asin upc gtin".split()
TIME_NAMES = (
    "timestamp ts time datetime date ds event_time order_date sale_date".split()
)
TARGET_NAMES = "target y value values label sales units units_sold qty quantity demand count volume".split()


@dataclass(frozen=True)
class Roles:
    """The column name for each role, or ``None`` if the role is unresolved."""

    item: str | None = None
    time: str | None = None
    target: str | None = None

    @property
    def unresolved(self) -> list[str]:
        """The roles with no column assigned."""
        return [role for role, column in asdict(self).items() if column is None]

    def as_columns(self) -> list[Column]:
        """Return the column names as the literals ``item_col``, ``time_col`` and ``target_col``."""
        return [
            F.lit(column).cast("string").alias(f"{role}_col")
            for role, column in asdict(self).items()
        ]


def infer_roles(schema: StructType, overrides: Roles = Roles()) -> Roles:
    """Resolve each role from ``overrides``, then by column name, ignoring case and surrounding whitespace.

    Time falls back to the first date or timestamp column, and target to the last numeric column.
    """
    columns_by_name = {name.strip().lower(): name for name in reversed(schema.names)}
    time_cols = [
        field.name for field in schema if isinstance(field.dataType, TIME_TYPES)
    ]
    numeric_cols = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]

    def resolve_column(
        override: str | None, known_names: list[str], fallback: list[str]
    ) -> str | None:
        candidates = [override, *map(columns_by_name.get, known_names), *fallback]
        return next(filter(None, candidates), None)

    return Roles(
        item=resolve_column(overrides.item, ITEM_NAMES, []),
        time=resolve_column(overrides.time, TIME_NAMES, time_cols[:1]),
        target=resolve_column(overrides.target, TARGET_NAMES, numeric_cols[-1:]),
    )


def get_role_inference_notes(roles: Roles, overrides: Roles = Roles()) -> list[str]:
    """Return a ``time_from_type`` or ``target_from_type`` note for each role inferred from data type alone."""
    inferences = [
        ("time", roles.time, overrides.time, TIME_NAMES),
        ("target", roles.target, overrides.target, TARGET_NAMES),
    ]
    return [
        f"{role}_from_type"
        for role, column, override, known_names in inferences
        if column and not override and column.strip().lower() not in known_names
    ]


def extract_observations(
    table: DataFrame, roles: Roles, *passthrough_cols: str
) -> DataFrame:
    """Select the role columns of ``table`` as ``item``, ``time`` and ``target``, plus any ``passthrough_cols``.

    Unparseable times and missing targets become null. Raises ``SchemaError`` listing any unresolved roles.
    """
    if roles.unresolved:
        raise SchemaError(
            f"no column found for: {', '.join(roles.unresolved)}; name them explicitly"
        )
    require_columns(table, [roles.item, roles.time, roles.target, *passthrough_cols])
    return table.select(
        *passthrough_cols,
        column_named(roles.item).alias("item"),
        parse_timestamp(
            column_named(roles.time), table.schema[roles.time].dataType
        ).alias("time"),
        parse_number(
            column_named(roles.target), table.schema[roles.target].dataType
        ).alias("target"),
    )


def describe_roles(table: DataFrame, overrides: Roles = Roles()) -> DataFrame:
    """Return one row with the inferred roles and ``n_usable``, the count of rows with a value for all three."""
    roles = infer_roles(table.schema, overrides)
    if roles.unresolved:
        usable_count_df = table.limit(0).agg(
            F.max(F.lit(None).cast("long")).alias("n_usable")
        )
    else:
        usable_count_df = (
            extract_observations(table, roles)
            .dropna()
            .agg(F.count("*").alias("n_usable"))
        )
    return usable_count_df.select(*roles.as_columns(), "n_usable")
