"""Clean raw order lines and text exports into typed rows with standard column names."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ordercast.errors import SchemaError
from ordercast.functions.parsing import (
    NULL_TOKENS,
    TIME_TYPES,
    WHITE_SPACE,
    parse_date,
    parse_number,
    null_if_token,
    trim,
)
from ordercast.schema import (
    ORDER_HEADERS,
    PLACEHOLDERS,
    RECORD_COLUMNS,
    column_named,
    standard_name,
)

# Workbook cell values that the feature job treats as null.
WORKBOOK_NULL_TOKENS = ("N/A", "n/a", "null", "NULL")


def standardize_column_names(
    df: DataFrame, source_name: str = "order data"
) -> DataFrame:
    """Rename the five order columns to their standard names, or raise ``SchemaError`` listing all missing ones.

    Each column is matched by its file header, its lowercase header (as stored in catalogs) or its
    standard name. Whitespace around names is ignored, and other columns are preserved.
    """
    names = list(map(standard_name, df.columns))
    missing = [
        f"{header.lower()} ({name})"
        for header, name in ORDER_HEADERS.items()
        if name not in names
    ]
    if missing:
        raise SchemaError(f"{source_name} lacks required columns: {', '.join(missing)}")
    return df.toDF(*names)


def cast_order_columns(df: DataFrame) -> DataFrame:
    """Cast the five order columns to a date, a finite number and three strings, regardless of input type."""
    labels = {name: F.col(name).cast("string") for name in PLACEHOLDERS}
    order_date = parse_date(F.col("order_date"), df.schema["order_date"].dataType)
    quantity = parse_number(F.col("quantity"), df.schema["quantity"].dataType)
    return df.withColumns({**labels, "order_date": order_date, "quantity": quantity})


def parse_order_lines(raw_df: DataFrame) -> DataFrame:
    """Standardize the column names and types of order lines. Unparseable values become null.

    String date columns are rejected because ambiguous day/month order could silently shift demand to the wrong date.
    """
    lines_df = standardize_column_names(raw_df, "order lines")
    date_type = lines_df.schema["order_date"].dataType
    if not isinstance(date_type, (NumericType, *TIME_TYPES)):
        raise SchemaError(
            f"orderdate must be a day serial, date or timestamp, not {date_type.simpleString()}"
        )
    return cast_order_columns(lines_df)


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that checks every column is non-null, including columns unused downstream."""
    return reduce(
        lambda left, right: left & right,
        (column_named(name).isNotNull() for name in df.columns),
    )


def clean_order_lines(raw_df: DataFrame) -> DataFrame:
    """The readable and complete order lines, each once. Lines are compared after reading."""
    lines_df = parse_order_lines(raw_df)
    return lines_df.filter(is_complete(lines_df)).distinct()


def count_dropped_lines(raw_df: DataFrame) -> DataFrame:
    """Count dropped lines per product by reason: invalid quantity, duplicate or null values, checked in that order."""
    lines_df = parse_order_lines(raw_df)
    line_count = F.col("_copies")
    has_valid_quantity = F.col("quantity").isNotNull()
    is_valid = is_complete(lines_df)
    return (
        lines_df.groupBy(*map(column_named, lines_df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(
            F.coalesce("product_id", F.lit(PLACEHOLDERS["product_id"])).alias(
                "product_id"
            )
        )
        .agg(
            F.sum(line_count).alias("n_lines"),
            F.sum(F.when(has_valid_quantity, 0).otherwise(line_count)).alias(
                "bad_quantity"
            ),
            F.sum(F.when(has_valid_quantity, line_count - 1).otherwise(0)).alias(
                "duplicates"
            ),
            F.count_if(has_valid_quantity & ~is_valid).alias("incomplete"),
            F.count_if(is_valid).alias("kept"),
            F.sum(F.when(is_valid, F.col("quantity")).otherwise(0.0)).alias(
                "kept_quantity"
            ),
        )
    )


def extract_workbook_order_lines(sheet_df: DataFrame) -> DataFrame:
    """Select the five order columns from workbook rows that have a value in every additional column."""
    has_all_other_cells = F.forall(
        "other_cells",
        lambda cell: null_if_token(cell, WORKBOOK_NULL_TOKENS).isNotNull(),
    )
    labels = {
        name: null_if_token(F.col(name), WORKBOOK_NULL_TOKENS) for name in PLACEHOLDERS
    }
    return (
        sheet_df.filter(has_all_other_cells)
        .withColumns(labels)
        .select(*ORDER_HEADERS.values())
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is null."""
    not_null_checks = (column_named(name).isNotNull() for name in df.columns)
    return df.filter(reduce(lambda left, right: left | right, not_null_checks))


def normalize_text(df: DataFrame, untouched: tuple[str, ...] = ()) -> DataFrame:
    """Trim string columns and replace null tokens with null, skipping the columns in ``untouched``."""
    string_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in untouched
    ]
    return df.withColumns(
        {name: null_if_token(trim(column_named(name))) for name in string_columns}
    )


def normalize_export(raw_df: DataFrame) -> DataFrame:
    """Standardize an export's column names and normalize its strings.

    Empty rows are dropped before normalization, so rows containing only null tokens are kept.
    """
    return normalize_text(drop_empty_rows(standardize_column_names(raw_df, "export")))


def parse_export(raw_df: DataFrame) -> DataFrame:
    """Parse an export's date and quantity columns and normalize its strings.

    Dates and numbers need no prior normalization: their parsers ignore padding and return null for null tokens.
    """
    return normalize_text(
        cast_order_columns(standardize_column_names(raw_df, "export"))
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill null labels with placeholders and null quantities with 0."""
    return df.fillna({**PLACEHOLDERS, "quantity": 0.0})


def validate_export(raw_df: DataFrame) -> DataFrame:
    """Return typed records with a ``status`` of ``accepted``, ``no_date`` or ``bad_date``.

    Rejected rows keep their original date in ``raw_date`` so they can be corrected.
    """
    df = drop_empty_rows(standardize_column_names(raw_df, "export"))
    df = df.select(
        *RECORD_COLUMNS, F.col("order_date").cast("string").alias("raw_date")
    )
    has_valid_date = F.col("order_date").isNotNull()
    raw_date = F.col("raw_date")
    is_date_missing = F.coalesce(F.btrim(raw_date, F.lit(WHITE_SPACE)), F.lit("")).isin(
        *NULL_TOKENS
    )
    return fill_defaults(
        normalize_text(cast_order_columns(df), untouched=("raw_date",))
    ).select(
        *RECORD_COLUMNS,
        F.when(has_valid_date, "accepted")
        .when(is_date_missing, "no_date")
        .otherwise("bad_date")
        .alias("status"),
        F.when(~has_valid_date, raw_date).alias("raw_date"),
    )


def fill_missing_dates(df: DataFrame) -> DataFrame:
    """Drop records with null dates, add a placeholder row for each missing date in the range, and fill defaults.

    Only the distinct dates are shuffled, not the records themselves.
    """
    dated_df = df.filter(F.col("order_date").isNotNull())
    distinct_dates_df = dated_df.select("order_date").distinct()
    date_range_df = distinct_dates_df.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    calendar_df = date_range_df.select(
        F.explode(F.sequence(F.unix_date("first"), F.unix_date("last"))).alias("day")
    )
    calendar_df = calendar_df.select(F.date_from_unix_date("day").alias("order_date"))
    missing_dates_df = calendar_df.join(distinct_dates_df, "order_date", "left_anti")
    return fill_defaults(
        dated_df.unionByName(missing_dates_df, allowMissingColumns=True)
    )


def sort_by_date_desc(df: DataFrame) -> DataFrame:
    """Sort records by order date, latest first.

    The secondary sort keys let the range partitioner split skewed dates, even when many rows are duplicates.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.orderBy(
        F.desc("order_date"), "product_id", "order_number", "_origin"
    ).drop("_origin")


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Cast order sources to a common schema and union them, recording each source's name in ``source_table``."""
    typed_dfs, schema_errors = [], []
    for name, source_df in sources.items():
        try:
            typed_df = cast_order_columns(standardize_column_names(source_df, name))
        except SchemaError as error:
            schema_errors.append(str(error))
        else:
            typed_dfs.append(
                typed_df.select(F.lit(name).alias("source_table"), *RECORD_COLUMNS)
            )
    if schema_errors:
        raise SchemaError("; ".join(schema_errors))
    return reduce(DataFrame.unionByName, typed_dfs)
