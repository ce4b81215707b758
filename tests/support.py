"""Test helpers for comparing results and building small input DataFrames."""

import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from ordercast.sources.tables import parse_schema

HISTORY_SCHEMA = "product_id string, order_date date, quantity double"
HOLIDAY_SCHEMA = "country string, holiday_date date"


def make_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, using Arrow to keep Python workers out of the plan."""
    schema = parse_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df):
    """Collect the rows of ``df`` as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` tuples, ignoring row order and floating-point error."""
    actual, expected = collect_sorted_rows(df), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ; got and expected: {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the result of ``sql`` and return the number of rows compared."""
    column_names, expected = run_sql(data_dir, sql)
    assert df.columns == column_names
    assert_rows(df, expected)
    return len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def month_end(month_offset):
    """Return the last day of the month ``month_offset`` months after January 2020."""
    years, month = divmod(month_offset + 1, 12)
    return date(2020 + years, month + 1, 1) - timedelta(days=1)


def make_monthly_history(spark, **series):
    """Create a history DataFrame from keyword arguments mapping product IDs to consecutive monthly quantities."""
    rows = [
        (
            product_id,
            month_end(month_offset),
            None if quantity is None else float(quantity),
        )
        for product_id, quantities in series.items()
        for month_offset, quantity in enumerate(quantities)
    ]
    return make_df(spark, rows, HISTORY_SCHEMA)


def make_empty_holidays(spark):
    return make_df(spark, [], HOLIDAY_SCHEMA)


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row):
    """Sort by exact-valued columns first, so floating-point error cannot reorder rows that differ elsewhere."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )
