"""Read tables with named columns, inferring the format from the file extension."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.errors import SchemaError, UnsupportedFormatError
from ordercast.functions.parsing import null_if_token, trim
from ordercast.schema import PLACEHOLDERS, standard_name
from ordercast.session import materialize
from ordercast.sources import filesystem
from ordercast.sources.folders import read_files
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.sheets import NumberCell, workbook_rows
from ordercast.sources.tables import read_csv, read_parquet

# Set this session config to false if no CSV field contains a line break, so large files can be split across tasks.
CSV_MULTILINE = "spark.ordercast.csv.multiLine"

# Excel's column limit per worksheet.
_MAX_SHEET_COLUMNS = 16_384
_ROWS_PER_BATCH = 10_000


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``*.csv``, ``*.xlsx`` or ``*.parquet`` path or glob. Extensions are case-insensitive.

    A directory with any other name is read as a keyed table or plain Parquet.
    """
    normalized_path = path.rstrip("/").lower()
    if normalized_path.endswith(".csv"):
        return read_csv(
            spark,
            path,
            multiline=spark.conf.get(CSV_MULTILINE, "true").lower() != "false",
        )
    if normalized_path.endswith(".xlsx"):
        return read_workbooks(spark, path)
    if not normalized_path.endswith(".parquet") and filesystem.is_file(spark, path):
        raise UnsupportedFormatError(f"{path} is not a .csv, .xlsx or .parquet file")
    return (
        KeyedTable.open(spark, path).read()
        if KeyedTable.exists(spark, path)
        else read_parquet(spark, path)
    )


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read the first sheet of each workbook at ``path``, matching columns by header.

    Columns with only numeric cells and null tokens are cast to double, except order, product and supplier
    identifiers. All other columns are strings. Unlike the order upload scan, this fails on a corrupt file.
    """
    files_df = read_files(spark, path).select("content")
    rows_df = materialize(
        files_df.mapInArrow(
            _parse_workbook_batches,
            "cells map<string, struct<text: string, is_number: boolean>>",
        )
    )
    has_value = null_if_token(trim(F.col("cell.text"))).isNotNull()
    headers = (
        rows_df.select(F.posexplode("cells").alias("place", "header", "cell"))
        .groupBy("header")
        .agg(
            F.min("place").alias("place"),
            F.bool_and(F.when(has_value, F.col("cell.is_number"))).alias("numeric"),
        )
        .orderBy("place", "header")
        .take(_MAX_SHEET_COLUMNS + 1)
    )
    if len(headers) > _MAX_SHEET_COLUMNS:
        raise SchemaError(f"the workbooks at {path} do not share a header")
    column_types = {
        name: (
            "double"
            if is_numeric and standard_name(name) not in PLACEHOLDERS
            else "string"
        )
        for name, _, is_numeric in headers
    }
    return rows_df.select(
        *(
            F.col("cells")[name]["text"].try_cast(dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cell_type = pa.struct([("text", pa.string()), ("is_number", pa.bool_())])
    for content in (content for batch in batches for content in batch["content"]):
        rows = (cells for _, cells in workbook_rows(content.as_py()) if cells)
        header = next(rows, {})
        typed_rows = (
            {
                column: (text, isinstance(text, NumberCell))
                for column, text in cells.items()
            }
            for cells in rows
        )
        records = (
            {name: cells.get(column) for column, name in header.items()}
            for cells in typed_rows
        )
        for chunk in batched(records, _ROWS_PER_BATCH):
            yield pa.record_batch(
                {"cells": pa.array(chunk, pa.map_(pa.string(), cell_type))}
            )
