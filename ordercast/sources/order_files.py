"""Read uploaded order workbooks and CSV files in parallel into a single DataFrame."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ordercast.counters import observe_counts
from ordercast.functions.parsing import (
    date_from_serial,
    number_from_text,
    time_from_micros,
    time_from_text,
)
from ordercast.schema import ORDER_HEADERS, require_columns
from ordercast.sources.folders import read_files
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.sheets import READ_ERRORS, NumberCell, csv_rows, workbook_rows
from ordercast.sources.tables import parse_schema, read_parquet, save_parquet

log = logging.getLogger(__name__)

UPLOAD_SCHEMA = (
    "file_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
)
FILE_COLUMNS = ("file_id", "file_name", "uploaded_at")

_READERS = {"xlsx": workbook_rows, "csv": csv_rows}

# Each scanned row contains the upload metadata, the file's validation result and one order line.
_VALIDATION_SCHEMA = "status string, missing_columns array<string>, n_rows bigint, text_dates boolean, row_no int"
_CELLS_SCHEMA = ", ".join(f"{name} string" for name in ORDER_HEADERS.values())
_LINE_SCHEMA = f"{_CELLS_SCHEMA}, serial_date boolean, other_cells array<string>"
_NULL_LINE = (None,) * (len(ORDER_HEADERS) + 2)
_HEADER_ROW = 1

# Limit task memory by capping the output batch size and the size of files whose rows are buffered.
_ROWS_PER_BATCH = 10_000
_MAX_BUFFERED_BYTES = 2**20


def read_uploads(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read one row per upload from a DataFrame, a Parquet table (``*.parquet``), a raw zone or a directory.

    For a directory, ``file_name`` is the relative path, ``file_id`` is a hash of the full path, and
    ``uploaded_at`` is the modification time in UTC.
    """
    if isinstance(source, str) and source.rstrip("/").lower().endswith(".parquet"):
        source = read_parquet(spark, source)
    elif isinstance(source, str) and KeyedTable.exists(spark, source):
        source = KeyedTable.open(spark, source).read()
    if isinstance(source, DataFrame):
        return require_columns(source, [*FILE_COLUMNS, "content"], "uploads").select(
            *FILE_COLUMNS, "content"
        )
    return read_files(spark, source).select(
        F.xxhash64("path").alias("file_id"),
        F.col("name").alias("file_name"),
        time_from_micros(F.col("modified")).alias("uploaded_at"),
        "content",
    )


def file_format() -> Column:
    """Return ``xlsx`` or ``csv`` based on the ``file_name`` extension (case-insensitive), or null otherwise."""
    return F.coalesce(
        *(
            F.when(F.col("file_name").rlike(rf"(?i)\.{suffix}\z"), suffix)
            for suffix in _READERS
        )
    )


@dataclass(frozen=True)
class OrderFiles:
    """Parsed uploads. Row 1 of each file holds its validation result, and later rows hold its order lines."""

    rows: DataFrame

    @classmethod
    def scan(
        cls, uploads: DataFrame, only: str | None = None, with_lines: bool = True
    ) -> "OrderFiles":
        """Parse all uploads, or ``only`` those of one format. A corrupt file never fails the scan."""
        uploads = uploads.select(
            *FILE_COLUMNS, file_format().alias("file_format"), "content"
        )
        if only:
            uploads = uploads.where(F.col("file_format") == only)
        schema = StructType(
            [
                *uploads.drop("content").schema,
                *parse_schema(f"{_VALIDATION_SCHEMA}, {_LINE_SCHEMA}"),
            ]
        )
        arrow_schema = to_arrow_schema(schema.toNullable())

        def parse_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                (*upload.values(), *row)
                for batch in batches
                for upload, content in zip(
                    batch.drop_columns("content").to_pylist(), batch["content"]
                )
                for row in _parse_file(
                    upload["file_format"], content.as_py(), with_lines
                )
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

        return cls(
            _repartition_if_small(uploads).mapInArrow(
                parse_batches, schema.toNullable()
            )
        )

    @property
    def files(self) -> DataFrame:
        """One row per upload. ``status`` is ``unsupported``, ``unreadable``, ``missing_columns`` or ``ok``."""
        validation_rows = self.rows.where(F.col("row_no") == _HEADER_ROW)
        return validation_rows.select(
            *FILE_COLUMNS, "file_format", "status", "missing_columns", "n_rows"
        )

    @property
    def refused(self) -> DataFrame:
        """The rejected uploads, with the rejection reason in ``status``."""
        return self.files.where(F.col("status") != "ok")

    @property
    def lines(self) -> DataFrame:
        """The non-empty rows of accepted files, as raw strings.

        ``other_cells`` holds the values of any extra columns, and ``serial_date`` indicates whether the date
        came from a numeric cell.
        """
        lines = self.rows.where(
            (F.col("row_no") > _HEADER_ROW) & (F.col("status") == "ok")
        )
        return lines.select(
            *FILE_COLUMNS,
            "row_no",
            *ORDER_HEADERS.values(),
            "serial_date",
            "other_cells",
        )

    @property
    def typed_lines(self) -> DataFrame:
        """:attr:`lines` with ``order_date`` and ``quantity`` parsed. Unparseable values become null."""
        raw_date = F.col("order_date")
        parsed_serial = F.when(
            F.col("serial_date"), date_from_serial(raw_date.try_cast("double"))
        )
        typed_columns = {
            "order_date": parsed_serial.otherwise(
                time_from_text(raw_date).cast("date")
            ),
            "quantity": number_from_text(F.col("quantity")),
        }
        return self.lines.withColumns(typed_columns).drop("serial_date")

    def refusing_text_dates(self) -> "OrderFiles":
        """Also reject files that have any non-numeric date cell, with status ``text_dates``."""
        ambiguous = (F.col("status") == "ok") & F.col("text_dates")
        return OrderFiles(
            self.rows.withColumn(
                "status", F.when(ambiguous, "text_dates").otherwise(F.col("status"))
            )
        )

    def set_aside_refused(self, folder: str) -> "OrderFiles":
        """Save the scan to ``folder/rows`` to avoid reparsing, and list rejected files in ``folder/refused``."""
        stored = OrderFiles(save_parquet(self.rows, f"{folder}/rows"))
        rejected, counts = observe_counts(stored.refused)
        save_parquet(rejected, f"{folder}/refused")
        if counts["rows"]:
            log.warning(
                "refused %d order files; reasons are in %s/refused",
                counts["rows"],
                folder,
            )
        return stored


def _repartition_if_small(uploads: DataFrame) -> DataFrame:
    """Repartition inputs that have fewer partitions than cores. Larger inputs are parsed without a shuffle."""
    cores = uploads.sparkSession.sparkContext.defaultParallelism
    return (
        uploads.repartition(cores, "file_id")
        if uploads.rdd.getNumPartitions() < cores
        else uploads
    )


def _parse_file(
    file_type: str | None, content: bytes | None, with_lines: bool
) -> Iterator[tuple]:
    """Yield a file's validation result, followed by its lines if it is valid and ``with_lines`` is set."""
    if not file_type or not content:
        yield _build_rejection_row("unreadable" if file_type else "unsupported")
        return

    # Validation needs a full pass over the file. Buffer the rows of small files, and read large files twice.
    header, n_rows, text_columns = {}, 0, set()
    buffered_rows = [] if len(content) <= _MAX_BUFFERED_BYTES else None
    try:
        for row_no, cells in _READERS[file_type](content):
            if row_no == _HEADER_ROW:
                header = cells
            elif cells:
                n_rows += 1
                text_columns.update(
                    column
                    for column, cell in cells.items()
                    if not isinstance(cell, NumberCell)
                )
                if buffered_rows is not None:
                    buffered_rows.append((row_no, cells))
    except READ_ERRORS:
        yield _build_rejection_row("unreadable")
        return

    column_by_name = {
        name: column for column, name in sorted(header.items(), reverse=True)
    }
    if missing := [name for name in ORDER_HEADERS if name not in column_by_name]:
        yield _build_rejection_row("missing_columns", missing, n_rows)
        return

    required = [column_by_name[name] for name in ORDER_HEADERS]
    date_column = column_by_name["OrderDate"]
    extra_columns = [column for column in header if column not in required]
    validation = ("ok", [], n_rows, date_column in text_columns)
    yield (*validation, _HEADER_ROW, *_NULL_LINE)
    if with_lines:
        for row_no, cells in (
            _READERS[file_type](content) if buffered_rows is None else buffered_rows
        ):
            if row_no != _HEADER_ROW and cells:
                serial_date = isinstance(cells.get(date_column), NumberCell)
                yield (
                    *validation,
                    row_no,
                    *map(cells.get, required),
                    serial_date,
                    [*map(cells.get, extra_columns)],
                )


def _build_rejection_row(
    status: str, missing: list[str] | None = None, n_rows: int | None = None
) -> tuple:
    return (status, missing, n_rows, None, _HEADER_ROW, *_NULL_LINE)
