"""Read and write Parquet, CSV and JSON tables."""

import logging
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordercast.errors import MissingInputError, UnsafeOutputError
from ordercast.sources import filesystem

log = logging.getLogger(__name__)

# Use standard CSV quoting, and preserve surrounding whitespace and carriage returns.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks, so limit their size.
_CSV_ROWS_PER_FILE = 2_000_000

# Name prefixes of the data files and markers that Spark writes to an output directory.
_SPARK_OUTPUT_MARKERS = ("part-", "_SUCCESS", "_temporary", "__magic", "spark-staging")

# Each size lookup is a file system request, so sample at most this many evenly spaced files.
_MAX_FILES_TO_STAT = 64

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def parse_schema(ddl: str) -> StructType:
    """Parse a DDL schema string of the form ``name type, name type``."""
    return StructType.fromDDL(ddl)


def load(reader: DataFrameReader, path: str | list[str]) -> DataFrame:
    """Load ``path`` with a configured reader, raising :class:`MissingInputError` if it does not exist."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"input not found: {path}") from None
        raise


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of the rows in ``df``."""
    n_rows, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a :func:`fingerprint` of the files' paths, sizes and modification times, without opening them."""
    files = load(
        spark.read.format("binaryFile").option("recursiveFileLookup", True), list(paths)
    )
    return fingerprint(files.select("path", "length", "modificationTime"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df`` without opening them or running a Spark job."""
    files = [] if df.isStreaming else sorted(df.inputFiles())
    sample = files[:: len(files) // _MAX_FILES_TO_STAT + 1]
    sample_bytes = sum(
        filesystem.size_in_bytes(df.sparkSession, unquote(file)) for file in sample
    )
    return sample_bytes * len(files) // max(len(sample), 1)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory."""
    return load(spark.read.format("parquet"), path)


def save_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output by default, and read it back."""
    _create_overwrite_writer(df, path, partition_by).mode(mode).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def load_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's output if a previous run completed it; otherwise build and save it."""
    if filesystem.is_write_complete(spark, path):
        log.info("reusing finished stage %s", path)
        return read_parquet(spark, path)
    return save_parquet(build(), path)


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).select().to(schema.toNullable()).limit(0)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files that have the same header. Without ``schema``, all columns are strings.

    Unquoted empty fields become null, and quoted ones become empty strings. With ``multiline``, each file
    is read by a single task; otherwise large files are split across tasks.
    """
    # Spark reads fields equal to nullValue as null, so use a value that never occurs to preserve "".
    reader = spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=multiline, nullValue=uuid.uuid4().hex
    )
    reader = reader.option("enforceSchema", False)
    return load(reader.schema(schema) if schema else reader, path)


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header, overwriting previous output, and read it back."""
    _create_overwrite_writer(df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def save_json(report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` as JSON Lines, overwriting previous output, and read it back."""
    _create_overwrite_writer(report, path).options(
        **_JSON_OPTIONS, ignoreNullFields=False
    ).json(path)
    return (
        report.sparkSession.read.options(**_JSON_OPTIONS)
        .schema(report.schema)
        .json(path)
    )


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create an overwrite writer, raising if ``path`` contains non-Spark output or any input file of ``df``."""
    spark = df.sparkSession
    if filesystem.is_file(spark, path):
        raise UnsafeOutputError(
            f"{path} is a file, not the folder of an earlier output"
        )
    if filesystem.exists(spark, path):
        allowed_prefixes = (
            *_SPARK_OUTPUT_MARKERS,
            *(f"{column}=" for column in partition_by),
        )
        if not all(
            name.lstrip(".").startswith(allowed_prefixes)
            for name in filesystem.list_directory(spark, path)
        ):
            raise UnsafeOutputError(
                f"{path} holds files that are not an earlier output"
            )
        output_prefix = f"{filesystem.to_absolute_path(spark, path)}/"
        if any(
            unquote(urlparse(file).path).startswith(output_prefix)
            for file in df.inputFiles()
        ):
            raise UnsafeOutputError(
                f"{path} holds the input of the table that would replace it"
            )
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options).partitionBy(*partition_by)
