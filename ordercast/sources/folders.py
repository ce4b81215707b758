"""Recursively list and read the files under a directory on the executors.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, but upload
ingestion must account for those files too.
"""

import posixpath
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.errors import MissingInputError
from ordercast.session import materialize, task_count
from ordercast.sources import filesystem

# The success marker and checksum files that Hadoop writers create alongside the data.
_JOB_MARKER_PATTERN = r"_SUCCESS|\..+\.crc"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file at or under a path or glob, with ``path``, ``name``, ``modified`` and ``content``.

    ``name`` is relative to the root directory, so files in different subdirectories do not collide. ``modified``
    is in microseconds since the Unix epoch. Only success markers and checksum files are excluded.
    """
    root, patterns = filesystem.split_glob(spark, path)
    if not filesystem.exists(spark, root):
        raise MissingInputError(f"input not found: {path}")
    location = filesystem.to_arrow_uri(spark, root)
    files_df = _list_files(spark, location, patterns)
    if patterns and files_df.isEmpty():
        raise MissingInputError(f"input not found: {path}")

    # A separate UDF column lets column pruning skip file reads in plan branches that do not use the content.
    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, _ = FileSystem.from_uri(location)
        for file_path in (
            file_path for batch in batches for file_path in batch.to_pylist()
        ):
            with fs.open_input_stream(file_path, compression=None) as stream:
                yield pa.array([stream.read()])

    return files_df.repartition(task_count(spark), "path").withColumn(
        "content", read_content("path")
    )


def _list_files(spark: SparkSession, location: str, patterns: list[str]) -> DataFrame:
    """List files breadth-first, one level per job, distributing each level's directories across tasks."""
    files_by_level = []
    dirs_df = spark.range(1).select(F.lit("").alias("name"))
    while not dirs_df.isEmpty():
        pattern = (
            patterns[len(files_by_level)]
            if len(files_by_level) < len(patterns)
            else ".*"
        )
        entries_df = materialize(_entries(dirs_df, location, pattern))
        dirs_df = (
            entries_df.filter("is_folder")
            .select("name")
            .repartition(task_count(spark), "name")
        )
        files_by_level.append(
            entries_df.filter(
                ~F.col("is_folder") & F.lit(len(files_by_level) + 1 >= len(patterns))
            )
        )
    return reduce(DataFrame.unionByName, files_by_level).drop("is_folder")


def _entries(dirs_df: DataFrame, location: str, pattern: str) -> DataFrame:
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(location)
        for relative_dir in (
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            path_info = fs.get_file_info(f"{root}/{relative_dir}".rstrip("/"))
            rows = [
                {
                    "path": entry.path,
                    "name": posixpath.join(relative_dir, entry.base_name),
                    "modified": (entry.mtime_ns or 0) // 1000,
                    "is_folder": entry.type == FileType.Directory,
                }
                for entry in (
                    [path_info]
                    if path_info.is_file
                    else fs.get_file_info(FileSelector(path_info.path))
                )
                if re.fullmatch(pattern, entry.base_name, re.DOTALL)
                and not re.fullmatch(_JOB_MARKER_PATTERN, entry.base_name)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return dirs_df.mapInArrow(
        list_entries, "path string, name string, modified long, is_folder boolean"
    )
