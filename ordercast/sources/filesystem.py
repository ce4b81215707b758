"""Path and metadata helpers for any Hadoop-compatible file system."""

import os
import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import SparkSession

from ordercast.errors import UnsafeOutputError

RUN_FILE = "run.json"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in the directory ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, decoded path without scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified URI that Arrow can resolve on any node."""
    fs, hadoop_path = _resolve(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def split_glob(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Split ``path`` into the base path before its first wildcard and a regex for each remaining component."""
    components = path.rstrip("/").split("/")
    first_glob_index = next(
        (
            index
            for index, component in enumerate(components)
            if re.search(r"[*?\[{]", component)
        ),
        None,
    )
    if first_glob_index is None or exists(spark, path):
        return path, []
    globs = map(
        spark._jvm.org.apache.hadoop.fs.GlobPattern.compile,
        components[first_glob_index:],
    )
    return "/".join([*components[:first_glob_index], ""]) or ".", [
        glob.pattern() for glob in globs
    ]


def require_disjoint_paths(
    spark: SparkSession, inputs: Iterable[object], outputs: Iterable[str]
) -> None:
    """Raise ``UnsafeOutputError`` if an output equals, contains or is inside an input. Non-path inputs are ignored."""
    for input_path, output_path in product(
        [path for path in inputs if isinstance(path, str)], outputs
    ):
        root, patterns = split_glob(spark, input_path)
        if all(
            map(
                re.fullmatch,
                [*map(re.escape, _get_path_components(spark, root)), *patterns],
                _get_path_components(spark, output_path),
            )
        ):
            raise UnsafeOutputError(
                f"the output {output_path} overlaps the input {input_path}"
            )


def _get_path_components(spark: SparkSession, path: str) -> list[str]:
    """Return the file system URI of ``path``, followed by its absolute path components."""
    fs, _ = _resolve(spark, path)
    absolute_path = to_absolute_path(spark, path)
    if fs.getScheme() == "file":
        absolute_path = os.path.realpath(absolute_path)
    return [fs.getUri().toString(), *filter(None, absolute_path.split("/"))]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file unless it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        return
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def claim_run_folder(spark: SparkSession, run_dir: str, run_metadata: str) -> None:
    """Record a resumable run's metadata in ``run_dir``, or raise if the directory belongs to a different run."""
    write_text_if_absent(spark, f"{run_dir}/{RUN_FILE}", run_metadata)
    if read_text(spark, f"{run_dir}/{RUN_FILE}") != run_metadata:
        raise UnsafeOutputError(
            f"{run_dir} belongs to a run with other settings or inputs"
        )
