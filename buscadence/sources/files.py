"""File and directory utilities for any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit, shiftrightunsigned, xxhash64

# Top-level entries of a Spark output directory: data files, marker files and saved model components.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc|metadata|stages"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Streams process a backlog in micro-batches of about this size, each committed independently.
BYTES_PER_BATCH = 8 * 2**30


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists, otherwise raise ``FileNotFoundError`` with ``description`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} not found at {path}")
    return path


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether ``path`` equals or is under ``directory``, comparing fully qualified paths."""
    resolved_paths = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, directory
    )
    path_uri, dir_uri = (
        file_system.makeQualified(hadoop_path).toString()
        for file_system, hadoop_path in resolved_paths
    )
    return f"{path_uri}/".startswith(f"{dir_uri}/")


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark job."""
    return exists(spark, f"{directory}/_SUCCESS")


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it does not exist, is empty or contains only previous Spark output.

    Spark's overwrite mode deletes everything at the target, so this guards against a mistyped path.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            name = status.getPath().getName()
            if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"not replacing {path}: {name} is not part of an earlier output"
                )
    return path


def is_parquet_path(path: str) -> bool:
    """Return whether the extension marks ``path`` as a Parquet table rather than a directory of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_binary_files(
    spark: SparkSession,
    directory: str,
    description: str,
    pattern: str = "*",
    stream: bool = False,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Recursively read the files under ``directory`` as ``file_id``, ``path``, ``landed_at`` (UTC) and ``content``.

    The ID is a hash of the path, modification time and size, so an overwritten file counts as a new one.
    A streaming read, however, processes each path only once.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if stream
        else spark.read
    )
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(
        require_path(spark, directory, description),
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    ).select(
        shiftrightunsigned(xxhash64("path", "modificationTime", "length"), 1).alias(
            "file_id"
        ),
        "path",
        convert_timezone(None, lit("UTC"), "modificationTime").alias("landed_at"),
        "content",
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
