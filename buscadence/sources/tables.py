"""Readers and writers for Parquet, used between pipeline stages, and CSV, used for data exchange."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, rint, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buscadence.functions.parsing import finite_or_null, is_finite
from buscadence.functions.sql_text import quote_identifier
from buscadence.runtime import materialize, materialize_with_metrics
from buscadence.sources import files

# Use RFC 4180 quoting and preserve whitespace. By default, Spark escapes with backslashes and trims.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# CSV with quoted line breaks is not splittable, so keep each file small enough for a single task.
_CSV_RECORDS_PER_FILE = 1_000_000
_CSV_BYTES_PER_TASK = 128 * 2**20


def table_path(directory: str, name: str) -> str:
    return f"{directory}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory."""
    return read_parquet(spark, table_path(directory, name), f"table {name}")


def read_parquet(spark: SparkSession, path: str, description: str) -> DataFrame:
    return spark.read.parquet(files.require_path(spark, path, description))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    description: str,
    batch_bytes: int = files.BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file, or the files arriving in a directory, in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects the path of a single file, but accepts a glob that matches only that file.
    parent_dir, separator, name = (
        files.require_path(spark, path, description).rstrip("/").rpartition("/")
    )
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(files.validate_overwrite_path(spark, path))
    return spark.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients. Uses Arrow to avoid Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*columns).limit(0)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, or raise a single ``ValueError`` listing all missing columns."""
    actual_columns = set(df.columns)
    if missing := [name for name in required_columns if name not in actual_columns]:
        raise ValueError(f"{description} lacks columns: {', '.join(missing)}")
    return df


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV files with headers, overwriting any previous output.

    Nulls, empty strings and non-finite numbers are all written as empty fields.
    """
    columns = [
        (
            when(is_finite(_quoted_col(name)), _quoted_col(name)).alias(name)
            if dtype in ("double", "float")
            else _quoted_col(name)
        )
        for name, dtype in df.dtypes
    ]
    writer = df.select(*columns).write.mode("overwrite")
    writer.options(
        **_CSV_DIALECT, emptyValue="", maxRecordsPerFile=_CSV_RECORDS_PER_FILE
    ).csv(files.validate_overwrite_path(df.sparkSession, path), compression=compression)


def write_summary_csv(
    summary_df: DataFrame, path: str, sort_columns: Sequence[str] = ()
) -> None:
    """Write an aggregate sorted by ``sort_columns``, as one file if it is small (the usual case) or else as several."""
    df, n_rows = materialize_with_metrics(summary_df)
    df = df.coalesce(1) if n_rows <= _CSV_RECORDS_PER_FILE else df
    write_csv(df.orderBy(*sort_columns) if sort_columns else df, path)


def read_csv(
    spark: SparkSession,
    path: str,
    description: str,
    column_types: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV by header name without schema inference, so IDs such as '007' or 'NA' are preserved.

    Columns in ``column_types`` are required and are cast, with unparsable values becoming null; all others
    remain strings. Mismatched headers across files are an error. Each file is parsed by a single task, unless
    ``single_line`` declares that no field contains a line break, which lets Spark split the file.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=not single_line, enforceSchema=False
    )
    column_types = column_types or {}
    return cast_string_columns(
        require_columns(
            reader.csv(files.require_path(spark, path, description)),
            column_types,
            description,
        ),
        column_types,
    )


def repartition_unsplittable_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition and materialize unsplittable input from ``path`` to use all cores, so only parsing is serial."""
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(files.size(spark, path) / _CSV_BYTES_PER_TASK),
    )
    return (
        materialize(df.repartition(n_partitions))
        if df.rdd.getNumPartitions() < n_partitions
        else df
    )


def cast_string_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``column_types``. Unparsable values become null."""
    return df.withColumns(
        {
            name: _try_cast_string(_quoted_col(name), dtype)
            for name, dtype in column_types.items()
        }
    )


def write_json_document(
    spark: SparkSession, document: Mapping[str, Any], path: str
) -> None:
    """Write a small JSON document as the only data file in the directory ``path``."""
    json_text = json.dumps(document, indent=2, ensure_ascii=False)
    single_row_df = spark.range(1, numPartitions=1).select(lit(json_text))
    single_row_df.write.mode("overwrite").text(
        files.validate_overwrite_path(spark, path)
    )


def _try_cast_string(column: Column, dtype: str) -> Column:
    if dtype == "double":
        return finite_or_null(column)
    if dtype in ("int", "bigint"):
        # Tools that store nullable integers as floats export 7 as '7.0'.
        value = column.try_cast("double")
        return coalesce(
            column.try_cast(dtype), when(value == rint(value), value.try_cast(dtype))
        )
    return column.try_cast(dtype)


def _quoted_col(name: str) -> Column:
    return col(quote_identifier(name))
