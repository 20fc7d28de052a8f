"""Helpers for document DataFrames: processing text on executors and joining results back to the rows."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from buscadence.llm.arrays import chunk_slices
from buscadence.operators.joins import broadcast_if_few, skew_join
from buscadence.runtime import materialize_with_metrics


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to binary, so that malformed UTF-8 cannot fail the tasks that read it."""
    return text_or_empty(col_name).cast("binary")


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return xxhash64(text_or_empty())


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. ASCII text uses ``lower``, which gives the same result many times faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    col_name: str = "text",
    chunk_bytes: int = 1 << 18,
) -> Column:
    """Apply ``func`` to size-bounded chunks of whole texts in an Arrow UDF. Other columns stay in the JVM."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk].to_pylist())

    return arrow_udf(map_chunks, return_type)(utf8_bytes(col_name))


def with_document_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a non-null numeric document key, and return the DataFrame and the key column's name.

    The key is ``doc_id``, or a hash of id and text where the id is null or duplicated. Only rows with
    the same id and text share a key.
    """
    key = unique_column_name(docs, "key")
    doc_id = col("doc_id").cast("long")
    surrogate_key = xxhash64(doc_id, text_or_empty())
    counts = docs.groupBy(doc_id.alias(key)).count()
    duplicate_ids, n_duplicate_ids = materialize_with_metrics(
        counts.filter("count > 1").select(key).dropna()
    )
    if not n_duplicate_ids:
        return docs.withColumn(key, coalesce(doc_id, surrogate_key)), key
    joined = docs.join(
        broadcast_if_few(duplicate_ids, n_duplicate_ids), doc_id == col(key), "left"
    )
    return (
        joined.withColumn(key, coalesce(when(isnull(key), doc_id), surrogate_key)),
        key,
    )


def join_array_column(
    docs: DataFrame, key: str, arrays: DataFrame, name: str
) -> DataFrame:
    """Left-join the array column ``name`` from ``arrays`` (``key``, ``name``), defaulting to an empty array.

    Elements must be fixed-width. If their total count is small, they are broadcast to avoid shuffling the texts.
    """
    lookup, _, n_items = materialize_with_metrics(
        arrays.select(col("key").alias(key), name), F.sum(size(name))
    )
    joined = docs.drop(name).join(broadcast_if_few(lookup, n_items or 0), key, "left")
    return joined.withColumn(name, coalesce(name, array()))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the ``docs`` marked as kept in ``decisions`` (``doc_id``, ``text_hash``, ``kept``).

    Kept rows with the same id and text are deduplicated to the one with the lowest hash over all columns.
    """
    join_key = unique_column_name(docs, "identity")
    kept_col = unique_column_name(docs, "kept")
    grouped = decisions.groupBy(concat_ws(":", "doc_id", "text_hash").alias(join_key))
    flags = grouped.agg(F.max("kept").alias(kept_col), count("*").alias("rows")).filter(
        f"NOT {kept_col} OR rows > 1"
    )
    flags, n_flagged, n_duplicate_keys = materialize_with_metrics(
        flags.drop("rows"), count_if(kept_col)
    )

    rows = docs.select(
        struct("*").alias("row"), concat_ws(":", "doc_id", text_hash()).alias(join_key)
    )
    joined = skew_join(rows, broadcast_if_few(flags, n_flagged), [join_key], "left")
    kept_rows = joined.filter(isnull(kept_col)).select("row")
    if n_duplicate_keys:
        canonical_row = min_by("row", xxhash64(col("row").cast("string")))
        kept_rows = kept_rows.union(
            joined.filter(kept_col).groupBy(join_key).agg(canonical_row).drop(join_key)
        )
    return kept_rows.select("row.*")
