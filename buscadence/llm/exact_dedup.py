"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is one run of digests. Runs are merged up a binomial tree: at every level, each
group of ``fan_in`` adjacent runs is merged into its first run in digest order, keeping one entry per
text. Runs are partitioned by digest, so even the final run is distributed across tasks, and a heavily
duplicated text reaches a task at most ``fan_in`` times.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from buscadence.llm.documents import (
    filter_kept_documents,
    lower_ascii,
    text_hash,
    text_or_empty,
)
from buscadence.operators.joins import broadcast_if_few, skew_join
from buscadence.runtime import materialize_with_metrics

KeepStrategy = Literal["smallest", "largest"]

# Entries with the same digest are merged only if their length and a second, independent hash also match.
_CONTENT_KEY = ("digest", "n_bytes", "checksum")


def find_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = False,
    keep: KeepStrategy = "smallest",
    fan_in: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``text_hash`` for each input row.

    Texts are duplicates if they are identical, after lowercasing A to Z when ``ignore_case`` is set. ``digest``
    is the SHA-256 of the normalized text. Each group keeps its smallest or largest id, according to ``keep``.
    Every group is verified byte for byte, so a hash collision raises an error instead of dropping a text.

    Null and empty texts form one group. A null id is chosen only if the group has no other id. Duplicate
    rows are all counted and get the same result. Other columns are ignored, and empty input gives empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    content = (lower_ascii(text_or_empty()) if ignore_case else text_or_empty()).alias(
        "content"
    )
    texts = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    entries = texts.select("doc_id", "text_hash", content).select(
        "doc_id",
        "text_hash",
        *_identity(col("content")),
        spark_partition_id().cast("long").alias("run"),
    )
    entries, _, last_run = materialize_with_metrics(entries, F.max("run"))

    duplicate_groups = merge_runs(entries, (last_run or 0) + 1, keep, fan_in).filter(
        "group_size > 1"
    )
    members = skew_join(entries, duplicate_groups, _CONTENT_KEY, "left")
    members, _, n_duplicates = materialize_with_metrics(
        members.select("doc_id", "keep_id", "group_size", "digest", "text_hash"),
        count("group_size"),
    )
    duplicate_hashes = broadcast_if_few(
        members.filter("group_size > 1").select("text_hash").distinct(), n_duplicates
    )
    _check_no_collisions(
        skew_join(texts, duplicate_hashes, ["text_hash"], "semi").select(content)
    )

    keep_id = coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignore_case: bool = False, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns. Duplicate rows appear once."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, ignore_case, keep))


def merge_runs(
    entries: DataFrame, n_runs: int, keep: KeepStrategy, fan_in: int
) -> DataFrame:
    """Merge the runs of ``entries`` into a single run with ``keep_id`` and ``group_size`` for each text.

    The retained entry is a struct, so Spark uses sort-based rather than hash-based aggregation.
    """
    doc_id = col("doc_id")
    rank = doc_id if keep == "smallest" else bitwise_not(doc_id)
    sort_key = struct(doc_id.isNull().alias("unnamed"), rank.alias("rank"), doc_id)
    runs = entries.select(
        "run",
        *_CONTENT_KEY,
        sort_key.alias("first"),
        lit(1).cast("long").alias("group_size"),
    )
    stride = 1
    while stride < max(n_runs, 2):
        stride *= fan_in
        target_run = (col("run") - col("run") % stride).alias("run")
        runs = runs.groupBy(target_run, *_CONTENT_KEY).agg(
            F.min("first").alias("first"), F.sum("group_size").alias("group_size")
        )
    return runs.select(
        *_CONTENT_KEY, col("first.doc_id").alias("keep_id"), "group_size"
    )


def _identity(content: Column) -> list[Column]:
    key_exprs = unhex(sha2(content, 256)), octet_length(content), xxhash64(content)
    return [
        expr.alias(name) for expr, name in zip(key_exprs, _CONTENT_KEY, strict=True)
    ]


def _check_no_collisions(contents: DataFrame) -> None:
    texts_per_key = contents.distinct().groupBy(*_identity(col("content"))).count()
    if n_collisions := texts_per_key.filter("count > 1").count():
        raise RuntimeError(f"{n_collisions} digests stand for more than one text")
