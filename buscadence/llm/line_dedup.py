"""Fuzzy line deduplication: MinHash LSH candidates, exact Jaccard verification and union-find clustering.

A first pass shuffles only band keys and filters out lines that share none. Among the remaining lines,
exact duplicates collapse into one node. Each node is compared with the smallest node in each of its buckets,
which connects a cluster of near-duplicates in linear time. Buckets that still span several components are
then compared pairwise, tile by tile, so no connection between lines that share a band is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from buscadence.llm.arrays import chunk_slices
from buscadence.llm.components import EDGE_SCHEMA, connected_components
from buscadence.llm.documents import (
    text_or_empty,
    unique_column_name,
    utf8_bytes,
    with_document_key,
    join_array_column,
)
from buscadence.llm.minhash import LineSimilarity
from buscadence.llm.parcels import PACKED_BLOCK_SCHEMA, KeyMatcher, choose_slice_count
from buscadence.llm.places import POSITION_DTYPE, matching_spans, build_positions
from buscadence.llm.tiles import tile_pairs
from buscadence.operators.joins import fact_join, skew_join
from buscadence.runtime import materialize, materialize_with_metrics

TILE_BYTES = 1 << 17

_CHUNK_BYTES = 4 << 20
_TYPICAL_LINE_BYTES = 200
_LINE_OVERHEAD_BYTES = 256
_CACHED_LINES = 4_096
_WHITE_SPACE = " \t\x0b\x0c\r"
_MINORITY, _MAJORITY = 0, 1


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove near-duplicate lines across the corpus, keeping the first of each cluster by ``doc_id`` and position.

    Lines are split on line feeds and stripped of ASCII whitespace for comparison. Blank lines are always kept.
    Duplicates are removed from ``text``, and three columns are added: ``n_lines`` (before removal), ``n_removed``
    and ``removed_lines``, which lists each zero-based ``line_no`` with the ``keep_doc_id`` and ``keep_line_no``
    of the line kept instead.

    A null text becomes empty and has no lines. Every row is a document; those with a null or duplicate id are
    ordered by a hash of id and text, and rows equal in both get the same result. Empty input gives empty output.
    """
    docs, key = with_document_key(docs)
    texts = docs.select(col(key).alias("key"), "doc_id", utf8_bytes().alias("text"))
    candidates = materialize(_find_candidate_lines(texts, similarity))
    nodes, n_nodes = materialize_with_metrics(
        candidates.select("line")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(_candidate_buckets(nodes, n_nodes, similarity))
    buckets = matches.filter("parent IS NULL").drop("parent")
    pairs = matches.filter("parent IS NOT NULL").drop("bucket")
    roots = connected_components(
        _filter_similar_pairs(
            pairs.union(_pair_with_bucket_min(buckets)).distinct(), nodes, similarity
        )
    )
    roots = connected_components(
        _cross_component_edges(buckets, nodes, roots, similarity).union(roots)
    )

    docs_with_removals = join_array_column(
        docs, key, _lines_to_remove(candidates, nodes, roots), "removed_lines"
    )
    return _apply_line_removals(docs_with_removals.drop(key))


def _find_candidate_lines(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each ``line`` that shares a band key, with its ``key`` and ``line_no``. May include false positives."""
    estimated_lines = (
        texts.agg(F.sum(length("text"))).first()[0] or 0
    ) / _TYPICAL_LINE_BYTES
    matcher = KeyMatcher(
        POSITION_DTYPE,
        4,
        choose_slice_count(texts.sparkSession, estimated_lines * similarity.bands),
    )
    blocks = texts.sortWithinPartitions("key").mapInArrow(
        partial(_pack_band_entries, matcher, similarity), PACKED_BLOCK_SCHEMA
    )
    matched = join_array_column(
        texts, "key", matching_spans(matcher, blocks, 0, 1, "spans"), "spans"
    ).filter("size(spans) > 0")

    line_numbers = flatten(
        transform("spans", lambda span: sequence(span["start"], span["end"] - 1))
    )
    candidates = transform(
        line_numbers,
        lambda i: struct(i.alias("line_no"), col("lines")[i].alias("line")),
    )
    lines = matched.withColumn("lines", split(text_or_empty(), "\n")).select(
        "key", "doc_id", inline(candidates)
    )
    return lines.withColumn("line", btrim("line", lit(_WHITE_SPACE)).cast("binary"))


def _pack_band_entries(
    matcher: KeyMatcher, similarity: LineSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one entry per line and band. Later exact duplicates within a chunk need only one band to match."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
            texts = [
                list(map(bytes.strip, text.split(b"\n")))
                for text in batch["text"][chunk].to_pylist()
            ]
            positions = build_positions(
                batch["key"][chunk], [list(compress(count(), lines)) for lines in texts]
            )
            first_seen: dict[bytes, int] = {}
            first_idx = np.fromiter(
                map(first_seen.setdefault, filter(None, chain(*texts)), count()),
                np.int64,
            )
            unique_idx = np.fromiter(first_seen.values(), np.int64)
            is_dup = first_idx != np.arange(len(positions))
            keys = similarity.band_keys(list(first_seen))
            yield matcher.parcels(
                np.append(keys, keys[unique_idx.searchsorted(first_idx[is_dup]), 0])[
                    :, None
                ],
                np.append(
                    positions[unique_idx].repeat(similarity.bands), positions[is_dup]
                ),
            )


def _candidate_buckets(
    nodes: DataFrame, n_nodes: int, similarity: LineSimilarity
) -> DataFrame:
    """List each ``node`` by ``bucket`` (a shared band key). Most two-node buckets become one row with a ``parent``."""
    member_dtype = np.dtype([("bucket", "i8"), ("node", "i8")])
    matcher = KeyMatcher(
        member_dtype,
        4,
        choose_slice_count(nodes.sparkSession, n_nodes * similarity.bands),
    )

    def pack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["line"], _CHUNK_BYTES):
                keys = similarity.band_keys(batch["line"][chunk].to_pylist()).ravel()
                members = np.empty(len(keys), member_dtype)
                members["bucket"], members["node"] = keys, np.repeat(
                    batch["node"][chunk].to_numpy(), similarity.bands
                )
                yield matcher.parcels(keys[:, None], members)

    def build_batch(members: np.ndarray, is_paired: np.ndarray) -> pa.RecordBatch:
        pairs = members[is_paired].reshape(-1, 2)
        unpaired = members[~is_paired]
        pairs = pairs[pairs["bucket"][:, 0] == pairs["bucket"][:, 1]]
        columns = {
            "bucket": np.append(pairs["bucket"][:, 0], unpaired["bucket"]),
            "node": np.append(np.maximum(*pairs["node"].T), unpaired["node"]),
            "parent": pa.concat_arrays(
                [
                    pa.array(np.minimum(*pairs["node"].T)),
                    pa.nulls(len(unpaired), pa.int64()),
                ]
            ),
        }
        return pa.record_batch(columns)

    return matcher.matches(
        nodes.mapInArrow(pack_members, PACKED_BLOCK_SCHEMA),
        build_batch,
        f"bucket long, {EDGE_SCHEMA}",
    )


def _pair_with_bucket_min(buckets: DataFrame) -> DataFrame:
    """Pair the smallest node in each bucket with every other member."""
    min_nodes = buckets.groupBy("bucket").agg(F.min("node").alias("parent"))
    return (
        skew_join(buckets, min_nodes, ["bucket"])
        .filter("node != parent")
        .select("node", "parent")
    )


def _filter_similar_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar(lines: pa.Array, parent_lines: pa.Array) -> pa.Array:
        # Pairs with the same parent are adjacent after the join, so its shingles are computed only once.
        shingles = (
            map(lru_cache(1)(similarity.shingles), side.to_pylist())
            for side in (lines, parent_lines)
        )
        return pa.array(map(similarity.alike, *shingles), pa.bool_())

    parents = nodes.select(col("node").alias("parent"), col("line").alias("other"))
    return fact_join(fact_join(pairs, nodes, ["node"]), parents, ["parent"]).filter(
        is_similar("line", "other")
    )


def _cross_component_edges(
    buckets: DataFrame, nodes: DataFrame, roots: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return verified edges between components that share a bucket, skipping pairs within its largest component."""
    members = materialize(_with_root(buckets, roots))
    root_counts = members.groupBy("bucket", "root").count().groupBy("bucket")
    majority_root = F.max(struct("count", "root"))["root"].alias("majority")
    # Skip two-node buckets, whose only pair has already been compared.
    unresolved = root_counts.agg(
        majority_root, ((F.count("*") > 1) & (F.sum("count") > 2)).alias("open")
    ).filter("open")
    candidates = fact_join(
        skew_join(members, unresolved, ["bucket"]), nodes, ["node"]
    ).select(
        col("bucket").alias("group"),
        when(col("root") == col("majority"), _MAJORITY)
        .otherwise(_MINORITY)
        .alias("level"),
        struct("root", "line").alias("member"),
        (length("line") + _LINE_OVERHEAD_BYTES).alias("size"),
    )
    pairs = tile_pairs(
        materialize(candidates),
        TILE_BYTES,
        lambda level: when(level == _MINORITY, lit([_MINORITY, _MAJORITY])),
    )
    return pairs.mapInArrow(partial(_compare_tiles, similarity), EDGE_SCHEMA)


def _compare_tiles(
    similarity: LineSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one edge for each pair of components that have similar lines in a tile pair."""
    for batch in batches:
        edges: set[tuple[int, int]] = set()
        get_shingles = lru_cache(_CACHED_LINES)(similarity.shingles)
        for pair in zip(batch["left"], batch["right"], strict=True):
            left_roots, right_roots = (
                tile.values.field("root").to_pylist() for tile in pair
            )
            if len({*left_roots, *right_roots}) > 1:
                left, right = (
                    list(map(get_shingles, tile.values.field("line").to_pylist()))
                    for tile in pair
                )
                is_candidate = similarity.may_be_alike(
                    left, right
                ) & np.not_equal.outer(left_roots, right_roots)
                for i, j in np.argwhere(is_candidate).tolist():
                    edge = max(left_roots[i], right_roots[j]), min(
                        left_roots[i], right_roots[j]
                    )
                    if edge not in edges and similarity.alike(left[i], right[j]):
                        edges.add(edge)
        if edges:
            yield pa.record_batch(
                list(zip(*edges, strict=True)), names=["node", "parent"]
            )


def _lines_to_remove(
    candidates: DataFrame, nodes: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return, per document ``key``, the lines that are not the first occurrence in their component."""
    digest = unhex(sha2("line", 256)).alias("digest")
    components = _with_root(nodes.select("node", digest), roots).select(
        "digest", "root"
    )
    positions = candidates.select(
        struct("key", "line_no", "doc_id").alias("place"), digest
    )
    positions = materialize(
        skew_join(positions, components, ["digest"], "left").select("place", "root")
    )
    first_positions = positions.groupBy("root").agg(F.min("place").alias("first"))
    removal = struct(
        "place.line_no",
        col("first.doc_id").alias("keep_doc_id"),
        col("first.line_no").alias("keep_line_no"),
    )
    duplicates = skew_join(positions, first_positions, ["root"], "left").filter(
        "NOT place <=> first"
    )
    return duplicates.groupBy("place.key").agg(
        sort_array(collect_set(removal)).alias("removed_lines")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _apply_line_removals(docs: DataFrame) -> DataFrame:
    lines_col = unique_column_name(docs, "lines")
    lines = col(lines_col)
    removed = col("removed_lines")["line_no"]
    kept_lines = transform(
        array_except(sequence(lit(0), size(lines) - 1), removed), lambda i: lines[i]
    )
    output_columns = {
        "text": when(size(removed) > 0, array_join(kept_lines, "\n")).otherwise(
            text_or_empty()
        ),
        "n_lines": when(text_or_empty() == "", 0).otherwise(size(lines)).cast("long"),
        "n_removed": size(removed).cast("long"),
    }
    return (
        docs.withColumn(lines_col, split(text_or_empty(), "\n"))
        .withColumns(output_columns)
        .drop(lines_col)
    )
