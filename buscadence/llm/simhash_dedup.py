"""SimHash near-duplicate detection using exact, tiled fingerprint comparison.

Each tile holds distinct fingerprints with the same popcount. The popcount difference is a lower bound on
Hamming distance, so tiles whose popcounts differ by more than the radius are never paired. To keep the
number of tile pairs proportional to the corpus size, tiles are built within shards. Shards overlap so that
any two fingerprints within the radius share at least one shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    xxhash64,
)

from buscadence.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from buscadence.llm.documents import filter_kept_documents, map_texts, text_hash
from buscadence.llm.tiles import tile_pairs
from buscadence.operators.joins import skew_join
from buscadence.runtime import materialize, materialize_with_metrics

SHINGLE_SEED = 42
TILE_SIZE, SHARD_SIZE = 2_048, 16_384

_MAX_SHARDINGS = 64
_SHINGLES_AT_ONCE, _ROWS_AT_ONCE = 1 << 15, 32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, :func:`fingerprint`, ``component_id``, ``kept`` and ``text_hash`` for each input row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest id in the
    connected component, and that document is kept. ``tile_size`` and ``shard_size`` only affect partitioning.

    Null texts and texts with no words have fingerprint zero and are matched normally. ``component_id`` is null
    only if all ids in the component are null. Duplicate rows get the same result, other columns are ignored,
    and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingle_words must be positive, and radius from 0 to 63")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    fingerprints = materialize(
        docs.select(
            "doc_id",
            text_hash().alias("text_hash"),
            map_texts(compute_fingerprints, "long").alias("node"),
        )
    )
    nodes, n_nodes = materialize_with_metrics(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        _similarity_edges(
            nodes, shard_masks(n_nodes / shard_size, radius), radius, tile_size
        )
    )

    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    node_components = skew_join(node_roots, component_ids, ["root"], "left").select(
        "node", "component_id"
    )
    return skew_join(fingerprints, node_components, ["node"], "left").select(
        "doc_id",
        col("node").alias("fingerprint"),
        "component_id",
        col("component_id").eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns. Duplicate rows are kept once."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, radius)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words has a single shingle, and a text with no words has none.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def shard_masks(target_shards: float, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Each mask omits a different combination of ``radius`` disjoint bit blocks and is wide enough to produce about
    ``target_shards`` shards. If sharding would save no comparisons, return only the zero mask (a single shard).
    """
    shard_bits = math.ceil(math.log2(max(target_shards, 1)))
    n_blocks = radius + 1
    while (n_blocks - radius) * (63 // n_blocks) < shard_bits and math.comb(
        n_blocks + 1, radius
    ) <= _MAX_SHARDINGS:
        n_blocks += 1
    width = min(math.ceil(shard_bits / (n_blocks - radius)), 63 // n_blocks)
    blocks = [((1 << width) - 1) << (width * block) for block in range(n_blocks)]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return masks if len(masks) < 2 ** masks[0].bit_count() else [0]


def _similarity_edges(
    nodes: DataFrame, masks: list[int], radius: int, tile_size: int
) -> DataFrame:
    node = col("node")
    shard_keys = [
        xxhash64(lit(mask_index), node.bitwiseAND(mask))
        for mask_index, mask in enumerate(masks)
    ]
    members = nodes.select(
        explode(array(*shard_keys)).alias("group"),
        bit_count(node).alias("level"),
        node.alias("member"),
        lit(1).alias("size"),
    )
    pairs = tile_pairs(
        members, tile_size, lambda popcount: sequence(popcount, popcount + radius)
    )
    return pairs.mapInArrow(partial(_compare_tiles, radius), EDGE_SCHEMA)


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges that connect the fingerprints within ``radius`` in each tile pair."""
    for batch in batches:
        for pair in zip(batch["left"], batch["right"], strict=True):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            within_radius = np.empty((len(left), len(right)), bool)
            for start in range(0, len(left), _ROWS_AT_ONCE):
                rows = slice(start, start + _ROWS_AT_ONCE)
                np.less_equal(
                    np.bitwise_count(left[rows, None] ^ right),
                    radius,
                    out=within_radius[rows],
                )
            left_idx, right_idx = np.divmod(np.flatnonzero(within_radius), len(right))
            edges = spanning_edges(
                np.concatenate([left, right]).view(np.int64),
                left_idx,
                len(left) + right_idx,
            )
            if edges.num_rows:
                yield edges
