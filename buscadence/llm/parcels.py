"""Shuffle small entries as packed binary blocks and find entries with matching keys.

Storing one row per word or band would multiply the data size, and per-row overhead would dominate the runtime.
Each task therefore packs a chunk of entries into one block per slice (a partition of the key space). Spark
shuffles the blocks and processes each slice in one call. The slice count scales with the data; slice size does not.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from buscadence.llm.arrays import run_starts

PACKED_BLOCK_SCHEMA = "slice long, parcel binary"
ENTRIES_PER_SLICE = 500_000

_PROBE, _INDEXED, _MATCHED = 0, 1, 2
_MATCHES_PER_BLOCK = 4_096


def choose_slice_count(spark: SparkSession, n_entries: float) -> int:
    """Return a slice count that keeps slices small and provides several slices per core."""
    return max(
        math.ceil(n_entries / ENTRIES_PER_SLICE),
        4 * spark.sparkContext.defaultParallelism,
    )


def pack_entries(entries: np.ndarray, slice_ids: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one block per slice, transposed into byte planes for better compression."""
    order = np.argsort(
        slice_ids.astype(np.min_scalar_type(slice_ids.max(initial=0))), kind="stable"
    )
    starts = run_starts(slice_ids[order])
    raw = (
        np.ascontiguousarray(entries)
        .view(np.uint8)
        .reshape(-1, entries.itemsize)
        .take(order, axis=0)
    )
    blocks = [
        np.ascontiguousarray(part.T).tobytes() for part in np.split(raw, starts)[1:]
    ]
    return pa.record_batch(
        {
            "slice": slice_ids[order[starts]].astype(np.int64),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def map_slices(
    blocks: DataFrame,
    entry_dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle ``blocks`` by slice and apply ``func`` to the unpacked entries of each slice."""

    def process_slice(group: pa.Table) -> pa.Table:
        payloads = group["parcel"].to_pylist()
        planes = [
            np.frombuffer(payload, np.uint8).reshape(entry_dtype.itemsize, -1)
            for payload in payloads
        ]
        entries = (
            np.ascontiguousarray(np.hstack(planes).T).reshape(-1).view(entry_dtype)
        )
        return pa.Table.from_batches([func(entries)])

    return blocks.groupBy("slice").applyInArrow(process_slice, schema)


@dataclass(frozen=True)
class KeyMatcher:
    """Find entries that share a key, where at least one entry with that key is indexed.

    A key is a row of 64-bit hashes. Only its slice and first ``key_bytes`` bytes are compared, so short keys
    can produce false positives but no false negatives. Keys duplicated within a chunk are marked as matched
    immediately, and only one of their entries is shuffled to the key's slice, which prevents hot-key skew.

    That entry depends on the chunk's contents and order, so callers must sort each partition first. This keeps
    slice assignment deterministic across task retries.
    """

    value_type: np.dtype
    key_bytes: int
    n_slices: int

    @property
    def layout(self) -> np.dtype:
        word_bytes = min(self.key_bytes, 8)
        return np.dtype(
            [
                ("key", f"u{word_bytes}", (self.key_bytes // word_bytes,)),
                ("role", "u1"),
                ("value", self.value_type),
            ]
        )

    def parcels(
        self, keys: np.ndarray, values: np.ndarray, indexed: np.ndarray | bool = True
    ) -> pa.RecordBatch:
        """Pack one chunk of entries into blocks. Runs on executors."""
        entries = np.empty(len(keys), self.layout)
        entries["key"], entries["role"], entries["value"] = (
            keys,
            np.where(indexed, _INDEXED, _PROBE),
            values,
        )
        slice_ids = ((keys[:, 0] >> 32) * self.n_slices >> 32).astype(np.int64)

        order, starts, sizes = _group(keys)
        entries["role"][order[np.repeat(sizes > 1, sizes)]] = _MATCHED
        duplicates = np.sort(np.delete(order, starts))
        entries["key"][duplicates] = 0
        slice_ids[duplicates] = (
            slice_ids.sum() + np.arange(len(duplicates)) // _MATCHES_PER_BLOCK
        ) % self.n_slices
        return pack_entries(entries, slice_ids)

    def matches(
        self,
        blocks: DataFrame,
        emit: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``blocks`` and call ``emit`` to build rows from each slice's matching entries.

        ``emit`` receives the values grouped by key, and a mask of those whose key has exactly two entries globally.
        """

        def match_slice(entries: np.ndarray) -> pa.RecordBatch:
            order, starts, sizes = _group(np.ascontiguousarray(entries["key"]))
            roles = np.maximum.reduceat(entries["role"][order], starts)
            is_match = (roles == _MATCHED) | (roles == _INDEXED) & (sizes > 1)
            is_pair = ((roles == _INDEXED) & (sizes == 2))[is_match].repeat(
                sizes[is_match]
            )
            return emit(entries.take(order[is_match.repeat(sizes)])["value"], is_pair)

        return map_slices(blocks, self.layout, match_slice, schema)


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices that group equal keys, and each group's start offset and size."""
    # Fast path: sort key prefixes packed with their row index. Fall back to a full sort if prefixes collide.
    index_bits = len(keys).bit_length()
    prefixes = keys[:, 0].astype(np.uint64) << (64 - 8 * keys.itemsize) >> index_bits
    packed = np.sort(prefixes << index_bits | np.arange(len(keys), dtype=np.uint64))
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    starts = run_starts(keys.take(order, axis=0))
    if len(starts) != len(run_starts(packed >> index_bits)):
        order = np.lexsort(keys.T)
        starts = run_starts(keys.take(order, axis=0))
    return order, starts, np.diff(starts, append=len(keys))
