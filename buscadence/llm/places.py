"""Represent word or line positions in documents and merge matching positions into spans."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buscadence.llm.arrays import run_starts
from buscadence.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    KeyMatcher,
    map_slices,
    pack_entries,
)

POSITION_DTYPE = np.dtype([("key", "i8"), ("number", "i4")])

_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)


def build_positions(keys: pa.Array, offsets: Sequence[Sequence[int]]) -> np.ndarray:
    """Build a flat position array from document ``keys`` and each document's ``offsets``."""
    counts = [len(doc_offsets) for doc_offsets in offsets]
    positions = np.empty(sum(counts), POSITION_DTYPE)
    positions["key"], positions["number"] = np.repeat(
        keys.to_numpy(), counts
    ), np.concatenate(offsets)
    return positions


def matching_spans(
    matcher: KeyMatcher,
    blocks: DataFrame,
    start_offset: int,
    end_offset: int,
    output_col: str,
) -> DataFrame:
    """Merge the ranges ``[p + start_offset, p + end_offset)`` of all matching positions ``p`` per document ``key``."""

    def pack_by_document(positions: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        keys, encoded = _deduplicate_positions(positions)
        positions = np.empty(len(encoded), POSITION_DTYPE)
        positions["key"], positions["number"] = keys[encoded >> 32], encoded
        return pack_entries(
            positions,
            (positions["key"].astype(np.uint64) * _GOLDEN_64 >> 32) * matcher.n_slices
            >> 32,
        )

    def merge_spans(positions: np.ndarray) -> pa.RecordBatch:
        keys, encoded = _deduplicate_positions(positions)
        gaps = np.flatnonzero(np.diff(encoded) > end_offset - start_offset)
        first = encoded[np.append(0, gaps + 1)]
        last = encoded[np.append(gaps, -1)]
        bounds = (
            first.astype(np.int32) + start_offset,
            last.astype(np.int32) + end_offset,
        )
        list_offsets = np.append(run_starts(first >> 32), len(first)).astype(np.int32)
        spans = pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )
        return pa.record_batch({"key": keys, output_col: spans})

    matches = matcher.matches(blocks, pack_by_document, PACKED_BLOCK_SCHEMA)
    return map_slices(
        matches,
        POSITION_DTYPE,
        merge_spans,
        f"key long, {output_col} array<struct<start: int, end: int>>",
    )


def _deduplicate_positions(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sorted distinct positions, encoded as ``key_index << 32 | number``."""
    keys = pa.array(positions["key"]).dictionary_encode()
    encoded = np.sort(
        keys.indices.to_numpy().astype(np.int64) << 32 | positions["number"]
    )
    return keys.dictionary.to_numpy(), encoded[run_starts(encoded)]
