"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ROW_OVERHEAD_BYTES = 64
_BLOCK_CHARACTERS = 1 << 16
_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_32 = np.uint32(0x9E3779B1)


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into consecutive, non-empty slices of at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = run_starts(offsets(sizes)[:-1] // chunk_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, or of equal rows for a 2D array."""
    differs = values[1:] != values[:-1]
    is_start = np.ones(len(values), bool)
    is_start[1:] = differs.any(axis=1) if values.ndim > 1 else differs
    return np.flatnonzero(is_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window over ``hashes``, doubling the span up to ``window_size``."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = hashes[:-step] * _GOLDEN_64 + hashes[step:]
        hashes ^= hashes >> 32
        hashes *= _GOLDEN_64
        hashes ^= hashes >> 29
        span += step
    return hashes


def character_ngrams(
    texts: Sequence[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ascending text indices and 32-bit hashes for all character n-grams of the given ``orders``.

    Each yielded block is non-empty, covers a single order, and is bounded in size regardless of text length.
    """
    joined = "".join(texts)
    bounds = offsets([len(text) for text in texts])
    max_order = max(orders)
    for start in range(0, len(joined), _BLOCK_CHARACTERS):
        codepoints = np.frombuffer(
            joined[start : start + _BLOCK_CHARACTERS + max_order - 1].encode(
                "utf-32-le"
            ),
            np.uint32,
        )
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint32),
            np.diff(bounds.clip(start, start + len(codepoints))),
        )
        hashes = np.full(min(len(codepoints), _BLOCK_CHARACTERS), _GOLDEN_32)
        for order in range(1, max_order + 1):
            last_chars = slice(order - 1, order - 1 + _BLOCK_CHARACTERS)
            count = len(codepoints[last_chars])
            hashes = (hashes[:count] ^ codepoints[last_chars]) * _GOLDEN_32
            hashes ^= hashes >> 15
            if (
                order in orders
                and (
                    in_same_text := text_indices[:count] == text_indices[last_chars]
                ).any()
            ):
                yield text_indices[:count][in_same_text], hashes[in_same_text]
