"""Sliding-window SimHash fingerprints, and an index for searching them by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buscadence.llm.arrays import expand_ranges, offsets

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# Mask that selects bit b of byte b, across the four flag bytes looked up for a fingerprint's blocks.
_BLOCK_FLAG_BITS = np.array([1, 2, 4, 8], np.uint8).view(np.uint32)[0]
_GOLDEN_32 = np.uint32(0x9E3779B1)


def voting_hash_count(size: int | np.ndarray) -> int | np.ndarray:
    """Return the number of hashes that determine the SimHash of a window of ``size`` hashes.

    Each bit is set by majority vote, with ties broken against the last hash. This is equivalent to dropping
    the last hash of an even-sized window, so an even size has the same fingerprints as the odd size below it.
    """
    return (size - 1) | 1


def window_fingerprints(
    hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each odd window size up to ``max_size``, with the SimHash of the window at each offset in ``hashes``.

    The input is zero-padded at the end. A window's 64 bit counters are stored as bit planes of
    ``ones - size // 2 - 1`` in two's complement. Extending all windows by two hashes increments or decrements
    the counters where the two agree, in one ripple-carry step. The fingerprint is the inverted sign plane.
    """
    n_hashes = len(hashes)
    padded = np.concatenate([hashes, np.zeros(max_size, np.uint64)])
    equal_bits = ~(padded[:-1] ^ padded[1:])
    planes, fingerprints = [], hashes
    carry, scratch = np.empty((2, n_hashes), np.uint64)
    yield 1, fingerprints
    for size in range(3, max_size + 1, 2):
        if len(planes) < (size // 2).bit_length():
            planes.append(~fingerprints)
        incoming = slice(size - 2, size - 2 + n_hashes)
        flip_mask = equal_bits[incoming]
        for plane in planes:
            plane ^= flip_mask
            flip_mask = np.bitwise_and(
                flip_mask,
                np.bitwise_xor(plane, padded[incoming], out=scratch),
                out=carry,
            )
        fingerprints = fingerprints ^ flip_mask
        yield size, fingerprints


class HammingIndex(NamedTuple):
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in some block. Each fingerprint
    is indexed under all block values within that distance of its own, so a query needs only four lookups.
    """

    fingerprints: np.ndarray
    radius: int
    blocks_with_value: pa.Array
    slot_bounds: np.ndarray
    filed: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, radius: int) -> HammingIndex:
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.uint16)
        values = fingerprints.view(np.uint16).reshape(-1, _BLOCKS, 1) ^ flip_masks
        blocks_with_value = np.zeros(_BLOCK_VALUES, np.uint8)
        for block in range(_BLOCKS):
            blocks_with_value[values[:, block]] |= 1 << block

        n_slots = 2 << min(values.size, _BLOCKS * _BLOCK_VALUES).bit_length()
        slots = _slots(values, np.arange(_BLOCKS)[:, None], n_slots).ravel()
        postings = np.argsort(slots, kind="stable") // (_BLOCKS * len(flip_masks))
        bounds = offsets(np.bincount(slots, minlength=n_slots))
        return cls(
            fingerprints,
            radius,
            pa.array(blocks_with_value),
            bounds.astype(np.int32),
            postings.astype(np.int32),
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all distinct pairs within the radius, nearest first."""
        values = queries.view(np.uint16)
        # Arrow gathers with 16-bit indices directly, whereas NumPy would upcast them first.
        block_flags = pc.take(
            self.blocks_with_value, pa.array(values), boundscheck=False
        ).to_numpy()
        hits = np.flatnonzero(
            (block_flags.view(np.uint32) & _BLOCK_FLAG_BITS).view(np.uint8) != 0
        )

        slots = _slots(values[hits], hits & (_BLOCKS - 1), len(self.slot_bounds) - 1)
        starts = self.slot_bounds[slots]
        lengths = self.slot_bounds[slots + 1] - starts
        query_idx = np.repeat(hits // _BLOCKS, lengths)
        entry_idx = self.filed[expand_ranges(starts, lengths)]
        distances = np.bitwise_count(queries[query_idx] ^ self.fingerprints[entry_idx])
        matches = np.flatnonzero(distances <= self.radius)
        if not len(matches):
            return matches, matches
        _, query_idx, entry_idx = np.unique(
            np.stack([distances[matches], query_idx[matches], entry_idx[matches]]),
            axis=1,
        )
        return query_idx, entry_idx


def _slots(values: np.ndarray, blocks: np.ndarray, n_slots: int) -> np.ndarray:
    keys = (blocks << 16 | values).astype(np.uint32)
    return (keys * _GOLDEN_32 >> (33 - n_slots.bit_length())).astype(np.int64)
