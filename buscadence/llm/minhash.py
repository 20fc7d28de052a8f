"""Line similarity over character shingles: exact Jaccard similarity and MinHash LSH banding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_32 = np.uint32(0x9E3779B1)
_EMPTY_BIN = np.iinfo(np.uint32).max
_LINES_AT_ONCE, _CHARACTERS_AT_ONCE = 256, 1 << 15
_BITMAP_BITS = 12


@dataclass(frozen=True)
class LineSimilarity:
    """Treats lines as near-duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    With the defaults, such lines share a band key 99% of the time at the threshold and 99.9% at 0.85.
    A line shorter than a shingle is padded to a single shingle, so it matches only its exact duplicates.
    """

    shingle_characters: int = 5
    threshold: float = 0.8
    bands: int = 20
    rows: int = 7

    def __post_init__(self) -> None:
        if (
            min(self.shingle_characters, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("sizes must be positive, and threshold in (0, 1]")

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity share a band key."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def shingles(self, line: bytes) -> np.ndarray:
        """Return the distinct shingles of a line as sorted 64-bit hashes."""
        code_points = np.frombuffer(
            self._padded(line).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        hashes = np.correlate(code_points, self._place_values)
        hashes.sort()
        is_first = np.ones(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
        return hashes[is_first]

    def alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two lines' :meth:`shingles` meets the threshold."""
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        intersection = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection / (len(merged) - intersection) >= self.threshold

    def may_be_alike(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Prefilter all pairs of lines with a fast bitmap test that has no false negatives.

        Each bit that differs between two bitmaps implies a shingle that is in only one of the two sets.
        """
        right_bitmaps = np.ascontiguousarray(_shingle_bitmaps(right).T)
        distances = np.empty((len(left), len(right)), np.uint16)
        for left_bitmap, distance_row in zip(
            _shingle_bitmaps(left), distances, strict=True
        ):
            np.add.reduce(
                np.bitwise_count(left_bitmap[:, None] ^ right_bitmaps),
                dtype=np.uint16,
                out=distance_row,
            )
        total_sizes = np.add.outer(
            [len(hashes) for hashes in left], [len(hashes) for hashes in right]
        )
        return (total_sizes - distances) / (total_sizes + distances) >= self.threshold

    def band_keys(self, lines: Sequence[bytes]) -> np.ndarray:
        """Compute a 64-bit key per line and band, as a randomly weighted sum of that band of the signature.

        Signatures use one-permutation MinHash with optimal densification (Shrivastava, 2017).
        """
        n_bins = self.bands * self.rows
        rng = np.random.RandomState(n_bins)
        probe_order = rng.rand(n_bins, n_bins).argsort(axis=0)
        weights = rng.randint(0, 2**64, (n_bins, 1), np.uint64) | 1
        keys = np.empty((len(lines), self.bands), np.uint64)
        # Batch by length: similar lengths have similar numbers of empty bins, so they finish densifying together.
        length_order = np.argsort(np.fromiter(map(len, lines), np.int64))
        for start in range(0, len(lines), _LINES_AT_ONCE):
            indices = length_order[start : start + _LINES_AT_ONCE]
            minima = _min_hashes(
                [self._padded(lines[i]) for i in indices.tolist()],
                self.shingle_characters,
                n_bins,
            )
            keys[indices] = (
                (_densify(minima, probe_order) * weights)
                .reshape(self.rows, self.bands, -1)
                .sum(axis=0)
                .T
            )
        return keys ^ keys >> 32

    @cached_property
    def _place_values(self) -> np.ndarray:
        return np.full(self.shingle_characters, _GOLDEN_64).cumprod()

    def _padded(self, line: bytes) -> str:
        return line.decode(errors="replace").ljust(self.shingle_characters, "\n")


def _min_hashes(lines: Sequence[str], width: int, n_bins: int) -> np.ndarray:
    """Return the minimum shingle hash per bin, with shape (bins, lines). Top bits are reserved for densification."""
    joined = "".join(lines)
    ends = np.fromiter(map(len, lines), np.int64).cumsum()
    # Each line's shingles are followed by windows that cross into the next line. Those go to a discarded extra row.
    bounds = np.append(0, np.add.outer(ends, [1 - width, 0]))
    row_starts = np.full(2 * len(lines), len(lines) * n_bins)
    row_starts[::2] = np.arange(len(lines)) * n_bins

    minima = np.full((len(lines) + 1, n_bins), _EMPTY_BIN, np.uint32)
    for start in range(0, len(joined) - width + 1, _CHARACTERS_AT_ONCE):
        hashes = _window_hashes(
            joined[start : start + _CHARACTERS_AT_ONCE + width - 1], width
        )
        cells = row_starts.repeat(np.diff(bounds.clip(start, start + len(hashes))))
        cells += (hashes >> 16) * n_bins >> 16
        np.minimum.at(minima.reshape(-1), cells, hashes >> n_bins.bit_length())
    return np.ascontiguousarray(minima[:-1].T)


def _window_hashes(text: str, width: int) -> np.ndarray:
    """Compute a 32-bit polynomial hash of every window of ``width`` characters, with a final mixing step."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n_windows = len(code_points) - width + 1
    hashes = code_points[:n_windows] * _GOLDEN_32
    for shift in range(1, width):
        hashes += code_points[shift : shift + n_windows]
        hashes *= _GOLDEN_32
    hashes ^= hashes >> 15
    hashes *= _GOLDEN_32
    return hashes


def _densify(minima: np.ndarray, probe_order: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its column of ``probe_order``.

    Copied values carry the attempt number in their top bits, so the earliest successful probe is the minimum.
    """
    signatures = minima.copy()
    for attempt, source_bins in enumerate(probe_order, 1):
        if signatures.max() < _EMPTY_BIN:
            break
        np.minimum(
            signatures,
            minima[source_bins] | attempt << (32 - len(probe_order).bit_length()),
            out=signatures,
        )
    return signatures


def _shingle_bitmaps(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    bits = np.zeros(len(shingle_sets) << _BITMAP_BITS, bool)
    row_starts = np.arange(0, len(bits), 1 << _BITMAP_BITS).repeat(
        [len(hashes) for hashes in shingle_sets]
    )
    bits[
        row_starts
        + (np.concatenate(shingle_sets) >> (64 - _BITMAP_BITS)).view(np.int64)
    ] = True
    return np.packbits(bits).view(np.uint64).reshape(len(shingle_sets), -1)
