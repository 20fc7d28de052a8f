"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

A SimHash fingerprint is computed for every sliding window whose length matches a benchmark item. A Hamming
index over the items of that length returns all candidates within the radius, and each candidate is
verified with the exact weighted Jaccard similarity of its word shingles.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, pmod, sort_array, xxhash64

from buscadence.llm.arrays import offsets, rolling_hashes, word_hashes
from buscadence.llm.documents import map_texts, unique_column_name, utf8_bytes
from buscadence.llm.hamming import HammingIndex, voting_hash_count, window_fingerprints
from buscadence.runtime import materialize_with_metrics

# Size limits for one broadcast index. Larger benchmarks are partitioned into several indexes.
MAX_PART_ITEMS, MAX_PART_BYTES = 5_000, 8 << 20

# Fingerprints use word bigrams: an edit changes fewer of those than of the longer shingles used for verification.
_FINGERPRINT_WORDS = 2
_CHUNK_BYTES = 1 << 19
_ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_SYMBOLS = re.compile(r"[^\x00-\x7f\w]")
_MATCHES_DDL = "array<struct<item_id: long, first_word: long, similarity: double>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)

# Maps the voting bigram count to the fields of a HammingIndex and the (id, normalized text) of each indexed item.
_ItemsBySize = dict[int, tuple[tuple, list[tuple[int | None, bytes]]]]


@dataclass(frozen=True)
class MatchCriteria:
    """Match thresholds: Hamming distance at most ``radius`` and shingle similarity at least ``min_similarity``."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11

    def __post_init__(self) -> None:
        if (
            self.shingle_words < _FINGERPRINT_WORDS
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius < 16
        ):
            raise ValueError(
                "shingle_words must be 2 or more, min_similarity in (0, 1], and radius from 0 to 15"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    name: str = "leaks",
) -> DataFrame:
    """Add an array column ``name`` with the best match for each ``benchmark`` item (``item_id``, ``text``) found.

    Each element holds the ``item_id``, the window's word offset ``first_word`` and the ``similarity``. Case
    and punctuation are ignored, and a text shorter than an item is compared with it as a whole. Ties are
    broken by Hamming distance, then by position. Document texts are not shuffled.

    Null and empty texts have no matches. Items that are null or shorter than one shingle are ignored.
    Duplicate items count once, item ids may be null, and either DataFrame may be empty.
    """
    items = benchmark.select(
        col("item_id").cast("long"), utf8_bytes().alias("text")
    ).distinct()
    match_columns = [_search_column(part, criteria) for part in _partition_items(items)]
    return docs.withColumn(name, sort_array(concat(*match_columns)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, with their columns unchanged."""
    matches_col = unique_column_name(docs, "leaks")
    return (
        find_contamination(docs, benchmark, criteria, matches_col)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def normalized_words(text: bytes) -> list[bytes]:
    """Tokenize a text into case-folded alphanumeric words."""
    if not text.isascii():
        text = _NON_ASCII_SYMBOLS.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.lower().translate(_ASCII_PUNCTUATION_TO_SPACE).split()


def weighted_jaccard(
    left: Sequence[bytes], right: Sequence[bytes], shingle_words: int
) -> float:
    """Compute Jaccard similarity, weighting each shingle by count times length to downweight short stop words."""
    left_weights = _shingle_weights(left, shingle_words)
    right_weights = _shingle_weights(right, shingle_words)
    intersection = (left_weights & right_weights).total()
    return (
        intersection / (left_weights.total() + right_weights.total() - intersection)
        if intersection
        else 0.0
    )


def _shingle_weights(words: Sequence[bytes], shingle_words: int) -> Counter[bytes]:
    counts = Counter(
        b" ".join(words[start : start + shingle_words])
        for start in range(len(words) - shingle_words + 1)
    )
    return Counter({shingle: count * len(shingle) for shingle, count in counts.items()})


def _partition_items(items: DataFrame, depth: int = 0) -> list[DataFrame]:
    """Recursively hash-partition the items until each part is within the size limits or holds a single item."""
    items, n_items, n_bytes = materialize_with_metrics(items, F.sum(length("text")))
    size_ratio = max(n_items / MAX_PART_ITEMS, (n_bytes or 0) / MAX_PART_BYTES)
    if size_ratio <= 1 or n_items == 1:
        return [items]
    n_parts = math.ceil(1.1 * size_ratio)
    part_id = pmod(xxhash64(lit(depth), "item_id", "text"), lit(n_parts))
    return [
        part
        for i in range(n_parts)
        for part in _partition_items(items.filter(part_id == i), depth + 1)
    ]


def _search_column(items: DataFrame, criteria: MatchCriteria) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.collect(), criteria)
    )
    return map_texts(
        lambda texts: _find_matches(texts, index.value, criteria),
        _MATCHES_DDL,
        chunk_bytes=_CHUNK_BYTES,
    )


def _build_index(
    items: Iterable[tuple[int | None, bytes]], criteria: MatchCriteria
) -> _ItemsBySize:
    fingerprints = defaultdict(list)
    entries = defaultdict(list)
    for item_id, text in items:
        words = normalized_words(bytes(text))
        if len(words) >= criteria.shingle_words:
            bigram_hashes = rolling_hashes(word_hashes(words), _FINGERPRINT_WORDS)
            size = voting_hash_count(len(bigram_hashes))
            bit_counts = (
                np.unpackbits(bigram_hashes[:size].view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0)
            )
            fingerprints[size].append(
                np.packbits(2 * bit_counts > size).view(np.uint64)
            )
            entries[size].append((item_id, b" ".join(words)))
    return {
        size: (
            tuple(
                HammingIndex.build(np.concatenate(fingerprints[size]), criteria.radius)
            ),
            entries[size],
        )
        for size in fingerprints
    }


def _find_matches(
    texts: list[bytes], items_by_size: _ItemsBySize, criteria: MatchCriteria
) -> pa.Array:
    get_words = cache(lambda text_idx: normalized_words(texts[text_idx]))
    best: list[dict[int | None, tuple[int, float]]] = [{} for _ in texts]
    for text_idx, first_word, (item_id, item_text) in _find_candidates(
        texts, items_by_size
    ):
        _, best_similarity = best[text_idx].get(item_id, (0, 0.0))
        if best_similarity < 1:
            item_words = item_text.split()
            window = get_words(text_idx)[first_word : first_word + len(item_words)]
            similarity = weighted_jaccard(window, item_words, criteria.shingle_words)
            if similarity > best_similarity and similarity >= criteria.min_similarity:
                best[text_idx][item_id] = first_word, similarity
    return pa.array(
        [[(item_id, *match) for item_id, match in hits.items()] for hits in best],
        _MATCHES_ARROW_TYPE,
    )


def _find_candidates(
    texts: list[bytes], items_by_size: _ItemsBySize
) -> Iterable[tuple[int, int, tuple]]:
    """Yield (text index, word offset, item) for every window within the Hamming radius of an item.

    The texts are concatenated, and windows that cross a text boundary are discarded.
    """
    hashes = [word_hashes(normalized_words(text)) for text in texts]
    bounds = offsets([len(text_hashes) for text_hashes in hashes])
    n_bigrams = np.diff(bounds) - _FINGERPRINT_WORDS + 1
    bigram_hashes = rolling_hashes(np.concatenate(hashes), _FINGERPRINT_WORDS)
    text_fingerprints = np.zeros(len(texts), np.uint64)
    for size, fingerprints in window_fingerprints(
        bigram_hashes, max(items_by_size, default=1)
    ):
        spans_full_text = voting_hash_count(n_bigrams) == size
        text_fingerprints[spans_full_text] = fingerprints[bounds[:-1][spans_full_text]]
        if size in items_by_size:
            index = HammingIndex(*items_by_size[size][0])
            entries = items_by_size[size][1]
            for start, entry_idx in zip(*index.search(fingerprints), strict=True):
                text_idx = bounds.searchsorted(start, side="right") - 1
                if start - bounds[text_idx] + size <= n_bigrams[text_idx]:
                    yield text_idx, int(start - bounds[text_idx]), entries[entry_idx]
            if len(
                short_text_indices := np.flatnonzero(
                    (n_bigrams > 0) & (n_bigrams < size)
                )
            ):
                for query_idx, entry_idx in zip(
                    *index.search(text_fingerprints[short_text_indices]), strict=True
                ):
                    yield short_text_indices[query_idx], 0, entries[entry_idx]
