"""Substring deduplication: remove passages repeated in a corpus, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum length, so every repeat contains
a complete block. These anchors are probed with a rolling hash at every word position in the corpus.

Each hit is extended to all minimum-length windows that contain it. Windows with equal 128-bit digests
are confirmed matches, and overlapping matches are merged into maximal repeats. Extending all hits at once
rather than pairwise keeps the cost linear when millions of documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, size

from buscadence.llm.arrays import (
    chunk_slices,
    expand_ranges,
    rolling_hashes,
    word_hashes,
)
from buscadence.llm.documents import (
    unique_column_name,
    utf8_bytes,
    with_document_key,
    join_array_column,
)
from buscadence.llm.parcels import PACKED_BLOCK_SCHEMA, KeyMatcher, choose_slice_count
from buscadence.llm.places import POSITION_DTYPE, matching_spans, build_positions

_CHUNK_BYTES = 4 << 20
_TYPICAL_WORD_BYTES = 6


def remove_repeated_substrings(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs elsewhere in the corpus.

    All occurrences are removed, including repeats within a document. Words are split on ASCII whitespace and
    compared exactly; the remaining text keeps its spacing. Adds ``n_words`` (the count before removal),
    ``n_removed`` and ``repeats`` (the removed spans as ``[start, end)`` word offsets).

    Null text becomes an empty string. Each row is a separate document even if its id is null or duplicated,
    so duplicate rows count as repeats of each other. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    block_words = (min_words + 1) // 2
    docs, key_col = with_document_key(docs)
    texts = docs.select(col(key_col).alias("key"), utf8_bytes().alias("text"))
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_slices = choose_slice_count(docs.sparkSession, n_bytes / _TYPICAL_WORD_BYTES)

    anchor_matcher = KeyMatcher(POSITION_DTYPE, 4, n_slices)
    probes = texts.sortWithinPartitions("key").mapInArrow(
        partial(_build_probe_entries, anchor_matcher, block_words), PACKED_BLOCK_SCHEMA
    )
    starts = matching_spans(
        anchor_matcher, probes, block_words - min_words, 1, "starts"
    )

    digest_matcher = KeyMatcher(POSITION_DTYPE, 16, n_slices)
    candidates = (
        join_array_column(texts, "key", starts, "starts")
        .filter(size("starts") > 0)
        .sortWithinPartitions("key")
    )
    extensions = candidates.mapInArrow(
        partial(_extend_hits, digest_matcher, min_words), PACKED_BLOCK_SCHEMA
    )
    with_repeats = join_array_column(
        docs,
        key_col,
        matching_spans(digest_matcher, extensions, 0, min_words, "repeats"),
        "repeats",
    )

    result_col = unique_column_name(with_repeats, "cut")
    remove_repeats_udf = arrow_udf(_cut, "text binary, n_words long, n_removed long")
    output_cols = {
        "text": col(result_col)["text"].cast("string"),
        "n_words": col(result_col)["n_words"],
        "n_removed": col(result_col)["n_removed"],
    }
    return (
        with_repeats.withColumn(result_col, remove_repeats_udf(utf8_bytes(), "repeats"))
        .withColumns(output_cols)
        .drop(key_col, result_col)
    )


def _build_probe_entries(
    matcher: KeyMatcher, block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed rolling-hash entries for every word position, marking block-aligned windows as indexed."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
            texts = batch["text"][chunk].to_pylist()
            hashes = [
                rolling_hashes(word_hashes(text.split()), block_words) for text in texts
            ]
            positions = build_positions(
                batch["key"][chunk],
                [np.arange(len(doc_hashes)) for doc_hashes in hashes],
            )
            yield matcher.parcels(
                np.concatenate(hashes)[:, None],
                positions,
                indexed=positions["number"] % block_words == 0,
            )


def _extend_hits(
    matcher: KeyMatcher, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed digest entries for every window of ``min_words`` words that contains an anchor hit."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
            digests, starts_per_doc = [], []
            for text, spans in zip(
                batch["text"][chunk].to_pylist(),
                batch["starts"][chunk].to_pylist(),
                strict=True,
            ):
                normalized_text = b" ".join(text.split())
                word_starts, word_ends = _word_bounds(normalized_text)
                span_starts, span_ends = _span_bounds(spans).clip(
                    0, max(len(word_starts) - min_words + 1, 0)
                )
                window_starts = expand_ranges(span_starts, span_ends - span_starts)
                windows = map(
                    slice,
                    word_starts[window_starts].tolist(),
                    word_ends[window_starts + min_words - 1].tolist(),
                )
                digests.append(
                    b"".join(
                        map(
                            xxhash.xxh3_128_digest,
                            map(normalized_text.__getitem__, windows),
                        )
                    )
                )
                starts_per_doc.append(window_starts)
            keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
            yield matcher.parcels(
                keys, build_positions(batch["key"][chunk], starts_per_doc)
            )


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    result_type = pa.struct(
        {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    for texts, repeats in batches:
        for chunk in chunk_slices(texts, _CHUNK_BYTES):
            yield pa.array(
                map(
                    _remove_spans, texts[chunk].to_pylist(), repeats[chunk].to_pylist()
                ),
                result_type,
            )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """Remove the words in ``spans`` and their trailing whitespace.

    Return the remaining text, the original word count and the number of words removed.
    """
    word_starts, _ = _word_bounds(text)
    if not spans:
        return text, len(word_starts), 0
    span_starts, span_ends = _span_bounds(spans)
    byte_offsets = np.append(word_starts, len(text))
    retained_slices = map(
        slice, [0, *byte_offsets[span_ends]], [*byte_offsets[span_starts], len(text)]
    )
    return (
        b"".join(text[part] for part in retained_slices),
        len(word_starts),
        int((span_ends - span_starts).sum()),
    )


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    is_whitespace = (raw == ord(" ")) | (raw >= ord("\t")) & (raw <= ord("\r"))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2], boundaries[1::2]


def _span_bounds(spans: list[dict]) -> np.ndarray:
    return np.array([(span["start"], span["end"]) for span in spans]).T
