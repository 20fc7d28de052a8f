import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from buscadence.llm import queries, queries_sql
from buscadence.llm.parcels import KeyMatcher
from buscadence.llm.substring_dedup import remove_repeated_substrings
from buscadence.operators import joins
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_same_rows, configured


def brute_force_dedup(rows, size):
    words_by_doc = [(text or "").encode().split() for _, text in rows]
    windows_by_doc = [
        [
            b" ".join(words[start : start + size])
            for start in range(len(words) - size + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for (doc_id, _), words, windows in zip(
        rows, words_by_doc, windows_by_doc, strict=True
    ):
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(size)
        }
        yield doc_id, len(words), len(removed), b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, size):
    # Use one document per Arrow batch so cross-document duplicates cannot be detected before the shuffle.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        results = remove_repeated_substrings(
            corpus.with_conflicting_columns(corpus.table(spark, rows)), size
        ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(row.text.encode().split()))
        for row in results
    ]
    assert_same_rows(actual, brute_force_dedup(rows, size))
    corpus.assert_conflicting_columns_preserved(results)


def test_detects_minimum_length_repeats_at_every_alignment(spark):
    rows = [
        (
            100 * length + 2 * offset + copy,
            " ".join(
                [*corpus.words(f"{length} {offset} {copy}", offset + 7 * copy), passage]
            ),
        )
        for length in (34, 35, 36)
        for offset in range(19)
        for passage in [corpus.text(f"passage {length} {offset}", length)]
        for copy in (0, 1)
    ]
    intra_doc_repeats = [
        (1, "echo " * 35),
        (2, "again " * 36),
        (3, f"{corpus.text(3, 40)} and {corpus.text(3, 40)}"),
    ]
    assert_matches_brute_force(
        spark, [*rows, *intra_doc_repeats, *corpus.make_edge_case_rows()], 35
    )


@pytest.mark.parametrize("size", [1, 8, 9])
def test_removes_overlapping_repeats_without_broadcast_joins(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    with mock.patch.object(joins, "MAX_BROADCAST_KEYS", -1):
        assert_matches_brute_force(spark, [*rows, (80, "unique")], size)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = corpus.table(
        spark, [(1, "Title\n\na b\tc d e  Rest of\nit"), (2, "a b c d e")], 1
    )
    rows = (
        remove_repeated_substrings(docs, 3)
        .orderBy("doc_id")
        .select("text", "repeats")
        .collect()
    )
    assert rows == [("Title\n\nRest of\nit", [(1, 6)]), ("", [(0, 5)])]


def test_hot_key_is_distributed_across_slices():
    matcher = KeyMatcher(np.dtype("i8"), 4, 20)
    blocks = matcher.parcels(np.full((100_000, 1), 7, np.uint64), np.arange(100_000))
    record_counts = [
        len(block) // matcher.layout.itemsize for block in blocks["parcel"].to_pylist()
    ]
    assert sum(record_counts) == 100_000 and max(record_counts) < 10_000


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(corpus.table(spark, [])).collect() == []


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir), queries_sql.SUBSTRING_DEDUP, data_dir
    )
