from unittest import mock

import numpy as np
import pytest

from buscadence.llm import decontamination, queries
from buscadence.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    normalized_words,
    weighted_jaccard,
)
from buscadence.llm.hamming import HammingIndex, voting_hash_count, window_fingerprints
from buscadence.sources.tables import read_table
from tests.llm import corpus

ITEM_SCHEMA = "item_id long, text string"
# Synthetic benchmark items.
ITEMS = [
    (number, corpus.text(f"item {number}", 5 + 4 * number)) for number in range(30)
]


def embed_passage(passage, seed):
    return f"{corpus.text(seed, 40)} {passage} {corpus.text(-seed - 1.5, 25)}"


def collect_leaked_items(spark, rows, items):
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    results = find_contamination(
        docs, spark.createDataFrame(items, ITEM_SCHEMA)
    ).collect()
    assert len(results) == len(rows)
    corpus.assert_conflicting_columns_preserved(results)
    return {
        row.doc_id: [tuple(leak) for leak in row.leaks] for row in results if row.leaks
    }


@pytest.mark.parametrize("largest", [1, 2, 7, 8, 70])
def test_window_fingerprints_use_bitwise_majority_and_break_ties_against_last_hash(
    largest,
):
    hashes = np.random.default_rng(1).integers(0, 2**64, 200, np.uint64)
    hashes[100:] = hashes[100]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    fingerprints = dict(window_fingerprints(hashes, largest))
    for size in range(1, largest + 1):
        windows = [
            bits[start : start + size] for start in range(len(hashes) - size + 1)
        ]
        majorities = [
            2 * window.sum(axis=0) + 0.5 - window[-1] > size for window in windows
        ]
        assert np.array_equal(
            fingerprints[voting_hash_count(size)][: len(windows)],
            np.packbits(majorities).view(np.uint64),
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 11, 15])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(2)
    indexed = rng.integers(0, 2**64, 150, np.uint64).repeat(2)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 3).view(
        np.uint64
    )
    probes = rng.choice(indexed, 3000) ^ noise
    matches = np.transpose(HammingIndex.build(indexed, radius).search(probes)).tolist()
    assert (
        matches
        and sorted(matches)
        == np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius).tolist()
    )


def test_jaccard_weights_shingles_by_length_and_frequency():
    assert weighted_jaccard(b"a b a b ccc".split(), b"a b ccc d".split(), 2) == (
        3 + 5
    ) / (6 + 3 + 5 + 5)


@pytest.mark.parametrize("max_part_items", [12, 5_000])
def test_detects_copies_ignoring_case_and_punctuation(spark, max_part_items):
    rows = [
        (item_id, embed_passage(f"“{text.upper().replace(' ', ', ')}”", item_id))
        for item_id, text in ITEMS
    ]
    rows += [
        (100, corpus.text("long", 50_000) + f" {ITEMS[3][1]}\n{ITEMS[9][1]}"),
        *corpus.make_edge_case_rows(),
    ]
    edge_case_items = [
        ITEMS[0],
        (50, None),
        (51, ""),
        (52, "One"),
        (None, corpus.prose("lowest id", 50)),
    ]
    with mock.patch.object(decontamination, "MAX_PART_ITEMS", max_part_items):
        actual = collect_leaked_items(spark, rows, ITEMS + edge_case_items)
    assert actual.pop(100) == [(3, 50_000, 1.0), (9, 50_017, 1.0)] and actual.pop(
        -(2**63)
    ) == [(None, 0, 1.0)]
    assert actual == {item_id: [(item_id, 40, 1.0)] for item_id, _ in ITEMS}


def test_edited_copy_recall_against_brute_force_window_scan(spark):
    rows, expected = [], {}
    for doc_id in range(150):
        item = ITEMS[10 + doc_id % 20][1]
        rows.append(
            (
                doc_id,
                embed_passage(
                    corpus.replace_random_words(item, doc_id, 1 + doc_id % 3), doc_id
                ),
            )
        )
        words, item_words = (
            normalized_words(rows[-1][1].encode()),
            item.encode().split(),
        )
        best = max(
            weighted_jaccard(words[start : start + len(item_words)], item_words, 5)
            for start in range(66)
        )
        if best >= 0.8:
            expected[doc_id] = best
    actual = {
        doc_id: leaks[0][2]
        for doc_id, leaks in collect_leaked_items(spark, rows, ITEMS).items()
    }
    assert 30 < len(expected) < 120 and len(actual) >= 0.95 * len(expected)
    assert all(
        0.8 <= similarity <= expected[doc_id] for doc_id, similarity in actual.items()
    )


def test_windows_do_not_cross_document_boundaries(spark):
    words = ITEMS[29][1].split()
    rows = [
        (1, " ".join(words[:60])),
        (2, " ".join(words[60:])),
        (3, " ".join(words[2:-2])),
        (4, corpus.text(4, 200)),
    ]
    results = find_contamination(
        corpus.table(spark, rows, 1), spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    ).collect()
    assert [row.doc_id for row in results if row.leaks] == [3]


def test_handles_empty_documents_or_benchmark(spark):
    docs = corpus.table(spark, [(1, ITEMS[5][1])])
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert drop_contaminated(docs, items.limit(0)).collect() == docs.collect()
    assert (
        drop_contaminated(docs, items).collect()
        == drop_contaminated(corpus.table(spark, []), items).collect()
        == []
    )


def test_query_flags_all_exact_copies_with_few_extra_matches(spark, data_dir):
    def normalize_and_pad(row):
        return b" %b " % b" ".join(normalized_words(row.text.encode()))

    items = [
        normalize_and_pad(row)
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_and_pad(row)
        for row in read_table(spark, data_dir, "documents").collect()
    }
    exact_copy_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = {
        row.doc_id: row
        for row in queries.benchmark_decontamination(spark, data_dir).collect()
    }
    assert results.keys() == texts.keys()
    assert exact_copy_ids and exact_copy_ids == {
        doc_id for doc_id, row in results.items() if row.similarity == 1
    }
    assert sum(row.contaminated for row in results.values()) <= 1.2 * len(
        exact_copy_ids
    )
