import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from buscadence.llm import queries
from buscadence.llm.simhash_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    shard_masks,
)
from buscadence.sources.tables import read_table
from tests.llm import corpus
from tests.support import assert_same_rows

ROWS = [
    *(
        (
            number,
            corpus.replace_random_words(
                corpus.text(number % 3, 300), number, 1 + number % 4
            ),
        )
        for number in range(240)
    ),
    *((number, corpus.text(number, 20)) for number in range(240, 400)),
    (400, "Two\tWORDS"),
    (401, " two words\n"),
    *corpus.make_edge_case_rows(),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_dedup(rows, radius=3):
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    labels = corpus.label_connected_components(len(rows), edges)
    ids_by_label = defaultdict(set)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        ids_by_label[label] |= {doc_id} - {None}
    return [
        (doc_id, fingerprints[i], min(ids_by_label[labels[i]], default=None))
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "radius, layout",
    [(3, {}), (3, {"tile_size": 5, "shard_size": 4}), (6, {"shard_size": 9})],
)
def test_connected_components_match_brute_force(spark, radius, layout):
    rows = find_near_duplicates(
        corpus.with_conflicting_columns(corpus.table(spark, ROWS)),
        radius=radius,
        **layout,
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert_same_rows(actual, brute_force_dedup(ROWS, radius))


@pytest.mark.parametrize("wanted_shards", [0, 3, 100, 1e5, 1e9])
@pytest.mark.parametrize("radius", [0, 3, 7, 63])
def test_fingerprints_within_radius_share_a_shard(wanted_shards, radius):
    masks = shard_masks(wanted_shards, radius)
    rng = random.Random(7)
    used_bits = [bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)]
    for _ in range(500):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(used_bits, min(radius, len(used_bits)))
        )
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_keeps_one_row_per_component(spark):
    docs = corpus.with_conflicting_columns(corpus.table(spark, ROWS))
    rows = drop_near_duplicates(docs).collect()
    expected = {
        (doc_id, simhash)
        for doc_id, simhash, component_id in brute_force_dedup(ROWS)
        if doc_id == component_id
    }
    assert_same_rows(
        [(row.doc_id, reference_simhash(row.text)) for row in rows], expected
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{simhash:016x}", component_id, doc_id == component_id)
        for doc_id, simhash, component_id in brute_force_dedup(rows)
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, data_dir).collect(), expected)
