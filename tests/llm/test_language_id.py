import zlib
from collections import Counter

import numpy as np
import pytest

from buscadence.llm import queries
from buscadence.llm.arrays import character_ngrams
from buscadence.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_language,
)
from buscadence.sources.tables import read_table
from tests.llm import corpus

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages, plus rows that training should ignore (null label, null text, no letters).
EXAMPLES = [
    ("abab baba ab", "ab"),
    ("Bab aab", "ab"),
    ("cdcd dcb cc", "cd"),
    ("zzz", None),
    (None, "xx"),
    ("12", "xx"),
]


def count_char_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    model = fit_language_model(spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA))
    assert model.languages == ["ab", "cd"]
    ngram_counts = [
        sum(
            (count_char_ngrams(text) for text, lang in EXAMPLES if lang == name),
            Counter(),
        )
        for name in model.languages
    ]

    for row in identify_language(
        corpus.table(spark, list(enumerate(["b", "ad", "CB", "q", "a c"]))), model
    ).collect():
        joint = np.array([2 / 3, 1 / 3])
        for ngram in count_char_ngrams(row.text).elements():
            joint *= [
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**model.hasher.bits)
                for counts in ngram_counts
            ]
        assert row.lang_pred == model.languages[joint.argmax()]
        assert row.score == pytest.approx(joint.max() / joint.sum(), abs=1e-4)


def test_blocks_cover_each_ngram_of_long_texts_exactly_once():
    texts = ["", "a", corpus.text(1, 30_000), "é😀" * 40_000, "xyz"]
    hash_counts = [Counter() for _ in texts]
    for text_indices, hashes in character_ngrams(texts, [3]):
        for text_index, ngram_hash in zip(
            text_indices.tolist(), hashes.tolist(), strict=True
        ):
            hash_counts[text_index][ngram_hash] += 1
    for text, counts in zip(texts, hash_counts, strict=True):
        assert sorted(counts.values()) == sorted(
            Counter(text[i : i + 3] for i in range(len(text) - 2)).values()
        )


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark):
    rows = [
        (1, "ab " * 30_000 + "cd " * 90_000),
        (2, "12 ² !"),
        *corpus.make_edge_case_rows(),
    ]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    results = identify_language(
        docs, fit_language_model(spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA))
    ).collect()
    assert len(results) == len(rows) and results[0].lang_pred == "cd"
    assert {row.doc_id for row in results if row.lang_pred == "und"} == {
        2,
        9001,
        9002,
        9003,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in results
    )
    corpus.assert_conflicting_columns_preserved(results)


def test_handles_ties_and_empty_tables(spark):
    docs = corpus.table(spark, [(1, "same")])
    tied_model = fit_language_model(
        spark.createDataFrame([("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    untrained_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_language(docs, tied_model).collect() == [(1, "same", "a", 0.5)]
    assert identify_language(docs, untrained_model).collect() == [
        (1, "same", "und", 0.0)
    ]
    assert identify_language(corpus.table(spark, []), tied_model).collect() == []


def test_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        fit_language_model(
            spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA), NgramHasher(bits=25)
        )


def test_held_out_accuracy(spark, data_dir):
    rows = (
        queries.language_id(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
