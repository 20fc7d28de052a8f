import numpy as np
import pytest

from buscadence.llm import queries
from buscadence.llm.quality import drop_low_quality, fit_quality_model, score_quality
from buscadence.llm.weak_labels import GOOD, JUNK, LABELLERS, Labeller, fit_em
from buscadence.sources.tables import read_table
from tests.llm import corpus


def make_spam(seed):
    """Generate one of five kinds of synthetic spam, selected by the seed."""
    words = corpus.words(seed, 120)
    variants = (
        " | ".join(words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(words[:1] * 120),
        "\n".join([corpus.prose(seed, 11)] * 12),
    )
    return variants[seed % len(variants)]


def make_mixed_quality_docs(ids):
    return [
        (
            doc_id,
            (
                make_spam(doc_id)
                if doc_id % 4 == 0
                else corpus.prose(doc_id, 40 + doc_id % 200)
            ),
        )
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        corpus.with_conflicting_columns(
            corpus.table(
                spark,
                make_mixed_quality_docs(range(300)) + corpus.make_edge_case_rows(),
            )
        )
    )


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(3)
    votes = np.array([GOOD, JUNK] * 3)
    accuracies = np.array([0.95, 0.95, 0.8, 0.8, 0.6, 0.6])
    true_labels = rng.choice([GOOD, JUNK], 50_000)[:, None]
    noisy_labels = np.where(
        rng.random((len(true_labels), 6)) < accuracies, true_labels, -true_labels
    )
    patterns, counts = np.unique(
        (noisy_labels == votes) @ (1 << np.arange(6)), return_counts=True
    )
    label_model = fit_em(
        [Labeller("simulated", vote, bool) for vote in votes], patterns, counts
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert label_model.good_share == pytest.approx(0.5, abs=0.02)


def test_drops_spam_and_keeps_prose_on_unseen_documents(spark, model):
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, make_mixed_quality_docs(range(1000, 1200)))
    )
    filtered = drop_low_quality(docs, model)
    rows = filtered.collect()
    assert filtered.dtypes == docs.dtypes
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in range(1000, 1200) if doc_id % 4
    }
    corpus.assert_conflicting_columns_preserved(rows)


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, model):
    rows = [
        (1, corpus.prose(1, 3_000) + " SPAM!!" * 50_000),
        *corpus.make_edge_case_rows(),
    ]
    results = score_quality(corpus.table(spark, rows), model).collect()
    scores = {row.doc_id: row.quality_score for row in results}
    assert len(results) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[9001] == scores[9002] == scores[9003] == 0
    assert scores[1] < 0.5 < min(scores[9006], scores[9008], scores[None])


def test_noisy_labeller_gets_low_estimated_accuracy(spark):
    noisy_labeller = Labeller(
        "careless", JUNK, lambda profile: profile.n_words % 3 == 1
    )
    label_model = fit_quality_model(
        corpus.table(spark, make_mixed_quality_docs(range(300))),
        [*LABELLERS, noisy_labeller],
    ).label_model
    assert label_model.accuracies[-1] < 0.5 < label_model.accuracies[:-1].min()


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = corpus.table(
        spark, [(doc_id, corpus.prose(doc_id, 1 + doc_id)) for doc_id in range(200)]
    )
    assert drop_low_quality(docs, fit_quality_model(docs)).count() == 200


def test_training_sample_is_independent_of_partitioning_and_row_order(spark):
    rows = make_mixed_quality_docs(range(200))
    layouts = corpus.table(spark, rows, 1), corpus.table(spark, rows[::-1], 5)
    first_weights, second_weights = (
        fit_quality_model(docs, max_training_texts=80).weights for docs in layouts
    )
    assert first_weights.any() and np.array_equal(first_weights, second_weights)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_training_data(spark, rows):
    docs = corpus.table(spark, rows)
    assert drop_low_quality(docs, fit_quality_model(docs)).collect() == []


def test_accuracy_against_held_out_labels(spark, data_dir):
    rows = (
        queries.quality_classifier(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.98
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1
