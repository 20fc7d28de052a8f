"""Weakly supervised quality classifier: logistic regression on hashed features, trained on posterior labels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, row_number

from buscadence.llm.arrays import word_hashes
from buscadence.llm.documents import (
    map_texts,
    text_hash,
    unique_column_name,
    utf8_bytes,
)
from buscadence.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    TextProfile,
    labeller_bitmask,
    fit_label_model,
    sigmoid,
)

_BUCKET_BITS = 18
_TEXTS_PER_SHARD = 2_500
_EPOCHS, _FIRST_STEP = 8, 0.5
# Smoothing term added to the word count, so features of very short texts carry little weight relative to the bias.
_DAMPING_WORDS = 10


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_texts: int = 20_000,
) -> QualityModel:
    """Fit a label model for ``labellers`` on all rows, then train logistic regression on its posterior labels.

    Training uses at most ``max_training_texts`` distinct, untruncated texts. Sampling is hash-based, so it is
    independent of duplicates and partitioning. The sample is split into shards that are trained in parallel,
    and their weights are averaged. If the sample contains no words, all weights are zero.
    """
    if max_training_texts < 1:
        raise ValueError("max_training_texts must be positive")
    label_model = fit_label_model(docs, labellers)

    texts = docs.select(text_hash().alias("draw"), utf8_bytes().alias("text"))
    n_texts = max(texts.agg(approx_count_distinct("draw")).first()[0], 1)
    n_shards = math.ceil(min(n_texts, max_training_texts) / _TEXTS_PER_SHARD)
    sampled_texts = texts.filter(
        col("draw") / 2.0**64 + 0.5 <= max_training_texts / n_texts
    ).distinct()
    training_set = (
        sampled_texts.withColumn("shard", pmod("draw", lit(n_shards)))
        .withColumn(
            "place", row_number().over(Window.partitionBy("shard").orderBy("draw"))
        )
        .filter(col("place") <= max_training_texts // n_shards)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = _fit_sgd(label_model, shard.sort_by("place")["text"])
        nonzero_buckets = np.flatnonzero(weights)
        return pa.table({"bucket": nonzero_buckets, "weight": weights[nonzero_buckets]})

    shard_weights = training_set.groupBy("shard").applyInArrow(
        train_shard, "bucket long, weight double"
    )
    weight_sums = (
        shard_weights.groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    weights[weight_sums["bucket"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "quality_score"
) -> DataFrame:
    """Add ``output_col`` with the probability that the full ``text`` is high quality.

    Null, empty and whitespace-only texts score 0. A score depends only on the row's text, so duplicate
    rows get the same score.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_text(text: bytes) -> float:
        profile = TextProfile.of(text)
        buckets, values = _extract_features(profile)
        return sigmoid(weights.value[buckets] @ values) if profile.n_words else 0.0

    return docs.withColumn(
        output_col,
        map_texts(
            lambda texts: pa.array(map(score_text, texts), pa.float64()), "double"
        ),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def _extract_features(profile: TextProfile) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets and feature values for words, word shapes, repetition levels and a bias term.

    Words and word shapes are weighted by the square root of their relative frequency.
    """
    smoothed_length = profile.n_words + _DAMPING_WORDS
    repetition_ratios = (
        profile.top_word,
        profile.repeated_phrases,
        profile.repeated_lines,
    )
    repetition_levels = [
        b"repetition %d over %d" % (metric_index, tenths)
        for metric_index, ratio in enumerate(repetition_ratios)
        for tenths in range(int(10 * ratio * profile.n_words / smoothed_length))
    ]
    feature_hashes = word_hashes(
        [
            *(b"shape " + shape for shape in profile.shapes),
            *repetition_levels,
            b"every text",
        ]
    )
    counts = np.concatenate(
        [
            profile.word_counts,
            list(profile.shapes.values()),
            [smoothed_length] * (len(repetition_levels) + 1),
        ]
    )
    buckets = np.concatenate([profile.words, feature_hashes]) >> (64 - _BUCKET_BITS)
    return buckets.astype(np.int64), np.sqrt(counts / smoothed_length)


def _fit_sgd(label_model: LabelModel, texts: pa.ChunkedArray) -> np.ndarray:
    """Fit weights to the posterior labels by stochastic gradient descent on the logistic loss."""
    examples, bitmasks = [], []
    for text in texts:
        profile = TextProfile.of(text.as_py())
        if profile.n_words:
            examples.append(_extract_features(profile))
            bitmasks.append(labeller_bitmask(label_model.labellers, profile))
    labels = label_model.posterior(np.array(bitmasks, np.int64))

    weights = np.zeros(1 << _BUCKET_BITS)
    for epoch in range(1, _EPOCHS + 1):
        for (buckets, values), label in zip(examples, labels, strict=True):
            error = label - sigmoid(weights[buckets] @ values)
            np.add.at(weights, buckets, _FIRST_STEP / math.sqrt(epoch) * error * values)
    return weights
