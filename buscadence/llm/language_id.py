"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buscadence.llm.arrays import character_ngrams, chunk_slices, run_starts
from buscadence.llm.documents import map_texts, unique_column_name, utf8_bytes

UNDETERMINED = "und"
# Limit on languages times buckets. Caps the matrix collected in training and broadcast for scoring at 128 MB.
MAX_MODEL_CELLS = 1 << 25


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that counts the character n-grams of lowercased texts in ``2 ** bits`` buckets."""

    orders: tuple[int, ...] = (1, 2, 3)
    bits: int = 17

    def sparse_counts(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse (text index, bucket, count) blocks, sorted by text, that sum to the count matrix."""
        cell_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << self.bits)
        )
        for text_indices, hashes in character_ngrams(
            [f" {text.lower()} " for text in texts], self.orders
        ):
            cells = np.sort(
                text_indices.astype(cell_dtype) << self.bits
                | hashes >> (32 - self.bits)
            )
            starts = run_starts(cells)
            unique_cells = cells[starts].astype(np.int64)
            yield unique_cells >> self.bits, unique_cells & (
                (1 << self.bits) - 1
            ), np.diff(starts, append=len(cells))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher


def fit_language_model(
    train_df: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on each full ``text`` and its ``lang`` label, with additive ``smoothing`` of the counts.

    Rows with a null label or no letters are skipped, and duplicate rows are counted each time.
    If no rows remain, the model has no languages. Other columns are never read.
    """
    valid_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    examples = valid_df.select(col("lang").cast("string"), utf8_bytes().alias("text"))
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    label_counts = (
        examples.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need a hasher with fewer bits"
        )
    languages = [row["lang"] for row in label_counts]
    n_documents = np.array([row["count"] for row in label_counts])

    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, languages, hasher), "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << hasher.bits), smoothing, np.float64)
    counts.reshape(-1)[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        np.log(n_documents / n_documents.sum()),
        np.log(counts, dtype=np.float32),
        hasher,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Each row is scored independently, using only its text.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = model.languages
    log_priors = model.log_priors
    hasher = model.hasher

    def predict(texts: list[bytes]) -> pa.Array:
        return _predict(
            LanguageModel(languages, log_priors, broadcast_log_probs.value, hasher),
            _decode_texts(texts),
        )

    pred_col = unique_column_name(docs, "guess")
    predictions = docs.withColumn(
        pred_col, map_texts(predict, "lang_pred string, score double")
    )
    return predictions.withColumns(
        {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def _count_ngrams(
    languages: list[str], hasher: NgramHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition, keyed by cell of the flattened language-by-bucket matrix."""
    totals = np.zeros(len(languages) << hasher.bits, np.int64)
    for batch in batches:
        lang_offsets = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
            << hasher.bits
        )
        for chunk in chunk_slices(batch["text"], 1 << 18):
            for text_indices, buckets, counts in hasher.sparse_counts(
                _decode_texts(batch["text"][chunk].to_pylist())
            ):
                np.add.at(totals, lang_offsets[chunk][text_indices] + buckets, counts)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "n": totals[cells]})


def _predict(model: LanguageModel, texts: list[str]) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        log_joint = np.tile(model.log_priors[:, None], len(texts))
        for text_indices, buckets, counts in model.hasher.sparse_counts(texts):
            starts = run_starts(text_indices)
            for lang_log_joint, log_probabilities in zip(
                log_joint, model.log_probabilities, strict=True
            ):
                lang_log_joint[text_indices[starts]] += np.add.reduceat(
                    log_probabilities[buckets] * counts, starts
                )
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        labels[has_letters] = np.array(model.languages, object)[
            log_joint.argmax(axis=0)
        ][has_letters]
        scores[has_letters] = (
            1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letters]
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]
