"""Weak supervision for text quality: heuristic labellers and a label model that estimates their accuracies.

No ground-truth labels are needed. The labellers overlap, so expectation-maximisation (EM) can estimate
their accuracies from their agreements and conflicts across the corpus.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buscadence.llm.arrays import rolling_hashes, run_starts, word_hashes
from buscadence.llm.documents import map_texts

GOOD, JUNK = 1, -1
# Each labeller either fires or abstains, so at most 2 ** MAX_LABELLERS vote patterns are collected to the driver.
MAX_LABELLERS = 16
# Ratio features are unreliable on shorter texts, so all labellers abstain.
MIN_WORDS = 12

# Per-class pseudocounts for the prior that a labeller fires more often on the class it votes for.
_PRIOR_FIRES_RIGHTLY = 1.0
_PRIOR_FIRES_WRONGLY = 0.1
_PRIOR_TEXTS = 2.0
_MAX_STEPS, _TOLERANCE = 500, 1e-9
# Word shapes map uppercase letters to 'A', digits to '0', and lowercase letters and non-ASCII bytes to 'a'.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_PROSE_CHARACTERS = b"Aa0.,;:?'\"()-" + string.whitespace.encode()


@dataclass(frozen=True)
class TextProfile:
    """Document-level text features. Ratios are computed over non-whitespace characters, words or lines."""

    n_words: int
    words: np.ndarray
    word_counts: np.ndarray
    shapes: Counter[bytes]
    letters: float
    capitals: float
    symbols: float
    sentence_ends: float
    short_words: float
    top_word: float
    variety: float
    repeated_phrases: float
    repeated_lines: float

    @classmethod
    def of(cls, text: bytes) -> TextProfile:
        hashes = word_hashes(text.lower().split())
        shape = text.translate(_WORD_SHAPE_TABLE)
        unique_hashes, word_counts = np.unique(hashes, return_counts=True)
        trigram_hashes = np.sort(rolling_hashes(hashes, 3))
        lines = [line for line in map(bytes.strip, text.splitlines()) if line]
        shape_counts = Counter(shape.split())
        n_words = max(len(hashes), 1)
        n_visible = max(len(shape.translate(None, string.whitespace.encode())), 1)
        n_uppercase = shape.count(b"A")
        n_letters = shape.count(b"A") + shape.count(b"a")
        return cls(
            n_words=len(hashes),
            words=unique_hashes,
            word_counts=word_counts,
            shapes=shape_counts,
            letters=n_letters / n_visible,
            capitals=n_uppercase / max(n_letters, 1),
            symbols=len(shape.translate(None, _PROSE_CHARACTERS)) / n_visible,
            sentence_ends=sum(
                count for word, count in shape_counts.items() if word[-1] in b".!?"
            )
            / n_words,
            short_words=(
                shape_counts[b"a"] + shape_counts[b"aa"] + shape_counts[b"aaa"]
            )
            / n_words,
            top_word=int(word_counts.max(initial=0)) / n_words,
            variety=math.log1p(len(unique_hashes)) / math.log1p(n_words),
            repeated_phrases=(len(trigram_hashes) - len(run_starts(trigram_hashes)))
            / n_words,
            repeated_lines=(len(lines) - len(set(lines))) / max(len(lines), 1),
        )


@dataclass(frozen=True)
class Labeller:
    """A labelling function that emits ``vote`` when its ``fires`` predicate is true and abstains otherwise."""

    name: str
    vote: int
    fires: Callable[[TextProfile], bool]


LABELLERS = (
    Labeller("few_letters", JUNK, lambda p: p.letters < 0.75),
    Labeller("many_symbols", JUNK, lambda p: p.symbols > 0.06),
    Labeller("shouting", JUNK, lambda p: p.capitals > 0.5),
    Labeller("dominant_word", JUNK, lambda p: p.top_word > 0.25),
    Labeller("poor_vocabulary", JUNK, lambda p: p.variety < 0.75),
    Labeller("repeated_phrases", JUNK, lambda p: p.repeated_phrases > 0.4),
    Labeller("repeated_lines", JUNK, lambda p: p.repeated_lines > 0.4),
    Labeller(
        "no_sentences",
        JUNK,
        lambda p: p.n_words >= 50 and not 0.01 < p.sentence_ends < 0.45,
    ),
    Labeller("keyword_list", JUNK, lambda p: p.n_words >= 50 and p.short_words < 0.08),
    Labeller(
        "plain_prose",
        GOOD,
        lambda p: p.letters > 0.85
        and p.capitals < 0.2
        and p.symbols < 0.03
        and p.repeated_phrases < 0.25,
    ),
    Labeller(
        "varied_sentences",
        GOOD,
        lambda p: 0.02 < p.sentence_ends < 0.3
        and p.top_word < 0.2
        and p.symbols < 0.05
        and p.variety > 0.88,
    ),
    Labeller(
        "function_words",
        GOOD,
        lambda p: 0.2 < p.short_words < 0.7 and p.repeated_phrases < 0.25,
    ),
)


def labeller_bitmask(labellers: Sequence[Labeller], profile: TextProfile) -> int:
    """Return a bitmask of the labellers that fire on a text."""
    if profile.n_words < MIN_WORDS:
        return 0
    return sum(
        1 << bit for bit, labeller in enumerate(labellers) if labeller.fires(profile)
    )


@dataclass(frozen=True)
class LabelModel:
    """Label model with per-labeller firing rates for the good and junk classes (Dawid and Skene, 1979)."""

    labellers: Sequence[Labeller]
    rates_on_good: np.ndarray
    rates_on_junk: np.ndarray
    good_share: float

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller when it fires."""
        joint_good = self.good_share * self.rates_on_good
        joint_junk = (1 - self.good_share) * self.rates_on_junk
        return np.where(_junk_vote_mask(self.labellers), joint_junk, joint_good) / (
            joint_good + joint_junk
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each vote pattern from :func:`labeller_bitmask`.

        Texts with no junk votes get probability 1. Otherwise EM would split even a clean corpus into two classes.
        """
        fired_mask = _unpack_patterns(self.labellers, patterns)
        p_good = self.rates_on_good
        p_junk = self.rates_on_junk
        log_ratio = np.where(
            fired_mask, np.log(p_good / p_junk), np.log((1 - p_good) / (1 - p_junk))
        ).sum(axis=1)
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return np.where(
            (fired_mask & _junk_vote_mask(self.labellers)).any(axis=1),
            sigmoid(prior_log_odds + log_ratio),
            1.0,
        )


def fit_label_model(
    docs_df: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Fit the label model on vote pattern counts, aggregated over all rows in a single pass."""
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers")
    pattern = map_texts(
        lambda texts: pa.array(
            [labeller_bitmask(labellers, TextProfile.of(text)) for text in texts]
        ),
        "long",
    )
    pattern_counts = (
        docs_df.select(pattern.alias("pattern"))
        .groupBy("pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    return fit_em(
        labellers,
        pattern_counts["pattern"].to_numpy(),
        pattern_counts["count"].to_numpy(),
    )


def fit_em(
    labellers: Sequence[Labeller], patterns: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model with EM, starting from each pattern's fraction of good votes."""
    fired_mask = _unpack_patterns(labellers, patterns)
    junk_mask = _junk_vote_mask(labellers)

    def fit_rates(class_counts: np.ndarray, votes_for_class: np.ndarray) -> np.ndarray:
        pseudocounts = np.where(
            votes_for_class, _PRIOR_FIRES_RIGHTLY, _PRIOR_FIRES_WRONGLY
        )
        return (class_counts @ fired_mask + pseudocounts) / (
            class_counts.sum() + _PRIOR_TEXTS
        )

    posterior = 1 - (fired_mask & junk_mask).sum(axis=1) / np.maximum(
        fired_mask.sum(axis=1), 1
    )
    for _ in range(_MAX_STEPS):
        n_good = counts * posterior
        good_prior = (n_good.sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            labellers,
            fit_rates(n_good, ~junk_mask),
            fit_rates(counts - n_good, junk_mask),
            good_prior,
        )
        prev_posterior = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _unpack_patterns(labellers: Sequence[Labeller], patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(labellers)) & 1).astype(bool)


def _junk_vote_mask(labellers: Sequence[Labeller]) -> np.ndarray:
    return np.array([labeller.vote == JUNK for labeller in labellers], bool)
