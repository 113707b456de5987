"""A quality classifier that needs no hand labels.

Overlapping heuristics vote on every document, a label model learns how accurate each is, and its posterior
probabilities are the soft labels of a logistic regression on hashed features. That scorer also sees the words
themselves, so it can judge documents on which the heuristics abstain. No text is shuffled but the training sample.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import restore_columns, stash_columns, map_text, sample_texts
from playmart.llm.label_model import LabelModel, fit_label_model
from playmart.llm.measures import STOP_WORDS

_NUM_WORD_FEATURES = 2**14
_NUM_SIGNAL_FEATURES = 2**14
# The scorer sees a signal as the steps that it reaches on a scale from 0 to 1.
_SIGNAL_BINS = 16
_EPOCHS = 8
_LEARNING_RATE = 0.3
# Added to the squared gradients, so that a word seen a few times gets little weight.
_ADAGRAD_SMOOTHING = 1.0

_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
_SYMBOLS = b"#*$%&|<>"
_NON_LETTERS = (string.punctuation + string.digits).encode()
_CAPITALS = string.ascii_uppercase.encode()


class Signals(NamedTuple):
    """What the heuristics see of a text. Higher is worse, and None means that the text is too short to tell."""

    symbols: float | None = None
    non_letters: float | None = None
    capitals: float | None = None
    exclamations: float | None = None
    few_stop_words: float | None = None
    repeated_lines: float | None = None
    repeated_phrases: float | None = None
    small_vocabulary: float | None = None


_SIGNALS_TYPE = pa.struct(dict.fromkeys(Signals._fields, pa.float64()))
_EXAMPLE_TYPE = pa.struct({"signals": _SIGNALS_TYPE, "features": pa.list_(pa.int16())})
_SCORE_RESULT_TYPE = pa.struct({"signals": _SIGNALS_TYPE, "score": pa.float64()})


@dataclass(frozen=True)
class Labeller:
    """A heuristic that votes good where one of the :class:`Signals` is low, bad where it is high, and else abstains."""

    signal: str
    good_up_to: float
    bad_from: float

    def vote(self, signals: Column) -> Column:
        """1 for good, -1 for bad, or 0."""
        value = signals[self.signal]
        return (
            F.when(value <= self.good_up_to, 1)
            .when(value >= self.bad_from, -1)
            .otherwise(0)
        )


LABELLERS = (
    Labeller("symbols", 0.02, 0.15),
    Labeller("non_letters", 0.1, 0.25),
    Labeller("capitals", 0.1, 0.35),
    Labeller("exclamations", 0.02, 0.2),
    Labeller("few_stop_words", 0.5, 0.85),
    Labeller("repeated_lines", 0.1, 0.45),
    Labeller("repeated_phrases", 0.15, 0.5),
    Labeller("small_vocabulary", 0.12, 0.25),
)


@dataclass(frozen=True)
class QualityClassifier:
    """The labellers, their estimated accuracies, and the scorer's weight for each hashed feature."""

    labellers: Sequence[Labeller]
    label_model: LabelModel
    weights: np.ndarray

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the labellers' ``weak_label``, the scorer's ``quality_score``, and ``kept`` if that is high enough.

        Every row is scored on its whole text, repeated ones too. A text that is null or has no word scores 0.
        Other columns pass through, null or not, unless a new column has their name.
        """
        weights = self.weights

        def score(text: bytes) -> tuple[Signals, float]:
            signals, features = _featurize(text)
            return signals, (
                _sigmoid(weights[features] @ _compute_feature_values(features))
                if len(features)
                else 0.0
            )

        # As the output of a generator, the score is not computed a second time for a filter on it.
        scored = stash_columns(docs).select(
            "*", F.inline(F.array(map_text(score, _SCORE_RESULT_TYPE)))
        )
        results = {
            "weak_label": self.label_model.posterior(
                _apply_labellers(F.col("signals"), self.labellers)
            ),
            "quality_score": F.col("score"),
            "kept": F.col("score") >= threshold,
        }
        return restore_columns(scored.withColumns(results), docs, list(results))


def fit_classifier(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_rows: int = 5_000,
) -> QualityClassifier:
    """Fit the label model on all documents, and the scorer on at most ``max_training_rows`` distinct texts.

    If there is no word to learn from, every text with a word scores 0.5.
    """
    measured = docs.select(
        map_text(
            lambda text: _compute_signals(text, text.split()), _SIGNALS_TYPE
        ).alias("signals")
    )
    label_model = fit_label_model(
        measured.select(_apply_labellers(F.col("signals"), labellers).alias("votes")),
        len(labellers),
    )

    sample = sample_texts(docs, max_training_rows)
    examples = sample.select(
        F.xxhash64("text").alias("order"),
        map_text(_featurize, _EXAMPLE_TYPE).alias("example"),
    )
    label = label_model.posterior(
        _apply_labellers(F.col("example.signals"), labellers)
    ).alias("label")
    training = (
        examples.select("order", "example.features", label).toArrow().sort_by("order")
    )
    features = [each.values.to_numpy() for each in training["features"]]
    return QualityClassifier(
        labellers, label_model, _fit_weights(features, training["label"].to_pylist())
    )


def _apply_labellers(signals: Column, labellers: Sequence[Labeller]) -> Column:
    return F.array(*(labeller.vote(signals) for labeller in labellers))


def _compute_signals(text: bytes, words: list[bytes]) -> Signals:
    if not words:
        return Signals()

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    n_words = len(words)
    n_bytes = len(text) - count(string.whitespace.encode())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return Signals(
        symbols=count(_SYMBOLS) / n_words,
        non_letters=count(_NON_LETTERS) / n_bytes if n_words >= 20 else None,
        capitals=count(_CAPITALS) / n_bytes if n_bytes >= 10 else None,
        exclamations=text.count(b"!") / n_words,
        few_stop_words=(
            1 - 4 * sum(map(_STOP_WORDS.__contains__, words)) / n_words
            if n_words >= 30
            else None
        ),
        repeated_lines=1 - len(set(lines)) / len(lines) if len(lines) >= 3 else None,
        repeated_phrases=(
            1 - len(set(zip(words, words[1:], words[2:]))) / (n_words - 2)
            if n_words > 3
            else None
        ),
        small_vocabulary=(
            1 - math.log(len(set(words)), n_words) if n_words > 1 else None
        ),
    )


def _featurize(text: bytes) -> tuple[Signals, np.ndarray]:
    """The signals of a text, and its distinct hashed features: the words, and the steps that each signal reaches."""
    words = text.split()
    signals = _compute_signals(text, words)
    steps = [
        _NUM_WORD_FEATURES
        + zlib.crc32(f"{name}:{step}".encode()) % _NUM_SIGNAL_FEATURES
        for name, value in zip(Signals._fields, signals if words else ())
        for step in range(1 + int(_SIGNAL_BINS * min(max(value or 0, 0), 1)))
    ]
    hashed = (
        np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % _NUM_WORD_FEATURES
    )
    present = np.zeros(_NUM_WORD_FEATURES + _NUM_SIGNAL_FEATURES, bool)
    present[hashed] = present[steps] = True
    return signals, np.flatnonzero(present).astype(np.int16)


def _compute_feature_values(features: np.ndarray) -> np.ndarray:
    """A step counts 1. The words form a vector of unit length, so that long texts don't get extreme scores."""
    is_word = features < _NUM_WORD_FEATURES
    return np.where(is_word, max(np.count_nonzero(is_word), 1) ** -0.5, 1.0)


def _fit_weights(examples: Sequence[np.ndarray], labels: Sequence[float]) -> np.ndarray:
    """Minimise the cross-entropy against the soft labels by AdaGrad."""
    weights = np.zeros(_NUM_WORD_FEATURES + _NUM_SIGNAL_FEATURES)
    squares = np.full(len(weights), _ADAGRAD_SMOOTHING)
    for _ in range(_EPOCHS):
        for features, label in zip(examples, labels):
            values = _compute_feature_values(features)
            gradient = (label - _sigmoid(weights[features] @ values)) * values
            squares[features] += gradient**2
            weights[features] += _LEARNING_RATE * gradient / np.sqrt(squares[features])
    return weights


def _sigmoid(margin: float) -> float:
    return (1 + math.tanh(margin / 2)) / 2
