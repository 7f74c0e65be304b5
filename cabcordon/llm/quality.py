"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and a label model converts the votes into probabilities. These train a
linear classifier on hashed features, which can also score texts where the labellers abstain or disagree.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabcordon.llm import ragged
from cabcordon.llm.descent import Adam, sigmoid
from cabcordon.llm.labellers import LABELLERS, LabelModel, RepetitionRatios, votes
from cabcordon.llm.tables import sample_texts
from cabcordon.llm.words import Words, to_strings
from cabcordon.llm.workers import make_batch_udf, iter_slices, sanitise_text

THRESHOLD = 0.5

_NUM_BUCKETS = 1 << 18
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3
_REG_PARAM = 1e-5

# Word shapes keep punctuation and collapse runs of uppercase letters to "A", digits to "0" and other letters to "a".
_WORD_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_WORD_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
_WORD_SHAPE_TABLE[list(string.digits.encode())] = ord("0")
_WORD_SHAPE_TABLE[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")


class _Features(NamedTuple):
    """Hashed feature indices for each distinct word (spelling and shape) and each text (length and repetition)."""

    words: Words
    of_words: np.ndarray
    of_texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = Words.split(texts)
        word_bytes, offsets = ragged.from_binary(words.distinct)
        char_classes = _WORD_SHAPE_TABLE[word_bytes]
        is_run_start = np.diff(char_classes, prepend=np.uint8(0)) != 0
        is_run_start[offsets[:-1]] = True
        word_shapes = ragged.to_binary(
            char_classes[is_run_start], ragged.lengths_to_offsets(is_run_start)[offsets]
        )

        stats = {
            name: 10 * ratio
            for name, ratio in RepetitionRatios.of(words)._asdict().items()
        }
        stats["length"] = np.log2(np.diff(words.offsets) + 1)
        word_features = [
            _hash_features("spelling", words.distinct),
            _hash_features("shape", word_shapes),
        ]
        text_features = [
            _hash_features(name, pa.array(stat.astype(int)).cast(pa.string()))
            for name, stat in stats.items()
        ]
        return cls(words, np.array(word_features), np.array(text_features))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute each text's logit, averaging word features to normalise for text length."""
        word_scores = weights[self.of_words].sum(axis=0)
        return self.words.totals(word_scores) / self._sizes() + weights[
            self.of_texts
        ].sum(axis=0)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        word_gradients = self.words.spread(errors / self._sizes())
        contributions = np.concatenate(
            [*[word_gradients] * len(self.of_words), *[errors] * len(self.of_texts)]
        )
        return np.bincount(
            np.append(self.of_words, self.of_texts), contributions, _NUM_BUCKETS
        )

    def _sizes(self) -> np.ndarray:
        return np.maximum(np.diff(self.words.offsets), 1)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A label model and the weights of the linear classifier trained on its output."""

    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(cls, label_model: LabelModel, texts: Sequence[str]) -> Self:
        """Fit a logistic regression using the label model's probabilities as soft targets."""
        chunks = iter_slices(pa.array(texts, pa.string()))
        batches = [
            (_Features.of(chunk), label_model.posteriors(votes(chunk)))
            for chunk in chunks
        ]
        weights = np.zeros(_NUM_BUCKETS)
        optimiser = Adam(weights, _LEARNING_RATE)
        for _ in range(_TRAINING_STEPS):
            gradient = sum(
                features.gradient(sigmoid(features.logits(weights)) - targets)
                for features, targets in batches
            )
            optimiser.step(gradient / max(len(texts), 1) + _REG_PARAM * weights)
        return cls(label_model, weights)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is high quality."""
        features = _Features.of(texts)
        return pa.array(
            np.where(
                np.diff(features.words.offsets) > 0,
                sigmoid(features.logits(self.weights)),
                0.0,
            )
        )


def train_quality_model(
    documents: DataFrame,
    sample_rows: int = 10_000,
    sample_chars: int = 40_000_000,
    seed: int = 0,
) -> QualityModel:
    """Estimate the labellers' accuracies from their votes on all documents, and fit the classifier on a seeded sample.

    The driver collects only a count per vote pattern (at most ``3 ** len(LABELLERS)`` rows) and a sample limited to
    ``sample_rows`` distinct texts and ``sample_chars`` characters.
    """
    vote_udf = make_batch_udf(documents.sparkSession, _packed_votes, "binary")
    vote_counts = (
        documents.select(vote_udf(sanitise_text()).alias("votes"))
        .groupBy("votes")
        .count()
        .toArrow()
        .sort_by("votes")
    )
    patterns = np.frombuffer(
        b"".join(vote_counts["votes"].to_pylist()), np.int8
    ).reshape(-1, len(LABELLERS))
    label_model = LabelModel.fit(patterns, vote_counts["count"].to_numpy())
    return QualityModel.fit(
        label_model, sample_texts(documents, sample_rows, sample_chars, seed)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, output_col: str = "quality"
) -> DataFrame:
    """Add a quality score from 0 to 1 as ``output_col``, based only on the row's full text. Requires no shuffle.

    Null, empty or blank text scores 0, and duplicate rows get the same score. An existing ``output_col`` column is
    overwritten and all other columns are preserved. Empty input produces empty output.
    """
    return documents.withColumn(
        output_col,
        make_batch_udf(documents.sparkSession, model, "double")(sanitise_text()),
    )


def _packed_votes(texts: pa.Array) -> pa.BinaryArray:
    return ragged.to_binary(
        votes(texts).ravel(), len(LABELLERS) * np.arange(len(texts) + 1)
    )


def _hash_features(namespace: str, values: pa.Array) -> np.ndarray:
    """Hash each value to a bucket, seeding with ``namespace`` so equal values of different features hash differently."""
    encoded = pc.dictionary_encode(values.cast(pa.binary()))
    seed = crc32(namespace.encode())
    hashes = np.array(
        [crc32(value, seed) for value in to_strings(encoded.dictionary)], np.int64
    )
    return (hashes % _NUM_BUCKETS)[encoded.indices.to_numpy()]
