"""Toxicity classifier using averaged subword embeddings and a linear softmax layer.

Out-of-vocabulary words, such as misspelled insults, share most of their character n-grams with known words and
therefore reuse the same subword embeddings.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from cabcordon.llm.descent import Adam, sigmoid
from cabcordon.llm.subwords import SubwordBags
from cabcordon.llm.tables import sample_texts
from cabcordon.llm.workers import make_batch_udf, iter_slices, sanitise_text
from cabcordon.workspace import materialize

THRESHOLD = 0.5

BUCKET_BITS = 22
_EMBEDDING_DIM = 8
_MAX_VOCABULARY = 100_000
_TRAINING_STEPS = 150
_EMBEDDING_LEARNING_RATE = 0.3
_SOFTMAX_LEARNING_RATE = 0.3
_BIAS_LEARNING_RATE = 0.05
# Standard errors subtracted from a subword's absolute log ratio to get its lower confidence bound.
_CONFIDENCE_Z = 2.0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Clean/toxic softmax classifier with ``embeddings`` for the subword buckets in ``vocabulary``.

    Out-of-vocabulary subwords map to the zero vector but still count towards a text's average.
    """

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, clean: Sequence[str], toxic: Sequence[str], seed: int = 0) -> Self:
        """Jointly train the embeddings and softmax layer with a class-balanced cross-entropy loss.

        A few words can make a long text toxic, and the model would overfit on the remaining words. Each embedding's
        learning rate is therefore scaled by the evidence that its subword is more frequent in one class. If either
        class has no examples, there is no such evidence and the model always predicts the smoothed toxic class prior.
        """
        lower_bounds = _log_ratio_lower_bound(clean, toxic)
        vocabulary = np.flatnonzero(lower_bounds > 0)
        vocabulary = vocabulary[
            np.argsort(-lower_bounds[vocabulary], kind="stable")[:_MAX_VOCABULARY]
        ]
        weights = np.random.default_rng(seed).standard_normal((_EMBEDDING_DIM, 2))
        biases = np.log([len(clean) + 2, len(toxic) + 1])
        model = cls(
            vocabulary, np.zeros((len(vocabulary), _EMBEDDING_DIM)), weights, biases
        )
        if len(vocabulary):
            model._descend(
                (clean, toxic), (lower_bounds[vocabulary] / lower_bounds.max()) ** 2
            )
        return model

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability that each text is toxic."""
        bags = SubwordBags.of(texts, BUCKET_BITS)
        return pa.array(self._probabilities(bags, bags.sizes(), self._bucket_margins))

    def _probabilities(
        self, bags: SubwordBags, sizes: np.ndarray, margins: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            bags.totals(margins) / np.maximum(sizes, 1)
            + self.biases[1]
            - self.biases[0]
        )

    def _margins(self) -> np.ndarray:
        """Return the toxic minus clean logit per embedding. Averaging these equals averaging the vectors first."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    @cached_property
    def _bucket_margins(self) -> np.ndarray:
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.vocabulary] = self._margins()
        return margins

    def _descend(
        self, texts_by_class: Sequence[Sequence[str]], lr_scales: np.ndarray
    ) -> None:
        bucket_to_index = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_index[self.vocabulary] = np.arange(len(self.vocabulary))
        batches_by_class = [
            [
                (bags.restricted(bucket_to_index), np.maximum(bags.sizes(), 1))
                for bags in _iter_subword_bags(texts)
            ]
            for texts in texts_by_class
        ]
        signs = np.array([-1.0, 1.0])
        optimisers = (
            Adam(self.embeddings, _EMBEDDING_LEARNING_RATE * lr_scales[:, None]),
            Adam(self.weights, _SOFTMAX_LEARNING_RATE),
            Adam(self.biases, _BIAS_LEARNING_RATE),
        )
        for _ in range(_TRAINING_STEPS):
            margins = self._margins()
            margin_grad = np.zeros(len(lr_scales))
            bias_grad = 0.0
            for label, batches in enumerate(batches_by_class):
                for bags, sizes in batches:
                    errors = (self._probabilities(bags, sizes, margins) - label) / len(
                        texts_by_class[label]
                    )
                    margin_grad += bags.spread(errors / sizes, len(lr_scales))
                    bias_grad += errors.sum()
            gradients = (
                np.outer(margin_grad, self.weights @ signs),
                np.outer(margin_grad @ self.embeddings, signs),
                bias_grad * signs,
            )
            for optimiser, gradient in zip(optimisers, gradients, strict=True):
                optimiser.step(gradient)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_class_rows: int = 5_000,
    max_class_chars: int = 20_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a seeded sample of at most ``max_class_rows`` texts and ``max_class_chars`` characters per class.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Null labels and labels with no matching document are ignored.
    A document with multiple labels is toxic if any of them is positive.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("is_toxic")
    )
    doc_labels = materialize(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    clean_ids, toxic_ids = (
        doc_labels.filter(col("is_toxic") == label)
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_class_rows)
        for label in (False, True)
    )
    sampled_ids = broadcast(clean_ids.union(toxic_ids))
    examples = materialize(
        documents.select("doc_id", "text").join(sampled_ids, "doc_id"), "examples"
    )
    clean, toxic = (
        sample_texts(
            examples.filter(col("is_toxic") == label),
            max_class_rows,
            max_class_chars,
            seed,
        )
        for label in (False, True)
    )
    return ToxicityModel.fit(clean, toxic, seed)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``output_col``, computed from the full text alone and without a shuffle.

    Null or empty text maps to the zero vector, so its score depends only on the biases. Duplicate rows get the same
    score. An existing ``output_col`` is overwritten and other columns are preserved. Empty input returns no rows.
    """
    return documents.withColumn(
        output_col,
        make_batch_udf(documents.sparkSession, model, "double")(sanitise_text()),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(
        make_batch_udf(documents.sparkSession, model, "double")(sanitise_text())
        < threshold
    )


def _iter_subword_bags(texts: Sequence[str]) -> Iterator[SubwordBags]:
    """Yield subword bags for a few megabytes of text at a time. They are several times larger, so are not cached."""
    for batch in iter_slices(texts, np.array([len(text) for text in texts], np.int64)):
        yield SubwordBags.of(
            pa.array([text.encode() for text in batch], pa.string()), BUCKET_BITS
        )


def _log_ratio_lower_bound(clean: Sequence[str], toxic: Sequence[str]) -> np.ndarray:
    """Return a lower confidence bound on each bucket's absolute log frequency ratio between the two classes.

    Words are counted once per text so that a single repetitive text cannot skew the estimate.
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for label, texts in enumerate((clean, toxic)):
        for bags in _iter_subword_bags(texts):
            counts[label] += bags.spread_words(
                bags.words.text_counts(), 1 << BUCKET_BITS
            )

    lower_bounds = np.zeros(1 << BUCKET_BITS, np.float32)
    totals = counts.sum(axis=1)
    if totals.all():
        seen = counts.any(axis=0)
        clean_counts = counts[0][seen] + 0.5
        toxic_counts = counts[1][seen] + 0.5
        log_ratio = np.log(toxic_counts / totals[1]) - np.log(clean_counts / totals[0])
        lower_bounds[seen] = np.abs(log_ratio) - _CONFIDENCE_Z * np.sqrt(
            1 / clean_counts + 1 / toxic_counts
        )
    return lower_bounds
