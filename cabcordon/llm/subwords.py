"""Hashed bag-of-subwords features, built from each word's character n-grams with word boundary markers."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabcordon.llm import ragged
from cabcordon.llm.words import HASH_MULTIPLIER, PUNCTUATION, Words, to_strings

_NGRAM_LENGTHS = range(3, 7)
_WORDS_PER_BATCH = 20_000


class SubwordBags(NamedTuple):
    """The words in a batch of texts, with each distinct word's subword hash buckets stored as a ragged array."""

    words: Words
    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> Self:
        """Build bags from lower-cased words, trimming outer punctuation but keeping inner punctuation ("id!ot")."""
        words = Words.split(texts).respelled(
            lambda raw_words: pc.utf8_lower(pc.utf8_trim(raw_words, PUNCTUATION))
        )
        batch_starts = range(0, max(len(words.distinct), 1), _WORDS_PER_BATCH)
        hashed_batches = [
            _hash_ngrams(words.distinct[start : start + _WORDS_PER_BATCH], bucket_bits)
            for start in batch_starts
        ]
        buckets, counts = map(np.concatenate, zip(*hashed_batches, strict=True))
        return cls(words, buckets, ragged.lengths_to_offsets(counts))

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return self.words.totals(np.diff(self.offsets))

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum per-bucket values over the subwords of each text."""
        return self.words.totals(
            ragged.row_sums(bucket_values[self.buckets], self.offsets)
        )

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Scatter-add per-text values into buckets, once per subword occurrence; the transpose of ``totals``."""
        return self.spread_words(self.words.spread(text_values), num_buckets)

    def spread_words(self, word_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Scatter-add each distinct word's value into the buckets of its subwords."""
        return np.bincount(
            self.buckets, np.repeat(word_values, np.diff(self.offsets)), num_buckets
        )

    def restricted(self, bucket_mapping: np.ndarray) -> Self:
        """Return bags with remapped bucket ids, dropping buckets mapped to -1 and words left with no buckets."""
        buckets = bucket_mapping[self.buckets]
        counts = ragged.row_sums(buckets >= 0, self.offsets).astype(np.int64)
        return type(self)(
            self.words.only(counts > 0),
            buckets[buckets >= 0],
            ragged.lengths_to_offsets(counts[counts > 0]),
        )


def _hash_ngrams(words: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams in word order, and the n-gram count per word."""
    padded_text = "".join(f" {word} " for word in to_strings(words))
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_offsets = ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    remaining_chars = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(code_points)
    )
    valid_mask = remaining_chars[:, None] >= np.array(_NGRAM_LENGTHS)

    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.empty(valid_mask.shape, np.int32)
    for length in range(1, _NGRAM_LENGTHS.stop):
        hashes = (
            (hashes ^ (hashes >> 29)) + np.roll(code_points, 1 - length)
        ) * HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            buckets[:, length - _NGRAM_LENGTHS.start] = hashes >> (64 - bucket_bits)
    return buckets[valid_mask], np.maximum(
        np.diff(word_offsets)[:, None] - np.array(_NGRAM_LENGTHS) + 1, 0
    ).sum(axis=1)
