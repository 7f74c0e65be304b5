"""Weak supervision for text quality: heuristic labelling functions and a label model that estimates their accuracy."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabcordon.llm import ragged
from cabcordon.llm.descent import sigmoid
from cabcordon.llm.words import HASH_MULTIPLIER, PUNCTUATION, Words

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = """the of and to a in is that for it with as was on be
    der die und den von zu das mit sich des auf ist im dem nicht ein
    de la le et les du un une est pour que dans qui
    el en y los del se las por con no para al""".split()

_PLAIN_WORD_PATTERN = (
    r"""^[("'“‘«¿¡]?[\pL\pN][\pL\pM\pN'’-]*[)"'”’»]?[.,;:!?]?[)"'”’»]?$"""
)

# Prior labeller accuracies, and the strength of the prior as a pseudo-count of votes.
_PRIOR_ON_GOOD, _PRIOR_ON_BAD = 0.95, 0.5
_PRIOR_VOTES = 10
_MAX_ITERATIONS = 1000


class RepetitionRatios(NamedTuple):
    """Duplicate words, consecutive duplicate words and duplicate 4-grams, as fractions of a text's word count."""

    words: np.ndarray
    stutters: np.ndarray
    phrases: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Self:
        """Compute the repetition ratios for each text."""
        text_indices = ragged.row_numbers(words.offsets)
        word_counts = np.maximum(np.diff(words.offsets), 1)
        remaining = words.offsets[text_indices + 1] - np.arange(len(text_indices))

        def count_duplicate_ngrams(n: int) -> np.ndarray:
            hashes = np.zeros(len(text_indices), np.uint64)
            for offset in range(n):
                hashes = (
                    hashes + np.roll(words.numbers, -offset).astype(np.uint64)
                ) * HASH_MULTIPLIER
            keys = np.sort(
                (text_indices << 40 | (hashes >> 24).astype(np.int64))[remaining >= n]
            )
            return np.bincount(
                keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(word_counts)
            )

        adjacent_repeats = ragged.row_sums(
            (words.numbers == np.roll(words.numbers, -1)) & (remaining > 1),
            words.offsets,
        )
        return cls(
            count_duplicate_ngrams(1) / word_counts,
            adjacent_repeats / word_counts,
            count_duplicate_ngrams(4) / word_counts,
        )


class TextSignals(NamedTuple):
    """Per-text quality signals. All except ``words`` and ``word_length`` are fractions of the word count."""

    words: np.ndarray
    word_length: np.ndarray
    plain: np.ndarray
    symbols: np.ndarray
    shouted: np.ndarray
    function_words: np.ndarray
    sentence_ends: np.ndarray
    repetition: RepetitionRatios

    @classmethod
    def of(cls, words: Words) -> Self:
        """Compute the quality signals for each text."""
        word_counts = np.diff(words.offsets)

        def mean(per_word: pa.Array) -> np.ndarray:
            return words.totals(per_word.to_numpy(zero_copy_only=False)) / np.maximum(
                word_counts, 1
            )

        vocabulary = words.distinct
        stripped = pc.utf8_trim(vocabulary, PUNCTUATION)
        return cls(
            words=word_counts,
            word_length=mean(pc.utf8_length(vocabulary)),
            plain=mean(pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)),
            symbols=mean(
                pc.match_substring_regex(vocabulary, r"[#$%&*+<=>@^_{|}~]|[!?]{2}")
            ),
            shouted=mean(
                pc.and_(
                    pc.utf8_is_upper(stripped), pc.greater(pc.utf8_length(stripped), 1)
                )
            ),
            function_words=mean(
                pc.is_in(pc.ascii_lower(stripped), pa.array(_FUNCTION_WORDS))
            ),
            sentence_ends=mean(pc.match_substring_regex(vocabulary, r"[^.!?][.!?]$")),
            repetition=RepetitionRatios.of(words),
        )


def _vote(is_good: np.ndarray, is_bad: np.ndarray) -> np.ndarray:
    return is_good.astype(np.int8) - is_bad.astype(np.int8)


# Each labeller returns 1 (good), -1 (bad) or 0 (abstain). Short texts may lack a signal by chance.
LABELLERS: dict[str, Callable[[TextSignals], np.ndarray]] = {
    "length": lambda text: _vote(text.words >= 200, text.words < 10),
    "word_length": lambda text: _vote(
        abs(text.word_length - 5.5) < 1.5, abs(text.word_length - 6.5) > 3.5
    ),
    "plain_words": lambda text: _vote(text.plain > 0.9, text.plain < 0.7),
    "symbols": lambda text: _vote(text.symbols < 0.05, text.symbols > 0.2),
    "shouting": lambda text: _vote(text.shouted < 0.05, text.shouted > 0.3),
    "function_words": lambda text: _vote(
        text.function_words > 0.1, (text.function_words < 0.03) & (text.words > 30)
    ),
    "sentences": lambda text: _vote(
        text.sentence_ends > 0.02, (text.sentence_ends < 0.01) & (text.words > 60)
    ),
    "variety": lambda text: _vote(
        text.repetition.words < 0.6, text.repetition.words > 0.85
    ),
    "stutters": lambda text: _vote(
        text.repetition.stutters < 0.05, text.repetition.stutters > 0.3
    ),
    "phrases": lambda text: _vote(
        text.repetition.phrases < 0.05, text.repetition.phrases > 0.7
    ),
}


def votes(texts: pa.Array) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    signals = TextSignals.of(Words.split(texts))
    return np.column_stack([labeller(signals) for labeller in LABELLERS.values()])


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The class prior for good texts, and each labeller's class-conditional accuracy on good and bad texts.

    The two accuracies differ widely because a labeller that checks for one defect accepts texts with other defects.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the class prior and accuracies to vote pattern counts using expectation-maximisation.

        No ground-truth labels are needed, provided the labellers overlap and their errors are independent.
        """

        def estimate_accuracies(
            class_counts: np.ndarray, is_correct: np.ndarray, prior: float
        ) -> np.ndarray:
            return (class_counts @ is_correct + prior * _PRIOR_VOTES) / (
                class_counts @ (patterns != 0) + _PRIOR_VOTES
            )

        model = cls(
            0.5,
            *(
                np.full(patterns.shape[1], prior)
                for prior in (_PRIOR_ON_GOOD, _PRIOR_ON_BAD)
            )
        )
        posteriors = model.posteriors(patterns)
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * posteriors
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                estimate_accuracies(good_counts, patterns > 0, _PRIOR_ON_GOOD),
                estimate_accuracies(counts - good_counts, patterns < 0, _PRIOR_ON_BAD),
            )
            previous_posteriors = posteriors
            posteriors = model.posteriors(patterns)
            if np.allclose(posteriors, previous_posteriors, rtol=0, atol=1e-9):
                break
        return model

    def posteriors(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good) - np.log1p(
            -self.accuracy_on_bad
        )
        bad_vote_weights = np.log(self.accuracy_on_bad) - np.log1p(
            -self.accuracy_on_good
        )
        prior_log_odds = np.log(self.good_share) - np.log1p(-self.good_share)
        return sigmoid(
            prior_log_odds
            + (vote_matrix > 0) @ good_vote_weights
            - (vote_matrix < 0) @ bad_vote_weights
        )
