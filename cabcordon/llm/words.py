"""Dictionary encoding of the words in a batch of texts, so that each distinct word is processed once."""

import string
from collections.abc import Callable
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabcordon.llm import ragged

# ASCII whitespace (space, and tab through carriage return): the word delimiters used throughout this package.
WHITE_SPACE = " \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation + "¡¿«»‹›‘’‚“”„…–—·"
# Fibonacci hashing: multiplying by an odd number near 2 ** 64 / golden ratio mixes a value into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MAX_CACHED_WORD_LENGTH = 40


class Words(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each occurrence's index into them, and per-text offsets."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on runs of ``WHITE_SPACE`` and dictionary-encode the words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        empty_as_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        words, offsets = ragged.from_lists(pc.ascii_split_whitespace(empty_as_null))
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one per distinct word, over the words of each text."""
        return ragged.row_sums(word_values[self.numbers], self.offsets)

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Sum ``text_values``, one per text, over the occurrences of each distinct word."""
        return np.bincount(
            self.numbers,
            np.repeat(text_values, np.diff(self.offsets)),
            len(self.distinct),
        )

    def text_counts(self) -> np.ndarray:
        """Return the document frequency of each distinct word."""
        pairs = np.sort(ragged.row_numbers(self.offsets) << 32 | self.numbers)
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF,
            minlength=len(self.distinct),
        )

    def respelled(self, normalise: Callable[[pa.Array], pa.Array]) -> Self:
        """Apply ``normalise`` to the distinct words, merging any that become identical."""
        encoded = normalise(self.distinct).dictionary_encode()
        return type(self)(
            encoded.dictionary, encoded.indices.to_numpy()[self.numbers], self.offsets
        )

    def only(self, word_mask: np.ndarray) -> Self:
        """Filter each text to the distinct words selected by ``word_mask``."""
        occurrence_mask = word_mask[self.numbers]
        indices = (np.cumsum(word_mask) - 1)[self.numbers[occurrence_mask]]
        return type(self)(
            self.distinct.filter(word_mask),
            indices,
            ragged.lengths_to_offsets(occurrence_mask)[self.offsets],
        )


class WordCache(dict):
    """Cache of packed token ids by word, holding up to ``capacity`` entries of about 150 bytes each."""

    def __init__(self, encode: Callable[[str], bytes], capacity: int):
        super().__init__()
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= self._capacity:
            # Frequent words tend to appear early, so evict the newest entries.
            retain_count = self._capacity * 3 // 4
            oldest = zip(
                list(islice(self, retain_count)),
                list(islice(self.values(), retain_count)),
                strict=True,
            )
            self.clear()
            self.update(oldest)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def looked_up(self, words: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids for each word."""
        encoded = words.dictionary_encode()
        return pa.array(
            list(map(self.__getitem__, to_strings(encoded.dictionary))), pa.binary()
        ).take(encoded.indices)


def to_strings(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
