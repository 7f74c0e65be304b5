"""SentencePiece encoding and decoding of a corpus.

The sentencepiece library is used only to parse the model and normalise text. Segmentation is done by ``piece_search``,
and the resulting ids match the library's for unigram and BPE models.
"""

import re
from array import array
from functools import cached_property
from itertools import filterfalse, pairwise
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from cabcordon.llm import ragged
from cabcordon.llm.piece_search import PieceSegmenter
from cabcordon.llm.words import WordCache, to_strings
from cabcordon.llm.workers import make_batch_udf, sanitise_text

# The meta symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_WORD_CACHE_SIZE = 340_000
_PieceType = ModelProto.SentencePiece


def encode_pieces(
    documents: DataFrame,
    model_file: str | Path,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Encode ``text_col`` into piece ids in ``ids_col``, without truncation or a shuffle.

    Null or empty text produces an empty array. Out-of-vocabulary characters use byte fallback if the model supports it;
    otherwise each run of them maps to one unknown id. Score ties go to the segmentation with the longer last piece.
    Duplicate rows and other columns are preserved, and empty input returns an empty DataFrame. Models with user-defined
    pieces are rejected.
    """
    encode_udf = make_batch_udf(
        documents.sparkSession, PieceModel(model_file).encode, "array<int>"
    )
    return documents.withColumn(ids_col, encode_udf(sanitise_text(text_col)))


def decode_pieces(
    encoded_df: DataFrame,
    model_file: str | Path,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode the piece ids in ``ids_col`` into ``text_col``.

    The result is the original text after model normalisation, except that a literal "▁" decodes to a space. Null and
    empty arrays decode to an empty string, control ids are skipped, and null or out-of-range ids are treated as
    unknown. Invalid UTF-8 bytes become replacement characters.
    """
    decode_udf = make_batch_udf(
        encoded_df.sparkSession, PieceModel(model_file).decode, "string"
    )
    return encoded_df.withColumn(text_col, decode_udf(col(ids_col)))


def encode_and_check_round_trip(
    documents: DataFrame, model_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` as in ``encode_pieces``, plus a ``round_trip`` flag for whether decoding reproduces the text.

    Both steps run in one UDF, so each task needs one Python worker instead of two and no decoded text goes to the JVM.
    """
    round_trip_udf = make_batch_udf(
        documents.sparkSession,
        PieceModel(model_file).check,
        "ids array<int>, round_trip boolean",
    )
    checked_df = documents.withColumn("ids", round_trip_udf(sanitise_text(text_col)))
    return checked_df.withColumns(
        {"ids": col("ids.ids"), "round_trip": col("ids.round_trip")}
    )


class PieceModel:
    """A SentencePiece model. Executors receive only the serialised model and build lookup tables from it lazily."""

    def __init__(self, model_file: str | Path):
        self._content = Path(model_file).read_bytes()
        model = ModelProto.FromString(self._content)
        if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError(f"{model_file} is neither a unigram nor a BPE model")
        if any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                f"{model_file} has user-defined or unused pieces, which are not supported"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        unique_words: dict[str, str] = {}
        split_texts = (
            self._word_pattern.findall(self._normaliser.normalize(text))
            for text in to_strings(texts)
        )
        words_per_text = [
            list(map(unique_words.setdefault, words, words)) for words in split_texts
        ]
        ids_by_word = dict(
            zip(unique_words, map(self._words.get, unique_words), strict=True)
        )
        # Sorting lets the segmenter resume each word after the prefix it shares with the previous one.
        for word in sorted(filterfalse(ids_by_word.get, unique_words)):
            has_separable_punctuation = (
                word[-1] in self._detached_marks and word[-2:-1].isalpha()
            )
            ids_by_word[word] = (
                self._words[word[:-1]] + self._words[word[-1]]
                if has_separable_punctuation
                else self._words[word]
            )
        packed_ids = pa.array(
            [b"".join(map(ids_by_word.get, words)) for words in words_per_text],
            pa.binary(),
        )
        return ragged.to_lists(*ragged.from_binary(packed_ids, "i"))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of piece ids to text."""
        ids, offsets = ragged.from_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)),
            ids,
            self._model.trainer_spec.unk_id,
        )
        content, byte_offsets = ragged.from_binary(self._spellings.take(ids))
        prefix = _SPACE_MARK if self._model.normalizer_spec.add_dummy_prefix else ""
        decoded_texts = (
            raw.decode(errors="replace")
            for raw in to_strings(ragged.to_binary(content, byte_offsets[offsets]))
        )
        return pa.array(
            [
                text.removeprefix(prefix).replace(_SPACE_MARK, " ")
                for text in decoded_texts
            ],
            pa.string(),
        )

    def check(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's piece ids and whether they decode back to the original text."""
        ids = self.encode(texts)
        return pa.record_batch(
            {"ids": ids, "round_trip": pc.equal(self.decode(ids), texts)}
        ).to_struct_array()

    def _encode_word(self, word: str) -> bytes:
        piece_ids = self._piece_ids
        ids = array("i")
        for piece in self._search.segment(word):
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif not ids or ids[-1] != self._model.trainer_spec.unk_id:
                ids.append(self._model.trainer_spec.unk_id)
        return ids.tobytes()

    @cached_property
    def _model(self) -> ModelProto:
        return ModelProto.FromString(self._content)

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        return {
            entry.piece: piece_id
            for piece_id, entry in enumerate(self._model.pieces)
            if entry.type == _PieceType.NORMAL
        }

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            _parse_byte_piece(entry.piece): piece_id
            for piece_id, entry in enumerate(self._model.pieces)
            if entry.type == _PieceType.BYTE
        }

    @cached_property
    def _word_pattern(self) -> re.Pattern:
        """Regex that splits text at boundaries no piece can span: usually before spaces and around newlines."""
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in self._piece_ids):
            return re.compile(".+", re.DOTALL)
        newline = (
            "\n"
            if self._byte_ids and not any("\n" in piece for piece in self._piece_ids)
            else ""
        )
        return re.compile(
            f"{_SPACE_MARK}*+[^{_SPACE_MARK}{newline}]+|{_SPACE_MARK}+|\n"
        )

    @cached_property
    def _detached_marks(self) -> set[str]:
        """Punctuation that never follows a letter within a piece, and so can be encoded separately from its word."""
        chars_after_letter = {
            char
            for piece in self._piece_ids
            for prev_char, char in pairwise(piece)
            if prev_char.isalpha()
        }
        return {
            char for char in punctuation if char in self._piece_ids
        } - chars_after_letter

    @cached_property
    def _search(self) -> PieceSegmenter:
        scores = {
            piece: self._model.pieces[piece_id].score
            for piece, piece_id in self._piece_ids.items()
        }
        return PieceSegmenter(
            scores, merges=self._model.trainer_spec.model_type == TrainerSpec.BPE
        )

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_word, _WORD_CACHE_SIZE)

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        special_forms = {
            _PieceType.CONTROL: "",
            _PieceType.UNKNOWN: self._model.trainer_spec.unk_surface,
        }
        surface_forms = [
            (
                bytes([_parse_byte_piece(entry.piece)])
                if entry.type == _PieceType.BYTE
                else special_forms.get(entry.type, entry.piece).encode()
            )
            for entry in self._model.pieces
        ]
        return pa.array(surface_forms, pa.binary())


def _parse_byte_piece(piece: str) -> int:
    """Parse a byte piece such as ``<0x0A>`` into its integer value."""
    return int(piece[1:-1], 16)
