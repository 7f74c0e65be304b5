"""Read and write a corpus as Huffman-coded token ids in document order.

A token folder contains three tables. Parquet is only the container format: it provides atomic commits on any file
system and lets readers skip to a range of document ids.

- ``code``: one row with ``lengths`` (the code length of each token id, one byte each) and ``block_size``.
- ``documents``: one file per ``shard``, sorted by ``doc_id``. ``bits`` holds a document's ``n_tokens`` codes,
  ``checkpoints`` the bit offset of each block of codes, and ``offset`` the document's token offset within its shard.
- ``shards``: the global token offset of each shard. It is written last, so it also serves as a completion marker.
"""

import math
from array import array
from copy import copy
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from cabcordon.llm import ragged
from cabcordon.llm.huffman import EncodedRows, HuffmanCode
from cabcordon.llm.words import WordCache, Words, to_strings
from cabcordon.llm.workers import (
    Batches,
    make_batch_udf,
    map_batches,
    iter_slices,
    sanitise_text,
)
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.session import create_small_df
from cabcordon.storage import Storage
from cabcordon.workspace import new_scratch_path

_ENCODED_SCHEMA = "n_tokens long, bits binary, checkpoints array<long>"

# A plain word is a run of Latin-1 letters plus any trailing ASCII punctuation. No normaliser combines these characters.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
_PLAIN_WORD_PATTERN = f"^(?P<stem>[{_LETTERS}]+)(?P<ending>[[:punct:]]*)$"
_CACHED_STEMS = 1_300_000


class TextEncoder:
    """Encodes texts as token ids using a Hugging Face tokenizer file, appending ``end_id`` to each.

    ``by_word`` requires a tokenizer that discards whitespace and splits letters from punctuation. It produces the same
    ids several times faster by tokenising each distinct word only once.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = "H" if self.id_count <= 1 << 16 else "I"
        self._end = self._pack([end_id])

        added_tokens_text = " ".join(
            f"a{token.content}"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = (
            f"{_LETTERS}{punctuation}  It's\ttwo\nWords, 42. {added_tokens_text}"
        )
        if by_word and copy(self)._word_by_word(pa.array([probe_text]))[
            0
        ].as_py() != self._whole(probe_text):
            raise ValueError(f"{tokenizer_file} does not encode a text word by word")

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the token ids of each text, packed as ``id_type``."""
        ids = (
            self._word_by_word(texts)
            if self._by_word
            else pa.array(map(self._whole, to_strings(texts)), pa.binary())
        )
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _whole(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode plain word stems directly with the tokenizer's model, and everything else with the full pipeline."""
        words = Words.split(texts)
        stems, suffixes = pc.extract_regex(
            words.distinct, _PLAIN_WORD_PATTERN
        ).flatten()
        if _LETTERS.translate(self._spelling) == _LETTERS.lower().translate(
            self._spelling
        ):
            stems = pc.utf8_lower(stems)
        stem_ids = self._stems.looked_up(stems.fill_null(""))
        remainder_ids = self._others.looked_up(pc.coalesce(suffixes, words.distinct))
        content, byte_offsets = ragged.from_binary(
            pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
                words.numbers
            )
        )
        return ragged.to_binary(content, byte_offsets[words.offsets])

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.id_type, ids).tobytes()

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from each letter to its form after normalisation and pre-tokenisation."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = {
            letter: normaliser.normalize_str(letter) if normaliser else letter
            for letter in _LETTERS
        }
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(form)[0][0]
            for letter, form in normalised.items()
        }

    @cached_property
    def _stems(self) -> WordCache:
        tokenise = self._tokenizer.model.tokenize
        translation_table = self._spelling

        def encode_stem(stem: str) -> bytes:
            return self._pack(
                [token.id for token in tokenise(stem.translate(translation_table))]
            )

        return WordCache(encode_stem, _CACHED_STEMS)

    @cached_property
    def _others(self) -> WordCache:
        return WordCache(self._whole, _CACHED_STEMS // 4)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    max_bits: int = 18,
    block_size: int = 128,
    shard_tokens: int = 16_000_000,
) -> None:
    """Tokenise documents, Huffman-code the token ids by corpus-wide frequency, and write them to a new folder.

    Each text is tokenised once without truncation, and only compressed data is shuffled. Null or empty text is stored
    as just the end id. Every row is written: null ``doc_id`` values sort last, and ties are broken by a hash of the
    tokens. Only ``doc_id`` and ``text`` are read, and empty input produces a folder with no documents.
    """
    spark = documents.sparkSession
    tokenise_udf = make_batch_udf(spark, encoder, "binary")
    with Storage(spark).staging(new_scratch_path(spark, "tokens")) as staging_dir:
        # A unique row id lets range partitioning split identical rows across partitions.
        row_id = monotonically_increasing_id().alias("serial")
        tokens_df = documents.select(
            "doc_id", tokenise_udf(sanitise_text()).alias("ids"), row_id
        )
        tokens_df.write.parquet(f"{staging_dir}/ids", compression="zstd")
        tokens_df = spark.read.schema(tokens_df.schema).parquet(f"{staging_dir}/ids")

        token_counts = _count_token_ids(tokens_df, encoder.id_type, encoder.id_count)
        code = HuffmanCode.from_counts(token_counts, max_bits, block_size)
        compress_udf = make_batch_udf(
            spark, partial(_compress, code, encoder.id_type), _ENCODED_SCHEMA
        )
        encoded_df = tokens_df.select(
            "doc_id",
            "serial",
            xxhash64("ids").alias("tie"),
            compress_udf("ids").alias("coded"),
        )
        num_shards = max(1, math.ceil(token_counts.sum() / shard_tokens))
        _shard_by_id(encoded_df, num_shards).write.parquet(
            f"{folder}/documents", compression="none"
        )

    code_metadata = [(code.lengths.tobytes(), block_size)]
    create_small_df(
        spark, code_metadata, "lengths binary, block_size int"
    ).write.parquet(f"{folder}/code")
    _compute_shard_offsets(spark.read.parquet(f"{folder}/documents")).coalesce(
        1
    ).write.parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read and decode a token folder, optionally filtered to an inclusive ``doc_id`` range.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, ``coded_bytes``, and ``ids``
    packed as little-endian unsigned 32-bit integers.
    """
    shard_offsets_df = spark.read.parquet(f"{folder}/shards")
    code_metadata = spark.read.parquet(f"{folder}/code").first()
    code = HuffmanCode(
        np.frombuffer(code_metadata.lengths, np.uint8), code_metadata.block_size
    )
    encoded_df = spark.read.parquet(f"{folder}/documents")
    if id_range:
        encoded_df = encoded_df.filter(col("doc_id").between(*id_range))
    joined_df = encoded_df.join(broadcast_if_small(shard_offsets_df), "shard").select(
        "doc_id",
        (col("shard_start") + col("offset")).alias("start"),
        "n_tokens",
        length("bits").cast("long").alias("coded_bytes"),
        "bits",
        "checkpoints",
    )
    output_schema = (
        joined_df.drop("checkpoints").withColumnRenamed("bits", "ids").schema
    )
    return map_batches(joined_df, partial(_decompress, code), output_schema)


def _count_token_ids(plain: DataFrame, id_type: str, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id. Per-task partial counts and the result have at most one row per id."""

    def count_partition(batches: Batches) -> Batches:
        partition_counts = np.zeros(vocab_size, np.int64)
        for chunk in chain.from_iterable(
            iter_slices(batch["ids"]) for batch in batches
        ):
            partition_counts += np.bincount(
                ragged.from_binary(chunk, id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(partition_counts),
                "count": partition_counts[partition_counts > 0],
            }
        )

    partial_counts_df = map_batches(
        plain.select("ids"), count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _compress(code: HuffmanCode, id_type: str, packed_ids: pa.Array) -> pa.StructArray:
    ids, offsets = ragged.from_binary(packed_ids, id_type)
    encoded = code.encode(ids, offsets)
    columns = {
        "n_tokens": np.diff(offsets),
        "bits": ragged.to_binary(encoded.content, encoded.byte_offsets),
        "checkpoints": ragged.to_lists(encoded.checkpoints, encoded.block_offsets),
    }
    return pa.record_batch(columns).to_struct_array()


def _decompress(code: HuffmanCode, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_slices(
            batch, 4 * (batch["n_tokens"].to_numpy() + code.block_size)
        ):
            lengths = chunk["n_tokens"].to_numpy()
            checkpoints, block_offsets = ragged.from_lists(chunk["checkpoints"])
            encoded = EncodedRows(
                *ragged.from_binary(chunk["bits"]),
                checkpoints.to_numpy(),
                block_offsets,
            )
            ids = ragged.to_binary(
                code.decode(encoded, lengths).astype("<u4", copy=False),
                ragged.lengths_to_offsets(lengths),
            )
            yield chunk.drop_columns(["bits", "checkpoints"]).append_column("ids", ids)


def _shard_by_id(encoded_df: DataFrame, num_shards: int) -> DataFrame:
    """Range-partition encoded documents into sorted shards and add each document's token offset within its shard."""

    def add_offsets(batches: Batches) -> Batches:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + ragged.lengths_to_offsets(
                batch["n_tokens"].to_numpy()
            )
            base_offset = offsets[-1]
            yield batch.append_column("offset", pa.array(offsets[:-1]))

    sort_keys = (asc_nulls_last("doc_id"), "tie", "serial")
    sorted_df = encoded_df.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sharded_df = sorted_df.select(
        "doc_id", spark_partition_id().alias("shard"), "coded.*"
    )
    return map_batches(
        sharded_df, add_offsets, sharded_df.withColumn("offset", col("n_tokens")).schema
    )


def _compute_shard_offsets(encoded_df: DataFrame) -> DataFrame:
    shard_totals = sorted(encoded_df.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_starts = ragged.lengths_to_offsets(
        np.array([num_tokens for _, num_tokens in shard_totals], np.int64)
    )
    rows = [
        (shard, int(start))
        for (shard, _), start in zip(shard_totals, shard_starts[:-1], strict=True)
    ]
    return create_small_df(encoded_df.sparkSession, rows, "shard int, shard_start long")
