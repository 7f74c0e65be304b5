"""Test Huffman codes against a brute-force search and token files against the tokenizers library."""

import struct
from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabcordon.llm import queries, ragged, token_files
from cabcordon.llm.huffman import HuffmanCode
from cabcordon.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(name)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(1, 40).map(lambda count: count**3), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array([0, *counts]), max_bits, 8).lengths
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    prefix_codes = (
        candidate
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    )
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert np.dot(lengths[1:], counts) == min(
        np.dot(candidate, counts) for candidate in prefix_codes
    )


def test_codes_are_canonical():
    code = HuffmanCode.from_counts(np.array([1, 8, 1, 4]), 8, block_size=2)
    encoded = code.encode(np.array([1, 3, 0, 2]), np.array([0, 4]))
    assert (
        "".join(map(str, np.unpackbits(encoded.content)[:9]))
        == "0" + "10" + "110" + "111"
    )
    assert encoded.checkpoints.tolist() == [0, 3]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.lists(st.integers(0, 29), min_size=1, max_size=70), min_size=1),
    st.integers(5, 20),
    st.integers(1, 9),
)
def test_huffman_encode_decode_round_trip(rows, max_bits, block_size):
    code = HuffmanCode.from_counts(2 ** np.arange(30), max_bits, block_size)
    symbols = np.concatenate(rows)
    lengths = np.array([*map(len, rows)])
    assert (
        code.decode(
            code.encode(symbols, ragged.lengths_to_offsets(lengths)), lengths
        ).tolist()
        == symbols.tolist()
    )


def test_corrupted_block_does_not_affect_other_blocks():
    symbols = np.random.default_rng(0).geometric(0.2, 640)
    code = HuffmanCode.from_counts(np.bincount(symbols), 10, block_size=64)
    encoded = code.encode(symbols, np.array([0, 640]))
    encoded.content[:3] ^= 0xFF  # Simulate corruption in the first block.
    decoded = code.decode(encoded, np.array([640]))
    assert (decoded[:64] != symbols[:64]).any() and (decoded[64:] == symbols[64:]).all()


def test_rejects_more_symbols_than_available_codes():
    with pytest.raises(ValueError, match="9 symbols in 3 bits"):
        HuffmanCode.from_counts(np.ones(9), 3, 8)


def test_by_word_encoding_matches_reference_with_small_cache(monkeypatch):
    monkeypatch.setattr(token_files, "_CACHED_STEMS", 16)
    encoder = TextEncoder(
        queries.tokenizer_file(queries.WORD_TOKENIZER), 2, by_word=True
    )
    reference_encode = load_reference_encoder(queries.WORD_TOKENIZER)
    edge_cases = st.sampled_from(
        [*"aZÉßÿ×.,'s<#7 \ń \x1cİ", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    )

    @settings(deadline=None, max_examples=500)
    @given(st.lists(edge_cases | st.characters(codec="utf-8")).map("".join))
    def assert_matches_reference(text):
        assert np.frombuffer(
            encoder(pa.array([text]))[0].as_py(), encoder.id_type
        ).tolist() == reference_encode(text)

    assert_matches_reference()


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(queries.tokenizer_file("byte_bpe_50k.json"), 2, by_word=True)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, by_word):
    encoder = TextEncoder(queries.tokenizer_file(name), 2, by_word)
    reference_encode = load_reference_encoder(name)
    write_token_files(
        with_clashing_columns(documents(spark)),
        str(tmp_path),
        encoder,
        shard_tokens=80_000,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    expected_doc_ids = sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    files = sorted(tmp_path.glob("documents/*.parquet"))
    assert len(files) > 2
    assert (
        [row.doc_id for row in rows]
        == expected_doc_ids
        == pq.read_table(files)["doc_id"].to_pylist()
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    assert {(row.doc_id, row.ids) for row in rows} == {
        (doc_id, pack_token_ids(reference_encode(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    }
    assert (
        read_token_files(spark, str(tmp_path), (8, 9)).orderBy("start").collect()
        == rows[4:6]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    encoder = TextEncoder(queries.tokenizer_file(queries.WORD_TOKENIZER), 2)
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_compresses_to_about_one_byte_per_token(spark, sample_dir):
    reference_encode = load_reference_encoder(queries.WORD_TOKENIZER)
    expected = []
    offset = 0
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = reference_encode(row["text"])
        expected.append(
            (row["doc_id"], offset, len(token_ids), crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    rows = queries.huffman_token_files(spark, sample_dir).collect()
    assert sorted(row[:4] for row in rows) == expected
    assert sum(row.coded_bytes for row in rows) < 1.2 * offset
