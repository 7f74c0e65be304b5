"""Queries that run each operator with its production parameters on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    size,
)

from cabcordon.llm import (
    exact_dedup,
    mixing,
    neighbours,
    page_diff,
    quality,
    sentence_pieces,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from cabcordon.operators.joins import broadcast_if_small, join_null_safe
from cabcordon.workspace import materialize, resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
# Rows whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_STRIDE = 100
FOLDS = 5
SHARDS = 40
# Per-record overhead in a shard, in bytes, excluding the text.
RECORD_HEADER = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    if directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR"):
        return Path(directory, name)
    raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")


def source_weights(documents: DataFrame) -> dict[str | None, float]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the distinct sources in ``documents``."""
    source_rows = (
        documents.select(col("source").cast("string"))
        .distinct()
        .take(mixing.MAX_PATTERNS + 1)
    )
    return mixing.assign_weights_round_robin(
        (source for (source,) in source_rows), SOURCE_WEIGHTS
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout fold, which is excluded from training. Null ids are in no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0, lit(False)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout fold."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as Huffman-coded token ids, then read them back and return their offsets and checksums."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/tokens"
    encoder = token_files.TextEncoder(
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID, by_word=True
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_path, encoder
    )
    decoded_df = token_files.read_token_files(spark, output_path)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "coded_bytes"
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    encoded_df = sentence_pieces.encode_and_check_round_trip(
        read_table(spark, data_dir, "documents"), model_path
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace differences."""
    dedup_df = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    size_col = mixing.word_count().alias("size")
    identity_col = mixing.document_hash().alias("identity")
    sizes_df = materialize(
        documents.select("doc_id", "source", size_col, identity_col), "sizes"
    )
    mix = mixing.mix_sources(
        sizes_df, source_weights(sizes_df), size=col("size"), identity=col("identity")
    )
    copy_counts_df = mix.documents.withColumn("copies", size("drawn_for"))
    return join_null_safe(
        copy_counts_df, broadcast_if_small(mix.quotas), ["source"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "source",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the ten nearest embeddings to each row whose id is a multiple of ``QUERY_STRIDE``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text, the URL it was compared with and the number of shared lines removed."""
    extracted_df = page_diff.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "partner_url", "shared_lines"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    groups_df = simhash.simhash_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups_df.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, learned from heuristics alone, and whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        documents, quality.train_quality_model(documents), "score"
    )
    return scored_df.select(
        "doc_id", "score", (col("score") >= quality.THRESHOLD).alias("keep")
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shuffle documents into shards with equal row counts, then read them back and return positions and checksums."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/shards"
    shards_df = sharding.write_shuffled_shards(
        read_table(spark, data_dir, "documents"), output_path, SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shards_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
        "score",
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
