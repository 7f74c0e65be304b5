"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``.
Every stage treats null text as empty, processes long text without truncation, accepts null or duplicate ids, passes
other columns through regardless of their names, and returns empty output for empty input.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, size

from cabcordon.cli import main
from cabcordon.llm import (
    exact_dedup,
    mixing,
    queries,
    sentence_pieces,
    simhash,
    toxicity,
)
from cabcordon.llm.resume import StageCheckpointStore
from cabcordon.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Duplicate rows get the same prediction. Empty text is kept unless the model's bias alone classifies it as toxic.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Keep the longest, breaking ties by smallest id.

    Null, empty and blank texts are duplicates of each other. Identical rows are also reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Documents are linked when the SimHashes of their 3-word shingles are within Hamming distance 2. Texts without words
    form one cluster. Ties on id are broken by file order.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document appears once for each time it is sampled.

    Null is treated as a separate source, and a source without words produces no rows.
    """
    return mixing.mix_sources(docs, queries.source_weights(docs)).rows


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and the token count ``n_tokens``.

    Empty text produces no tokens. Input columns with either name are overwritten.
    """
    encoded_df = sentence_pieces.encode_pieces(
        docs, queries.tokenizer_file(queries.PIECE_MODEL)
    )
    return encoded_df.drop("text").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs go to the shared scratch folder, or persist as ``out_dir/<stage>.parquet`` if ``out_dir`` is set. A rerun
    with the same ``out_dir`` and input files resumes after the last completed stage.
    """
    return _build_stage_tables(spark, sf_dir, out_dir)[STAGES[-1][0]]


def funnel(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run or resume the stages, and count each source's rows in the input and after every stage."""
    tables = _build_stage_tables(spark, sf_dir, out_dir)
    tagged_dfs = (
        df.select("source", lit(name).alias("stage")) for name, df in tables.items()
    )
    count_exprs = (count_if(col("stage") == name).alias(name) for name in tables)
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("source")
        .agg(*count_exprs)
        .orderBy("source")
    )


def _build_stage_tables(
    spark: SparkSession, sf_dir: str, out_dir: str | None
) -> dict[str, DataFrame]:
    """Run the stages in sequence and return the input documents and each stage's output, keyed by name."""
    docs = queries.read_table(spark, sf_dir, "documents")
    tables = {"documents": docs}
    checkpoints = out_dir and StageCheckpointStore(
        spark,
        out_dir,
        {**tables, "labels": queries.read_table(spark, sf_dir, "labels")},
    )
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = tables[name] = (
            checkpoints.table(name, run_stage)
            if checkpoints
            else materialize(run_stage(), name)
        )
    return tables


if __name__ == "__main__":
    main(jobs={"run": run, "funnel": funnel})
