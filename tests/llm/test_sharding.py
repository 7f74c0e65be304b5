"""Tests for shuffled shards: each row is written once, shards are balanced, and order depends only on the seed."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from cabcordon import cli
from cabcordon.llm import queries
from cabcordon.llm.sharding import fisher_yates, write_shuffled_shards
from cabcordon.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    read_table_rows,
    texts,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(permutation_counts) == 24 and all(
        420 < count < 580 for count in permutation_counts.values()
    )


@pytest.mark.parametrize(
    ("rows", "shards"), [(EDGE_CASE_ROWS, 3), (EDGE_CASE_ROWS[:2], 5), ([], 2)]
)
def test_edge_case_rows_are_written_once_with_all_columns(
    spark, tmp_path, rows, shards
):
    input_df = with_clashing_columns(documents(spark, rows))
    sharded_df = write_shuffled_shards(
        input_df.withColumn("slot", input_df.source), str(tmp_path / "out"), shards
    )
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        input_df
    )
    assert_balanced_and_contiguous(sharded_df.collect(), shards)


def test_stored_row_order_is_random_and_determined_by_seed(spark, tmp_path):
    def write_and_read_doc_ids(dir_name, df, seed):
        write_shuffled_shards(
            df, str(tmp_path / dir_name), 3, seed, bucket_bytes=50_000
        )
        files = sorted((tmp_path / dir_name).glob("shard=*/*.parquet"))
        table = pq.read_table(files, partitioning=None)
        assert len(files) > 10 and table["slot"].to_pylist() == [*range(1000)] * 3
        return table["doc_id"].to_pylist()

    input_df = texts(spark, ["text"] * 3000)
    ids = write_and_read_doc_ids("first", input_df, 1)
    assert (
        ids
        == write_and_read_doc_ids("again", input_df.repartition(7), 1)
        != write_and_read_doc_ids("other", input_df, 2)
    )
    assert abs(np.corrcoef(ids, range(3000))[0, 1]) < 0.06
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.06


def test_max_tasks_reduces_file_count_and_preserves_order(spark, tmp_path):
    input_df = texts(spark, ["text"] * 3000)
    default_df = write_shuffled_shards(
        input_df, str(tmp_path / "spread"), 3, bucket_bytes=50_000
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        capped_df = write_shuffled_shards(
            input_df, str(tmp_path / "shared"), 3, bucket_bytes=50_000, max_tasks=2
        )
    assert collect_multiset(capped_df) == collect_multiset(default_df)
    files = sorted((tmp_path / "shared").glob("shard=*/*.parquet"))
    assert (
        len(files) <= 4
        and pq.read_table(files, partitioning=None)["slot"].to_pylist()
        == [*range(1000)] * 3
    )


@pytest.mark.parametrize(
    "payload",
    [
        "sequence(1, 1250)",
        "map('a', array(repeat('x', 10000), null))",
        "struct(binary(repeat('x', 10000)))",
    ],
)
def test_rows_without_text_are_bucketed_by_column_size(spark, tmp_path, payload):
    input_df = spark.range(200).selectExpr(
        "id AS doc_id", f"if(id % 2 = 0, {payload}, null) AS payload"
    )
    sharded_df = write_shuffled_shards(
        input_df, str(tmp_path / "out"), 1, bucket_bytes=100_000
    )
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        input_df
    )
    assert len(list((tmp_path / "out").glob("shard=0/*.parquet"))) == 11


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark, tmp_path):
    skewed_df = documents(
        spark, [(i if i % 3 else -1, "text", "a") for i in range(3000)]
    )
    counts_df = (
        write_shuffled_shards(skewed_df, str(tmp_path / "out"), 5)
        .filter("doc_id = -1")
        .groupBy("shard")
        .count()
    )
    assert [150 < count < 250 for _, count in counts_df.collect()] == [True] * 5


def test_sample_corpus_round_trips_through_forty_shards(spark, sample_dir):
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    contents = [
        (row["doc_id"], row["text"].encode())
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "rows") for doc_id, text in contents
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous(rows, 40)


def test_cli_writes_shards_to_output_directory(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    cli.main(
        ["shuffled_shards", str(tmp_path), "--out", f"{tmp_path}/out"],
        cli.find_jobs_in_modules(queries),
    )
    assert pq.read_table(tmp_path / "out" / "shards").num_rows == len(EDGE_CASE_ROWS)
