"""Tests for the quality and toxicity classifiers on held-out labels. Insults and low-quality text are synthetic."""

import shutil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabcordon.llm import queries
from cabcordon.llm.labellers import LabelModel
from cabcordon.llm.quality import score_quality, train_quality_model
from cabcordon.llm.subwords import SubwordBags
from cabcordon.llm.tables import sample_texts
from cabcordon.llm.toxicity import (
    BUCKET_BITS,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from cabcordon.session import create_small_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def recall_for_label(predictions, labels, label):
    return np.mean(
        [
            predicted == label
            for doc_id, predicted in predictions.items()
            if labels.get(doc_id) == label
        ]
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.95, 0.55])
    accuracy_on_bad = np.array([0.6, 0.9, 0.75, 0.3, 0.5])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.7)

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)
    assert (
        np.mean((model.posteriors(votes) > 0.5) == is_good.T)
        > np.mean((votes.sum(axis=1) >= 0) == is_good.T) + 0.03
    )


def test_quality_predictions_match_unseen_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row.keep
        for row in queries.quality_scores(spark, sample_dir).collect()
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    assert len(predictions) == len(read_table_rows(sample_dir, "documents"))
    assert recall_for_label(predictions, labels, 1) > 0.99
    assert recall_for_label(predictions, labels, 0) > 0.9


def test_quality_model_keeps_all_documents_in_clean_corpus(spark):
    rng = corpus.make_rng()
    clean_df = corpus.texts(
        spark, [corpus.generate_prose(rng, rng.randint(4, 400)) for _ in range(300)]
    )
    assert (
        score_quality(clean_df, train_quality_model(clean_df))
        .filter("quality < 0.5")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_quality_handles_edge_cases_and_scores_blank_text_zero(spark, rows):
    input_df = with_clashing_columns(documents(spark, rows))
    scored_df = score_quality(
        input_df.withColumn("quality", input_df.source), train_quality_model(input_df)
    )
    assert collect_multiset(scored_df.drop("quality")) == collect_multiset(input_df)
    assert all(
        0 < row.quality <= 1 if corpus.split_words(row.text) else row.quality == 0
        for row in scored_df.collect()
    )


def test_training_sample_respects_count_and_size_limits_regardless_of_partitioning(
    spark,
):
    docs_df = corpus.texts(
        spark, [f"text {i % 400:05d}" for i in range(500)] + ["x" * 2000]
    )
    assert len(sample_texts(docs_df, 1000, 1005, seed=0)) == 100
    sample = sample_texts(docs_df, 50, 1000, seed=0)
    assert 25 < len(set(sample)) == len(sample) <= 50
    assert sample == sample_texts(docs_df.repartition(7), 50, 1000, seed=0)


def test_detects_held_out_toxic_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    """Score a copy of the tables in which every held-out label is flipped."""
    data_dir = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    corrupted_labels = [
        toxic ^ (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*labels], "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(data_dir / "documents.parquet", tmp_path)

    rows = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert recall_for_label(predictions, labels, 1) > 0.9
    assert recall_for_label(predictions, labels, 0) > 0.99


def make_toxic_text(rng, insults):
    words = corpus.generate_prose(rng, 100).split() + rng.choices(insults, k=3)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model():
    rng = corpus.make_rng()
    toxic_texts = [
        make_toxic_text(rng, ["nincompoop", "blockhead", "scoundrel"])
        for _ in range(100)
    ]
    return ToxicityModel.fit(
        [corpus.generate_prose(rng, 100) for _ in range(300)], toxic_texts
    )


def test_detects_unseen_misspellings_via_shared_subwords(model):
    rng = corpus.make_rng(1)
    for misspelling in ("nincompooop", "BLOCKHEADS!!", "$coundrel", "bl0ckhead"):
        assert model(pa.array([make_toxic_text(rng, [misspelling])]))[0].as_py() > 0.5
    assert (
        model(pa.array([make_toxic_text(rng, ["neighbour", "wonderful"])]))[0].as_py()
        < 0.5
    )


def test_toxicity_score_is_softmax_of_mean_embedding(model):
    text = pa.array([f"{corpus.generate_prose(corpus.make_rng(2), 150)} scoundrel"])
    bags = SubwordBags.of(text, BUCKET_BITS)
    embeddings = dict(zip(model.vocabulary, model.embeddings, strict=True))
    buckets_by_word = np.split(bags.buckets, bags.offsets[1:])
    buckets = np.concatenate(
        [buckets_by_word[word_id] for word_id in bags.words.numbers]
    )
    exp_logits = np.exp(
        sum(embeddings.get(bucket, 0) for bucket in buckets)
        / len(buckets)
        @ model.weights
        + model.biases
    )
    assert (
        0.001
        < model(text)[0].as_py()
        == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-5)
    )


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_case_rows(spark, model):
    toxic_row = (99, f"{corpus.LONG_TEXT} {'blockhead ' * 5000}", "a")
    input_df = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, toxic_row]))
    assert collect_multiset(drop_toxic(input_df, model)) == collect_multiset(
        with_clashing_columns(documents(spark))
    )
    scored_rows = score_toxicity(
        input_df.withColumn("toxicity", input_df.source), model
    ).collect()
    assert (
        len({row.toxicity for row in scored_rows if not corpus.split_words(row.text)})
        == 1
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(10, 0), (10, None), (None, 1), (404, 1), (5, 0)]]
)
def test_model_trained_without_toxic_examples_drops_no_rows(spark, labels):
    toxicity_model = train_toxicity_model(
        documents(spark), create_small_df(spark, labels, "doc_id long, toxic int")
    )
    assert drop_toxic(documents(spark), toxicity_model).count() == len(EDGE_CASE_ROWS)
