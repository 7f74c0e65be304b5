"""Tests that models and indexes give the same results after a save/load round trip."""

import numpy as np
import pytest

from cabcordon.llm.model_files import load_model, save_model
from cabcordon.llm.neighbours import VectorIndex, build_index
from cabcordon.llm.quality import QualityModel, score_quality, train_quality_model
from cabcordon.llm.toxicity import ToxicityModel, score_toxicity
from cabcordon.session import create_small_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    generate_prose,
    make_rng,
    texts,
)


def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path):
    rng = make_rng()
    path = str(tmp_path / "model.npz")
    # "snorfwax" is a synthetic insult.
    clean_texts = [generate_prose(rng, 10) for _ in range(60)]
    toxic_texts = [f"{generate_prose(rng, 10)} snorfwax" for _ in range(60)]
    model = ToxicityModel.fit(clean_texts, toxic_texts)
    docs_df = texts(spark, [*clean_texts, *toxic_texts, None])
    save_model(spark, model, path)
    scored_df = score_toxicity(docs_df, load_model(spark, ToxicityModel, path))
    assert collect_multiset(scored_df) == collect_multiset(
        score_toxicity(docs_df, model)
    )
    assert scored_df.filter("toxicity >= 0.5").count() == len(toxic_texts)


def test_quality_model_round_trip_preserves_scores_and_rejects_overwrite_or_wrong_type(
    spark, tmp_path
):
    docs_df = documents(spark)
    path = str(tmp_path / "model.npz")
    model = train_quality_model(docs_df)
    save_model(spark, model, path)
    assert collect_multiset(
        score_quality(docs_df, load_model(spark, QualityModel, path))
    ) == collect_multiset(score_quality(docs_df, model))
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_model(spark, ToxicityModel, path)


def test_vector_index_round_trip_preserves_neighbours(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(300, 20)).tolist()
    vectors_df = create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<float>"
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    index.save(str(tmp_path / "index"))
    results = collect_multiset(
        VectorIndex.load(spark, str(tmp_path / "index")).search(queries_df)
    )
    assert (
        results == collect_multiset(index.search(queries_df)) and results.total() == 60
    )
