"""Tests for the ordinal quality classifier."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from skyledger.llm import ordinal_quality, queries
from skyledger.llm.ordinal_quality import TrainingConfig, fit, grade
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text

GRADES = (1, 2, 4, 5)


def generate_rated_text(seed: int) -> tuple[str, int]:
    """Return a (text, grade) pair. Higher-graded texts contain fewer spam words."""
    rank = seed % 4
    words = generate_text(seed, 100, 500).split()
    words += random.Random(seed).choices(
        ["buy", "click", "cheap", "now"], k=[90, 35, 10, 0][rank]
    )
    return " ".join(words), GRADES[rank]


def make_ratings_df(spark, ratings):
    return spark.createDataFrame(ratings, "doc_id long, grade int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        EDGE_CASE_DOCS
        + [(seed, generate_rated_text(seed)[0], None) for seed in range(100, 700)],
    )


def test_predicts_held_out_grades(spark, docs):
    ratings = [(seed, generate_rated_text(seed)[1]) for seed in range(100, 600)] + [
        (100, 1),
        (None, 3),
        (101, None),
        (9999, 3),
    ]
    model = fit(docs, make_ratings_df(spark, ratings))
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    rows = grade(docs, model, min_grade=3).collect()
    assert len(rows) == docs.count()
    assert all(
        1 <= row.expected_grade <= 5 + 1e-9 and 0 <= row.tail_probability <= 1 + 1e-9
        for row in rows
    )
    held_out = [
        (row, generate_rated_text(row.doc_id)[1])
        for row in rows
        if row.doc_id in range(600, 700)
    ]
    assert (
        np.mean([abs(row.expected_grade - true_grade) for row, true_grade in held_out])
        < 0.2
    )
    assert (
        np.mean([row.kept == (true_grade >= 3) for row, true_grade in held_out]) >= 0.95
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    chunk = ordinal_quality._Chunk(
        np.arange(60) % 7, rng.random(60), np.arange(0, 61, 3), np.arange(20) % 4
    )
    loss = ordinal_quality._build_loss_function([chunk, chunk], 3, 0.1)
    params = rng.normal(size=10)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-3
        for step in 1e-3 * np.eye(10)
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-2)


def test_sample_respects_example_and_feature_limits(spark, docs):
    ratings = make_ratings_df(spark, [(seed, 1) for seed in range(100, 600)])
    assert (
        ordinal_quality._sample_examples(
            docs, ratings, TrainingConfig(max_examples=50)
        ).num_rows
        == 50
    )
    assert (
        1500
        < sum(
            ordinal_quality._sample_examples(
                docs, ratings, TrainingConfig(max_features=2000)
            )["size"].to_pylist()
        )
        <= 2000
    )


@pytest.mark.parametrize(
    "given, expected", [([], (None, None, True)), ([(4, 1), (5, 1)], (1.0, 0.0, False))]
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, given, expected):
    docs = documents(spark, EDGE_CASE_DOCS)
    model = fit(docs, make_ratings_df(spark, given))
    assert {row[1:] for row in grade(docs, model, min_grade=2).collect()} == {expected}
    assert grade(documents(spark, []), model, min_grade=2).count() == 0


def test_query_selects_high_quality_held_out_documents(spark, feed, tmp_path):
    larger_feed = feed.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{larger_feed}/labels.parquet")
    is_training = col("doc_id") % 4 > 0
    labels.filter(is_training).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_feed}/documents.parquet")
    predictions = queries.quality_grades(spark, str(tmp_path)).join(
        labels.filter(~is_training), "doc_id"
    )
    category = (
        when(col("quality") == 0, "junk")
        .when(col("toxic") == 1, "abusive")
        .otherwise("good")
    )
    keep_rates = dict(
        predictions.groupBy(category).agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates["good"] > 0.97
        and keep_rates["junk"] < 0.03
        and keep_rates["abusive"] < 0.1
    ), keep_rates
