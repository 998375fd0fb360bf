"""Test the toxicity classifier on held-out documents. The insults are nonsense words made up for the tests."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gatehouse.llm import jobs, toxicity
from gatehouse.llm.toxicity import (
    FtrlOptimizer,
    ToxicityModel,
    TrainingConfig,
    hash_features,
)
from tests.llm.support import (
    documents,
    valid_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict

INSULTS = ("grobnik", "zarfhead", "quux")


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


def example(number):
    """Generate a labeled (doc_id, text, toxic) example.

    One in four contains an insult. One in eight contains a toxic skip-gram: two otherwise harmless words
    separated by exactly one word.
    """
    rng = Random(number)
    words = generate_text(number, 60, vocabulary=800).split()
    phrase = (
        f"{rng.choice(INSULTS)},"
        if number % 4 == 0
        else rng.choice(["soggy", "turnip", "turnip soggy"])
    )
    words.insert(
        rng.randrange(60), f"soggy {words[0]} turnip" if number % 8 == 1 else phrase
    )
    return number, " ".join(words), int(number % 4 == 0 or number % 8 == 1)


def fit(spark, examples, **config_overrides):
    docs_df = with_conflicting_columns(
        documents(spark, [row[:2] for row in examples] + edge_case_rows(10_000))
    )
    labels = [row[::2] for row in examples] + [
        (10_000, 0),
        (10_004, None),
        (None, 1),
        (4, 0),
        (99_999, 1),
    ]
    return ToxicityModel.fit(
        docs_df, create_labels_df(spark, labels), TrainingConfig(**config_overrides)
    )


def compute_accuracy(model):
    _, texts, labels = zip(*map(example, range(5000, 5400)))
    return np.mean((model.probabilities(pa.array(texts)) >= 0.5) == labels)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, [*map(example, range(800))])


def test_learns_unigrams_and_skip_grams_with_sparse_weights(model):
    assert compute_accuracy(model) >= 0.99
    assert len(model.weights) < 1000


def test_sharded_training_on_capped_sample_produces_accurate_model(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXT_BYTES_PER_SHARD", 100_000)

    model = fit(spark, [*map(example, range(1500))], max_examples=1000, max_weights=50)

    assert compute_accuracy(model) >= 0.98
    assert len(model.weights) <= 50


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 50_000, vocabulary=800)
    rows = [(1, long_text), (2, f"{long_text} “GROBNIK”")]

    assert collect_as_dict(
        model.score(documents(spark, rows)), "doc_id", "predicted"
    ) == {1: 0, 2: 1}


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scored_df = model.score(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )

    assert sorted(bag(scored_df, "doc_id").elements()) == sorted(
        (doc_id,) for doc_id, _ in valid_documents(edge_case_rows())
    )
    assert all(
        0 < row.score < 0.5 and row.predicted == 0 for row in scored_df.collect()
    )
    assert scored_df.where("doc_id = 1000").first().score == pytest.approx(
        1 / (1 + math.exp(-model.intercept))
    )


def test_filter_keeps_non_toxic_rows_and_broadcasts_small_toxic_set(
    spark, model, tmp_path, capsys
):
    rows = [example(i)[:2] for i in range(40)] + [
        (50, generate_text(1, 400_000, vocabulary=800) + " quux")
    ]
    with_conflicting_columns(
        documents(spark, rows + edge_case_rows(), partitions=1)
    ).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")

    filtered_df = model.without_toxic(docs_df)

    filtered_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert filtered_df.columns == docs_df.columns and (50,) not in bag(
        filtered_df, "doc_id"
    )
    assert bag(filtered_df, "doc_id") == bag(
        model.score(docs_df).where("predicted = 0"), "doc_id"
    )


def test_filter_avoids_shuffle_when_toxic_set_is_too_large_to_broadcast(
    spark, model, configure, tmp_path, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents(
        spark, [example(i)[:2] for i in range(40)] + edge_case_rows()
    ).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")

    filtered_df = model.without_toxic(docs_df)

    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert bag(filtered_df, "doc_id") == bag(
        model.score(docs_df).where("predicted = 0"), "doc_id"
    )


@pytest.mark.parametrize(
    "value",
    [
        "map('a', array(1.5, NULL))",
        "TIMESTAMP '2025-11-02 01:30:00Z'",
        "NULL",
        "INTERVAL '1-2' YEAR TO MONTH",
    ],
)
def test_filter_preserves_invalid_utf8_and_other_columns(spark, model, value):
    # Append a synthetic invalid UTF-8 byte.
    text_expr = "concat(IF(id = 0, 'turnip ', 'quux '), string(X'FF')) AS text"
    docs_df = spark.range(2).selectExpr(
        f"{value} AS `a.b`", text_expr, "id AS doc_id", "'mine' AS mended"
    )

    filtered_df = model.without_toxic(docs_df)

    comparison_exprs = "string(`a.b`)", "hex(text)", "doc_id", "mended"
    assert filtered_df.schema == docs_df.schema
    assert (
        filtered_df.selectExpr(*comparison_exprs).collect()
        == docs_df.where("doc_id = 0").selectExpr(*comparison_exprs).collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 1)]], ids=["no labels", "one of each"]
)
def test_model_without_training_signal_predicts_non_toxic_and_handles_empty_input(
    spark, labels
):
    model = ToxicityModel.fit(
        documents(spark, [(1, "one"), (2, "two")]), create_labels_df(spark, labels)
    )

    assert bag(model.score(documents(spark, [(1, "grobnik")])), "predicted") == {
        (0,): 1
    }
    assert model.score(documents(spark, [])).isEmpty()


def test_features_do_not_cross_document_boundaries():
    batch_features = hash_features(
        pa.array(["one two", "", "three four five"])
    ).distinct()
    individual_features = [
        hash_features(pa.array([text])).distinct()[0]
        for text in ("One, two!", "…", "three — four five")
    ]

    assert [row.tolist() for row in batch_features] == [
        row.tolist() for row in individual_features
    ]


def test_ftrl_updates_match_hand_computed_weights():
    optimizer = FtrlOptimizer(2, TrainingConfig(alpha=0.5, beta=1, l1=0.3, l2=1))

    # The prediction is 0.5, so the gradients are -0.5 and -0.25; the second is within the L1 threshold.
    optimizer.learn(np.array([0, 1]), np.array([1, 0.5]), 1)
    assert optimizer.weights() == pytest.approx([0.2 / (1.5 / 0.5 + 1), 0])

    optimizer.learn(np.array([0]), np.array([1.0]), 1)
    gradient = 1 / (1 + math.exp(-0.05)) - 1
    sqrt_n = math.hypot(0.5, gradient)
    z = -0.5 + gradient - (sqrt_n - 0.5) / 0.5 * 0.05
    assert optimizer.weights() == pytest.approx(
        [(-z - 0.3) / ((1 + sqrt_n) / 0.5 + 1), 0]
    )


def test_job_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels = dict(read_sample_rows(larger_sample_dir, "labels", ("doc_id", "toxic")))

    rows = jobs.toxicity_scores(spark, larger_sample_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    non_toxic_scores, toxic_scores = (
        [row.score for row in rows if row.held_out and labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(np.array(toxic_scores)[:, None] > non_toxic_scores) >= 0.9
    assert np.mean(np.array(non_toxic_scores) < 0.5) >= 0.97
