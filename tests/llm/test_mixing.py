"""Tests that raking (iterative proportional fitting) meets its invariants and that sampling follows its probabilities."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import jobs, mixing
from gatehouse.llm.mixing import TemperedTargets, lexical_topic, mix_to_targets
from tests.llm.support import (
    documents,
    replace_random_words,
    valid_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict

TARGETS = {"source": {"web": 1, "books": 1}, "lang": {"en": 0.6, "de": 0.4}}


def corpus(cell_counts):
    """Build the given number of ten-word documents for each (source, lang) cell."""
    cells = Counter(cell_counts).elements()
    return [
        (doc_id, "word " * 10, lang, source)
        for doc_id, (source, lang) in enumerate(cells)
    ]


def probabilities(mixture):
    return {
        (source, lang): probability
        for source, lang, probability in bag(
            mixture.documents, "source", "lang", "probability"
        )
    }


@pytest.fixture(scope="module")
def skewed(spark):
    cell_counts = {
        ("web", "en"): 6000,
        ("web", "de"): 1000,
        ("books", "en"): 1000,
        ("books", "de"): 1900,
    }
    return documents(spark, corpus(cell_counts | {("spam", "en"): 100}))


def test_raking_meets_marginal_targets_and_preserves_odds_ratio(skewed):
    mixture = mix_to_targets(skewed, TARGETS, keep_share=0.3)

    target_tokens = {
        "web": 15_000,
        "books": 15_000,
        "spam": 0,
        "en": 18_000,
        "de": 12_000,
    }
    p = probabilities(mixture)
    sampled_counts = bag(mixture.documents.where("selected"), "source", "lang")
    assert collect_as_dict(
        mixture.marginals, "value", "expected_tokens"
    ) == pytest.approx(target_tokens, rel=1e-3)
    assert bag(mixture.sample(skewed)) == bag(
        skewed.join(mixture.documents.where("selected"), "doc_id", "left_semi")
    )
    assert p["web", "en"] * p["books", "de"] == pytest.approx(
        p["web", "de"] * p["books", "en"]
    )
    assert {
        value: sum(10 * n for cell, n in sampled_counts.items() if value in cell)
        for value in target_tokens
    } == pytest.approx(target_tokens, rel=0.07)


def test_sample_is_independent_of_cells_per_task_and_partitioning(skewed, monkeypatch):
    baseline = mix_to_targets(skewed, TARGETS, max_sweeps=2)
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", 1)

    assert bag(
        mix_to_targets(skewed.repartition(5), TARGETS, max_sweeps=2).documents
    ) == bag(baseline.documents)


def test_other_cells_compensate_for_fully_sampled_cell(spark):
    cell_counts = {
        ("web", "en"): 600,
        ("web", "de"): 200,
        ("books", "en"): 190,
        ("books", "de"): 10,
    }

    mixture = mix_to_targets(
        documents(spark, corpus(cell_counts)), TARGETS, keep_share=0.3
    )

    assert probabilities(mixture)["books", "de"] == 1
    for marginal in mixture.marginals.collect():
        assert marginal.expected_tokens == pytest.approx(
            marginal.target_tokens, rel=1e-3
        )


def test_reports_shortfall_when_target_exceeds_available_tokens(spark):
    docs_df = documents(spark, corpus({("web", "en"): 90, ("books", "en"): 10}))

    mixture = mix_to_targets(
        docs_df, {"source": {"web": 1, "books": 1, "absent": 5}}, n_tokens=F.lit(2)
    )

    assert sorted(bag(mixture.marginals)) == [
        ("source", "books", 20, 50, 20),
        ("source", "web", 180, 50, 50),
    ]


def test_tempered_targets_flatten_distribution(spark):
    docs_df = documents(spark, corpus({("web", "en"): 90, ("books", "en"): 10}))

    mixture = mix_to_targets(
        docs_df, {"source": TemperedTargets(exponent=0.5, max_boost=10)}, keep_share=0.2
    )

    assert collect_as_dict(
        mixture.marginals, "value", "expected_tokens"
    ) == pytest.approx({"web": 150, "books": 50})


def test_assigns_probability_to_all_edge_case_documents(spark):
    rows = [
        (*row, *Random(row[0] or 0).choices([None, "", "known"], k=2))
        for row in edge_case_rows()
    ]
    rows += [
        (1, generate_text(1, 50_000), "en", "web"),
        (2, None, "wordless", "wordless"),
    ]

    result_df = jobs.build_balanced_mixture(
        with_conflicting_columns(documents(spark, rows))
    ).documents

    assert (
        result_df.count()
        == len(valid_documents(rows))
        == result_df.distinct().count() + 1
    )
    assert all(
        0 <= row.probability <= 1 and row.selected is not None
        for row in result_df.collect()
    )
    assert result_df.where("doc_id = 1").first().n_tokens == 50_000


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_balanced_mixture(documents(spark, [])).documents.isEmpty()


def test_lexically_similar_texts_share_a_topic(spark):
    rows = [
        (doc_id, replace_random_words(generate_text(doc_id // 2, 300), doc_id, 2))
        for doc_id in range(80)
    ]

    topics = collect_as_dict(
        documents(spark, rows).withColumn("topic", lexical_topic("text")),
        "doc_id",
        "topic",
    )

    assert len(set(topics.values())) > 4
    assert sum(topics[doc_id] == topics[doc_id + 1] for doc_id in range(0, 80, 2)) >= 35
