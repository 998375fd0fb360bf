"""Tests for quality metrics and for classifying texts outside the trusted set.

Metrics are checked against a pure-Python reference. The low-quality texts are synthetic.
"""

import math
import re
from collections import Counter
from random import Random

import pytest

from gatehouse.llm import jobs, jobs_sql
from gatehouse.llm.quality import LikelihoodRatios, score_quality
from tests.llm.support import (
    documents,
    valid_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict, run_sql

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *metrics,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = Random(0)
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, "".join(rng.choices("ab  \n", k=rng.randrange(200))))
            for doc_id in range(100)
        ),
        (100, "same\nsame\r\n \n \nsame\n\n"),
        (101, f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"),
        (102, f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}"),
        # Enough distinct trigrams to cause collisions in the short hash used for the initial sort.
        (103, " ".join(map(str, range(250_000)))),
        (104, "la " * 50_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    scored_df = score_quality(docs_df, LikelihoodRatios.fit(docs_df, docs_df))

    assert bag(scored_df, *METRIC_COLUMNS) == Counter(
        compute_expected_metrics(*row) for row in valid_documents(rows)
    )


def test_scores_match_hand_computed_values(spark):
    docs_df = documents(spark, [(1, "good good"), (2, "bad"), (3, "")])
    model = LikelihoodRatios.fit(docs_df, docs_df.where("doc_id = 1"), smoothing=1)

    scores = collect_as_dict(score_quality(docs_df, model), "doc_id", "score")

    # Three of four n-grams are trusted, so raw counts of 2 and 1 give expected trusted counts of 1.5 and 0.75.
    trusted_doc_score = (2 * math.log(3 / 2.5) + math.log(2 / 1.75)) / 3
    assert scores == pytest.approx(
        {1: trusted_doc_score, 2: math.log(1 / 1.75), 3: 0}, abs=1e-6
    )


def test_drops_boilerplate_that_passes_base_rules_and_keeps_unseen_prose(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80, vocabulary=300)) for doc_id in range(300)
    ]
    boilerplate_rows = [
        (doc_id, generate_text(doc_id, 40, vocabulary=300).replace(" ", " | "))
        for doc_id in range(300, 330)
    ]
    docs_df = documents(
        spark,
        [*clean_rows, *boilerplate_rows, (400, generate_text(1, 49, vocabulary=300))],
    )

    model = LikelihoodRatios.fit(
        docs_df, docs_df.where("doc_id < 200"), max_trusted=150
    )

    assert {
        row.doc_id for row in score_quality(docs_df, model).where("kept").collect()
    } == set(range(300))


def test_empty_trusted_set_uses_only_base_rules_and_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [(1, generate_text(1, 50)), (2, "short")])
    empty_df = documents(spark, [])

    assert collect_as_dict(
        score_quality(docs_df, LikelihoodRatios.fit(docs_df, empty_df)),
        "doc_id",
        "kept",
    ) == {1: True, 2: False}
    assert score_quality(empty_df, LikelihoodRatios.fit(empty_df, empty_df)).isEmpty()


def test_job_matches_reference_sql_and_agrees_with_labels(spark, larger_sample_dir):
    labels = dict(read_sample_rows(larger_sample_dir, "labels", ("doc_id", "quality")))

    result = jobs.quality_verdicts(spark, larger_sample_dir).toArrow()

    assert bag(result, *METRIC_COLUMNS) == bag(
        run_sql(larger_sample_dir, jobs_sql.QUALITY_MEASURES)
    )
    evaluated_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in evaluated_rows
    ) >= 0.95 * len(evaluated_rows)
