"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm import jaccard_join, jobs, jobs_sql, key_owners
from gatehouse.llm.components import connected_components
from gatehouse.llm.jaccard_join import (
    find_near_duplicate_groups,
    overlap_bound,
    find_similar_pairs,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    valid_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict, run_sql


def shingle_sets(rows, shingle_words=5):
    shingles_by_doc = defaultdict(set)
    for doc_id, text in valid_documents(rows):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingles_by_doc[doc_id] |= {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    return shingles_by_doc


def brute_force_similar_pairs(shingles_by_doc, threshold=0.75):
    pairs = (
        pair
        for pair in combinations(sorted(shingles_by_doc), 2)
        if shingles_by_doc[pair[0]]
    )
    similarities = {
        (a, b): Fraction(
            len(shingles_by_doc[a] & shingles_by_doc[b]),
            len(shingles_by_doc[a] | shingles_by_doc[b]),
        )
        for a, b in pairs
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


def brute_force_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def groups(rows, threshold=0.75, shingle_words=5):
    shingles_by_doc = shingle_sets(rows, shingle_words)
    component_ids = brute_force_components(
        shingles_by_doc, brute_force_similar_pairs(shingles_by_doc, threshold)
    )
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingles_by_doc.items()
    )


def generate_near_threshold_rows(seed):
    """Generate short texts from a tiny vocabulary, so that many pairs score at or near any threshold."""
    rng = Random(seed)
    return [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))))
        for doc_id in range(160)
    ]


def test_links_pair_at_threshold_but_not_below(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 79)),
        (2, make_text("A", 104)),
        (3, make_text("b", 78)),
        (4, make_text("b", 104)),
    ]

    groups_df = find_near_duplicate_groups(documents(spark, rows))

    assert sorted(bag(groups_df)) == [(1, 75, 1), (2, 100, 1), (3, 74, 3), (4, 100, 4)]


def test_handles_edge_cases_transitive_matches_and_long_texts(spark):
    long_text = generate_text(2, 30_000)
    chain_words = generate_text(3, 400).split()
    rows = [
        *edge_case_rows(),
        *edge_case_rows(2000)[:13],
        (1, "Two Words"),
        (2, "two\twords\n"),
        (3, "two words more"),
        (4, "É a"),
        (5, "é a"),
        (6, long_text),
        (7, replace_random_words(long_text, 1, 300)),
        (8, long_text[: len(long_text) // 2] + generate_text(4, 15_000)),
        *(
            (100 + step * 7 % 30, " ".join(chain_words[10 * step : 10 * step + 100]))
            for step in range(30)
        ),
        (200, generate_text(5, 50)),
        (200, generate_text(6, 50)),
        (201, f"{generate_text(5, 50)} {generate_text(6, 50)}"),
    ]

    assert bag(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    ) == groups(rows)


def test_groups_are_preserved_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_TILE", 4)
    monkeypatch.setattr(key_owners, "TEXT_BYTES_PER_BLOCK", 100)
    rows = generate_near_threshold_rows(1)

    assert bag(
        find_near_duplicate_groups(documents(spark, rows), 0.7, shingle_words=1)
    ) == groups(rows, 0.7, 1)


@pytest.mark.parametrize("threshold", [0.4, 0.75, 1])
def test_returns_each_similar_pair_of_distinct_sets_once(spark, threshold):
    rows = generate_near_threshold_rows(2)
    shingles_by_doc = shingle_sets(rows, 1)
    class_ids = {
        doc_id: min(
            other_id
            for other_id in shingles_by_doc
            if shingles_by_doc[other_id] == shingles_by_doc[doc_id]
        )
        for doc_id in shingles_by_doc
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingles_by_doc[doc_id] for doc_id in class_ids.values()}, threshold
    )

    members_df, pairs_df = find_similar_pairs(
        documents(spark, rows), threshold, shingle_words=1
    )

    assert collect_as_dict(members_df, "doc_id", "class_id") == class_ids
    assert sorted(map(tuple, pairs_df.collect())) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]


def test_large_group_avoids_all_pairs_verification(spark, monkeypatch):
    base_text = generate_text(1, 120)
    verified_pairs = []
    rows = [
        (
            doc_id,
            replace_random_words(base_text, doc_id, 1) if doc_id % 2 else base_text,
        )
        for doc_id in range(1200)
    ]
    original_verify = jaccard_join._Corpus.verified

    def verify_spy(corpus, candidates):
        verified_pairs.extend(bag(candidates, "left_id", "right_id").elements())
        return original_verify(corpus, candidates)

    monkeypatch.setattr(jaccard_join._Corpus, "verified", verify_spy)

    assert bag(find_near_duplicate_groups(documents(spark, rows)), "component_id") == {
        (0,): len(rows)
    }
    assert len(verified_pairs) == len(set(verified_pairs)) <= len(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, " ")]], ids=["no rows", "no words"]
)
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert bag(find_near_duplicate_groups(documents(spark, rows))) == groups(rows)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(0, 60))
def test_suffix_filter_never_underestimates_overlap(left, right, token):
    arrays = (np.array(sorted(tokens | {token}), np.uint64) for tokens in (left, right))

    assert overlap_bound(*arrays, np.uint64(token)) >= len(left & right | {token})


def test_suffix_filter_gives_small_bound_for_disjoint_suffixes():
    left, right = (
        np.array([0, *range(start, start + 80)], np.uint64) for start in (1, 100)
    )

    assert overlap_bound(left, right, np.uint64(0)) < 15


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = Random(0).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (900, 900),
    ]
    component_ids = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )

    components_df = connected_components(
        spark.createDataFrame(edges, "one BIGINT, other BIGINT")
    )

    assert collect_as_dict(components_df, "doc_id", "component_id") == {
        node: root for node, root in component_ids.items() if root != node
    }


def test_job_matches_reference_sql(spark, sample_dir):
    assert bag(jobs.near_duplicates(spark, sample_dir)) == bag(
        run_sql(sample_dir, jobs_sql.NEAR_DUPLICATES)
    )
