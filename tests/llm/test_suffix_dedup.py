"""Test substring deduplication against a brute-force reference that indexes every fixed-length substring."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from gatehouse.llm import jobs, key_owners, suffix_ranks
from gatehouse.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    documents,
    replace_random_words,
    valid_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import bag


def brute_force_dedup(rows, length=50):
    """Yield the expected (doc_id, n_bytes, n_removed, spans, kept) for each document."""
    texts = sorted((doc_id, text.encode()) for doc_id, text in valid_documents(rows))
    first_doc_ids = {}
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_doc_ids.setdefault(data[start : start + length], doc_id) < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_dedup_results(result_df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


def test_removes_only_full_length_matches_from_later_documents(spark):
    passage = "".join(f"{i:02d}" for i in range(25))
    rows = [
        (3, f"<{passage}>"),
        (1, f"[{passage}]"),
        (2, f"({passage[:49]})"),
        (0, "x" * 200),
        (4, passage[1:] + "]"),
    ]

    result_df = remove_duplicate_substrings(documents(spark, rows))

    assert bag(result_df, "doc_id", "n_removed") == dict.fromkeys(
        [(0, 0), (1, 0), (2, 0), (3, 50), (4, 50)], 1
    )
    assert result_df.where("doc_id = 3").first().kept == b"<>"


def test_handles_edge_cases_duplicates_and_long_texts_across_blocks(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(key_owners, "TEXT_BYTES_PER_BLOCK", 20_000)
    monkeypatch.setattr(key_owners, "KEYS_PER_OWNER", 2_000)
    monkeypatch.setattr(suffix_ranks, "POSITIONS_PER_BLOCK", 5_000)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    base_text = generate_text(1, 300)
    long_text = generate_text(2, 40_000)
    boilerplate = generate_text(3, 20)
    rows = [
        *edge_case_rows(),
        *((i, base_text) for i in range(40, 10, -1)),
        *((50 + i, replace_random_words(base_text, i, 12)) for i in range(15)),
        *(
            (
                100 + i,
                f"{generate_text(100 + i, 30)} {boilerplate} {generate_text(200 + i, i)}",
            )
            for i in range(40)
        ),
        (7, long_text),
        (8, long_text[9_000:70_000] + boilerplate),
        (9, "é" * 30_000),
        (6, "é" * 26),
        (5, "ab" * 9_000),
        (200, generate_text(9, 50)),
        (200, generate_text(9, 50)),
        (200, generate_text(9, 60)),
        (201, generate_text(9, 70)),
    ]

    assert collect_dedup_results(
        remove_duplicate_substrings(with_conflicting_columns(documents(spark, rows)))
    ) == Counter(brute_force_dedup(rows))


@pytest.mark.parametrize("length", [9, 17, 70])
def test_handles_small_alphabet_with_custom_match_lengths(spark, length):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("\0a", [12, 1], k=rng.randrange(250))))
        for doc_id in range(60)
    ]

    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows), length)
    ) == Counter(brute_force_dedup(rows, length))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 40)), (2, generate_text(2, 40))]],
    ids=["no rows", "no repeats"],
)
def test_handles_empty_or_duplicate_free_input(spark, rows):
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, rows))
    ) == Counter(brute_force_dedup(rows))


def test_job_returns_sha256_of_deduplicated_text(spark, sample_dir):
    expected = brute_force_dedup(read_sample_rows(sample_dir))

    assert bag(jobs.repeated_passages(spark, sample_dir)) == Counter(
        (*doc_stats, len(spans), sha256(deduped_bytes).hexdigest())
        for *doc_stats, spans, deduped_bytes in expected
    )
