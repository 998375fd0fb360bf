"""Tests for direct and relayed key lookups between blocks and key owners, and for their shared radix sort."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gatehouse.llm import key_owners, suffix_ranks
from gatehouse.llm.arrays import mix64
from gatehouse.llm.key_owners import radix_argsort
from tests.llm.support import generate_text
from tests.support import bag


@pytest.fixture
def many_owners(monkeypatch):
    monkeypatch.setattr(key_owners, "KEYS_PER_OWNER", 100)
    monkeypatch.setattr(key_owners, "MAX_DIRECT_OWNERS", 4)


def counted(spark, values):
    """Return each value with its occurrence count, looked up from its key owner."""

    def build_lookup(block):
        def attach_counts(counts):
            return pa.table({"value": block["value"], "count": counts.astype(np.int64)})

        return key_owners.build_count_lookup(
            mix64(block["value"].to_numpy().view(np.uint64)), counters, attach_counts
        )

    counters = key_owners.build_hash_counters(spark, len(values), lambda counts: counts)
    values_df = spark.createDataFrame(
        pa.table({"place": range(len(values)), "value": values})
    )
    blocks = key_owners.assign_blocks(values_df, "place", len(values), 20)
    return key_owners.run_key_lookups(
        blocks, build_lookup, counters, "value BIGINT, count BIGINT"
    )


@pytest.mark.parametrize("n_owners, hops", [(4, 1), (9, 2), (11, 2), (500, 2)])
def test_direct_and_relayed_lookups_return_same_counts(
    spark, many_owners, monkeypatch, n_owners, hops
):
    monkeypatch.setattr(key_owners, "owner_count", lambda *_: n_owners)
    values = [i**2 % 101 if i % 3 else -1 for i in range(600)]

    counts_df = counted(spark, values)

    assert (
        counts_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FlatMapCoGroupsInArrow")
        == hops
    )
    assert bag(counts_df) == {
        (value, count): count for value, count in Counter(values).items()
    }


def test_suffixes_are_ranked_through_relays(spark, many_owners):
    passage, length = generate_text(0, 20), 50
    texts = [
        f"{generate_text(seed, 15)} {passage[3 * seed :]} {generate_text(seed + 99, 5)}".encode()
        for seed in range(1, 13)
    ]
    segments_df = spark.createDataFrame(
        pa.table({"bytes": texts, "doc_id": range(len(texts))})
    )

    earliest_doc_ids = {
        (bytes(text), start): run.earliest
        for text, runs in suffix_ranks.find_earliest_occurrences(
            segments_df, length
        ).collect()
        for run in runs
        for start in range(run.start, run.end - length + 1)
    }

    assert earliest_doc_ids == {
        (text, start): min(
            doc_id
            for doc_id, other_text in enumerate(texts)
            if text[start : start + length] in other_text
        )
        for text in texts
        for start in range(len(text) - length + 1)
    }


def test_ranks_increase_across_a_million_owners_at_100_tb_scale():
    n_owners = 1 << 20
    rank_partitions = suffix_ranks._build_rank_partitions(
        np.zeros(n_owners - 1, "S16"), n_open=10**14
    )

    ranks = np.concatenate(
        [
            rank_partitions.answer(owner, np.full(3, 2))
            for owner in (0, 1, n_owners - 2, n_owners - 1)
        ]
    )

    assert (ranks[1:] > ranks[:-1]).all() and ranks[0] > b""


@pytest.mark.parametrize("count", [0, 1, 300, 70_000])
@pytest.mark.parametrize("width", [1, 5, 8, 10, 16])
def test_radix_argsort_is_stable_and_orders_by_unsigned_bytes(count, width):
    keys = (
        np.random.default_rng(count)
        .choice(np.array([0, 1, 128, 255], np.uint8), count * width)
        .view(f"S{width}")
    )

    assert np.array_equal(radix_argsort(keys), np.argsort(keys, kind="stable"))
