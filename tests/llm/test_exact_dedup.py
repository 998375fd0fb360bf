"""Tests for exact deduplication with the extendible hash index, using a dictionary-based reference."""

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from gatehouse.llm import exact_dedup, jobs, jobs_sql
from gatehouse.llm.exact_dedup import (
    HashIndex,
    find_exact_duplicates,
    drop_exact_duplicates,
)
from tests.llm.support import (
    documents,
    valid_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict, run_sql


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in valid_documents(rows):
        ids_by_text[text.encode().lower()].append(doc_id)
    return Counter(
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_handles_edge_cases_and_texts_differing_only_in_suffix(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *edge_case_rows(),
        (1, "Été"),
        (2, "éTé"),
        (3, "ÉTé"),
        (4, long_text),
        (5, long_text + "."),
        (6, long_text.title()),
        (7, "ONE"),
    ]

    assert bag(
        find_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force_dedup(rows)


def test_only_overfull_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    rows = [
        (doc_id, f"text {doc_id}" if doc_id % 3 else "Hot") for doc_id in range(900)
    ] + [(897, "HOT")]

    index = HashIndex.build(
        documents(spark, rows), str(tmp_path / "index"), capacity=20
    )

    directory = index.directory().collect()
    entries_df = spark.read.parquet(f"{index.folder}/entries")
    depths = {row.local_depth for row in directory}
    assert len(depths) > 1 and sorted(row.slot for row in directory) == list(
        range(2 ** max(depths))
    )
    assert all(row.bucket == row.slot % 2**row.local_depth for row in directory)
    assert (
        max(bag(entries_df.select("bucket", "key").distinct(), "bucket").values()) <= 20
    )
    assert max(bag(entries_df, "bucket", "page").values()) < 40
    assert bag(index.members()) == brute_force_dedup(rows)


def test_hash_collisions_are_resolved_by_comparing_bytes(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(
        exact_dedup, "text_key", lambda text: F.length(text).cast("bigint")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(doc_id, f"text {doc_id % 70}") for doc_id in range(200)] + [
        (200, "a"),
        (201, "b"),
        (202, "A"),
    ]
    docs_df = documents(spark, rows)
    probes_df = documents(spark, [(1, "TEXT 69"), (2, "text 70"), (3, "a"), (4, None)])

    index = HashIndex.build(docs_df, str(tmp_path / "index"), capacity=40)

    assert bag(index.members()) == brute_force_dedup(rows)
    assert collect_as_dict(
        HashIndex(spark, index.folder).find(probes_df, docs_df), "doc_id", "keep_id"
    ) == {1: 139, 3: 202}


def test_extended_index_matches_full_dedup_and_leaves_original_unchanged(
    spark, tmp_path
):
    old_rows = [
        (doc_id, f"text {doc_id}" if doc_id % 3 else "hot") for doc_id in range(150)
    ] + edge_case_rows()
    old_rows += [(doc_id, "only old") for doc_id in range(2000, 2050)] + [
        (1, "a second text of one id")
    ]
    new_rows = [
        (doc_id, f"TEXT {doc_id % 400}" if doc_id % 7 else "Hot")
        for doc_id in range(200, 600)
    ] + edge_case_rows(-50)
    index = HashIndex.build(
        documents(spark, old_rows), str(tmp_path / "old"), capacity=20
    )

    new_df, indexed_df = (
        with_conflicting_columns(documents(spark, rows))
        for rows in (new_rows, old_rows)
    )
    extended_index = index.extended(
        new_df, indexed_df, str(tmp_path / "new"), capacity=20
    )

    bucket_by_slot = collect_as_dict(extended_index.directory(), "slot", "bucket")
    bucket_by_key = collect_as_dict(
        spark.read.parquet(f"{extended_index.folder}/entries")
        .select("key", "bucket")
        .distinct(),
        "key",
        "bucket",
    )
    assert (
        len(bucket_by_slot) > index.directory().count()
        and max(Counter(bucket_by_key.values()).values()) <= 20
    )
    assert all(
        bucket == bucket_by_slot[key % len(bucket_by_slot)]
        for key, bucket in bucket_by_key.items()
    )
    assert bag(extended_index.members()) == brute_force_dedup(old_rows + new_rows)
    assert bag(index.members()) == brute_force_dedup(old_rows)


def test_keeps_one_row_per_text_regardless_of_order_and_partitioning(spark):
    expected_rows = [
        (1, "a", "en"),
        (1, "b", "en"),
        (2, "C", "de"),
        (3, "d", "de"),
        (5, None, "en"),
    ]
    dropped_rows = [
        (1, "a", "en"),
        (1, "c", "en"),
        (3, "d", "en"),
        (3, "d", "fr"),
        (4, "", "en"),
        (None, "e", "en"),
    ]

    for rows, partitions in (
        (expected_rows + dropped_rows, 1),
        (dropped_rows + expected_rows, 4),
    ):
        docs_df = with_conflicting_columns(
            documents(spark, rows, partitions)
        ).withColumn("row", F.create_map())
        deduplicated_df = drop_exact_duplicates(docs_df)

        assert deduplicated_df.dtypes == docs_df.dtypes
        assert bag(deduplicated_df.select("doc_id", "text", "lang")) == Counter(
            expected_rows
        )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, larger_sample_dir):
    assert bag(jobs.exact_copies(spark, larger_sample_dir)) == bag(
        run_sql(larger_sample_dir, jobs_sql.EXACT_DUPLICATES)
    )
