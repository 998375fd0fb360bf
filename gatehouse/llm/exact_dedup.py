"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is keyed by its hash. The directory maps the low `depth` bits of a key to a bucket and doubles
until no bucket has too many distinct keys. Only overfull buckets split; the others gain extra slots.
Each bucket is processed by one task, which chains texts with the same key in byte order, so hash
collisions never produce false duplicates. Splitting cannot separate rows that share a key, so hot keys
are salted across overflow pages, which are processed by other tasks and merged afterwards.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.corpus import (
    lower_ascii,
    filter_by_doc_ids,
    select_texts,
    text_or_empty,
)
from gatehouse.llm.tasks import workspace
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.storage import materialize, new_scratch_path

# Approximate limit on directory slots and hot keys. Page capacity is raised only to stay within it.
_MAX_PAGES = 1 << 18


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Build a temporary index over `docs` and return its `HashIndex.members`."""
    return HashIndex.build(
        docs, new_scratch_path(docs.sparkSession, "hash-index")
    ).members()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the largest ID in each `find_exact_duplicates` group.

    Ties on ID go to the row whose JSON representation sorts first. A unique ID already identifies
    its row, so text is rehashed only for rows with duplicate IDs.
    """
    with workspace(docs.sparkSession) as persist:
        members = find_exact_duplicates(docs)
        id_flags = members.groupBy("doc_id").agg(
            (F.count("*") > 1).alias("repeats"), F.min("kept").alias("kept")
        )
        excluded_ids = persist(id_flags.where("repeats OR NOT kept"))
        resolved_docs = filter_by_doc_ids(docs, excluded_ids, present=False)
        duplicate_ids = excluded_ids.where("repeats")
        if duplicate_ids.isEmpty():
            return resolved_docs
        retained_keys = persist(
            filter_by_doc_ids(members.where("kept"), duplicate_ids)
            .select("doc_id", "text_sha256")
            .distinct()
        )

    digest = F.sha2(lower_ascii(text_or_empty()), 256)
    candidates = filter_by_doc_ids(docs, duplicate_ids).select(
        F.struct("*"), F.col("doc_id").cast("bigint"), digest
    )
    candidates = candidates.toDF("row", *retained_keys.columns).groupBy(
        *retained_keys.columns
    )
    first_rows = candidates.agg(F.min_by("row", F.to_json("row")).alias("row"))
    return resolved_docs.union(
        first_rows.join(retained_keys, retained_keys.columns, "left_semi").select(
            "row.*"
        )
    )


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored in a folder as `directory`, `entries` (sorted by bucket and key) and `overflow` tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, docs: DataFrame, folder: str, capacity: int = 1024) -> HashIndex:
        """Index `docs` in a new folder. `capacity` sets the keys per bucket and the rows per overflow page."""
        with workspace(docs.sparkSession):
            return cls(docs.sparkSession, folder)._filled(
                _with_text_key(docs), capacity
            )

    def extended(
        self,
        docs: DataFrame,
        indexed_docs: DataFrame,
        folder: str,
        capacity: int = 1024,
    ) -> HashIndex:
        """Write a copy of this index with `docs` added to a new folder. The original index remains usable.

        `indexed_docs` must be the documents this index was built from. The new directory extends the
        current one, and existing texts are compared again only if they share a key with a new text.
        The resulting members match those of a full rebuild.
        """
        new_docs = _with_text_key(docs)
        entries = self._table("entries")
        with workspace(self.spark):
            affected_keys = materialize(new_docs.select("key").distinct())
            affected_entries, unchanged_entries = (
                join_lookup(entries, affected_keys, ["key"], how)
                for how in ("left_semi", "left_anti")
            )
            existing_docs = _with_text_key(
                filter_by_doc_ids(
                    indexed_docs, materialize(affected_entries.select("doc_id"))
                )
            )
            keyed_docs = new_docs.unionByName(
                materialize(
                    join_lookup(existing_docs, affected_keys, ["key"], "left_semi")
                )
            )
            return HashIndex(self.spark, folder)._filled(
                keyed_docs, capacity, self.directory(), unchanged_entries
            )

    def directory(self) -> DataFrame:
        """Return each `slot` with its `bucket` and `local_depth`, the number of low bits the bucket's keys share."""
        return self._table("directory")

    def members(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every indexed row.

        Full texts are compared after ASCII lowercasing, with null treated as empty. The document with
        the largest ID in each group is kept. Every row, including repeated rows, counts toward its
        group size and appears in the output.
        """
        is_kept = F.col("doc_id") == F.col("keep_id")
        return self._entries().select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )

    def find(self, probes: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `keep_id` for the `probes` whose text is in this index, built from `indexed_docs`."""
        chain_heads = (
            self._entries()
            .where("doc_id = keep_id")
            .select("bucket", "key", "keep_id")
            .distinct()
        )
        indexed_texts = _with_text_key(indexed_docs).select(
            F.col("doc_id").alias("keep_id"), "text"
        )
        candidates = join_lookup(
            self._with_bucket(_with_text_key(probes)), chain_heads, ["bucket", "key"]
        )
        return join_lookup(
            candidates, indexed_texts, ["keep_id", "text"], "left_semi"
        ).select("doc_id", "keep_id")

    def _filled(
        self,
        keyed_docs: DataFrame,
        capacity: int,
        directory: DataFrame | None = None,
        unchanged_entries: DataFrame | None = None,
    ) -> HashIndex:
        """Write the three index tables. `unchanged_entries` cover keys not in `keyed_docs` and are only rebucketed."""
        all_keys = (
            keyed_docs.select("key")
            if unchanged_entries is None
            else keyed_docs.select("key").union(unchanged_entries.select("key"))
        )
        key_counts = materialize(all_keys.groupBy("key").count())
        n_keys, n_rows = key_counts.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        capacity = max(capacity, n_rows // _MAX_PAGES)
        initial_directory = (
            _uniform_directory(self.spark, n_keys // capacity)
            if directory is None
            else directory
        )
        _split_overfull_buckets(initial_directory, key_counts, capacity).write.parquet(
            f"{self.folder}/directory"
        )

        hot_keys = key_counts.select(
            "key", F.ceil(F.col("count") / capacity).alias("pages")
        ).where("pages > 1")
        entries = _build_chains(
            join_lookup(
                self._with_bucket(keyed_docs),
                hot_keys.hint("rebalance"),
                ["key"],
                "left",
            )
        )
        if unchanged_entries is not None:
            rebucketed = self._with_bucket(unchanged_entries.drop("bucket")).drop(
                "slot"
            )
            entries = entries.unionByName(
                rebucketed.sortWithinPartitions("bucket", "page", "key")
            )
        entries.write.parquet(f"{self.folder}/entries")
        _merge_overflow(self._table("entries")).write.parquet(f"{self.folder}/overflow")
        return self

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _with_bucket(self, keyed_df: DataFrame) -> DataFrame:
        directory = self.directory().select("slot", "bucket")
        return join_lookup(
            keyed_df.withColumn("slot", F.pmod("key", directory.count())),
            directory,
            ["slot"],
        )

    def _entries(self) -> DataFrame:
        join_keys = ["key", "head_id", "text_sha256"]
        return join_lookup(
            self._table("entries"), self._table("overflow"), join_keys, "left"
        ).withColumns(
            {
                "keep_id": F.coalesce("keep_id", "head_id"),
                "group_size": F.coalesce("group_size", "rows_on_page"),
            }
        )


def text_key(text: Column) -> Column:
    """Hash `text` to its index key. Collisions do not affect correctness."""
    return F.xxhash64(text)


def _with_text_key(docs: DataFrame) -> DataFrame:
    return (
        select_texts(docs)
        .withColumn("text", lower_ascii("text"))
        .withColumn("key", text_key(F.col("text")))
    )


def _uniform_directory(spark: SparkSession, n_buckets: int) -> DataFrame:
    """Build the deepest directory with one bucket per slot and at most `n_buckets` buckets (minimum one)."""
    depth = max(n_buckets.bit_length() - 1, 0)
    return (
        spark.range(1 << depth)
        .select("id", "id", F.lit(depth))
        .toDF("slot", "bucket", "local_depth")
    )


def _split_overfull_buckets(
    directory: DataFrame, keys: DataFrame, capacity: int
) -> DataFrame:
    """Split buckets until none exceeds `capacity`, doubling the directory when an overfull one is at global depth."""
    global_depth = directory.count().bit_length() - 1
    slot = F.col("slot")
    load = F.col("load")
    while True:
        loads = keys.groupBy(F.pmod("key", 1 << global_depth).alias("slot")).agg(
            F.count("*").alias("load")
        )
        loads = (
            loads.join(directory, "slot")
            .groupBy("bucket", "local_depth")
            .agg(F.sum(load).alias("load"))
        )
        overfull = materialize(loads.where(load > capacity))
        max_local_depth = overfull.agg(F.max("local_depth")).first()[0]
        if max_local_depth is None:
            return directory
        if max_local_depth == global_depth:
            directory = directory.withColumn(
                "slot", F.explode(F.array(slot, slot + (1 << global_depth)))
            )
            global_depth = global_depth + 1
        directory = materialize(
            directory.join(overfull, ["bucket", "local_depth"], "left")
            .withColumn(
                "local_depth", F.col("local_depth") + load.isNotNull().cast("int")
            )
            .selectExpr(
                "slot", "slot % shiftleft(1L, local_depth) AS bucket", "local_depth"
            )
        )


def _build_chains(bucketed_docs: DataFrame) -> DataFrame:
    """Repartition by bucket and page, then chain identical texts. The largest ID in each chain is its head."""
    page = F.pmod(F.xxhash64("doc_id"), F.col("pages"))
    text_window = Window.partitionBy("bucket", "page", "key", "text")
    is_overflow_head = F.col("page").isNotNull() & (F.col("doc_id") == F.col("head_id"))
    return (
        bucketed_docs.select("bucket", page.alias("page"), "key", "text", "doc_id")
        .repartition("bucket", "page")
        .withColumns(
            {
                "head_id": F.max("doc_id").over(text_window),
                "rows_on_page": F.count("*").over(text_window),
            }
        )
        .withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "text": F.when(is_overflow_head, F.col("text")),
            }
        )
    )


def _merge_overflow(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages by comparing their heads, the only entries that retain text."""
    heads = materialize(entries.where(F.col("text").isNotNull()).distinct())
    groups = heads.groupBy("key", "text").agg(
        F.max("head_id").alias("keep_id"), F.sum("rows_on_page").alias("group_size")
    )
    return join_lookup(heads, groups, ["key", "text"]).select(
        "key", "head_id", "text_sha256", "keep_id", "group_size"
    )
