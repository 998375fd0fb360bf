"""Binary storage for tokenized documents, supporting sequential streaming and random access by document ID.

    shard-NNNNNN.bin   raw unsigned little-endian token IDs, with documents in ascending ID order
    index-NNNNNN.mph   one index partition: the serialized hash function's length, the function, and its slots
    store.json         the token dtype, end-of-document token ID and index partition count; written last

A document's fingerprint (the XXH64 of its ID) selects the index partition. That partition's minimal perfect
hash selects the slot, which holds the location of the tokens. The index stores no keys, but each slot keeps
the fingerprint to detect unknown IDs. Once a partition's hash is loaded, a lookup takes two range reads.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets
from gatehouse.llm.corpus import select_utf8_texts
from gatehouse.llm.files import (
    file_exists,
    create_output_folder,
    open_file,
    publish,
    read_range,
)
from gatehouse.llm.perfect_hash import PerfectHash
from gatehouse.llm.prefix_scan import with_exclusive_scan
from gatehouse.llm.tasks import (
    Batches,
    ship_package,
    map_partitions,
    choose_partition_count,
    slice_batches,
    workspace,
)
from gatehouse.llm.tokenizing import load_tokenizer
from gatehouse.scaling.joins import join_lookup
from gatehouse.scaling.storage import materialize

KEYS_PER_PART = 1 << 18

_TOKENS_PER_TASK = 1 << 25
_TOKENS_PER_READ = 1 << 20
# Matches the seed of Spark's xxhash64, which is collision-free on 64-bit integers.
_FINGERPRINT_SEED = 42

# `offset` is the document's token offset within its shard; `start` is its global token offset in the store.
_SLOT = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
    ]
)
_LOCATION_SCHEMA = "doc_id BIGINT, start BIGINT, offset BIGINT, shard INT, n_tokens INT"


@dataclass(frozen=True)
class TokenStore:
    folder: str
    id_type: str
    end_id: int
    n_parts: int
    n_documents: int
    n_tokens: int
    _functions: dict[int, tuple[PerfectHash, int]] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def write(
        cls, docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0
    ) -> TokenStore:
        """Tokenize each text without truncation, append `end_id`, and write the store to a new folder.

        Null or empty text is stored as just `end_id`. Rows are deduplicated by `doc_id`, keeping `max(text)`.
        Each shard is one range partition, so `spark.sql.shuffle.partitions` controls the shard size.
        """
        spark = docs.sparkSession
        folder = create_output_folder(docs.sparkSession, folder)
        texts_df = (
            select_utf8_texts(docs)
            .repartitionByRange("doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        with workspace(spark):
            locations_df = materialize(
                _write_shards(
                    texts_df.sortWithinPartitions("doc_id"),
                    folder,
                    tokenizer_path,
                    end_id,
                )
            )
            shard_stats_df = locations_df.groupBy("shard").agg(
                F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
            )
            shard_stats_df = materialize(
                with_exclusive_scan(shard_stats_df, "shard", sums=["tokens"])
            )
            n_documents, n_tokens = (
                total or 0
                for total in shard_stats_df.agg(
                    F.sum("documents"), F.sum("tokens")
                ).first()
            )
            metadata = {
                "id_type": load_tokenizer(tokenizer_path).id_type(end_id).str,
                "end_id": end_id,
                "n_parts": choose_partition_count(spark, n_documents, KEYS_PER_PART),
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
            store = cls(folder, **metadata)
            global_offset = F.col("tokens_before") + F.col("offset")
            store._write_index(
                join_lookup(locations_df, shard_stats_df, ["shard"]).withColumn(
                    "start", global_offset
                )
            )
        with publish(f"{folder}/store.json") as file:
            file.write(json.dumps(metadata).encode())
        return store

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store at a fully qualified path. Does not require a Spark session."""
        with open_file(f"{folder}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if it is not found. Does not require a Spark session."""
        key = np.array(
            [
                xxhash.xxh64_intdigest(
                    np.array(doc_id, "<i8").tobytes(), _FINGERPRINT_SEED
                )
            ],
            np.uint64,
        )
        fingerprint = key.view(np.int64).item()
        part_id = fingerprint % self.n_parts
        if part_id not in self._functions and not file_exists(self._part_path(part_id)):
            return None
        with open_file(self._part_path(part_id)) as file:
            if part_id not in self._functions:
                self._functions[part_id] = _read_perfect_hash(file)
            perfect_hash, slots_start = self._functions[part_id]
            slot_idx = max(perfect_hash.slots(key).item(), 0)
            slot = np.frombuffer(
                read_range(
                    file, slots_start + slot_idx * _SLOT.itemsize, _SLOT.itemsize
                ),
                _SLOT,
            )[0]
        if slot["fingerprint"] != fingerprint:
            return None
        return self._read_ids(slot["shard"], slot["offset"], slot["n_tokens"])

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Return `start`, `offset`, `shard` and `n_tokens` for each distinct `doc_id` in `keys_df` found in the store."""

        def lookup_partition(
            group_key: tuple[pa.Scalar], lookup_keys: pa.Table
        ) -> pa.Table:
            path = self._part_path(group_key[0].as_py())
            fingerprints = lookup_keys["fingerprint"].to_numpy()
            slots, is_stored = np.zeros(len(lookup_keys), _SLOT), np.zeros(
                len(lookup_keys), bool
            )
            if file_exists(path):
                with open_file(path) as file:
                    perfect_hash, slots_start = _read_perfect_hash(file)
                    slot_table = np.frombuffer(
                        read_range(file, slots_start, file.size() - slots_start), _SLOT
                    )
                slots = slot_table[perfect_hash.slots(fingerprints.view(np.uint64))]
                is_stored = slots["fingerprint"] == fingerprints
            locations = {name: slots[name] for name in _SLOT.names[1:]}
            return pa.table({"doc_id": lookup_keys["doc_id"], **locations}).filter(
                is_stored
            )

        ship_package(keys_df.sparkSession)
        doc_ids_df = keys_df.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        return (
            self._with_part(doc_ids_df)
            .groupBy("part")
            .applyInArrow(lookup_partition, _LOCATION_SCHEMA)
        )

    def read(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` for the documents found by `locate`.

        `ids` is an array column or, if `packed`, a binary column of unsigned little-endian 32-bit integers.
        """

        def read_tokens(batches: Batches) -> Batches:
            for batch in batches:
                shards, offsets, lengths = (
                    batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
                )
                batch_offsets = lengths_to_offsets(lengths)[:-1]
                # Coalesce contiguous documents in a shard into a single range read of bounded size.
                boundaries = [
                    run_offsets(key)
                    for key in (
                        shards,
                        offsets - batch_offsets,
                        batch_offsets // _TOKENS_PER_READ,
                    )
                ]
                for start, end in pairwise(np.unique(np.concatenate(boundaries))):
                    flat_ids = self._read_ids(
                        shards[start], offsets[start], lengths[start:end].sum()
                    )
                    token_ids = RaggedArray.of_lengths(
                        flat_ids.astype("<i4"), lengths[start:end]
                    )
                    doc_batch = batch.select(["doc_id", "start", "n_tokens"]).slice(
                        start, end - start
                    )
                    yield doc_batch.append_column(
                        "ids", token_ids.to_binary() if packed else token_ids.to_lists()
                    )

        n_partitions = choose_partition_count(
            keys_df.sparkSession, self.n_tokens, _TOKENS_PER_TASK
        )
        offset_bucket = F.floor(
            F.col("start")
            / min(_TOKENS_PER_READ, math.ceil((self.n_tokens + 1) / n_partitions))
        )
        locations_df = (
            self.locate(keys_df)
            .repartition(n_partitions, offset_bucket)
            .sortWithinPartitions("start")
        )
        schema = f"doc_id BIGINT, start BIGINT, n_tokens INT, ids {'BINARY' if packed else 'ARRAY<INT>'}"
        return map_partitions(locations_df, read_tokens, schema).withColumn(
            "n_tokens", F.col("n_tokens").cast("bigint")
        )

    def _write_index(self, locations_df: DataFrame) -> None:
        def write_partition(group_key: tuple[pa.Scalar], entries: pa.Table) -> pa.Table:
            keys = entries["fingerprint"].to_numpy().view(np.uint64)
            perfect_hash = PerfectHash.build(keys)
            slots = np.empty(len(keys), _SLOT)
            slot_indices = perfect_hash.slots(keys)
            header = perfect_hash.to_bytes()
            for name in _SLOT.names:
                slots[name][slot_indices] = entries[name].to_numpy()
            with publish(self._part_path(group_key[0].as_py())) as file:
                file.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
            return pa.table({"n_keys": [len(keys)]})

        key_counts_df = (
            self._with_part(locations_df)
            .groupBy("part")
            .applyInArrow(write_partition, "n_keys BIGINT")
        )
        key_counts_df.write.format("noop").mode("append").save()

    def _with_part(self, df: DataFrame) -> DataFrame:
        fingerprint = F.xxhash64("doc_id")
        return df.withColumns(
            {"fingerprint": fingerprint, "part": F.pmod(fingerprint, self.n_parts)}
        )

    def _part_path(self, part_id: int) -> str:
        return f"{self.folder}/index-{part_id:06d}.mph"

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with open_file(_shard_path(self.folder, shard)) as file:
            return np.frombuffer(
                read_range(file, int(offset) * itemsize, int(count) * itemsize),
                self.id_type,
            )


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Write one shard per partition of `docs`, without a shuffle, global ordering or index.

    Returns `doc_id`, `path`, `offset` and `n_tokens` for each row; this metadata is not stored in the files.
    """
    folder = create_output_folder(docs.sparkSession, folder)
    texts_df = select_utf8_texts(docs).sortWithinPartitions("doc_id", "text")
    locations_df = materialize(_write_shards(texts_df, folder, tokenizer_path, end_id))
    path = F.format_string("%s/shard-%06d.bin", F.lit(folder), "shard")
    return locations_df.select("doc_id", path.alias("path"), "offset", "n_tokens")


def _write_shards(
    texts_df: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Write each partition as one shard and return the location of each document."""

    def write_shard(batches: Batches) -> Batches:
        sliced_batches = slice_batches(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with publish(_shard_path(folder, shard)) as file:
            for batch in chain([first_batch], sliced_batches):
                token_ids = load_tokenizer(tokenizer_path).encode(batch["text"], end_id)
                file.write(token_ids.values.tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(token_ids), shard, np.int32),
                        "offset": tokens_written + token_ids.offsets[:-1],
                        "n_tokens": token_ids.lengths().astype(np.int32),
                    }
                )
                tokens_written += len(token_ids.values)

    return map_partitions(
        texts_df, write_shard, "doc_id BIGINT, shard INT, offset BIGINT, n_tokens INT"
    )


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.bin"


def _read_perfect_hash(index_file: pa.NativeFile) -> tuple[PerfectHash, int]:
    """Return an index partition's perfect hash function and the byte offset of its first slot."""
    size = int.from_bytes(read_range(index_file, 0, 8), "little")
    return PerfectHash.from_bytes(read_range(index_file, 8, size)), 8 + size
