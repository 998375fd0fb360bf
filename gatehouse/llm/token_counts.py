"""Count tokens per document in flat token files that have no index.

Files are split into blocks, and tasks scan each block for the end-of-document (EOD) token with a single
vectorised comparison. A document can span any number of blocks, so a prefix scan over one summary row per
block gives each block the number of preceding documents and the end offset of the last one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.arrays import RaggedArray
from gatehouse.llm.files import list_files, open_file, read_range
from gatehouse.llm.prefix_scan import with_exclusive_scan
from gatehouse.llm.tasks import (
    Batches,
    map_partitions,
    choose_partition_count,
    workspace,
)
from gatehouse.scaling.storage import materialize

_BYTES_PER_TASK = 256 << 20


def count_tokens(
    spark: SparkSession,
    location: str,
    end_id: int,
    id_type: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the token files at or under `location`, read as NumPy dtype `id_type`.

    `path` and `doc_no` (zero-based per file) identify the document. `offset` is the position of its first
    token, and `n_tokens` excludes the EOD token `end_id`. Two consecutive EOD tokens produce an empty
    document. Tokens after the last EOD token form a document with `terminated` set to false. An empty file
    produces no rows, and a file that ends partway through a token ID raises an error.
    """
    itemsize = np.dtype(id_type).itemsize

    def find_document_ends(batches: Batches) -> Batches:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                if block["length"] % itemsize:
                    raise ValueError(
                        f"{block['path']} ends within an id of {itemsize} bytes"
                    )
                block_start = block["block"] * block_tokens
                n_file_tokens = block["length"] // itemsize
                with open_file(block["path"]) as file:
                    data = read_range(
                        file,
                        block_start * itemsize,
                        min(block_tokens, n_file_tokens - block_start) * itemsize,
                    )
                token_ids = np.frombuffer(data, id_type)
                end_offsets = block_start + np.flatnonzero(token_ids == end_id)
                if (
                    block_start + len(token_ids) == n_file_tokens
                    and token_ids[-1] != end_id
                ):
                    end_offsets = np.append(end_offsets, n_file_tokens)
                yield batch.slice(row_idx, 1).append_column(
                    "ends",
                    RaggedArray.of_lengths(end_offsets, [len(end_offsets)]).to_lists(),
                )

    files_df = list_files(spark, location, pattern)
    ends_col = F.col("ends")
    n_partitions = choose_partition_count(
        spark, files_df.agg(F.sum("length")).first()[0] or 0, _BYTES_PER_TASK
    )
    last_block = F.floor((F.col("length") - 1) / (block_tokens * itemsize))
    blocks_df = files_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    ).repartition(n_partitions, "path", "block")
    summary_cols = {
        "documents": F.size(ends_col),
        "resume": F.coalesce(F.array_max(ends_col) + 1, F.lit(0)),
    }

    with workspace(spark) as keep:
        doc_ends_df = map_partitions(
            blocks_df,
            find_document_ends,
            "path STRING, length BIGINT, block BIGINT, ends ARRAY<BIGINT>",
        )
        doc_ends_df = materialize(doc_ends_df.withColumns(summary_cols))
        prefix_scan_df = with_exclusive_scan(
            doc_ends_df.select("path", "block", *summary_cols),
            "block",
            ["path"],
            sums=["documents"],
            maxima=["resume"],
        )
        offset = F.coalesce(
            F.get(ends_col, F.col("place") - 1) + 1, F.col("resume_before")
        )
        return keep(
            doc_ends_df.join(prefix_scan_df.drop(*summary_cols), ["path", "block"])
            .select("*", F.posexplode(ends_col).alias("place", "end"))
            .select(
                "path",
                (F.col("documents_before") + F.col("place")).alias("doc_no"),
                offset.alias("offset"),
                (F.col("end") - offset).alias("n_tokens"),
                (F.col("end") * itemsize < F.col("length")).alias("terminated"),
            )
        )
