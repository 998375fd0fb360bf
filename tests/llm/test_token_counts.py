"""Test the distributed separator scan against a sequential scan of the token IDs."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from gatehouse.llm import jobs, prefix_scan
from gatehouse.llm.pieces import vocabulary_path
from gatehouse.llm.token_counts import count_tokens
from gatehouse.llm.token_store import write_token_files
from tests.llm.support import (
    documents,
    valid_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag

# The separator's two bytes also appear across a token boundary wherever 0x0100 is followed by 0x0002.
END = 0x0201


def find_document_boundaries(token_ids):
    """Return (doc_no, offset, n_tokens, terminated) for each document."""
    boundaries, start = [], 0
    for position, token_id in enumerate(token_ids):
        if token_id == END:
            boundaries.append((len(boundaries), start, position - start, True))
            start = position + 1
    return boundaries + [(len(boundaries), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    "id_type, block_tokens", [("<u2", 1), ("<u2", 7), ("<u4", 64), ("<u2", 10**6)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(prefix_scan, "BLOCKS_PER_GROUP", 3)
    files = {
        "mixed.bin": Random(1).choices([END, 0, 0x0100, 0x0002], k=300),
        "long one.bin": [5] * 200 + [END] + [5] * 247 + [END],
        "deeper/only ends.bin": [END] * 15,
        "no end.bin": [5] * 70,
        "empty.bin": [],
    }
    (tmp_path / "deeper").mkdir()
    (tmp_path / "notes.txt").write_text("not tokens")
    for name, token_ids in files.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)

    counts_df = count_tokens(
        spark, str(tmp_path), END, id_type, block_tokens=block_tokens
    )

    assert bag(counts_df) == Counter(
        (f"file:{tmp_path}/{name}", *row)
        for name in files
        for row in find_document_boundaries(files[name])
    )


def test_counts_and_offsets_match_writer_output(spark, tmp_path):
    rows = [*edge_case_rows(), (1, generate_text(1, 30_000))]
    tokenizer_path = vocabulary_path(jobs.TOKENIZER_FILE)
    written_df = write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        tokenizer_path,
        50256,
    )

    counts_df = count_tokens(spark, str(tmp_path), 50256, block_tokens=5000)

    assert written_df.count() == len(valid_documents(rows))
    assert bag(counts_df, "path", "offset", "n_tokens") == bag(
        written_df.selectExpr("path", "offset", "n_tokens - 1")
    )


def test_directory_without_tokens_returns_no_documents(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), vocabulary_path(jobs.TOKENIZER_FILE), END
    ).isEmpty()
    assert count_tokens(spark, str(tmp_path), END).isEmpty()


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\1\2\3")

    with pytest.raises(PySparkException, match="ends within an id"):
        count_tokens(spark, str(tmp_path), END)
