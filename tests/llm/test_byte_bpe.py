"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gatehouse.llm import byte_bpe, jobs
from gatehouse.llm.byte_bpe import BpeMerger, read_ranks
from gatehouse.llm.pieces import SPLIT_PATTERN, PieceEncoder, vocabulary_path
from tests.llm.support import (
    documents,
    valid_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import bag


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(jobs.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return build_tiktoken_encoding(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return PieceEncoder(BpeMerger(read_ranks(ranks_path)).encode)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t'stredlIé1.!\x1c\x85\xa0«\u2003…\u3000日😀", max_size=25),
        max_size=6,
    )
)
def test_piece_encoder_matches_tiktoken(encoder, library, texts):
    assert [ids.tolist() for ids in encoder(pa.array(texts, pa.string()))] == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("words", [3, 400], ids=["one by one", "in step"])
@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_ranked_pair_first_with_random_ranks(seed, words):
    rng = Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = [bytes(rng.choices(b"aab", k=rng.randint(1, 70))) for _ in range(words)]

    encoded = [ids.tolist() for ids in BpeMerger(ranks).encode(texts)]

    assert encoded == [
        *map(build_tiktoken_encoding(ranks).encode_ordinary, map(bytes.decode, texts))
    ]


def test_round_trip_preserves_edge_cases_and_very_long_words(
    spark, ranks_path, library
):
    rows = [
        *edge_case_rows(),
        *enumerate(
            [
                generate_text(1, 60_000),
                "a" * 30_000,
                generate_text(2, 4_000).replace(" ", ""),
                " " * 999,
            ]
        ),
    ]

    encoded_df = byte_bpe.encode(
        with_conflicting_columns(documents(spark, rows)), ranks_path
    )

    expected = Counter(
        (doc_id, tuple(library.encode_ordinary(text)), text.encode())
        for doc_id, text in valid_documents(rows)
    )
    assert bag(byte_bpe.decode(encoded_df, ranks_path)) == expected


def test_decode_returns_empty_bytes_for_null_ids_and_raises_on_unknown_ids(
    spark, ranks_path
):
    def decode_ids(ids):
        encoded_df = spark.createDataFrame([(1, ids)], "doc_id INT, ids ARRAY<INT>")
        return byte_bpe.decode(encoded_df, ranks_path).first().decoded

    assert decode_ids(None) == b""
    with pytest.raises(PythonException, match="IndexError"):
        decode_ids([60_000])


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), ranks_path), ranks_path
    ).isEmpty()


def test_job_hashes_token_ids_and_decoded_bytes(spark, sample_dir, library):
    encoded = (
        (doc_id, library.encode_ordinary(text), text)
        for doc_id, text in valid_documents(read_sample_rows(sample_dir))
    )

    assert bag(jobs.bpe_round_trip(spark, sample_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in encoded
    )
