"""Test token store round trips, both sequential and by document ID, against the tokenizers library."""

import zlib
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatehouse.llm import jobs
from gatehouse.llm.files import publish
from gatehouse.llm.perfect_hash import PerfectHash
from gatehouse.llm.pieces import vocabulary_path
from gatehouse.llm.token_store import TokenStore
from gatehouse.llm.tokenizing import load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    valid_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import bag

ROWS = [
    *edge_case_rows(),
    *((3 * i, generate_text(i, i)) for i in range(80)),
    (7, generate_text(7, 40_000)),
    (3, "~"),
]


def make_reference_encoder(tokenizer_file):
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encode():
    return make_reference_encoder(jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def expected(encode):
    """Map document IDs, in ascending order, to token IDs. For duplicate ID 3, the text that sorts last is stored."""
    return {doc_id: encode(text) for doc_id, text in sorted(valid_documents(ROWS))}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("token store"))
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        TokenStore.write(
            with_conflicting_columns(documents(spark, ROWS)),
            store_dir,
            vocabulary_path(jobs.TOKENIZER_FILE),
        )
    finally:
        spark.conf.unset(config_key)
    return TokenStore.open(store_dir)


def test_shards_contain_all_tokens_in_document_order(store, expected):
    shards = sorted(Path(store.folder).glob("shard-*.bin"))

    assert len(shards) > 1
    assert np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist() == [
        *chain(*expected.values())
    ]
    assert (store.n_documents, store.n_tokens) == (
        len(expected),
        sum(map(len, expected.values())),
    )


def test_get_returns_tokens_for_known_ids_and_none_otherwise(store, expected):
    assert {doc_id: store.get(doc_id).tolist() for doc_id in expected} == expected
    assert all(
        store.get(doc_id) is None
        for doc_id in range(-300, 300)
        if doc_id not in expected
    )


def test_bulk_read_returns_requested_documents(spark, store, expected):
    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    requested_ids = [*range(0, 2000, 2), 7, 7, None]

    result_df = store.read(documents(spark, [(doc_id,) for doc_id in requested_ids]))

    assert bag(result_df) == Counter(
        (doc_id, offsets[doc_id], len(token_ids), tuple(token_ids))
        for doc_id, token_ids in expected.items()
        if doc_id in requested_ids
    )


def test_empty_store_returns_no_documents(spark, tmp_path):
    store = TokenStore.write(
        documents(spark, []), str(tmp_path), vocabulary_path(jobs.TOKENIZER_FILE)
    )

    assert store.get(1) is None
    assert store.read(documents(spark, [(1,)])).isEmpty()


def test_write_to_non_empty_directory_raises(spark, store):
    with pytest.raises(FileExistsError):
        TokenStore.write(
            documents(spark, []), store.folder, vocabulary_path(jobs.TOKENIZER_FILE)
        )


def test_publish_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), publish(f"{tmp_path}/shard.bin") as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard.bin").exists()

    for _ in range(2):
        with publish(f"{tmp_path}/shard.bin") as file:
            file.write(b"whole")
    assert (tmp_path / "shard.bin").read_bytes() == b"whole"


@pytest.mark.parametrize("count", [0, 1, 2, 63, 100_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) << 20
    serialized = PerfectHash.build(keys).to_bytes()

    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 1024


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="different keys"):
        PerfectHash.build(np.array([5, 6, 5], np.uint64))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t'stredlIé1.!\x1c\x85\xa0«\u2003…\u3000日😀", max_size=25),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(encode, texts):
    encoded = load_tokenizer(vocabulary_path(jobs.TOKENIZER_FILE)).encode(
        pa.array(texts, pa.string()), 0
    )

    assert [token_ids.tolist() for token_ids in encoded] == list(map(encode, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    encoded = load_tokenizer(vocabulary_path("word_bpe_49k.json")).encode(
        pa.array(EDGE_CASE_TEXTS[1:]), 0
    )

    assert [token_ids.tolist() for token_ids in encoded] == list(
        map(make_reference_encoder("word_bpe_49k.json"), EDGE_CASE_TEXTS[1:])
    )


def test_job_returns_offsets_and_checksums(spark, sample_dir, encode):
    encoded = {
        doc_id: encode(text)
        for doc_id, text in sorted(valid_documents(read_sample_rows(sample_dir)))
    }
    offsets = accumulate(map(len, encoded.values()), initial=0)

    assert bag(jobs.stored_tokens(spark, sample_dir)) == Counter(
        (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, token_ids), offset in zip(encoded.items(), offsets)
    )
