"""Helpers for building small test corpora. All texts are synthetic."""

from functools import cache
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "a  b   c \n\n d  ",
    "don't I'LL we've it's ' s",
    "nul\x00byte and \x1c separator \x1f",
    "no\u00a0break \u2003em \u3000wide \u0085next \u2028line  \u00a0",
    "ÀÉÎ İı ΣΑΣ straße ǅ",
    "日本語のテキスト、句読点。 😀😀 👩\u200d👩\u200d👧",
    "<|endoftext|> ! !! 123 4567.89e-1 #*$%&|<>",
    "e\u0301 combining \ufeff \ufffd",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "key",
    "block",
    "bucket",
    "score",
    "digest",
    "tokens",
    "words",
    "size",
    "ids",
    "spans",
    "kept",
    "count",
    "start",
    "n_tokens",
    "probability",
    "topic",
    "toxic",
    "listed_id",
    "payload",
    "original",
    "shard",
    "dimension_0",
    "_salt",
)


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("not yours") for name in _CONFLICTING_COLUMNS})


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a text of random words, each two to nine letters long. Deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


@cache
def word(number):
    rng = Random(number)
    return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))


def replace_random_words(text, seed, n_replacements):
    """Replace randomly chosen words with tokens unique to the seed and position."""
    rng, words = Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def edge_case_rows(first_id=1000):
    """Return rows covering the edge-case texts, a duplicate row, a null ID, and the min and max int64 IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[5],
        (None, "nobody's text"),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def valid_documents(rows):
    """Return (doc_id, text) for rows with a non-null ID, replacing null text with an empty string."""
    return [(row[0], row[1] or "") for row in rows if row[0] is not None]


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
