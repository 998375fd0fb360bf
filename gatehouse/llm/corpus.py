"""Corpus table readers and shared helpers for text normalization and word splitting."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.sources.tables import table_path

# Word delimiters: space (0x20) and tab through carriage return (0x09-0x0D).
WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, dropping rows with a null ID and treating null text as empty."""
    doc_id = F.col("doc_id").cast("bigint")
    return docs.where(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text_or_empty().alias("text"), *extra_cols
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and replace invalid UTF-8 sequences with U+FFFD."""
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return F.array_remove(F.split(text, f"[{WHITESPACE_CLASS}]"), "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def filter_by_doc_ids(
    docs: DataFrame, lookup_df: DataFrame, present: bool = True
) -> DataFrame:
    """Semi-join `docs` with `lookup_df` on `doc_id`, or anti-join if `present` is false. Null IDs are dropped."""
    doc_id = F.col("doc_id")
    ids = lookup_df.select(F.col("doc_id").alias("listed_id"))
    return docs.where(doc_id.isNotNull()).join(
        ids, doc_id == ids["listed_id"], "left_semi" if present else "left_anti"
    )
