"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage consumes the full output of the previous one. All stages except the last filter rows and
preserve the input schema. Rows with a null `doc_id` are dropped, null text is treated as empty,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import byte_bpe
from gatehouse.llm.corpus import filter_by_doc_ids, read_corpus_table
from gatehouse.llm.exact_dedup import drop_exact_duplicates
from gatehouse.llm.jaccard_join import find_near_duplicate_groups
from gatehouse.llm.jobs import RANKS_FILE, build_balanced_mixture, fit_toxicity
from gatehouse.llm.pieces import vocabulary_path
from gatehouse.llm.tasks import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled `documents` in `sf_dir`.

    If there are no labels, nothing is flagged. Rows are classified independently, even if they share an id.
    """
    return fit_toxicity(spark, sf_dir).without_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Distinct texts that share an id are all kept."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts with no words are always kept."""
    with workspace(spark) as materialize:
        duplicate_ids = materialize(
            find_near_duplicate_groups(docs)
            .where("doc_id != component_id")
            .select("doc_id")
        )
    return filter_by_doc_ids(docs, duplicate_ids, present=False)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions. Null is its own category."""
    return build_balanced_mixture(docs).sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `ids` and `n_tokens`. Empty text produces no token ids."""
    return byte_bpe.encode(docs, vocabulary_path(RANKS_FILE)).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", sample_mixture),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
