"""Jobs that run the corpus operators on a folder of tables with production settings.

Each job returns one compact row per document, with digests in place of texts and token IDs, for
auditing and comparing runs. Call the operators directly to get the texts, spans and token IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import byte_bpe
from gatehouse.llm.corpus import read_corpus_table
from gatehouse.llm.exact_dedup import find_exact_duplicates
from gatehouse.llm.jaccard_join import find_near_duplicate_groups
from gatehouse.llm.mixing import Mixture, TemperedTargets, lexical_topic, mix_to_targets
from gatehouse.llm.pieces import vocabulary_path
from gatehouse.llm.quality import LikelihoodRatios, score_quality
from gatehouse.llm.suffix_dedup import remove_duplicate_substrings
from gatehouse.llm.token_store import TokenStore
from gatehouse.llm.toxicity import ToxicityModel
from gatehouse.llm.web_archive_reader import read_records, resolve_revisits
from gatehouse.llm.web_archive_writer import PAGE_ID_FIELD, write_packages
from gatehouse.scaling.storage import new_scratch_path, scratch_scope

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

MIXTURE_TARGETS = {
    "source": TemperedTargets(),
    "lang": TemperedTargets(),
    "topic": TemperedTargets(),
}

_FOLDS = 5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document; return counts and a digest of the remaining text."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. `held_out` marks documents excluded from training for evaluation."""
    scored = fit_toxicity(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, read each back through the index, and return its offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    with scratch_scope(spark) as persist:
        store = TokenStore.write(
            docs,
            out_dir or new_scratch_path(spark, "tokens"),
            vocabulary_path(TOKENIZER_FILE),
        )
        tokenized_docs = TokenStore.open(store.folder).read(docs, packed=True)
        return persist(
            tokenized_docs.select(
                "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
            )
        )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID of the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and a verdict per document, using those labelled high quality as the trusted set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    trusted = read_corpus_table(spark, data_dir, "labels").where(F.col("quality") == 1)
    return score_quality(docs, LikelihoodRatios.fit(docs, trusted))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the pages, read the packages back, and return the size and digest of each page's resolved payload."""
    page_id = F.col("fields")[PAGE_ID_FIELD.lower()].cast("bigint")
    page_id = F.when(F.col("problem").isNull(), page_id).otherwise(
        F.raise_error(F.col("problem"))
    )
    with scratch_scope(spark) as persist:
        folder = out_dir or new_scratch_path(spark, "archive")
        write_packages(read_corpus_table(spark, data_dir, "pages"), folder)
        records = read_records(spark, folder).withColumns(
            {
                "page_id": page_id,
                "payload_bytes": F.octet_length("payload").cast("bigint"),
            }
        )
        payload_cols = ["payload_bytes", "payload_digest"]
        records = persist(
            records.select(
                "page_id", *payload_cols, "record_type", "record_id", "refers_to"
            )
        )
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a mixture balanced by source, language and topic."""
    return build_balanced_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).documents


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token IDs and the decoded bytes."""
    ranks_path = vocabulary_path(RANKS_FILE)
    encoded = byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), ranks_path
    )
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on an 80% training split of the labelled documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return ToxicityModel.fit(docs, labels.where(~_is_held_out()))


def build_balanced_mixture(docs: DataFrame) -> Mixture:
    """Sample half the corpus by word count to match `MIXTURE_TARGETS`, deriving topic labels from the text."""
    return mix_to_targets(
        docs, MIXTURE_TARGETS, derived={"topic": lexical_topic("text")}
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0
