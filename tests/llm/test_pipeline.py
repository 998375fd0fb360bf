"""Per-stage and end-to-end tests for the corpus pipeline. A made-up word stands in for toxic language."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gatehouse.llm import byte_bpe, jobs
from gatehouse.llm.pieces import vocabulary_path
from tests.llm.support import (
    documents,
    replace_random_words,
    valid_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict

TOXIC_IDS = set(range(0, 300, 5))
EXACT_DUPLICATE_IDS = {301, 302, 1000}
NEAR_DUPLICATE_IDS = {311, 312}


def build_corpus_rows():
    rows = [
        (
            doc_id,
            generate_text(doc_id, 70, vocabulary=900)
            + " grobnik" * (doc_id in TOXIC_IDS),
        )
        for doc_id in range(300)
    ]
    exact_dup_text = generate_text(301, 80).replace("é", "e")
    near_dup_text = generate_text(310, 200)
    rows += [
        (301, exact_dup_text),
        (302, exact_dup_text.upper()),
        (303, exact_dup_text),
        (310, near_dup_text),
        (320, generate_text(320, 30_000)),
    ]
    rows += [
        (doc_id, replace_random_words(near_dup_text, doc_id, 2))
        for doc_id in NEAR_DUPLICATE_IDS
    ]
    indexed_rows = enumerate(rows + edge_case_rows())
    return [
        (*row, ("en", "de", None)[i % 3], "web" if i % 4 else None)
        for i, row in indexed_rows
    ]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, build_corpus_rows())).write.parquet(
        f"{directory}/documents.parquet"
    )
    labels = {
        "doc_id": range(200),
        "toxic": [int(doc_id in TOXIC_IDS) for doc_id in range(200)],
    }
    pq.write_table(pa.table(labels), directory / "labels.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    """Run the pipeline once and return the output of each stage along with the final result."""
    stage_outputs = {}

    def capture_output(name, stage):
        def run_stage(*args):
            output_df = stage(*args)
            stage_outputs[name] = output_df.toArrow()
            return output_df

        return name, run_stage

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [capture_output(*stage) for stage in corpus_pipeline.STAGES],
        )
        return stage_outputs, corpus_pipeline.run(spark, corpus_dir)


def test_each_filter_drops_only_expected_documents(outputs):
    ids_by_stage = {
        name: sorted(table["doc_id"].to_pylist()) for name, table in outputs[0].items()
    }
    non_toxic_ids = sorted(
        doc_id
        for doc_id, _ in valid_documents(build_corpus_rows())
        if doc_id not in TOXIC_IDS
    )

    assert ids_by_stage["toxicity"] == non_toxic_ids
    assert ids_by_stage["exact_dedup"] == sorted(
        set(non_toxic_ids) - EXACT_DUPLICATE_IDS
    )
    assert ids_by_stage["near_dedup"] == sorted(
        set(non_toxic_ids) - EXACT_DUPLICATE_IDS - NEAR_DUPLICATE_IDS
    )
    assert set() < set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
    assert ids_by_stage["byte_bpe"] == ids_by_stage["mixing"]


def test_filters_pass_all_columns_through(spark, outputs, corpus_dir):
    input_table = spark.read.parquet(f"{corpus_dir}/documents.parquet").toArrow()

    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[0][name].column_names == input_table.column_names
        assert bag(outputs[0][name]) <= bag(input_table)


def test_result_decodes_to_sampled_texts(outputs):
    decoded = collect_as_dict(
        byte_bpe.decode(outputs[1], vocabulary_path(jobs.RANKS_FILE)),
        "doc_id",
        "decoded",
    )

    assert decoded == {
        row["doc_id"]: (row["text"] or "").encode()
        for row in outputs[0]["mixing"].to_pylist()
    }


def test_exact_dedup_keeps_each_text_once_with_duplicate_ids(spark, corpus_dir):
    rows = [
        (1, "first of one id"),
        (1, "second of one id"),
        (2, "copied"),
        (2, "its own"),
        (3, "Copied"),
    ]

    deduplicated_df = corpus_pipeline.drop_exact_copies(
        spark, documents(spark, rows * 2), corpus_dir
    )

    assert bag(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        set(rows) - {(2, "copied")}, 1
    )


def test_toxicity_filter_keeps_clean_text_sharing_id_with_toxic_text(spark, corpus_dir):
    clean_text = generate_text(1, 70, vocabulary=900)

    filtered_df = corpus_pipeline.drop_toxic(
        spark,
        documents(spark, [(1, clean_text), (1, f"{clean_text} grobnik")]),
        corpus_dir,
    )

    assert bag(filtered_df, "doc_id", "text") == {(1, clean_text): 1}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id BIGINT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
