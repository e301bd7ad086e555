"""All documents and the credential in this module are synthetic test data."""

import numpy as np
import pytest

import corpus_pipeline
from casegraph.folders import materialize
from casegraph.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_random_text
from tests.support.tables import collect_sorted


def write_tables(spark, data_dir, rows, quality_labels=(), benchmark_items=()):
    corpus_df = documents(spark, rows, "quality", "row_key").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    literal_table(spark, quality_labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    literal_table(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, byte_tokenizer):
    clean_docs = {seed: make_random_text(80, seed) for seed in range(30)}
    low_quality_docs = {
        seed: make_random_text(80, seed).upper().replace(" ", "!! ")
        for seed in range(30, 50)
    }
    benchmark_item = make_random_text(20, 99)
    text_with_secret = (
        f"{make_random_text(70, 52)} password=notarealone1 {make_random_text(9, 53)}"
    )
    injected_docs = {
        50: clean_docs[3] + " more",
        51: f"{make_random_text(60, 51)} {benchmark_item}",
        52: text_with_secret,
    }
    quality_labels = [(doc_id, int(doc_id < 30)) for doc_id in range(0, 50, 2)]
    data_dir = write_tables(
        spark,
        tmp_path,
        list((clean_docs | low_quality_docs | injected_docs).items()),
        quality_labels,
        [benchmark_item],
    )

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), retained_ids in zip(
        corpus_pipeline.STAGES, ([50, 51, 52], [51, 52], [52], [52])
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes and [
            doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")
        ] == [*clean_docs, *retained_ids]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    pieces = collect_sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir), "doc_id", "ids"
    )
    decoded = {
        doc_id: byte_tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in pieces
    }
    assert decoded == clean_docs | {
        52: text_with_secret.replace("notarealone1", "[REDACTED]")
    }


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, [None, -(2**62), 1, 4, 5, 5]), ([], [])]
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, kept):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert [
        doc_id for (doc_id,) in collect_sorted(pieces_df.filter("piece = 0"), "doc_id")
    ] == kept
