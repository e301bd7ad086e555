"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, source_dir)``. All but the last preserve their input columns,
whatever their names. Every stage processes texts of any length without truncation, treats null text as empty,
and returns an empty DataFrame for empty input.

Run it as ``spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from casegraph.folders import materialize
from casegraph.llm.decontamination import drop_contaminated
from casegraph.llm.jaccard_join import drop_near_duplicates
from casegraph.llm.keys import unique_column_name
from casegraph.llm.packing import assemble_sequences, pack_documents
from casegraph.llm.quality import fit_quality_model, score_quality
from casegraph.llm.queries import (
    BYTE_TOKENIZER,
    CONTEXT_TOKENS,
    PACKED_END_ID,
    read_corpus_table,
    read_labels,
)
from casegraph.llm.secret_scan import redact_secrets
from casegraph.session import build_session


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents rejected by a classifier trained on the quality labels. Keep all if there are no labels.

    Each row is scored on its text alone, even if empty, so duplicate rows are kept or dropped together.
    """
    model = fit_quality_model(docs, read_labels(spark, source_dir, "quality"))
    score_col = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= 0.5)
        .drop(score_col)
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Identical rows count as duplicates, as do all null, empty and blank texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop the documents that contain an item of the benchmark, as written or with other parameters.

    Null and empty texts stay. Repeated rows stay or go together, and rows that only share an id are judged apart.
    """
    return drop_contaminated(docs, read_corpus_table(spark, source_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars`` if present.

    Null text stays null, and all rows are kept, including duplicates.
    """
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence.

    Null or empty text yields only the end token, and long text is split into chunks. Every row is packed, including
    duplicates.
    """
    chunks_df = pack_documents(
        docs, BYTE_TOKENIZER, PACKED_END_ID, CONTEXT_TOKENS
    ).withColumn("ids_crc32", crc32("ids"))
    return chunks_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source_dir",
        help="folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output_dir", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.source_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
