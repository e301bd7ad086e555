"""Document quality scoring with a byte-level convolutional network."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from casegraph.llm.batches import (
    flatten_bytes,
    select_id_and_text,
    make_text_udf,
    sanitize_text,
)
from casegraph.llm.byte_network import ByteNetwork, Texts, train_network
from casegraph.llm.labels import majority_label, join_labels


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_texts: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on a bounded sample of the documents labeled in ``labels_df`` (``doc_id, label``).

    Texts are deduplicated and sampled by hash. The sample holds at most ``max_texts`` untruncated texts and
    ``max_bytes`` bytes, with both limits split evenly between the two classes. The output bias is then adjusted to
    match the class prior over all labeled texts. If a class is missing, only that prior is learned: every text
    gets the same score, which is 0.5 if there are no labels at all.
    """
    texts_df = select_id_and_text(documents_df).withColumn(
        "draw", xxhash64("text", lit(seed))
    )
    labeled_df = join_labels(
        texts_df.select("doc_id", "draw", octet_length("text").alias("size")), labels_df
    )
    deduped_df = labeled_df.groupBy("draw", "size").agg(
        majority_label("label").alias("label"), F.min("doc_id").alias("doc_id")
    )
    try:
        label_counts = dict(deduped_df.persist().groupBy("label").count().collect())
        sample_keys = pa.concat_tables(
            _sample_texts(deduped_df, label, max_texts // 2, max_bytes // 2)
            for label in (0, 1)
        )
    finally:
        deduped_df.unpersist()
    sample_keys_df = broadcast(documents_df.sparkSession.createDataFrame(sample_keys))
    sample = (
        texts_df.join(sample_keys_df, ["doc_id", "draw"])
        .select("draw", "label", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )

    examples = Texts(*flatten_bytes(sample["text"].combine_chunks()))
    network = train_network(examples, sample["label"].to_numpy(), steps, seed)
    return network._replace(
        output_bias=network.output_bias
        + math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    )


def score_quality(
    documents_df: DataFrame, network: ByteNetwork, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability of label 1, computed only from the bytes of the full text.

    Rows are scored independently without a shuffle, so IDs and duplicates have no effect and empty input produces
    empty output. A null or empty text is scored as one chunk of padding. Other columns are preserved, but an
    existing ``output_col`` is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        # Round off floating-point noise, which depends on the other texts in the same matrix multiplication.
        return pa.array(network.probabilities(Texts(*flatten_bytes(texts))).round(6))

    return documents_df.withColumn(
        output_col, make_text_udf(score_batch, pa.float64())(sanitize_text())
    )


def _sample_texts(
    deduped_df: DataFrame, label: int, max_texts: int, max_bytes: int
) -> pa.Table:
    eligible_df = deduped_df.filter(
        (col("label") == label) & (col("size") <= max_bytes)
    )
    candidates = eligible_df.orderBy("draw").limit(max_texts).toArrow()
    return candidates.slice(
        0,
        int(
            np.searchsorted(
                np.cumsum(candidates["size"].to_numpy()), max_bytes, side="right"
            )
        ),
    )
