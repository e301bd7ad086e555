"""Pack documents into fixed-capacity training sequences with minimal padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    shiftleft,
    sort_array,
    struct,
)

from casegraph.folders import materialize
from casegraph.llm.batches import (
    to_binary_array,
    select_id_and_text,
    map_batches,
    cache_per_worker,
    concat_ranges,
    split_text_batches,
)
from casegraph.llm.packing_plan import PackingPlan, Placement
from casegraph.llm.tokenization import DocumentEncoder, read_tokenizer

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "part": pa.int64(),
        "rank_in_part": pa.int64(),
    }
)


def pack_documents(
    documents_df: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full
    length. Returns ``doc_id, piece, start, length, ids, sequence_id, offset``, with ``ids`` as little-endian
    32-bit integers. Sequence IDs are unique but not consecutive.

    The whole corpus is solved as one bin packing problem, but only its length histogram is collected to the driver
    (see :class:`PackingPlan`). Texts are tokenized once. Full-length pieces already form complete sequences and
    are never shuffled.

    A null or empty text is encoded as just ``end_id``. Every row is packed, even if its ID is null or duplicated.
    Ties between pieces of equal length are broken by input order. Empty input produces no pieces. Other columns
    are ignored.
    """
    pieces_df = materialize(
        _split_into_pieces(documents_df, tokenizer, end_id, capacity)
    )
    partial_df = pieces_df.filter(col("length") < capacity)
    plan = PackingPlan(dict(partial_df.groupBy("length").count().collect()), capacity)
    sequence_id = plan.sequences + shiftleft("part", 32) + col("rank_in_part")
    full_df = pieces_df.filter(col("length") == capacity).withColumns(
        {"sequence_id": sequence_id, "offset": lit(0)}
    )
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return (
        _apply_packing_plan(partial_df, plan)
        .select(columns)
        .unionByName(full_df.select(columns))
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into ``sequence_id, ids, doc_ids, offsets``, one row per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    documents_df: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize and split the documents, ranking each piece among those of the same length in its input partition."""
    get_encoder = cache_per_worker(
        documents_df.sparkSession, read_tokenizer(tokenizer), DocumentEncoder
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in split_text_batches(batches):
            token_ids, offsets = get_encoder()(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            histogram = np.bincount(length, minlength=capacity + 1)
            rank = np.empty_like(length)
            rank[np.argsort(length, kind="stable")] = concat_ranges(
                running_counts, histogram
            )
            running_counts += histogram
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": end - length,
                "length": length,
                "ids": to_binary_array(token_ids, np.append(0, offsets[doc_idx] + end)),
                "part": np.full(len(piece_idx), TaskContext.get().partitionId()),
                "rank_in_part": rank,
            }

    return map_batches(select_id_and_text(documents_df), split_partition, _PIECE_SCHEMA)


def _apply_packing_plan(pieces_df: DataFrame, plan: PackingPlan) -> DataFrame:
    """Rank the pieces of each length and join them to their placements in the plan.

    Ranks are derived from per-partition counts so that no length becomes a hot key.
    """
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    rank_offsets_df = (
        pieces_df.groupBy("length", "part")
        .count()
        .select("length", "part", rank_offset.alias("earlier"))
    )
    placement_rows = np.array(plan.placements, np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements_df = pieces_df.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placement_rows.T)))
    )
    return (
        pieces_df.join(rank_offsets_df, ["length", "part"])
        .join(broadcast(placements_df), "length")
        .withColumn("place", expr("earlier + rank_in_part - first_rank"))
        .filter("place >= 0 AND place < pieces")
        .withColumn("sequence_id", expr("first_sequence + place DIV per_sequence"))
        .withColumn("offset", expr("first_offset + place % per_sequence * length"))
    )
