"""Store a corpus as a single stream of token ids with random access by position.

A token folder holds two Parquet tables, so Spark can commit them safely on any file system:

``blocks``
    One file per shard, where a shard is a ``doc_id`` range. Each row holds consecutive documents as an
    :class:`EncodedBlock`, along with their ids and lengths and the block's ``start_in_shard``.
``shards``
    The start offset of each shard in the stream. This table is written last and acts as the completion marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    sequence,
    shiftright,
    xxhash64,
)

from casegraph.llm.addressable_codes import EncodedBlock, Level, encode_block
from casegraph.llm.batches import (
    to_binary_array,
    chunk_by_size,
    sizes_to_offsets,
    select_id_and_text,
    map_batches,
    cache_per_worker,
    split_text_batches,
)
from casegraph.llm.tokenization import DocumentEncoder, read_tokenizer

_LEVEL_TYPE = pa.struct(
    {
        "width": pa.int32(),
        "size": pa.int64(),
        "chunks": pa.binary(),
        "continues": pa.binary(),
        "ranks": pa.binary(),
    }
)
_BLOCKS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "symbols": pa.binary(),
        "levels": pa.list_(_LEVEL_TYPE),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})
_PAGE_BITS = 18


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    block_tokens: int = 1 << 19,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new ``folder`` in ascending ``doc_id`` order.

    Each shuffle partition becomes one shard. Documents are never split across blocks: a block holds at most
    ``block_tokens`` ids, or a single longer document. Null or empty text is stored as just ``end_id``. Every row
    is written; null ids sort first, and rows with duplicate ids are ordered by a hash of their text. Empty input
    gives empty tables. Other columns are ignored.
    """
    spark = documents.sparkSession
    get_encoder = cache_per_worker(spark, read_tokenizer(tokenizer), DocumentEncoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokens_written = 0
        for batch in split_text_batches(batches):
            ids, offsets = get_encoder()(batch["text"], end_id)
            lengths = np.diff(offsets)
            for doc_slice in chunk_by_size(lengths, block_tokens):
                block = encode_block(
                    ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                )
                yield {
                    "shard": [TaskContext.get().partitionId()],
                    "start_in_shard": [tokens_written + offsets[doc_slice.start]],
                    "n_tokens": [lengths[doc_slice].sum()],
                    "doc_ids": [batch["doc_id"][doc_slice].to_pylist()],
                    "doc_lengths": [lengths[doc_slice]],
                    "symbols": [block.symbols],
                    "levels": [[level._asdict() for level in block.levels]],
                }
            tokens_written += len(ids)

    keyed_df = select_id_and_text(documents).withColumn("tie", xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    map_batches(sorted_df, encode_partition, _BLOCKS_SCHEMA).write.parquet(
        f"{folder}/blocks", compression="none"
    )

    shard_sizes_df = (
        spark.read.parquet(f"{folder}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` per stored document, with ``ids`` as little-endian 32-bit integers."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in _iter_coded_blocks(batches):
            offsets = sizes_to_offsets(row["doc_lengths"])
            yield {
                "doc_id": row["doc_ids"],
                "start": row["start"] + offsets[:-1],
                "n_tokens": row["doc_lengths"],
                "ids": to_binary_array(block.all_ids(), offsets),
            }

    return map_batches(_read_blocks(spark, folder), decode_partition, _DOCUMENTS_SCHEMA)


def read_tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``position, token_id`` for each distinct in-range ``position``, without decoding whole blocks."""
    blocks_df = _read_blocks(positions.sparkSession, folder)
    last_position = col("start") + col("n_tokens") - 1
    page_range = sequence(
        shiftright("start", _PAGE_BITS), shiftright(last_position, _PAGE_BITS)
    )
    pages_df = blocks_df.select(
        "start", last_position.alias("last"), explode(page_range).alias("page")
    )
    block_positions_df = (
        positions.select(col("position").cast("long").alias("position"))
        .distinct()
        .join(pages_df, (shiftright("position", _PAGE_BITS) == col("page")))
        .filter("position BETWEEN start AND last")
        .groupBy("start")
        .agg(collect_list("position").alias("positions"))
    )

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row, block in _iter_coded_blocks(batches):
            yield {
                "position": row["positions"],
                "token_id": block.ids_at(np.array(row["positions"]) - row["start"]),
            }

    return map_batches(
        blocks_df.select("start", "symbols", "levels").join(
            block_positions_df, "start"
        ),
        look_up_tokens,
        _TOKENS_SCHEMA,
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the blocks and add their ``start`` offset in the stream. The broadcast table has one small row per shard."""
    blocks_df = spark.read.parquet(f"{folder}/blocks").join(
        broadcast(spark.read.parquet(f"{folder}/shards")), "shard"
    )
    return blocks_df.withColumn("start", col("shard_start") + col("start_in_shard"))


def _iter_coded_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, EncodedBlock]]:
    for batch in batches:
        for i in range(batch.num_rows):
            (row,) = batch.slice(i, 1).to_pylist()
            yield row, EncodedBlock(
                row["symbols"], [Level(**level) for level in row["levels"]]
            )
