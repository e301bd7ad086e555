"""Exact top-k BM25 batch search over a sharded inverted index.

Documents are sorted by most frequent term and length before sharding, so each shard mostly holds documents of one
language and similar size. Long documents account for most of the top hits and are searched first. Their scores become
every task's initial pruning thresholds for the remaining documents.

Queries are written to shared scratch storage in bounded-size blocks, together with corpus-wide statistics for their
terms. A search task reads one block and a few shards, so task size does not grow with the corpus and no query passes
through the driver. Scores are comparable across shards, so merging the per-task top ``k`` gives the exact top ``k``.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    desc,
    explode,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casegraph.folders import Folder, materialize, new_scratch_path
from casegraph.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    select_id_and_text,
    map_batches,
    concat_ranges,
    make_text_udf,
    split_text_batches,
    sanitize_text,
)
from casegraph.llm.block_max_wand import (
    POSTINGS_PER_ROW,
    Shard,
    ShardSearcher,
    TermCounts,
    TopKCollector,
    BM25Weighting,
)
from casegraph.llm.words import hash_words
from casegraph.operators.joins import skew_safe_join, union_all

POSTINGS_PER_SHARD = 3_000_000
TERMS_PER_BLOCK = 3_000_000
SHARDS_PER_TASK = 12
_BLOCKS_PER_JOB = 16
_LONG_TEXT = 3  # Long-text threshold, as a multiple of the mean text size
_TEXT_BYTES_PER_TASK = 64 << 20
_QUERY_BATCH_SIZE = 256
_POSTING_COLUMNS = ("documents", "frequencies")
_SHARD_SCHEMA = pa.schema(
    {
        name: pa.binary() if name in _POSTING_COLUMNS else pa.list_(pa.int64())
        for name in Shard._fields
    }
)
_TERM_COUNTS_SCHEMA = pa.schema(
    zip(TermCounts._fields, [pa.int64()] * 4 + [pa.binary()] * 2)
)
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.int64(),
        "doc_id": pa.int64(),
        "score": pa.float64(),
    }
)

Item = TypeVar("Item")


class SearchIndex(NamedTuple):
    """Inverted index with separate shard tiers for long and other documents, plus corpus-wide statistics.

    Each DataFrame in ``tiers`` has one row per :class:`Shard`. ``terms`` has the columns ``term, n_documents``.
    """

    tiers: tuple[DataFrame, ...]
    terms: DataFrame
    n_documents: int
    n_words: int

    @property
    def shards(self) -> DataFrame:
        return union_all(self.tiers)


def build_index(
    documents_df: DataFrame, shard_postings: int = POSTINGS_PER_SHARD
) -> SearchIndex:
    """Build an inverted index of all words, in shards of at most ``shard_postings`` postings or a single document.

    A term is a lowercased run of letters and digits. A null or empty text is a document of length 0. Duplicate
    rows are indexed as separate documents. Rows with a null ID are dropped because they could not be identified
    in the results. Other columns are ignored.
    """
    texts_df = select_id_and_text(documents_df).where("doc_id IS NOT NULL")
    text_size = octet_length("text")
    sizes_df = materialize(texts_df.select(text_size.alias("size")))
    long_threshold = _LONG_TEXT * (sizes_df.select(avg("size")).first()[0] or 0)
    tier_sizes = sorted(
        sizes_df.groupBy(col("size") > long_threshold).sum("size").collect(),
        reverse=True,
    ) or [(False, 0)]
    tiers = tuple(
        _build_shards(
            texts_df.where((text_size > long_threshold) == is_long),
            num_bytes,
            shard_postings,
        )
        for is_long, num_bytes in tier_sizes
    )
    shards_df = union_all(tiers)
    posting_counts_df = shards_df.select(
        inline(arrays_zip("terms", "list_sizes")).alias("term", "size")
    )
    terms_df = materialize(
        posting_counts_df.groupBy("term").agg(F.sum("size").alias("n_documents"))
    )
    totals_df = shards_df.select(explode("lengths").alias("length")).selectExpr(
        "count(*)", "ifnull(sum(length), 0)"
    )
    return SearchIndex(tiers, terms_df, *totals_df.first())


def search(
    index: SearchIndex,
    queries_df: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` hits as ``query_id, rank, doc_id, score`` for each row of ``queries_df`` (``query_id, text``).

    A query is the set of its distinct terms, each with IDF ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Ties are broken
    by lower ``doc_id``. Only documents that share a term with the query are hits, so a null or empty query, or an
    empty index, produces none. Each row is searched independently, even if its ID is null or duplicated, and long
    queries are never truncated. Other columns are ignored.

    The index is scanned once per block of about ``block_terms`` query terms. Tasks read the blocks directly, so
    the scratch directory must be on a file system that PyArrow can open.
    """
    spark = queries_df.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, "search"))
    blocks = _write_query_blocks(index, queries_df, scratch_dir, block_terms)
    bm25_params = (max(1, index.n_words) / max(1, index.n_documents), k1, b)
    schema = from_arrow_schema(_HITS_SCHEMA)
    hits_df = spark.createDataFrame([], schema)
    for tier, shards_df in enumerate(index.tiers if blocks else ()):
        # Give each task several shards so that later shards reuse the pruning thresholds reached by earlier ones.
        coalesced_df = shards_df.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(shards_df.count() / SHARDS_PER_TASK),
            )
        )
        for start in range(0, len(blocks), _BLOCKS_PER_JOB):
            job_blocks = blocks[start : start + _BLOCKS_PER_JOB]
            job_hits_df = union_all(
                _search_shards(
                    coalesced_df, scratch_dir.arrow_uri(), block, tier, bm25_params, k
                )
                for block in job_blocks
            )
            _best(job_hits_df, k).write.mode("append").partitionBy("block").parquet(
                scratch_dir.path(f"hits{tier}")
            )
        hits_df = hits_df.union(
            spark.read.schema(schema)
            .parquet(scratch_dir.path(f"hits{tier}"))
            .drop("block")
        )
    return _best(hits_df, k).select("query_id", "rank", "doc_id", "score")


def _build_shards(texts: DataFrame, text_bytes: int, shard_postings: int) -> DataFrame:
    """Count each text's terms, range-partition to co-locate similar documents, and build inverted index shards."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in split_text_batches(batches):
            word_hashes, offsets = hash_words(batch["text"], alphanumeric=True)
            counts = TermCounts.of(
                batch["doc_id"].to_numpy().copy(),
                np.diff(offsets),
                word_hashes.view(np.int64),
            )
            terms, frequencies = (
                to_binary_array(values, sizes_to_offsets(counts.sizes)).cast(
                    pa.binary()
                )
                for values in counts[-2:]
            )
            yield counts._asdict() | {"terms": terms, "frequencies": frequencies}

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        def iter_term_counts() -> Iterator[tuple[TermCounts, int]]:
            for batch in batches:
                terms, frequencies = (
                    flatten_bytes(batch[name])[0] for name in ("terms", "frequencies")
                )
                numeric_columns = (column.to_numpy() for column in batch.columns[:-2])
                counts = TermCounts(
                    *numeric_columns, terms.view(np.int64), frequencies.view(np.int32)
                )
                yield counts, len(counts.terms) + POSTINGS_PER_ROW * len(batch)

        for group in _batch_by_size(iter_term_counts(), shard_postings):
            for shard in TermCounts(*map(np.concatenate, zip(*group))).shards(
                shard_postings
            ):
                yield {
                    name: [_pack_ints(values) if name in _POSTING_COLUMNS else values]
                    for name, values in shard._asdict().items()
                }

    num_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _TEXT_BYTES_PER_TASK),
    )
    sort_keys = ("commonest_terms", "lengths", "doc_ids")
    sorted_df = (
        map_batches(texts, count_terms, _TERM_COUNTS_SCHEMA)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return materialize(map_batches(sorted_df, index_partition, _SHARD_SCHEMA))


def _batch_by_size(
    sized_items: Iterable[tuple[Item, int]], max_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches totaling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item, size in chain(sized_items, [(None, max_size + 1)]):
        if batch and batch_size + size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size


def _distinct_terms(texts: pa.Array) -> pa.Array:
    word_hashes, offsets = hash_words(texts, alphanumeric=True)
    return pa.array(
        list(map(np.unique, np.split(word_hashes.view(np.int64), offsets[1:-1]))),
        pa.list_(pa.int64()),
    )


def _write_query_blocks(
    index: SearchIndex, queries_df: DataFrame, scratch_dir: Folder, block_terms: int
) -> list[str]:
    """Write the ``queries`` and their ``terms`` statistics partitioned by block, and return the partition names."""
    terms = make_text_udf(_distinct_terms, pa.list_(pa.int64()))(sanitize_text()).alias(
        "terms"
    )
    query_id = col("query_id").cast("long").alias("query_id")
    row_id = monotonically_increasing_id().alias("query")
    tokenized_df = materialize(queries_df.select(query_id, row_id, terms)).where(
        "size(terms) > 0"
    )
    (total_size,) = tokenized_df.select(
        F.sum(F.size("terms") + POSTINGS_PER_ROW)
    ).first()
    if not total_size:
        return []
    bucketed_df = tokenized_df.withColumn(
        "block", pmod(xxhash64("query"), math.ceil(total_size / block_terms))
    )
    query_terms_df = bucketed_df.select(
        "block", explode("terms").alias("term")
    ).distinct()
    term_stats_df = skew_safe_join(query_terms_df, index.terms, "term", "left").fillna(
        0
    )
    doc_freq = col("n_documents")
    idf_df = term_stats_df.withColumn(
        "idf", log1p((index.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    )
    for name, df in (("queries", bucketed_df), ("terms", idf_df)):
        df.repartition("block").write.partitionBy("block").parquet(
            scratch_dir.path(name)
        )
    return [
        name for name in scratch_dir.children("queries") if name.startswith("block=")
    ]


def _search_shards(
    shards_df: DataFrame,
    scratch_uri: str,
    block: str,
    tier: int,
    bm25_params: tuple[float, float, float],
    k: int,
) -> DataFrame:
    """Return each task's top hits for every query in a block, pruning those below the previous tier's ``k``-th score."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, base_path = FileSystem.from_uri(scratch_uri)
        queries, terms = (
            pq.read_table(f"{base_path}/{name}/{block}", filesystem=fs)
            for name in ("queries", "terms")
        )
        terms = terms.sort_by("term")
        weighting = BM25Weighting(
            terms["term"].to_numpy(), terms["idf"].to_numpy(), *bm25_params
        )
        min_scores = _read_kth_scores(
            fs, f"{base_path}/hits{tier - 1}/{block}", queries["query"], k
        )
        query_batches = list(_iter_query_batches(queries, terms, k, min_scores))
        for shard in _read_shards(batches):
            searcher = ShardSearcher(shard, weighting)
            for _, collector in query_batches:
                searcher.search(collector)
        for row_indices, collector in query_batches:
            query_idx, doc_id, score = collector.found
            id_columns = {
                name: queries[name].take(row_indices[query_idx]).combine_chunks()
                for name in ("query_id", "query")
            }
            yield id_columns | {"doc_id": doc_id, "score": score}

    return map_batches(shards_df, search_partition, _HITS_SCHEMA).withColumn(
        "block", lit(block.removeprefix("block="))
    )


def _read_kth_scores(
    fs: FileSystem, path: str, query_keys: pa.ChunkedArray, k: int
) -> np.ndarray:
    """Read each query's ``k``-th best score from the hits at ``path``, or 0 if it has fewer than ``k`` hits."""
    if fs.get_file_info(path).type == FileType.NotFound:
        return np.zeros(len(query_keys))
    kth_hits = pq.read_table(
        path, columns=["query", "score"], filters=pc.field("rank") == k, filesystem=fs
    )
    return (
        kth_hits["score"]
        .take(pc.index_in(query_keys, kth_hits["query"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )


def _iter_query_batches(
    queries: pa.Table, terms: pa.Table, k: int, min_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, TopKCollector]]:
    """Yield the row indices of each batch of queries, with an empty collector for its hits.

    Queries are sorted by the mean document frequency of their terms, so adjacent queries tend to share a language
    and therefore posting lists.
    """
    query_terms = queries["terms"].combine_chunks()
    term_indices = pc.index_in(query_terms.flatten(), terms["term"]).to_numpy()
    sizes = query_terms.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(
        np.add.reduceat(terms["n_documents"].to_numpy()[term_indices], starts) / sizes,
        kind="stable",
    )
    for rows in np.split(
        order, range(_QUERY_BATCH_SIZE, len(order), _QUERY_BATCH_SIZE)
    ):
        yield rows, TopKCollector(
            term_indices[concat_ranges(starts[rows], sizes[rows])],
            sizes[rows],
            k,
            min_scores[rows],
        )


def _pack_ints(values: np.ndarray) -> bytes:
    """Encode non-negative integers at the smallest width that fits them all, with the width as a trailing byte."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    def decode_field(name: str, scalar: pa.Scalar) -> np.ndarray:
        if name not in _POSTING_COLUMNS:
            return scalar.values.to_numpy()
        data = np.frombuffer(scalar.as_buffer(), np.uint8)
        return data[:-1].view(f"<u{data[-1]}")

    for batch in batches:
        for row in range(len(batch)):
            yield Shard(
                *(decode_field(name, batch[name][row]) for name in Shard._fields)
            )


def _best(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    return hits_df.withColumn("rank", rank).where(col("rank") <= k)
