import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from casegraph.llm.block_max_wand import (
    ShardSearcher,
    TermCounts,
    TopKCollector,
    BM25Weighting,
)
from casegraph.llm.queries import most_relevant_documents
from casegraph.llm.search import POSTINGS_PER_SHARD, build_index, search
from casegraph.llm.words import hash_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_random_words
from tests.support.tables import collect_sorted


def brute_force_bm25(rows, queries, k):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    term_freqs = [
        (doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    doc_stats = [
        (doc_id, tf, 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
        for doc_id, tf in term_freqs
    ]
    for query_id, text in queries:
        query_terms = count_terms(text).keys()
        scores = [
            (
                -round(
                    sum(
                        idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                        for term in matched_terms
                    ),
                    9,
                ),
                doc_id,
            )
            for doc_id, tf, length_norm in doc_stats
            if (matched_terms := query_terms & tf.keys())
        ]
        for rank, (score, doc_id) in enumerate(heapq.nsmallest(k, scores), start=1):
            yield query_id, rank, doc_id, pytest.approx(-score, rel=1e-7)


def create_queries_df(spark, rows):
    return documents(spark, rows, "terms", "rank").withColumnRenamed(
        "doc_id", "query_id"
    )


def test_document_queries_return_exact_top_ten(spark, sample_tables, sample_texts):
    queries = [
        (doc_id, text)
        for doc_id, text in sorted(sample_texts.items())
        if doc_id % 20 == 0
    ]
    expected = list(brute_force_bm25(sample_texts.items(), queries, 10))
    assert collect_sorted(most_relevant_documents(spark, sample_tables)) == expected


def test_ranking_matches_brute_force_with_shards_query_blocks_and_ties(cluster_like):
    rng = random.Random(0)
    vocabulary = make_random_words(400)
    weights = [1 / rank for rank in range(1, 401)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 40)))
        for _ in range(1400)
    ]
    rows = list(enumerate(rng.sample([*texts, *[texts[0]] * 700], 2100)))
    queries = list(
        enumerate(
            [
                texts[0],
                *(" ".join(rng.choices(vocabulary, weights, k=3)) for _ in range(400)),
            ]
        )
    )
    index = build_index(documents(cluster_like, rows), shard_postings=40_000)
    assert index.shards.count() > 3
    hits_df = search(
        index, create_queries_df(cluster_like, queries), k=4, block_terms=30_000
    )
    assert collect_sorted(hits_df) == list(brute_force_bm25(rows, queries, 4))


def test_block_max_pruning_skips_most_documents():
    rng = np.random.default_rng(0)
    (shard,) = TermCounts.of(
        np.arange(20_000), np.full(20_000, 30), rng.zipf(1.3, 600_000) % 5000
    ).shards(10**7)
    idf = np.log1p((20_000 - shard.list_sizes + 0.5) / (shard.list_sizes + 0.5))
    collector = TopKCollector(np.array([1, 2, 700]), np.array([3]), k=5)
    ShardSearcher(shard, BM25Weighting(shard.terms, idf, 30, 1.2, 0.75)).search(
        collector
    )
    assert (
        len(collector.found[0]) == 5
        and shard.list_sizes[1] > 19_000
        and collector.documents_scored < 2000
    )


def test_document_queries_prune_documents_and_postings(data_dir):
    (corpus,) = (
        pq.read_table(data_dir / "sf0.1" / "documents.parquet")
        .combine_chunks()
        .to_batches()
    )
    word_hashes, offsets = hash_words(corpus["text"].fill_null(""), alphanumeric=True)
    counts = TermCounts.of(
        corpus["doc_id"].to_numpy(), np.diff(offsets), word_hashes.view(np.int64)
    )
    terms, term_indices, doc_freqs = np.unique(
        counts.terms, return_inverse=True, return_counts=True
    )
    idf = np.log1p((len(corpus) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    query_terms = term_indices[: counts.sizes[:500].sum()]
    collector = TopKCollector(query_terms, counts.sizes[:500], k=10)
    for shard in counts.shards(POSTINGS_PER_SHARD):
        ShardSearcher(
            shard, BM25Weighting(terms, idf, counts.lengths.mean(), 1.2, 0.75)
        ).search(collector)
    assert (
        collector.documents_scored < 0.05 * 500 * len(corpus)
        and collector.postings_read < 0.6 * doc_freqs[query_terms].sum()
    )


def test_query_skips_shard_below_score_threshold():
    counts = TermCounts.of(
        np.arange(200), np.full(200, 2), np.array([1, 2] * 100 + [1, 3] * 100)
    )
    weighting = BM25Weighting(np.array([1, 2]), np.ones(2), 2, 1.2, 0.75)
    collector = TopKCollector(np.arange(2), np.array([2]), k=5)
    postings_read = []
    for shard in counts.shards(10_200):
        ShardSearcher(shard, weighting).search(collector)
        postings_read.append(collector.postings_read)
    assert postings_read == [200, 200] and collector.found[1].tolist() == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_initial_threshold_prunes_shard_but_preserves_ties():
    (shard,) = TermCounts.of(
        np.arange(200), np.full(200, 2), np.array([1, 2] * 200)
    ).shards(10**6)
    searcher = ShardSearcher(
        shard, BM25Weighting(np.array([1, 2]), np.ones(2), 2, 1.2, 0.75)
    )
    tied, pruned = (
        TopKCollector(np.arange(2), np.array([2]), 3, np.array([threshold]))
        for threshold in (2.0, 2.1)
    )
    for collector in (tied, pruned):
        searcher.search(collector)
    assert tied.found[1].tolist() == [0, 1, 2] and (
        pruned.postings_read,
        pruned.found[1].tolist(),
    ) == (0, [])


def test_long_documents_are_searched_first_without_changing_the_ranking(spark):
    rng = random.Random(1)
    vocabulary = make_random_words(600)
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=20 if doc_id % 25 else 900)))
        for doc_id in range(300)
    ]
    index = build_index(documents(spark, rows))
    assert collect_sorted(index.tiers[0].selectExpr("explode(doc_ids)")) == [
        (doc_id,) for doc_id in range(0, 300, 25)
    ]
    assert collect_sorted(
        search(index, create_queries_df(spark, rows[:60]), k=3)
    ) == list(brute_force_bm25(rows, rows[:60], 3))


def test_handles_edge_case_documents_and_queries(spark):
    index = build_index(documents(spark, EDGE_CASE_ROWS, "terms", "score"))
    queries = [
        (None, "ROW"),
        (1, None),
        (2, "?!"),
        (3, "unknown"),
        (4, EDGE_CASE_ROWS[3][1]),
        (5, "text"),
        (5, "text"),
    ]
    assert collect_sorted(search(index, create_queries_df(spark, queries))) == list(
        brute_force_bm25(EDGE_CASE_ROWS, queries, 10)
    )
    assert (
        search(index, create_queries_df(spark, [])).count()
        == search(index, create_queries_df(spark, [""])).count()
        == 0
    )


@pytest.mark.parametrize("rows", [[], [None, ""]])
def test_empty_index_returns_no_hits(spark, rows):
    assert (
        search(
            build_index(documents(spark, rows)), create_queries_df(spark, ["anything"])
        ).count()
        == 0
    )
