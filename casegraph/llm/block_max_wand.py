"""Inverted index shards and exact top-k BM25 search using block-max WAND.

Pruning follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011): a document is a
*pivot*, and is scored, only if the block maxima of the posting lists that may contain it reach the query's threshold
(its k-th best score so far). Instead of advancing one cursor at a time, each step processes a block of documents for
each query in a batch, reading posting lists from the rarest term to the most frequent:

1. *Short* lists have at most about one posting per block, so each posting is its own block maximum. They are read
   unless the maxima of all the query's lists prune the whole shard.
2. *Medium* lists are read only in blocks that the short lists and the other lists' block maxima cannot prune.
3. The few *long* lists hold half of a query's postings and are read only at that query's pivots. Blocks are visited
   in descending order of their upper bound, so that the rarer terms seed the threshold.

Pivots are scored in single precision, and those that can still reach the top k are then rescored exactly.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casegraph.llm.batches import (
    to_binary_array,
    chunk_by_size,
    sizes_to_offsets,
    concat_ranges,
)

DOCUMENTS_PER_BLOCK = 128
LONG_LISTS, DENSE_LISTS = (
    48,
    512,
)  # Dense lists (the long and medium ones) are stored in a matrix.
POSTINGS_PER_ROW = 100  # Overhead added to each document and query size, so size limits also bound the row count.
# Each term's score is quantized to a multiple of this, so sums and ties are exact in any summation order.
SCORE_UNIT = 2.0**-30
# Relative slack on thresholds. It exceeds the single-precision rounding error of two sums over all dense lists.
_TOLERANCE = DENSE_LISTS * 2.0**-22
_SCORED_AT_ONCE = 1 << 16
_WEIGHED_AT_ONCE = 1 << 15
_POSTING_DTYPE = np.dtype([("document", np.int32), ("impact", np.float32)])


class Shard(NamedTuple):
    """An index shard. ``terms[i]`` has the next ``list_sizes[i]`` entries of ``documents`` and ``frequencies``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray


class TermCounts(NamedTuple):
    """A forward index. Document ``i`` has the next ``sizes[i]`` distinct ``terms`` and their ``frequencies``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    commonest_terms: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, lengths: np.ndarray, word_hashes: np.ndarray
    ) -> "TermCounts":
        """Compute per-document term frequencies from the documents' concatenated word hashes."""
        encoded = pa.array(word_hashes).dictionary_encode()
        vocabulary = np.append(encoded.dictionary.to_numpy(), 0)
        doc_term_keys = (
            np.repeat(np.arange(len(lengths)) << 32, lengths)
            | encoded.indices.to_numpy()
        )
        postings, frequencies = np.unique(doc_term_keys, return_counts=True)
        doc_idx = postings >> 32
        term_idx = postings.astype(np.int32)
        top_terms = np.zeros(len(lengths), np.int64)
        np.maximum.at(top_terms, doc_idx, frequencies << 32 | term_idx)
        sizes = np.bincount(doc_idx, minlength=len(lengths))
        top_terms = vocabulary[top_terms.astype(np.int32)]
        return cls(
            doc_ids,
            lengths,
            top_terms,
            sizes,
            vocabulary[term_idx],
            frequencies.astype(np.int32),
        )

    def shards(self, postings_per_shard: int) -> Iterator[Shard]:
        """Build inverted index shards, with documents sorted by most frequent term and then by length.

        Documents in a shard or block then tend to share a language and a length, which keeps the upper bounds tight.
        """
        order = np.lexsort((-self.lengths, self.commonest_terms))
        offsets = sizes_to_offsets(self.sizes)
        for chunk in chunk_by_size(
            self.sizes[order] + POSTINGS_PER_ROW, postings_per_shard
        ):
            doc_idx = order[chunk]
            posting_idx = concat_ranges(offsets[doc_idx], self.sizes[doc_idx])
            encoded = pa.array(self.terms[posting_idx]).dictionary_encode()
            terms, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
            ranks = ranks[encoded.indices.to_numpy()]
            term_order = np.sort(ranks << 32 | np.arange(len(ranks))).astype(np.int32)
            documents = np.repeat(
                np.arange(len(doc_idx), dtype=np.int32), self.sizes[doc_idx]
            )
            postings = documents[term_order], self.frequencies[posting_idx][term_order]
            yield Shard(
                self.doc_ids[doc_idx],
                self.lengths[doc_idx],
                terms,
                np.bincount(ranks),
                *postings
            )


class BM25Weighting(NamedTuple):
    """BM25 parameters and corpus statistics: the ``idf`` of the sorted query ``terms`` and the mean document length."""

    terms: np.ndarray
    idf: np.ndarray
    mean_length: float
    k1: float
    b: float


class TopKCollector:
    """Tracks the top ``k`` documents for a batch of queries, given as concatenated indices into a weighting's terms.

    ``found`` holds the ``query, doc_id, score`` arrays. A document scoring below a query's threshold cannot enter its
    top k. Thresholds are initialized from ``min_scores``, which ``k`` documents elsewhere are known to reach.
    """

    def __init__(
        self,
        terms: np.ndarray,
        sizes: np.ndarray,
        k: int,
        min_scores: np.ndarray | float = 0.0,
    ):
        self.terms, self.sizes = terms, sizes
        self.thresholds = np.full(
            len(sizes),
            np.maximum(min_scores * (1 - _TOLERANCE), SCORE_UNIT),
            np.float32,
        )
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.documents_scored = self.postings_read = 0
        self._best = np.zeros((len(sizes), k), np.float32)

    def raise_thresholds(self, query_idx: np.ndarray, scores: np.ndarray) -> None:
        """Update the thresholds from approximate document scores, which must be sorted by query."""
        updated, counts = np.unique(query_idx, return_counts=True)
        new_scores = np.zeros((len(updated), counts.max(initial=0)), np.float32)
        new_scores[np.arange(new_scores.shape[1]) < counts[:, None]] = scores
        self._best[updated] = top_k = np.sort(
            np.hstack([self._best[updated], new_scores])
        )[:, new_scores.shape[1] :]
        self.thresholds[updated] = np.maximum(
            top_k[:, 0] * (1 - _TOLERANCE), self.thresholds[updated]
        )

    def add(self, *exact_hits: np.ndarray) -> None:
        """Merge ``query, doc_id, score`` arrays into ``found``, keeping each query's top k. Ties go to the lower id."""
        query_idx, doc_ids, scores = map(np.concatenate, zip(self.found, exact_hits))
        top_k = np.lexsort((doc_ids, -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < self._best.shape[1]
        ]
        self.found = query_idx[top_k], doc_ids[top_k], scores[top_k]


class _CandidateBlocks(NamedTuple):
    """Partial scores from the short and medium lists, with one row of ``sums`` per unpruned (query, block) pair.

    ``places`` and ``maxima`` give that row's index and maximum, indexed by query and block.
    """

    sums: np.ndarray
    places: np.ndarray
    maxima: np.ndarray


class ShardSearcher:
    """Searches a shard using precomputed BM25 impacts, per-list maxima and the block maxima of the dense lists."""

    def __init__(self, shard: Shard, weighting: BM25Weighting):
        self._shard = shard
        self._blocks = -(-len(shard.doc_ids) // DOCUMENTS_PER_BLOCK)
        term_idx = np.searchsorted(weighting.terms, shard.terms)
        queried = np.flatnonzero(term_idx < len(weighting.terms))
        queried = queried[weighting.terms[term_idx[queried]] == shard.terms[queried]]
        idf = np.zeros(len(shard.terms))
        idf[queried] = weighting.idf[term_idx[queried]]
        impacts = _compute_impacts(shard, idf, weighting)
        offsets = sizes_to_offsets(shard.list_sizes)

        dense = queried[shard.list_sizes[queried] > self._blocks]
        dense = dense[np.argsort(-shard.list_sizes[dense], kind="stable")[:DENSE_LISTS]]
        # Map each weighting term to its posting list, or -1 if absent. Dense lists come first, longest to shortest.
        lists = np.append(dense, np.setdiff1d(queried, dense, assume_unique=True))
        self._list_of = np.full(len(weighting.terms), -1, np.int32)
        self._list_of[term_idx[lists]] = np.arange(len(lists))
        packed = np.rec.fromarrays([shard.documents, impacts], _POSTING_DTYPE)
        self._short = (
            to_binary_array(packed, offsets)
            .take(lists[len(dense) :])
            .to_numpy(zero_copy_only=False)
        )
        self._list_maxima = np.maximum.reduceat(impacts, offsets[:-1])[lists]

        posting_idx = concat_ranges(offsets[dense], shard.list_sizes[dense])
        columns = np.repeat(np.arange(len(dense)), shard.list_sizes[dense])
        self._list_sizes = shard.list_sizes[lists]
        self._dense = np.zeros(
            (self._blocks * DOCUMENTS_PER_BLOCK, len(dense)), np.float32
        )
        self._dense[shard.documents[posting_idx], columns] = impacts[posting_idx]
        self._long = self._dense[:, :LONG_LISTS].copy()
        by_block = self._dense.reshape(self._blocks, DOCUMENTS_PER_BLOCK, len(dense))
        self._block_maxima = by_block.max(axis=1)
        self._block_sizes = (by_block > 0).sum(axis=1, dtype=np.float32)
        # A document's score cannot exceed the sum of its own impacts, which is the tighter bound for long queries.
        self._long_totals = by_block[:, :, :LONG_LISTS].sum(axis=2)
        self._dense_totals = by_block.sum(axis=2)
        self._block_totals = self._dense_totals.max(axis=1)
        self._greatest_total = np.bincount(shard.documents, impacts).max(initial=0)
        self._sums = np.empty((0, len(self._dense)))

    def search(self, collector: TopKCollector) -> None:
        """Add this shard's hits to the collector. Thresholds raised during the search carry over to the next shard."""
        lists = self._list_of.take(collector.terms)
        n_long = self._long.shape[1]
        n_dense = self._dense.shape[1]
        query_idx = np.repeat(np.arange(len(collector.sizes)), collector.sizes)
        dense = np.flatnonzero((lists >= 0) & (lists < n_dense))
        short = np.flatnonzero(lists >= n_dense)
        term_mask = np.zeros((len(collector.sizes), n_dense), np.float32)
        term_mask[query_idx[dense], lists[dense]] = 1
        dense_bounds = np.minimum(term_mask @ self._block_maxima.T, self._block_totals)
        short_bounds = np.bincount(
            query_idx[short], self._list_maxima[lists[short]], len(term_mask)
        )
        is_active = (
            np.minimum(dense_bounds.max(axis=1) + short_bounds, self._greatest_total)
            >= collector.thresholds
        )

        active = np.flatnonzero(is_active)
        short = short[is_active[query_idx[short]]]
        offsets = np.searchsorted(query_idx[short], [*active, len(term_mask)])
        score_gaps = collector.thresholds[:, None] - dense_bounds
        short_sums, block_mask = self._short_sums(
            offsets, lists[short], score_gaps[active]
        )
        queries = active[block_mask.any(axis=1)]
        block_mask = block_mask[block_mask.any(axis=1)]
        term_mask = term_mask[queries]
        n_medium_postings = (term_mask[:, n_long:] @ self._block_sizes[:, n_long:].T)[
            block_mask
        ].sum()
        collector.postings_read += int(
            self._list_sizes[lists[short]].sum() + n_medium_postings
        )

        candidates = self._add_medium_lists(
            short_sums, term_mask[:, n_long:].copy(), block_mask
        )
        pivot_batches = self._walk_blocks(
            collector, queries, term_mask[:, :n_long].copy(), candidates
        )
        row, doc_idx, approx_scores = map(np.concatenate, zip(*pivot_batches))
        is_competitive = approx_scores >= collector.thresholds[queries[row]]
        row = row[is_competitive]
        doc_idx = doc_idx[is_competitive]
        scores = short_sums[row, doc_idx] + _sum_query_impacts(
            self._dense, doc_idx, term_mask, row, np.float64
        )
        collector.add(queries[row], self._shard.doc_ids[doc_idx], scores)

    def _walk_blocks(
        self,
        collector: TopKCollector,
        queries: np.ndarray,
        term_mask: np.ndarray,
        candidates: _CandidateBlocks,
    ) -> Iterator[tuple]:
        """Yield the query rows, document indices and approximate scores of the pivots that reach their threshold.

        Each query's blocks are visited in descending order of their upper bound, in batches of increasing size.
        """
        long_bounds = np.minimum(
            term_mask @ self._block_maxima[:, :LONG_LISTS].T,
            self._long_totals.max(axis=1),
        )
        upper_bounds = candidates.maxima + long_bounds
        split_points = [4**step for step in range((self._blocks.bit_length() + 1) // 2)]
        for blocks in np.split(np.argsort(-upper_bounds, axis=1), split_points, axis=1):
            thresholds = collector.thresholds[queries]
            row, col = np.nonzero(
                np.take_along_axis(upper_bounds, blocks, 1) >= thresholds[:, None]
            )
            block = blocks[row, col]
            partial_scores = candidates.sums[candidates.places[row, block]]
            max_long_scores = np.minimum(
                self._long_totals[block], long_bounds[row, block, None]
            )
            pivots = np.flatnonzero(
                partial_scores + max_long_scores >= thresholds[row, None]
            )
            pair_idx, offset = np.divmod(pivots, DOCUMENTS_PER_BLOCK)
            row = row[pair_idx]
            doc_idx = block[pair_idx] * DOCUMENTS_PER_BLOCK + offset
            scores = partial_scores.take(pivots) + _sum_query_impacts(
                self._long, doc_idx, term_mask, row, np.float32
            )
            competitive = np.flatnonzero(scores >= thresholds[row])
            collector.documents_scored += len(pivots)
            collector.postings_read += int(
                term_mask.sum(axis=1) @ np.bincount(row, minlength=len(term_mask))
            )
            collector.raise_thresholds(queries[row[competitive]], scores[competitive])
            yield row[competitive], doc_idx[competitive], scores[competitive]

    def _short_sums(
        self, offsets: np.ndarray, lists: np.ndarray, score_gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-document sums over each query's short ``lists``, and a mask of the unpruned blocks.

        A block is kept if any of its sums reaches the query's entry in ``score_gaps`` (the threshold minus the dense
        upper bound). Only queries with such a block get a row of sums. The buffer is reused, because allocating memory
        costs more than computing the sums.
        """
        if len(self._sums) < len(score_gaps):
            self._sums = np.empty((len(score_gaps), len(self._dense)))
        block_mask = np.empty(score_gaps.shape, bool)
        block_starts = np.arange(self._blocks) * DOCUMENTS_PER_BLOCK
        n_rows = 0
        packed_lists = self._short.take(lists - self._dense.shape[1]).tolist()
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            postings = np.frombuffer(b"".join(packed_lists[start:end]), _POSTING_DTYPE)
            row_sums = self._sums[n_rows]
            row_sums.fill(0)
            np.add.at(
                row_sums,
                postings["document"].astype(np.intp),
                postings["impact"].astype(np.float64),
            )
            np.greater_equal(
                np.maximum.reduceat(row_sums, block_starts),
                score_gaps[row],
                out=block_mask[row],
            )
            n_rows += bool(np.count_nonzero(block_mask[row]))
        return self._sums[:n_rows], block_mask

    def _add_medium_lists(
        self, short_sums: np.ndarray, term_mask: np.ndarray, block_mask: np.ndarray
    ) -> _CandidateBlocks:
        by_block = short_sums.reshape(*block_mask.shape, DOCUMENTS_PER_BLOCK)
        offsets = sizes_to_offsets(block_mask.sum(axis=0))
        sums = np.empty((offsets[-1], DOCUMENTS_PER_BLOCK), np.float32)
        candidates = _CandidateBlocks(
            sums,
            np.zeros(block_mask.shape, np.intp),
            np.full(block_mask.shape, -np.inf, np.float32),
        )
        for block in np.flatnonzero(np.diff(offsets)):
            rows = slice(None) if block_mask[:, block].all() else block_mask[:, block]
            span = offsets[block : block + 2]
            impacts = self._dense[
                block * DOCUMENTS_PER_BLOCK : (block + 1) * DOCUMENTS_PER_BLOCK,
                self._long.shape[1] :,
            ]
            scores = np.matmul(term_mask[rows], impacts.T, out=sums[slice(*span)])
            scores += by_block[rows, block].astype(np.float32)
            candidates.places[rows, block], candidates.maxima[rows, block] = np.arange(
                *span
            ), scores.max(axis=1)
        return candidates


def _sum_query_impacts(
    impacts: np.ndarray,
    doc_idx: np.ndarray,
    term_mask: np.ndarray,
    rows: np.ndarray,
    dtype: type,
) -> np.ndarray:
    """Sum each document's impacts over the lists selected by its row of ``term_mask``, in ``dtype`` precision."""
    sums = np.empty(len(rows), dtype)
    batch_size = _SCORED_AT_ONCE // max(1, term_mask.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        sums[batch] = np.vecdot(
            impacts.take(doc_idx[batch], axis=0),
            term_mask.take(rows[batch], axis=0),
            dtype=dtype,
        )
    return sums


def _compute_impacts(
    shard: Shard, idf: np.ndarray, weighting: BM25Weighting
) -> np.ndarray:
    """Compute each posting's BM25 contribution. Lists are processed in chunks to keep intermediate arrays small."""
    length_norm = weighting.k1 * (
        1 - weighting.b + weighting.b * shard.lengths / weighting.mean_length
    )
    impacts = np.empty(len(shard.documents), np.float32)
    offsets = sizes_to_offsets(shard.list_sizes)
    for chunk in chunk_by_size(shard.list_sizes, _WEIGHED_AT_ONCE):
        span = slice(offsets[chunk.start], offsets[chunk.stop])
        saturation = shard.frequencies[span] / (
            shard.frequencies[span] + length_norm[shard.documents[span]]
        )
        raw_impacts = (
            np.repeat(idf[chunk] * (weighting.k1 + 1), shard.list_sizes[chunk])
            * saturation
        )
        impacts[span] = np.ceil(raw_impacts / SCORE_UNIT) * SCORE_UNIT
    return impacts
