"""MinHash signatures for an LSH forest, and exact Jaccard verification of candidates that share a leaf.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree
labels a text with a sequence of MinHash digits, and two texts with similarity ``s`` share a prefix of ``d``
digits with probability ``s ** d``. Matching on a shorter prefix therefore increases recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from casegraph.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_string_list,
)
from casegraph.llm.words import hash_words

DIGIT_DTYPE = np.dtype("<u2")
MAX_DIGITS = 16
NUM_RINGS = 64
OUTER_RING = NUM_RINGS + 1
_WORD_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LSHForest:
    """LSH forest for finding near-duplicate texts, with its similarity criteria.

    Two texts are linked as near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets
    is at least ``threshold``. Prefixes are always shortened until a pair exactly at the threshold is found with
    probability ``recall``. In sparse regions of a tree they are shortened by up to ``spare_digits`` more digits,
    as long as at most ``sparse_texts`` texts share the prefix. The defaults miss 1 in 80,000 such borderline pairs
    in dense regions, and almost none elsewhere.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 48
    recall: float = 0.9999
    spare_digits: int = 3
    sparse_texts: int = 8

    def __post_init__(self) -> None:
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def recall_at(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    @property
    def depth(self) -> int:
        """The longest prefix length that meets the target recall. Labels need no more digits than this."""
        return next(
            length
            for length in range(MAX_DIGITS, 0, -1)
            if self.recall_at(length) >= self.recall
        )

    @property
    def least_depth(self) -> int:
        return max(self.depth - self.spare_digits, (self.depth + 1) // 2)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes and per-text offsets. A text with too few words yields one shingle."""
        (word_hashes, offsets), width = hash_words(texts), self.shingle_words
        padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes *= _WORD_HASH_BASE
            hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(1, np.diff(offsets) - width + 1)
        return hashes[
            concat_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)
        ], sizes_to_offsets(counts)

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature: its labels in all trees, concatenated into one binary value."""
        shingles, offsets = self.shingles(texts)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        permutations = (
            np.random.RandomState(0).randint(
                1 << 32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )
        minhashes = np.full(
            (len(texts), len(permutations)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, start, end in zip(
            minhashes, offsets.tolist(), offsets[1:].tolist()
        ):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes[batch_start : min(end, batch_start + _SHINGLE_BATCH_SIZE)]
                    * permutations
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return to_binary_array(
            minhashes.astype(DIGIT_DTYPE).ravel(),
            np.arange(len(texts) + 1) * len(permutations),
        )

    def leaves(self, signatures: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return a leaf ID for each text and tree, given the signatures and the prefix lengths to match on.

        Sorting the labels puts them in trie order: a leaf ends where adjacent labels share fewer digits than its depth.
        """
        labels = np.column_stack(
            [
                np.tile(np.arange(self.trees), len(depths)),
                signatures.reshape(-1, self.depth),
            ]
        )
        order = np.lexsort(labels.T[::-1])
        shared_digits = (
            np.logical_and.accumulate(
                labels[order[1:]] == labels[order[:-1]], axis=1
            ).sum(axis=1)
            - 1
        )
        leaf_ids = np.zeros(len(order), np.int32)
        leaf_ids[order[1:]] = np.cumsum(shared_digits < depths.ravel()[order[1:]])
        return leaf_ids.reshape(depths.shape)

    def pivot(self, texts: pa.Array) -> bytes:
        """Return the sorted shingles found in a majority of the texts. For edited copies, these are the original's."""
        shingles, offsets = self.shingles(texts)
        all_shingles = np.concatenate(
            [
                _deduplicate_sorted(hashes)
                for hashes in np.split(shingles, offsets[1:-1])
            ]
        )
        unique_shingles, doc_freqs = np.unique(all_shingles, return_counts=True)
        return unique_shingles[2 * doc_freqs > len(texts)].tobytes()

    def rings(self, texts: pa.Array, pivots: pa.Array) -> pa.Array:
        """Return each text's ring, its quantized distance from its pivot.

        Two texts with the same pivot are guaranteed to be linked if their rings sum to at most ``NUM_RINGS``.
        In the worst case, they are missing different pivot shingles and add different ones, so their similarity is
        ``(pivot - missing - missing') / (pivot + added + added')``. This meets the threshold ``t`` as long as their
        costs, ``missing + t * added``, sum to at most the budget ``(1 - t) * pivot``. A ring is one text's fraction
        of that budget, scaled by ``NUM_RINGS`` and rounded up.
        """
        (shingles, offsets), rings = self.shingles(texts), []
        for hashes, pivot in zip(
            map(_deduplicate_sorted, np.split(shingles, offsets[1:-1])),
            to_string_list(pivots),
        ):
            pivot = np.frombuffer(pivot, np.uint64)
            overlap = (
                len(hashes)
                + len(pivot)
                - len(_deduplicate_sorted(np.concatenate([hashes, pivot])))
            )
            cost = len(pivot) - overlap + self.threshold * (len(hashes) - overlap)
            budget = (1 - self.threshold) * len(pivot)
            rings.append(
                math.ceil(NUM_RINGS * cost / budget) if cost < budget else OUTER_RING
            )
        return pa.array(rings, pa.int32())

    def links(
        self, texts: pa.Array, leaf_ids: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield text indices with the indices of their verified matches.

        A match has a higher ``sides`` value, shares a leaf with the text, and meets the exact Jaccard threshold.
        """
        shingles, offsets = self.shingles(texts)
        encoded = pa.array(shingles).dictionary_encode()
        shingle_sets = [
            _deduplicate_sorted(codes)
            for codes in np.split(encoded.indices.to_numpy(), offsets[1:-1])
        ]
        sizes = np.array([len(codes) for codes in shingle_sets])
        membership = np.zeros(len(encoded.dictionary), np.int32)
        min_similarity = self.threshold - 1e-12
        for text_idx, codes in enumerate(shingle_sets):
            passes_size_filter = np.minimum(
                sizes, len(codes)
            ) >= min_similarity * np.maximum(sizes, len(codes))
            candidates = np.flatnonzero(passes_size_filter & (sides > sides[text_idx]))
            candidates = candidates[
                (leaf_ids[candidates] == leaf_ids[text_idx]).any(axis=1)
            ]
            if len(candidates):
                membership[codes] = 1
                is_shared = membership.take(
                    np.concatenate([shingle_sets[idx] for idx in candidates.tolist()])
                )
                membership[codes] = 0
                overlap = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int32
                )
                yield text_idx, candidates[
                    overlap
                    >= min_similarity * (len(codes) + sizes[candidates] - overlap)
                ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
