import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casegraph.llm import jaccard_join as join_module
from casegraph.llm.batches import flatten_bytes
from casegraph.llm.jaccard_join import drop_near_duplicates, jaccard_join
from casegraph.llm.lsh_forest import DIGIT_DTYPE, NUM_RINGS, LSHForest
from casegraph.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_random_words,
    make_random_text,
)
from tests.support.tables import collect_sorted


def brute_force_clusters(texts):
    """Return ``doc_id, class_id, n_links`` rows using the exact Jaccard similarity of all pairs sharing a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = text.lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    link_counts, clusters = Counter(), {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    ).items():
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update((left, right))
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return [
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in sorted(texts)
    ]


def test_sample_links_and_clusters_match_brute_force(
    spark, sample_tables, sample_texts
):
    assert collect_sorted(
        near_duplicate_classes(spark, sample_tables)
    ) == brute_force_clusters(sample_texts)


def test_tiling_preserves_links_for_dense_clusters_chains_and_borderline_pairs(
    cluster_like,
):
    rng = random.Random(0)
    base_words = make_random_words(120)
    chain_words = make_random_words(400, seed=1)
    near_duplicates = [
        " ".join(word if rng.random() > 0.01 else "edited" for word in base_words)
        for _ in range(200)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    borderline = [
        make_random_text(n_words, seed)
        for seed in range(10, 30)
        for n_words in (54, 44 - seed % 2)
    ]
    texts = dict(
        enumerate(
            [
                *near_duplicates,
                *chain,
                *borderline,
                near_duplicates[0].upper().replace(" ", "\n "),
            ]
        )
    )
    expected = brute_force_clusters(texts)
    assert [n_links for *_, n_links in expected[230:234]] == [1, 1, 0, 0] and expected[
        229
    ][1] == 200
    corpus_df = documents(cluster_like, list(texts.items()))
    assert collect_sorted(jaccard_join(corpus_df, block_bytes=40_000)) == expected
    representative_ids = sorted({(class_id,) for _, class_id, _ in expected})
    assert (
        collect_sorted(drop_near_duplicates(corpus_df, block_bytes=40_000), "doc_id")
        == representative_ids
    )


def generate_near_duplicates(count, most_edits, n_words=200):
    rng = random.Random(count)
    base_words = make_random_words(n_words)
    edit_positions = [
        set(rng.sample(range(n_words), rng.randint(1, most_edits)))
        for _ in range(count)
    ]
    return [
        " ".join(
            f"x{n}" if i in positions else word for i, word in enumerate(base_words)
        )
        for n, positions in enumerate(edit_positions)
    ]


def test_ring_bounds_infer_most_links_without_false_positives():
    forest = LSHForest()
    texts = pa.array(
        [
            *generate_near_duplicates(150, most_edits=5),
            make_random_text(170),
            make_random_text(230),
            "",
        ]
    )
    rings = forest.rings(
        texts, pa.array([forest.pivot(texts[:15])] * len(texts))
    ).to_pylist()
    all_links = forest.links(texts, np.zeros((len(texts), 1)), np.arange(len(texts)))
    linked_pairs = {
        (left, right) for left, neighbours in all_links for right in neighbours.tolist()
    }
    inferred_pairs = {
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if rings[left] + rings[right] <= NUM_RINGS
    }
    assert (
        inferred_pairs <= linked_pairs
        and 0.8 * len(linked_pairs) < len(inferred_pairs)
        and len(linked_pairs) < 5000
    )


def test_near_duplicates_close_to_pivot_skip_pairwise_comparison(spark, monkeypatch):
    original_check_tiles = join_module._check_tiles
    comparison_counts = []

    def check_tiles_spy(members, forest):
        comparison_counts.append(
            sum(
                row["count"] ** 2
                for row in members.groupBy("low", "high").count().collect()
            )
        )
        return original_check_tiles(members, forest)

    monkeypatch.setattr(join_module, "_check_tiles", check_tiles_spy)
    for count in (500, 2000):
        clusters_df = jaccard_join(
            documents(spark, generate_near_duplicates(count, most_edits=2) * 2),
            block_bytes=100_000,
        )
        assert collect_sorted(clusters_df.groupBy("class_id", "n_links").count()) == [
            (0, 2 * count - 1, 2 * count)
        ]
    assert comparison_counts == [0, 0]


def test_recall_at_threshold_matches_estimate_for_each_prefix_depth():
    forest = LSHForest(trees=4, recall=0.5)
    texts = pa.array(
        [
            make_random_text(n_words, seed)
            for seed in range(2000)
            for n_words in (54, 44)
        ]
    )
    digits = flatten_bytes(forest.signatures(texts))[0].view(DIGIT_DTYPE)
    for depth in range(forest.least_depth, forest.depth + 1):
        leaves = forest.leaves(digits, np.full((len(texts), forest.trees), depth))
        assert (leaves[::2] == leaves[1::2]).any(axis=1).mean() == pytest.approx(
            forest.recall_at(depth), abs=0.035
        )


def test_depth_is_derived_from_target_recall():
    assert (
        LSHForest().recall_at(LSHForest().depth)
        >= 0.9999
        > LSHForest().recall_at(LSHForest().depth + 1)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=2)


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    conflicting_columns = ("row_key", "digest", "class_id", "size")
    corpus_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, make_random_text(29_000)),
            (None, make_random_text(9)),
            (None, make_random_text(9)),
        ],
        *conflicting_columns,
    )
    assert collect_sorted(jaccard_join(corpus_df)) == [
        *[
            (None, None, 0),
            (None, None, 1),
            (None, None, 1),
            (None, 1, 3),
            (-(2**62), -(2**62), 0),
        ],
        *[
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            (4, 4, 1),
            (5, 5, 0),
            (5, 5, 1),
            (5, 5, 1),
            (7, 4, 1),
        ],
    ]
    expected_rows = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 6, 7, 9)] + [
        (None, make_random_text(9))
    ]
    assert collect_sorted(drop_near_duplicates(corpus_df)) == collect_sorted(
        documents(spark, expected_rows, *conflicting_columns)
    )


def test_empty_input_yields_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
