import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from casegraph.llm.packing import assemble_sequences, pack_documents
from casegraph.llm.packing_plan import PackingPlan, RemainingLengths, find_dominant_set
from casegraph.llm.queries import BYTE_TOKENIZER, packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_token_ids,
    make_random_text,
)
from tests.support.tables import collect_sorted


def optimal_sequence_count(lengths, capacity):
    @cache
    def min_sequences(remaining, free_space):
        candidate_counts = (
            (length > free_space)
            + min_sequences(
                remaining[:i] + remaining[i + 1 :],
                (capacity if length > free_space else free_space) - length,
            )
            for i, length in enumerate(remaining)
        )
        return min(candidate_counts, default=0)

    return min_sequences(tuple(sorted(lengths)), 0)


def best_fit_sequence_count(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            free_space for free_space in remaining_capacities if free_space >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def get_placements(plan):
    """Expand the plan into one ``(sequence, offset, length)`` tuple per piece."""
    return [
        (
            first_sequence + i // pieces_per_sequence,
            first_offset + i % pieces_per_sequence * length,
            length,
        )
        for length, _, n_pieces, first_sequence, pieces_per_sequence, first_offset in plan.placements
        for i in range(n_pieces)
    ]


def assert_contiguous(placements, capacity):
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence] and 0 < length <= capacity - offset
        end_offsets[sequence] += length
    return len(end_offsets)


def test_fixing_dominant_set_preserves_optimal_sequence_count():
    rng, set_size_counts = random.Random(0), Counter()
    for _ in range(600):
        lengths = [
            rng.randint(rng.choice([3, 6]), 19) for _ in range(rng.randint(1, 8))
        ]
        if dominant_set := find_dominant_set(
            RemainingLengths(Counter(lengths)), rng.choice(lengths), 24
        ):
            remaining = (Counter(lengths) - Counter(dominant_set)).elements()
            assert Counter(dominant_set) <= Counter(lengths) and sum(dominant_set) <= 24
            assert 1 + optimal_sequence_count(remaining, 24) == optimal_sequence_count(
                lengths, 24
            )
            set_size_counts[len(dominant_set)] += 1
    assert set(set_size_counts) == {1, 2, 3}


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_all_pieces_and_uses_best_fit_after_dominance_reduction(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 101), 25), k=400)
    plan = PackingPlan(Counter(lengths), 100)
    placements = get_placements(plan)
    assert (
        sorted(length for *_, length in placements) == sorted(lengths)
        and assert_contiguous(placements, 100) == plan.sequences
    )
    remainder = [
        length for sequence, _, length in placements if sequence >= plan.fixed_sequences
    ]
    assert plan.sequences - plan.fixed_sequences == best_fit_sequence_count(
        remainder, 100
    )


def test_plan_stays_compact_for_a_trillion_pieces():
    rng = random.Random(1)
    counts = {length: rng.randrange(2 * 10**9) for length in range(1, 1024)}
    plan = PackingPlan(counts, 1024)
    assert len(plan.placements) < 10_000
    assert sum(placement.pieces for placement in plan.placements) == sum(
        counts.values()
    )


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode_token_ids(tokenizer, text), 2], "<u4")
        for piece, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            yield doc_id, piece, max(0, end - capacity), ids[
                max(0, end - capacity) : end
            ].tobytes()


def test_sample_is_packed_losslessly_with_minimal_padding(
    spark, sample_tables, sample_texts, byte_tokenizer
):
    pieces_df = packed_pieces(spark, sample_tables)
    encoded_pieces = expected_pieces(byte_tokenizer, sample_texts.items(), 1024)
    expected = [(*piece_key, zlib.crc32(ids)) for *piece_key, ids in encoded_pieces]
    assert collect_sorted(pieces_df, "doc_id", "piece", "start", "ids_crc32") == sorted(
        expected
    )
    placements = collect_sorted(pieces_df, "sequence_id", "offset", "length")
    assert (
        assert_contiguous(placements, 1024)
        < 1.005 * sum(length for *_, length in placements) / 1024
    )


def test_packs_and_assembles_edge_case_rows_and_skewed_lengths(
    cluster_like, byte_tokenizer
):
    rows = [
        *EDGE_CASE_ROWS,
        (6, "a" + " a" * 62),
        *((doc_id, make_random_text(3)) for doc_id in range(100, 400)),
    ]
    pieces_df = pack_documents(
        documents(cluster_like, rows, "length", "part", "ids"),
        BYTE_TOKENIZER,
        2,
        capacity=64,
    )
    actual = collect_sorted(pieces_df, "doc_id", "piece", "start", "ids")
    assert Counter(actual) == Counter(expected_pieces(byte_tokenizer, rows, 64))
    assert_contiguous(collect_sorted(pieces_df, "sequence_id", "offset", "length"), 64)
    sequences = dict(
        collect_sorted(assemble_sequences(pieces_df), "sequence_id", "ids")
    )
    for sequence, offset, ids in collect_sorted(
        pieces_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence].startswith(ids, 4 * offset)


def test_empty_input_yields_no_pieces(spark):
    assert pack_documents(documents(spark, []), BYTE_TOKENIZER, 2).count() == 0
