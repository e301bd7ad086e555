import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from casegraph.llm.addressable_codes import find_optimal_widths, encode_block
from casegraph.llm.queries import WORD_TOKENIZER, stored_token_ids
from casegraph.llm.token_files import (
    read_token_documents,
    read_tokens_at,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_token_ids,
    make_edge_case_texts,
)
from tests.support.tables import collect_sorted

RNG = np.random.default_rng(0)
TOKEN_BLOCKS = {
    "one id": np.array([49_407]),
    "all equal": np.full(1025, 3),
    "two values": np.arange(512) % 2,
    "skewed": RNG.zipf(1.3, 70_001) % 50_000,
    "beyond 16 bits": RNG.permutation(200_000),
}


@pytest.mark.parametrize("name", TOKEN_BLOCKS)
def test_block_round_trips_with_sequential_and_random_access(name):
    ids = TOKEN_BLOCKS[name].astype("<u4")
    block = encode_block(ids)
    positions = RNG.permutation(len(ids))
    assert np.array_equal(block.all_ids(), ids) and np.array_equal(
        block.ids_at(positions), ids[positions]
    )


def test_frequent_ids_use_only_first_level_and_reduce_encoded_size():
    ids = TOKEN_BLOCKS["skewed"]
    levels = encode_block(ids).levels
    assert (
        len(levels) > 1
        and levels[1].size == np.sort(np.bincount(ids))[: -(1 << levels[0].width)].sum()
    )
    assert 8 * sum(
        len(level.chunks + level.continues + level.ranks) for level in levels
    ) < 8 * len(ids)
    assert find_optimal_widths(np.ones(256, int)) == [8]


def test_stored_sample_tokens_match_reference_tokenizer(
    spark, sample_tables, sample_texts, word_tokenizer
):
    encoded = [
        np.array([*encode_token_ids(word_tokenizer, text), 1], "<u4")
        for _, text in sorted(sample_texts.items())
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = list(
        zip(sorted(sample_texts), offsets, map(len, encoded), map(zlib.crc32, encoded))
    )
    assert collect_sorted(stored_token_ids(spark, sample_tables)) == expected


def test_edge_case_rows_form_contiguous_stream_across_shards_and_blocks(
    cluster_like, tmp_path, word_tokenizer
):
    rows = [*EDGE_CASE_ROWS, *enumerate(make_edge_case_texts(300), start=10)]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(cluster_like, rows, "tie", "shard"),
        output_dir,
        WORD_TOKENIZER,
        1,
        block_tokens=200,
    )
    stored_rows = collect_sorted(
        read_token_documents(cluster_like, output_dir), "start", "doc_id", "ids"
    )
    expected = (
        (
            doc_id,
            np.array([*encode_token_ids(word_tokenizer, text), 1], "<u4").tobytes(),
        )
        for doc_id, text in rows
    )
    assert Counter(row[1:] for row in stored_rows) == Counter(expected)
    assert [doc_id for _, doc_id, _ in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id),
    ]

    stream = np.frombuffer(b"".join(ids for *_, ids in stored_rows), "<u4").tolist()
    positions_df = cluster_like.range(-2, len(stream) + 2).selectExpr(
        "explode(array(id, id, NULL)) AS position"
    )
    assert collect_sorted(read_tokens_at(positions_df, output_dir)) == list(
        enumerate(stream)
    )


def test_empty_input_writes_empty_files_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), WORD_TOKENIZER, 1)
    assert read_token_documents(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, ["a"]), str(tmp_path), WORD_TOKENIZER, 1)
