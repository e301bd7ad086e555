import json

import numpy as np
import pyarrow as pa
import pytest

from casegraph.llm import tokenization
from casegraph.llm.batches import chunk_by_size, select_id_and_text
from casegraph.llm.keys import prefilter, surely_absent
from casegraph.llm.labels import is_in_fold, join_labels
from casegraph.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from casegraph.llm.tokenization import DocumentEncoder, load_tokenizer, read_tokenizer
from casegraph.llm.words import hash_words
from casegraph.session import UsageError
from tests.llm.corpus import documents, encode_token_ids, labels, make_edge_case_texts
from tests.support.tables import collect_sorted


def assert_encoding_matches_library(tokenizer_json):
    encoder = DocumentEncoder(tokenizer_json)
    reference_tokenizer = load_tokenizer(tokenizer_json)
    for texts in (
        make_edge_case_texts(2000, seed=1),
        [""],
        make_edge_case_texts(2000, seed=2),
    ):
        ids, offsets = encoder(pa.array(["skipped", *texts])[1:], 7)
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
            [*encode_token_ids(reference_tokenizer, text), 7] for text in texts
        ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@pytest.mark.parametrize("memo_bytes", [0, tokenization.MEMO_BYTES])
def test_segmented_encoding_matches_library_token_ids(name, memo_bytes, monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", memo_bytes)
    assert_encoding_matches_library(read_tokenizer(name))


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_context_dependent_tokenizer_encodes_full_texts(change):
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"] |= change
    assert_encoding_matches_library(json.dumps(config))


def test_missing_tokenizer_file_raises_usage_error():
    with pytest.raises(UsageError, match="TOKENIZER_DIR"):
        read_tokenizer("absent.json")


def test_chunk_by_size_respects_limit_and_isolates_oversized_items():
    chunks = chunk_by_size(np.array([2, 3, 9, 0, 4, 1, 1]), 5)
    assert list(chunks) == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


def test_hash_words_normalizes_case_and_whitespace():
    texts = pa.array([" Émile\tran,\u2003far ", "", "émile ran, FAR", "émile ran far"])
    hashes, offsets = hash_words(texts)
    assert (
        offsets.tolist() == [0, 3, 3, 6, 9]
        and hashes[:3].tolist() == hashes[3:6].tolist() != hashes[6:].tolist()
    )
    hashes, _ = hash_words(texts, alphanumeric=True)
    assert hashes[:3].tolist() == hashes[6:].tolist()


def test_invalid_utf8_is_replaced(spark):
    assert collect_sorted(
        select_id_and_text(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"))
    ) == [(1, "a\ufffd")]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    candidate_keys = {
        key
        for (key,) in prefilter(
            spark.range(200_000), spark.range(0, 200_000, 100), "id"
        ).collect()
    }
    assert candidate_keys >= set(range(0, 200_000, 100)) and len(candidate_keys) < 2100


def test_undersized_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 10)
    candidate_rows, absent_rows = (
        collect_sorted(filter_fn(df, keys_df, "id", max_words=16))
        for filter_fn in (prefilter, surely_absent)
    )
    assert (
        sorted(candidate_rows + absent_rows) == collect_sorted(df)
        and set(collect_sorted(keys_df)) < set(candidate_rows)
        and absent_rows
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_join_labels_uses_majority_vote_of_valid_labels(spark, max_broadcast):
    labels_df = labels(
        spark,
        [(0, 1), (0, 0), (0, 0), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (9, 1)],
    )
    labelled_df = join_labels(
        documents(spark, ["a", "b", "c", "d"]), labels_df, max_broadcast
    )
    assert collect_sorted(labelled_df, "doc_id", "label") == [(0, 0), (1, 1)]


def test_null_id_is_excluded_from_folds(spark):
    assert collect_sorted(documents(spark, [(None, "")]).select(is_in_fold(0, 1))) == [
        (False,)
    ]
