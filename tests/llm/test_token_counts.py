import pyarrow as pa
import pytest

from casegraph.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, document_token_counts
from casegraph.llm.token_counts import (
    PrefixCounter,
    count_tokens_with_budget,
    count_prefix_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    truncate_to_budget,
)
from casegraph.llm.tokenization import read_tokenizer
from casegraph.session import UsageError
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    encode_token_ids,
    make_random_text,
    make_edge_case_texts,
)
from tests.support.tables import physical_plan, collect_sorted


def prefix_token_counts(tokenizer, text):
    return [
        len(encode_token_ids(tokenizer, text[:end])) for end in range(len(text) + 1)
    ]


def test_prefix_counts_match_reference_tokenizer(byte_tokenizer, sample_texts):
    texts = [
        *make_edge_case_texts(3000),
        make_random_text(100),
        "-" * 200,
        " " * 70 + "x",
        *(sample_texts[n][:300] for n in range(20)),
    ]
    counts = PrefixCounter(read_tokenizer(BYTE_TOKENIZER))(pa.array(texts)).to_pylist()
    assert counts == [prefix_token_counts(byte_tokenizer, text) for text in texts]


def test_token_budget_handles_non_monotonic_prefix_counts(spark, byte_tokenizer):
    text = "an extraordinarily long day"
    counts = prefix_token_counts(byte_tokenizer, text)
    assert counts != sorted(counts)
    counts_df = count_prefix_tokens(documents(spark, [text]), BYTE_TOKENIZER)
    expected_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in range(6)
    ]
    assert (
        list(counts_df.select(*map(longest_prefix_within, range(6))).first())
        == expected_lengths
    )
    assert list(counts_df.select(*map(tokens_in_prefix, (0, 9, 999))).first()) == [
        0,
        counts[9],
        counts[-1],
    ]
    assert collect_sorted(truncate_to_budget(counts_df, 2), "text", "n_tokens") == [
        ("an extraordinarily", 2)
    ]


def test_sample_counts_match_reference_tokenizer_in_single_pass(
    spark, sample_tables, sample_texts, byte_tokenizer
):
    counts_df = document_token_counts(spark, sample_tables)
    sizes = [
        (doc_id, len(text.encode()), len(encode_token_ids(byte_tokenizer, text)))
        for doc_id, text in sample_texts.items()
    ]
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (*row, row[2] > 1024) for row in sizes
    ]
    assert physical_plan(counts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(counts_df)


def test_counts_tokens_in_edge_case_rows_independently(spark, byte_tokenizer):
    counts_df = count_prefix_tokens(
        documents(spark, EDGE_CASE_ROWS, "N_TOKENS", "prefix_tokens", "other"),
        BYTE_TOKENIZER,
    )
    assert counts_df.columns == ["doc_id", "text", "n_tokens", "prefix_tokens", "other"]
    assert len(rows := counts_df.collect()) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.n_tokens == len(encode_token_ids(byte_tokenizer, row.text))
        assert len(row.prefix_tokens) == len(row.text or "") + 1
    assert count_prefix_tokens(documents(spark, []), BYTE_TOKENIZER).collect() == []


@pytest.mark.parametrize("budget", [-1, 2, 1024])
def test_count_tokens_with_budget_matches_stored_prefix_counts(spark, budget):
    corpus_df = documents(
        spark,
        [*EDGE_CASE_ROWS, "an extraordinarily long day", *make_edge_case_texts(50)],
        "answers",
        "N_TOKENS",
    )
    result_df = count_tokens_with_budget(corpus_df, BYTE_TOKENIZER, budget)
    prefix_counts_df = count_prefix_tokens(corpus_df, BYTE_TOKENIZER)
    assert result_df.columns == [
        "doc_id",
        "text",
        "answers",
        "n_tokens",
        "chars_within_budget",
    ]
    assert collect_sorted(result_df) == collect_sorted(
        prefix_counts_df, *result_df.columns[:-1], longest_prefix_within(budget)
    )
    assert (
        count_tokens_with_budget(documents(spark, []), BYTE_TOKENIZER, budget).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(UsageError, match="byte-level"):
        count_prefix_tokens(documents(spark, []), WORD_TOKENIZER)
