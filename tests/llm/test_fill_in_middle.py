import hashlib
import random
import re

import pytest

from casegraph.llm.batches import MAX_SLICE_BYTES
from casegraph.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from casegraph.llm.queries import INFILLING_CONFIG, infilled_documents
from casegraph.session import UsageError
from casegraph.sources.literals import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.tables import physical_plan, collect_sorted

UNIT_REGEXES = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^\0- ]*[\0- ]|[^\0- ]+",
    "character": r"(?s).",
}
OUTPUT_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def reference_fill_in_middle(doc_id, text, config):
    """Compute the expected fill-in-the-middle result for one text using plain string operations."""
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_split_hash, second_split_hash, sampling_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    units = re.findall(UNIT_REGEXES[config.unit], text)
    if (
        not text
        or any(marker in text for marker in config.markers)
        or sampling_hash % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(units) + 1)
        for split_hash in (first_split_hash, second_split_hash)
    )
    segments = [
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    ]
    prefix, middle, suffix = (
        marker + segment for marker, segment in zip(config.markers, segments)
    )
    form, output = (
        ("spm", suffix + prefix)
        if form_hash % 100 < config.spm_percent
        else ("psm", prefix + suffix)
    )
    return len(units), form, len(segments[0]), len(segments[1]), output + middle


def assert_matches_reference(df, config):
    rows = (
        fill_in_middle(df, config)
        .withColumn("restored", restore_text(config))
        .collect()
    )
    assert len(rows) == df.count()
    for row in rows:
        assert tuple(row[name] for name in OUTPUT_COLUMNS) == reference_fill_in_middle(
            row.doc_id, row.text or "", config
        )
        assert row.restored == (row.text or "")
    return rows


@pytest.mark.parametrize(
    "settings",
    [
        INFILLING_CONFIG,
        InfillingConfig(seed=1, percent=60, spm_percent=20, unit="word"),
        InfillingConfig(
            seed=2, unit="character", markers=("<|fim_prefix|>", "«mid»", "<S>")
        ),
    ],
)
def test_batch_output_matches_per_text_reference(spark, settings):
    rng = random.Random(1)
    fragments = [
        "a",
        "bc ",
        "\n",
        "\n\n",
        "\r\n",
        "é",
        "😀",
        "\u2028",
        "\0",
        "<",
        "P",
        "S>",
        "<M",
        ">",
        "«mid",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    assert {
        row.form for row in assert_matches_reference(documents(spark, texts), settings)
    } == {"plain", "psm", "spm"}


def test_ignores_markers_spanning_adjacent_rows(spark):
    adjacent_df = literal_table(
        spark, [(1, "a<"), (2, "P>b<S"), (3, ""), (4, ">")], "doc_id long, text string"
    )
    assert [
        row.form == "plain"
        for row in assert_matches_reference(adjacent_df.coalesce(1), INFILLING_CONFIG)
    ] == [0, 0, 1, 0]


def test_handles_text_exceeding_max_slice_bytes(spark):
    text = "".join(f"línea {number}\n" for number in range(MAX_SLICE_BYTES // 5))
    assert len(text) > 2 * MAX_SLICE_BYTES
    assert_matches_reference(
        documents(spark, [text, "short\n", text]), INFILLING_CONFIG
    )


def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    df = documents(spark, EDGE_CASE_ROWS, "FORM", "output", "infilled")
    assert_matches_reference(df, INFILLING_CONFIG)
    assert collect_sorted(fill_in_middle(df).select("infilled").distinct()) == [
        ("clash",)
    ]
    assert assert_matches_reference(documents(spark, []), INFILLING_CONFIG) == []


def test_restore_text_returns_null_for_malformed_output(spark):
    expected = {
        ("<P>a<S>c<M>b", "psm"): "abc",
        ("<S>c<P>a<M>b", "spm"): "abc",
        ("<P><S><M>", "psm"): "",
        ("<M> stays", "plain"): "<M> stays",
        (None, "plain"): "",
        ("<P>a<S>c<M>b", "spm"): None,
        ("<P>a<M>b<S>c", "psm"): None,
        ("x<P>a<S>c<M>b", "psm"): None,
        ("<P>a<S>c<M>b<M>", "psm"): None,
        ("<P>a<S>c", "psm"): None,
        ("", "psm"): None,
        ("abc", "other"): None,
        ("abc", None): None,
    }
    restored_df = (
        literal_table(spark, expected, "output string, form string")
        .coalesce(1)
        .select("*", restore_text())
    )
    assert {row[:2]: row[2] for row in restored_df.collect()} == expected


@pytest.mark.parametrize(
    "markers",
    [("<P>", "<P>", "<S>"), ("", "<M>", "<S>"), ("ab", "bc", "<S>"), ("##", "M", "S")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(UsageError, match="markers"):
        InfillingConfig(markers=markers)


def test_sample_round_trips_without_shuffle(spark, sample_tables, sample_texts):
    def build_expected_row(doc_id, text):
        *metadata, output = reference_fill_in_middle(doc_id, text, INFILLING_CONFIG)
        return (
            doc_id,
            *metadata,
            *(
                hashlib.sha256(content.encode()).hexdigest()
                for content in (output, text)
            ),
        )

    result_df = infilled_documents(spark, sample_tables)
    assert collect_sorted(result_df) == [
        build_expected_row(*document) for document in sorted(sample_texts.items())
    ]
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 2
    )
