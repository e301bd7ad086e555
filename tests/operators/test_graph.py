import pytest
from pyspark.sql.functions import col, lit

from casegraph import Edge, Entity, GraphMapping, map_graph
from casegraph.functions.dates import us_date
from casegraph.functions.text import words
from casegraph.operators.cleaning import clean_cells, clean_padded_cells
from casegraph.operators.graph import FACT_SCHEMA
from casegraph.operators.graph_views import (
    build_entity_table,
    find_dangling_endpoints,
    summarize_sets,
)
from tests.support.tables import physical_plan, collect_sorted, have_same_rows

SCHEMA = "row_id int, `Person #` string, `born.on` string, tags string, case string"


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [
            (1, " p1", "1/2/1980", "a  b", "c1"),
            (2, "p1\t", "junk", None, " "),
            (3, None, None, "lost", "c1"),
        ],
        SCHEMA,
    )


@pytest.fixture
def mapping(spark):
    person = Entity(
        "people",
        "Person #",
        parsed={"born": ("born.on", us_date)},
        derived={"tag": words("tags")},
    )
    case = Entity("cases", "case")
    return GraphMapping(
        "report",
        [person, case, Edge("named_in", person, case, derived={"it's ${x}": lit(1)})],
    )


def test_facts_are_deduplicated_and_edges_require_both_endpoints(mapping, rows):
    assert collect_sorted(mapping.apply(rows.union(rows)).rows) == [
        ("cases", "c1", None, None, None),
        ("named_in", "p1", "c1", None, None),
        ("named_in", "p1", "c1", "it's ${x}", "1"),
        ("people", "p1", None, None, None),
        ("people", "p1", None, "born", "1980-01-02"),
        ("people", "p1", None, "tag", "a"),
        ("people", "p1", None, "tag", "b"),
    ]


def test_entities_without_id_and_unparsable_cells_are_rejected_with_their_values(
    mapping, rows
):
    assert collect_sorted(mapping.apply(rows).rejects) == [
        ("report", "2", "cases", None, "missing_id", None),
        ("report", "2", "people", "born", "unparsable", "junk"),
        ("report", "3", "people", None, "missing_id", None),
        ("report", "3", "people", "tag", "missing_id", "lost"),
    ]


def test_condition_routes_rows_without_rejecting_unmatched_rows(rows):
    tagged = Entity("tagged", "row_id", when=col("tags") == "lost")
    anyone = Entity("anyone", "row_id")
    graph = GraphMapping("report", [tagged, anyone, Edge("is", anyone, tagged)]).apply(
        rows
    )
    assert collect_sorted(
        graph.rows.filter("set_name != 'anyone'"), "set_name", "id"
    ) == [("is", "3"), ("tagged", "3")]
    assert graph.rejects.isEmpty()


def test_mappings_merge_into_shared_sets(mapping, rows, spark):
    details = GraphMapping("court", [Entity("cases", "case", columns=["clerk"])])
    graph = map_graph(
        (mapping, rows),
        (details, spark.createDataFrame([("c1", "Doe")], "case string, clerk string")),
    )
    assert collect_sorted(graph.rows.filter("set_name = 'cases'"), "id", "value") == [
        ("c1", None),
        ("c1", "Doe"),
    ]
    assert graph.catalog.type_of("cases").properties == ("cases.id", "cases.clerk")


def test_mapping_multiple_sets_uses_one_scan_and_one_shuffle(mapping, rows):
    plan = physical_plan(mapping.apply(rows).frame)
    assert plan.count("Scan ") == 1 and plan.count("Exchange") == 1
    assert "Join" not in plan and "EvalPython" not in plan


def test_merge_by_member_preserves_facts_and_rejects_with_one_row_per_member(
    mapping, rows, spark
):
    details = GraphMapping("court", [Entity("people", "who", derived={"tag": "note"})])
    inputs = (mapping, rows.union(rows)), (
        details,
        spark.createDataFrame([("p1", "a"), ("p1", "7é")], ["who", "note"]),
    )
    graph = map_graph(*inputs, by_member=True)
    assert have_same_rows(graph.gathered().frame, map_graph(*inputs).frame)
    assert collect_sorted(graph.packed.frame.filter("reject IS NULL"), "set_name") == [
        ("cases",),
        ("named_in",),
        ("people",),
    ]


def test_high_cardinality_member_is_not_merged_into_one_row(spark):
    df = spark.range(30_000).selectExpr("id", "'desk' AS login", "id % 10000 AS ticket")
    graph = map_graph(
        (GraphMapping("log", [Entity("logins", "login", columns=["ticket"])]), df),
        by_member=True,
    )
    assert collect_sorted(graph.packed.frame.selectExpr("max(size(bundle))")) == [(1,)]
    assert collect_sorted(
        graph.rows.selectExpr("count(*)", "count(DISTINCT value)")
    ) == [(10_001, 10_000)]


def test_trimming_only_padded_cells_matches_trimming_all_cells(spark):
    cells = [
        None,
        "",
        " ",
        "!",
        "a",
        " a",
        "a\t",
        "\x00a\x1f",
        "a b",
        "é",
        "é ",
        "\u00a0a\u00a0",
        "\x7f",
    ]
    df = spark.createDataFrame(list(enumerate(cells)), "row int, cell string")
    assert have_same_rows(clean_padded_cells(df), clean_cells(df))


def test_summary_distinguishes_more_than_64_properties(spark):
    values = [(entity_id, f"p{i:03}", "x") for entity_id in "ab" for i in range(130)]
    records = [
        ("a", None, None),
        ("b", None, None),
        *values,
        ("b", "p000", "y"),
        ("b", "p129", "y"),
    ]
    facts_df = spark.createDataFrame(
        [("wide", entity_id, None, name, value) for entity_id, name, value in records],
        FACT_SCHEMA,
    )
    assert collect_sorted(summarize_sets(facts_df)) == [("wide", "entity", 2, 262, 1)]


def test_edge_to_entity_outside_mapping_raises():
    mapped_entity = Entity("a", "x")
    unmapped_entity = Entity("b", "y")
    with pytest.raises(ValueError, match="not a member"):
        GraphMapping(
            "report", [mapped_entity, Edge("e", mapped_entity, unmapped_entity)]
        )


def test_missing_column_is_reported_before_reading_data(rows):
    with pytest.raises(ValueError, match="'clerk'"):
        GraphMapping("report", [Entity("cases", "CASE", columns=["clerk"])]).apply(rows)


def test_builds_set_summary_and_entity_table(mapping, rows):
    graph = mapping.apply(rows)
    assert collect_sorted(summarize_sets(graph.rows)) == [
        ("cases", "entity", 1, 0, 0),
        ("named_in", "edge", 1, 1, 0),
        ("people", "entity", 1, 3, 1),
    ]
    people_df = build_entity_table(
        graph.rows, "people", {"born": "Date", "tag": "String"}
    )
    assert people_df.dtypes == [
        ("id", "string"),
        ("born", "array<date>"),
        ("tag", "array<string>"),
    ]
    assert people_df.first().tag == ["a", "b"]


def test_endpoint_found_only_in_set_of_another_type_is_dangling(mapping, rows):
    graph = mapping.apply(rows)
    assert find_dangling_endpoints(graph.rows, graph.catalog).isEmpty()
    wrong_set_df = graph.rows.replace("cases", "people", "set_name")
    assert collect_sorted(find_dangling_endpoints(wrong_set_df, graph.catalog)) == [
        ("named_in", "dst", "c1", 1)
    ]


def test_edges_with_a_generated_id_keep_their_own_values(spark):
    df = spark.createDataFrame(
        [("p", "1", "Mon"), ("p", "2", "Tue"), ("p", " ", "Wed")],
        ["who", "visit", "day"],
    )
    person = Entity("people", "who")
    graph = GraphMapping(
        "visits", [person, Edge("saw", person, person, id="visit", columns=["day"])]
    ).apply(df)
    assert collect_sorted(
        graph.rows.filter("property = 'day'"), "edge_id", "value"
    ) == [("1", "Mon"), ("2", "Tue")]
    assert ("missing_key", "Wed") in collect_sorted(graph.rejects, "reason", "text")
