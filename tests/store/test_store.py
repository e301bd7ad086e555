from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, lit, raise_error

from casegraph import Edge, Entity, GraphMapping, RecordMapping, Store
from casegraph.folders import new_scratch_path
from casegraph.operators.records import row_count
from casegraph.operators.set_rows import SetRows
from tests.support.tables import physical_plan, collect_sorted


@pytest.fixture
def people(spark):
    def build_graph(*rows, set_name="people", scope=None):
        person = Entity(set_name, "id", columns=["name"])
        friend = Entity(set_name, "friend", when=isnotnull("friend"))
        mapping = GraphMapping(
            "list", [person, friend, Edge("knows", person, friend)], scope=scope
        )
        padded_rows = [(*row, None)[:3] for row in rows]
        return mapping.apply(
            spark.createDataFrame(padded_rows, "id string, name string, friend string")
        )

    return build_graph


def names(facts_df):
    return collect_sorted(facts_df.filter("property = 'name'"), "id", "value")


def test_merge_extends_current_version_and_replace_creates_new_version(store, people):
    store.merge("list", people(("1", "Ann")))
    store.merge("list", people(("1", "Anne"), ("1", "Ann")))
    store.replace("list", people(("2", "Bo")))
    snapshot = store.snapshot()
    assert snapshot.versions("people") == 2
    assert names(snapshot.read("people")) == [("2", "Bo")]
    assert names(snapshot.read("people", version=1)) == [("1", "Ann"), ("1", "Anne")]
    with pytest.raises(KeyError):
        snapshot.read("people", version=3)


def test_replace_creates_empty_version_for_set_without_rows(store, people):
    store.replace("list", people(("1", "Ann", "2")))
    store.replace("list", people(("1", "Ann")))
    assert store.read("knows").isEmpty() and store.read("knows", version=1).count() == 1


def test_replace_only_affects_scopes_present_in_input(store, people):
    store.replace(
        "list", people(("1", "Elm City", "9"), ("2", "Oak/Ünion*"), scope="name")
    )
    store.replace("list", people(("3", "Elm City"), scope="name"))
    assert names(store.graph("people")) == [("2", "Oak/Ünion*"), ("3", "Elm City")]
    assert names(store.graph("people@Elm City")) == [("3", "Elm City")]
    assert store.graph("knows").isEmpty()


def test_scoped_load_preserves_unscoped_set_with_same_name(store, people):
    store.replace("list", people(("1", "Ann")))
    store.replace("list", people(("2", "Elm"), scope="name"))
    assert names(store.read("people")) == [("1", "Ann")]


def test_routing_rows_to_undeclared_set_fails_load(spark, store):
    with pytest.raises(ValueError, match="not among the sets"):
        store.replace(
            "routes", SetRows.routed(spark.range(1), lit("elsewhere"), ["here"])
        )


def test_set_names_allow_special_characters(store, people):
    store.merge("a/b", people(("1", "Ann"), set_name="../é {x}*"))
    assert names(store.read("../é {x}*")) == [("1", "Ann")]


def test_failed_load_rolls_back_and_can_be_retried(spark, store, people):
    store.merge("list", people(("1", "Ann")))
    with pytest.raises(PySparkException), store.load("list") as load:
        load.replace(people(("2", "Bo")))
        load.put(
            "report", spark.range(1).select(raise_error("stopped midway").cast("int"))
        )
    assert store.snapshot().number == 1 and names(store.graph()) == [("1", "Ann")]

    store.replace("list", people(("2", "Bo")))
    assert names(store.graph()) == [("2", "Bo")]


def test_load_is_invisible_to_readers_until_committed(store, people):
    store.merge("list", people(("1", "Ann")))
    before_load_df = store.graph()
    with store.load("list") as load:
        load.replace(people(("2", "Bo")))
        assert names(load.preview().graph()) == [("2", "Bo")]
        assert names(store.graph()) == [("1", "Ann")]
    assert names(before_load_df) == [("1", "Ann")]


def test_overlapping_loads_apply_in_declared_order(store, people):
    with store.loads(["full", "extra"]) as loads:
        loads["extra"].merge(people(("2", "Bo")))
        loads["full"].replace(people(("1", "Ann")))
    assert names(store.graph()) == [("1", "Ann"), ("2", "Bo")]


def test_earlier_commits_remain_readable(store, people):
    store.merge("monday", people(("1", "Ann")))
    store.merge("tuesday", people(("2", "Bo")))
    assert [
        (commit_number, load_name) for commit_number, _, load_name in store.history()
    ] == [(2, "tuesday"), (1, "monday")]
    assert names(store.snapshot(1).graph()) == [("1", "Ann")]


def test_compacts_parts_when_max_parts_is_exceeded(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=2)
    counts = RecordMapping("counts", {"id": "id"}, {"rows": row_count()}).apply(
        spark.range(2)
    )
    for _ in range(3):
        store.merge("counts", counts)
    reopened_store = Store(spark, str(tmp_path))
    assert collect_sorted(reopened_store.read("counts")) == [(0, 3), (1, 3)]
    assert "Exchange" not in physical_plan(reopened_store.read("counts"))


def test_small_merges_do_not_rewrite_large_existing_part(spark, tmp_path):
    store = Store(spark, str(tmp_path), max_parts=2)
    count_mapping = RecordMapping("counts", {"id": "id"}, {"rows": row_count()})
    store.merge("history", count_mapping.apply(spark.range(50_000)))
    (original_part,) = store.snapshot().version("counts").parts
    for _ in range(3):
        store.merge("batch", count_mapping.apply(spark.range(1)))
    first_part, _ = store.snapshot().version("counts").parts
    assert first_part == original_part
    assert collect_sorted(store.read("counts").groupBy("rows").count()) == [
        (1, 49_999),
        (4, 1),
    ]


def test_schema_change_is_rejected_by_merge_but_allowed_by_replace(spark, store):
    by_id, by_other = (
        RecordMapping("things", {column: "id"}).apply(spark.range(1))
        for column in ("id", "other")
    )
    store.merge("things", by_id)
    with pytest.raises(ValueError, match="other columns"):
        store.merge("things", by_other)
    store.replace("things", by_other)
    assert store.read("things").columns == ["other"] and store.read(
        "things", version=1
    ).columns == ["id"]


def test_each_load_has_its_own_quarantine_and_registers_sets_in_catalog(store, people):
    for _ in range(2):
        store.merge("first", people((" ", None)))
    store.merge("second", people(("1", "Ann")))
    assert collect_sorted(store.quarantine("first"), "set_name", "reason") == [
        ("people", "missing_id")
    ]
    assert store.quarantine("second").isEmpty()
    assert store.snapshot().catalog.type_of("knows").src == ("people",)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(spark, tmp_path):
    def make_stub_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.checkpoint.dir": checkpoint_dir}
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert new_scratch_path(
        make_stub_session("yarn", f"file:{tmp_path}/"), "x"
    ).startswith(f"file:{tmp_path}/casegraph-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            new_scratch_path(make_stub_session(master, None), "x")
