import pytest
from pyspark.sql.functions import col

from casegraph import Edge, Entity, GraphMapping, RecordMapping, Store
from casegraph.cli import main
from casegraph.operators.graph import map_graph, map_graph_with_metrics
from casegraph.operators.records import every, row_count
from casegraph.operators.rejects import filter_preserving_rejects
from casegraph.plans.dispatch.county import county_dispatch_load
from casegraph.plans.quality.run_metrics import load_run_metrics
from casegraph.plans.run_log import (
    RUN_LOG,
    AnomalousRunError,
    log_run,
    detect_run_anomalies,
    await_write_counts,
)
from casegraph.sources.feeds import read_feed
from casegraph.sources.literals import literal_table
from tests.support.expected import assert_matches_sql, expected_rows
from tests.support.tables import collect_sorted, have_same_rows

COUNT_COLUMNS = ["set_name", "rows_read", "rows_mapped", "emitted", "dropped", "stored"]


def photo_graph():
    image = Entity("images", "Image_ID")
    person = Entity("people", "Index_ID", when=col("Index_ID") != "nobody")
    return GraphMapping(
        "photo_index",
        [image, person, Edge("shows", image, person, key={"image": "Image_ID"})],
    )


def photo_records():
    return RecordMapping(
        "photos",
        {"image": "Image_ID"},
        {"people": every("Index_ID"), "rows": row_count()},
    )


@pytest.mark.parametrize(
    ("make_mapping", "logged"),
    [
        (
            photo_graph,
            [
                ("images", 8, 5, 4, 1, 3),
                ("people", 8, 5, 3, 2, 2),
                ("shows", 8, 5, 2, 3, 1),
            ],
        ),
        (photo_records, [("photos", 8, 5, 4, 1, 3)]),
    ],
)
def test_mapping_logs_metrics_without_changing_output(
    spark, source, store, make_mapping, logged
):
    source.feed(
        "photo_index",
        "1,a",
        "1,a",
        "2, ",
        ",b",
        "3,nobody",
        "skip,c",
        "short",
        '4,"cut',
    )
    mapping = make_mapping()
    feed_df = read_feed(spark, source.path, "photo_index")
    predicate = col("Image_ID") != "skip"
    mapped = mapping.apply_counted(feed_df.repartition(3), predicate)
    with store.load("photos") as load:
        load.merge(mapped)
        log_run(load, mapped)
    assert (
        collect_sorted(store.read(RUN_LOG), *COUNT_COLUMNS) == logged
        and mapped.meter.counts()[0].well_formed == 6
    )
    baseline = mapping.apply(filter_preserving_rejects(feed_df, predicate))
    assert have_same_rows(mapped.rows, baseline.rows) and have_same_rows(
        mapped.rejects, baseline.rejects
    )


def test_collecting_metrics_does_not_rescan_source(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 1000, 1, 4).selectExpr(
        "id", "string(id % 70) AS Image_ID", "string(id % 7) AS Index_ID"
    )
    mapped = photo_graph().apply_counted(df.mapInArrow(count_rows, df.schema))
    with store.load("photos") as load:
        load.replace(mapped)
        log_run(load, mapped)
    assert collect_sorted(store.read(RUN_LOG), "rows_read", "stored") == [
        (1000, 7),
        (1000, 70),
        (1000, 70),
    ]
    assert rows_read.value == 1000


def test_awaiting_counts_of_unwritten_rows_raises_and_logs_nothing(
    spark, source, store
):
    mapped = photo_graph().apply_counted(read_feed(spark, source.path, "photo_index"))
    with pytest.raises(ValueError, match="apply_counted"), store.load("photos") as load:
        await_write_counts(load, mapped)
    assert RUN_LOG not in store.snapshot()


def test_run_log_retains_history_and_stored_count_is_cumulative(spark, source, store):
    source.table(
        "jail_bookings", [{"jail_id": "1", "mni_no": "a", "search_officer_id": "o"}]
    )
    for jail_id in "23":
        source.table("jail_charges", [{"jail_id": jail_id, "charge_id": "c"}])
        latest_df = load_run_metrics(spark, source.path, store.folder.location)
    assert collect_sorted(
        latest_df.filter("set_name = 'officers'"), *COUNT_COLUMNS
    ) == [("officers", 1, 1, 1, 3, 1)]
    bookings_log_df = store.read(RUN_LOG).filter("set_name = 'bookings'")
    assert collect_sorted(bookings_log_df, "run", "emitted", "stored") == [
        (2, 1, 1),
        (3, 1, 2),
        (5, 1, 2),
        (6, 1, 3),
    ]


def test_mappings_sharing_a_shuffle_are_counted_separately_and_logged_by_set(
    spark, source, store
):
    source.feed("photo_index", "1,a", "2,", "3,b")
    source.feed("photo_list", "1,x.jpg", ",y.jpg", "short", "4,z.jpg")
    mappings = photo_graph(), GraphMapping(
        "photo_list", [Entity("images", "Image_ID", columns=["ExtractFilePath"])]
    )
    inputs = [
        (mapping, read_feed(spark, source.path, mapping.source)) for mapping in mappings
    ]
    mapped = map_graph_with_metrics(*inputs)
    with store.load("photos") as load:
        load.merge(mapped)
        log_run(load, mapped)
    assert [counts[:3] for counts in mapped.meter.counts()] == [(3, 3, 3), (4, 3, 3)]
    expected = [
        ("images", 7, 6, 5, 1, 4),
        ("people", 3, 3, 2, 1, 2),
        ("shows", 3, 3, 2, 1, 2),
    ]
    assert collect_sorted(
        store.read(RUN_LOG), *COUNT_COLUMNS
    ) == expected and have_same_rows(mapped.rows, map_graph(*inputs).rows)


def test_full_dispatch_load_metrics_match_recomputed_counts(
    spark, sample_tables, store
):
    summary_df = county_dispatch_load(
        spark, sample_tables, store.folder.location, logged=True
    )
    assert_matches_sql(summary_df.toArrow(), sample_tables, "county_dispatch_load")
    log_df = store.read(RUN_LOG)
    assert collect_sorted(log_df, "set_name", "stored") == collect_sorted(
        summary_df, "set_name", "members"
    )
    expected_counts = expected_rows(
        sample_tables, "SELECT count(*), count(zone_id) FROM dispatch_calls"
    )
    assert (
        collect_sorted(log_df.filter("set_name = 'zones'"), "rows_read", "emitted")
        == expected_counts
    )


def test_detects_anomalies_against_median_of_previous_runs(spark):
    large_runs = [
        (1000, 990, 970, 20, 900),
        (1100, 1080, 1060, 20, 1800),
        (900, 890, 880, 10, 2500),
        (300, 297, 290, 7, 2700),
        (1000, 990, 0, 990, 0),
        (1000, 500, 490, 10, 3000),
        (4000, 3960, 3880, 80, 6000),
    ]
    small_runs = [(4, 4, 4, 0, 4), (12, 9, 6, 3, 1)]
    entries = [
        (i, name, "s", *run)
        for name, runs in (("large", large_runs), ("small", small_runs))
        for i, run in enumerate(runs)
    ]
    schema = f"run long, load_name string, set_name string, {', '.join(f'{name} long' for name in COUNT_COLUMNS[1:])}"
    assert collect_sorted(
        detect_run_anomalies(literal_table(spark, entries, schema)),
        "run",
        "measure",
        "count",
        "expected",
    ) == [
        (3, "rows_read", 300, 1000),
        (4, "dropped", 990, 19),
        (4, "stored", 0, 2150),
        (5, "rows_unmapped", 500, 10),
        (6, "rows_read", 4000, 1000),
    ]


def test_truncated_export_is_rejected_if_configured_and_otherwise_reported(
    spark, store, capsys
):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.casegraph.run_log.refuse_unusual", "true")

    def load_export(session, num_rows):
        df = session.range(num_rows).selectExpr(
            "id", "string(id) AS Image_ID", "'a' AS Index_ID"
        )
        mapped = photo_records().apply_counted(df)
        with Store(session, store.folder.location).load("photos") as load:
            load.replace(mapped)
            log_run(load, mapped)

    load_export(strict_session, 1000)
    with pytest.raises(AnomalousRunError, match="rows_read is 100, but about 1000"):
        load_export(strict_session, 100)
    assert store.read("photos").count() == 1000 and store.read(RUN_LOG).count() == 1
    load_export(spark, 100)
    with pytest.raises(
        SystemExit, match="run 2 of photos, set photos: rows_read is 100"
    ):
        main(["runs", "--store", store.folder.location])
    assert "rows_mapped" in capsys.readouterr().out
