from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import unix_seconds

from casegraph.plans.dispatch.history import (
    CALL_HISTORY,
    call_history_as_of,
    get_calls_as_of,
)
from tests.support.tables import collect_sorted


def epoch_hour(hours):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def test_out_of_order_and_immediately_superseded_versions_are_never_current(
    spark, source, store
):
    # (version, hour) per delivery: versions 2 and 3 share a timestamp, 4 arrives after 5, and 5 is duplicated.
    deliveries = [(1, 1), (2, 3), (3, 3), (5, 30), (4, 40), (5, 30), (6, 50)]
    calls = [
        {"dis_id": 1, "upsize_ts": version, "snapshot_at": epoch_hour(hour)}
        for version, hour in deliveries
    ]
    source.table(
        "dispatch_calls",
        [*calls, {"dis_id": 2, "snapshot_at": epoch_hour(45), "type_id": " FIRE "}],
    )
    lookups = [
        (1, 0),
        (1, 1),
        (1, 3),
        (1, 29),
        (1, 45),
        (1, 99),
        (2, 45),
        (3, 9),
        (None, 9),
    ]
    source.table(
        "dispatch_units",
        [
            {"dis_id": call_id, "snapshot_at": epoch_hour(hour)}
            for call_id, hour in lookups
        ],
    )

    joined_df = call_history_as_of(spark, source.path, store.folder.location)
    assert [
        row[1:]
        for row in collect_sorted(
            joined_df, "dispatch_type_id", "status", "call_version", "type_id"
        )
    ] == [
        ("not_yet", None, None),
        *(("matched", version, None) for version in (1, 3, 3, 5, 6)),
        ("matched", 1, " FIRE "),
        *[("no_call", None, None)] * 2,
    ]
    validity_hours = (
        unix_seconds(column) / 3600 for column in ("valid_from", "valid_to")
    )
    assert collect_sorted(
        store.read(CALL_HISTORY), "dis_id", "upsize_ts", *validity_hours
    ) == [
        (1, 1, 1, 3),
        (1, 3, 3, 30),
        (1, 5, 30, 50),
        (1, 6, 50, None),
        (2, 1, 45, None),
    ]
    snapshots = {
        hour: collect_sorted(
            get_calls_as_of(store, epoch_hour(hour)), "dis_id", "upsize_ts"
        )
        for hour in (0, 30, 50)
    }
    assert snapshots == {0: [], 30: [(1, 5)], 50: [(1, 6), (2, 1)]}
