import math
import random

import pytest
from pyspark.sql import functions as F

from casegraph.operators.selection import BoundingBox
from casegraph.operators.spatial import (
    WORLD_BOUNDS,
    MAX_RANGES,
    box_join,
    compute_spatial_key,
    compute_spatial_key_ranges,
)
from casegraph.plans.dispatch.call_map import (
    calls_in_map_window,
    open_spatial_call_table,
)
from casegraph.plans.dispatch.locations import (
    ERROR_REPORT,
    LOCATIONS,
    call_locations_complete,
)
from casegraph.plans.open_data.places import address_interpolate
from casegraph.sources.literals import literal_table
from tests.support.tables import collect_sorted


def holds(box, longitude, latitude):
    return box.west <= longitude <= box.east and box.south <= latitude <= box.north


def test_interpolates_addresses_and_quarantines_unmatched(spark, source, store):
    points = [
        ("10", 40.0),
        ("010", 55.0),
        ("20", 40.002),
        ("25", math.nan),
        ("30", 40.006),
        ("30A", 41.0),
    ]
    street = {"street": "Elm  St", "city": "ASH", "postcode": "1", "longitude": -100.0}
    source.table(
        "address_points",
        [{**street, "house_number": number, "latitude": lat} for number, lat in points],
    )
    addresses = [
        "30a,ELM ST,,ASH,",
        "22,elm st,,ash,9",
        "20,ELM ST,,ASH,9",
        "3,ELM ST,,ASH,",
        "99,ELM ST,,ASH,",
    ]
    source.feed("addresses", *addresses, "12B,ELM ST,,ASH,", "12,ELM ST,,,", "short")
    geocoded_df = address_interpolate(spark, source.path, store.folder.location).drop(
        "longitude"
    )
    assert [row[1:] for row in collect_sorted(geocoded_df)] == [
        ("listed", 41.0, 6, None, 0),
        ("interpolated", pytest.approx(40.0028), 3, 5, 2),
        ("nearest", 40.002, 3, None, 0),
        ("nearest", 40.0, 1, None, 7),
        ("nearest", 40.006, 5, None, 69),
        *[("none", None, None, None, None)] * 2,
    ]
    assert collect_sorted(store.quarantine("placed_addresses"), "reason") == [
        ("no_match",),
        ("no_match",),
        ("wrong_width",),
    ]
    # A thousandth of a degree of latitude is 111 metres.
    report = collect_sorted(
        store.read("report.interpolation_error"),
        "method",
        "held_out",
        F.round("max_metres"),
    )
    assert report == [("interpolated", 1, 111), ("nearest", 2, 445)]


def test_geocodes_calls_without_coordinates_from_best_matching_source(
    spark, source, store
):
    street = {"street": "Elm St", "city": "ASH", "longitude": -100.0}
    source.table(
        "address_points",
        [
            {**street, "house_number": str(n), "latitude": 40 + n / 1e4}
            for n in (10, 30)
        ],
    )
    calls = {
        ("10 ELM ST", "40.002"): ("reported", 40.002),
        (" 10  elm st", "0"): ("listed", 40.001),
        ("20 ELM ST", "n/a"): ("interpolated", 40.002),
        ("40 ELM ST", "91"): ("nearest", 40.003),
        ("25 ELM ST", "40.0025"): ("reported", 40.0025),
        ("25 ELM ST", None): ("other_calls", 40.0025),
        ("OAK ST/ELM ST", "41"): ("reported", 41),
        ("OAK ST/ELM ST", "41.0"): ("reported", 41),
        ("OAK ST/ELM ST", "42"): ("reported", 42),
        ("elm st / oak st", "NaN"): ("other_calls", 41),
        ("10 FIR ST", ""): ("none", None),
        (None, None): ("none", None),
    }
    rows = [
        {"laddress": address, "lcity": "Ash", "latitude": lat, "longitude": "-100"}
        for address, lat in calls
    ]
    source.table("dispatch_calls", [*rows, {**rows[0], "dis_id": 2, "upsize_ts": 0}])
    geocoded_df = call_locations_complete(spark, source.path, store.folder.location)
    assert [
        row[1:]
        for row in collect_sorted(
            geocoded_df, "dis_id", "method", F.round("latitude", 6)
        )
    ] == list(calls.values())
    assert collect_sorted(store.quarantine(LOCATIONS), "text") == [
        (None,),
        ("ASH, 10 FIR ST",),
    ]
    assert collect_sorted(
        store.read(ERROR_REPORT), "method", F.round("max_metres")
    ) == [("interpolated", 0), ("listed", 111)]


def test_spatial_key_ranges_cover_box_with_few_false_positives(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-2, 2), rng.uniform(-2, 2)) for _ in range(2000)] + [
        (180.0, 90.0),
        (-180.0, -90.0),
    ]
    keyed_rows = (
        literal_table(spark, points, "longitude double, latitude double")
        .select("*", compute_spatial_key())
        .collect()
    )
    corners = (zip(*rng.sample(points, 2)) for _ in range(40))
    for box in [
        WORLD_BOUNDS,
        BoundingBox(1, 0, 0, 1),
        *(BoundingBox(*sorted(xs), *sorted(ys)) for xs, ys in corners),
    ]:
        ranges, inside = compute_spatial_key_ranges(box), {
            row for row in keyed_rows if holds(box, *row[:2])
        }
        covered = {
            row
            for row in keyed_rows
            if any(lower <= row[2] <= upper for lower, upper in ranges)
        }
        assert (
            inside <= covered
            and len(covered) <= 1.5 * len(inside) + 40
            and len(ranges) <= MAX_RANGES
        )


def test_small_map_window_prunes_files_without_rereading_source(spark, source, store):
    rng = random.Random(2)
    points = [(-100.5, 40.5)] * 2000 + [
        (rng.uniform(-104, -100), rng.uniform(38, 42)) for _ in range(4000)
    ]
    source.table(
        "dispatch_calls",
        [{"longitude": repr(x), "latitude": f" {y!r}"} for x, y in points],
    )
    small_box = BoundingBox(-103.1, -102.8, 39.0, 39.3)
    for source_dir, box in (
        (source.path, WORLD_BOUNDS),
        ("gone", BoundingBox(0, 1, 0, 1)),
        ("gone", small_box),
    ):
        calls_df = calls_in_map_window(spark, source_dir, store.folder.location, box)
        assert collect_sorted(calls_df, "dis_id") == [
            (i,) for i, point in enumerate(points, start=1) if holds(box, *point)
        ]
    report = store.read("report.map_window").first()
    assert len(
        calls_df.inputFiles()
    ) == report.files_read <= report.files / 8 and report.rows == len(points)
    assert (
        open_spatial_call_table(store).files.agg(F.max("rows")).first()[0]
        < len(points) / 10
    )


def test_box_join_matches_brute_force_with_inclusive_bounds(spark):
    rng = random.Random(3)
    points = {
        (rng.randint(-20, 20) / 1000, 90 - rng.randrange(20) / 1000) for _ in range(200)
    }
    boxes = {BoundingBox(x - 0.005, x + 0.005, y - 0.005, y + 0.005) for x, y in points}
    points_df = literal_table(spark, points, "longitude double, latitude double")
    joined_df = box_join(
        points_df,
        literal_table(
            spark, boxes, "west double, east double, south double, north double"
        ),
        0.01,
    )
    assert collect_sorted(joined_df) == sorted(
        (*point, *box) for point in points for box in boxes if holds(box, *point)
    )
