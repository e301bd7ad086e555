import numpy as np
import pyarrow.parquet as pq
import pytest

from casegraph.operators import nearest_points
from casegraph.operators.geocoding import EARTH_RADIUS_METRES
from casegraph.operators.nearest_points import promising_cubes, with_nearest_point
from casegraph.plans.dispatch.locations import (
    call_nearest_addresses,
    extract_call_locations,
)
from casegraph.sources.literals import literal_table
from casegraph.sources.tables import read_table
from tests.support.tables import collect_sorted


def table(spark, points):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return literal_table(
        spark, rows, "id long, longitude double, latitude double"
    ).repartition(3)


def haversine_distances(origin, points):
    (lon, lat), (lons, lats) = np.radians(origin), np.radians(points).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine))


def test_nearest_point_matches_brute_force_with_few_candidate_cubes(spark, monkeypatch):
    rng, candidate_dfs = np.random.default_rng(1), []

    def generate_points(num_clustered, num_uniform):
        cluster = rng.normal([-91.5, 41.6], 0.02, (num_clustered, 2))
        return [
            *cluster.tolist(),
            *rng.uniform([-180, -90], [180, 90], (num_uniform, 2)).tolist(),
        ]

    def capture_candidate_cubes(queries_df, sites_df):
        candidate_dfs.append(promising_cubes(queries_df, sites_df))
        return candidate_dfs[-1]

    monkeypatch.setattr(nearest_points, "promising_cubes", capture_candidate_cubes)
    points = generate_points(5000, 5)
    queries = generate_points(200, 200)
    actual = collect_sorted(
        with_nearest_point(table(spark, queries), table(spark, points)),
        "id",
        "nearest.id",
        "metres",
    )
    distances = np.array([haversine_distances(query, points) for query in queries])
    assert [row[1] for row in actual] == distances.argmin(axis=1).tolist()
    assert [row[2] for row in actual] == pytest.approx(distances.min(axis=1), abs=0.001)
    assert candidate_dfs[0].count() < 5 * len(queries)


def test_handles_ties_antimeridian_poles_and_invalid_coordinates(spark):
    invalid = [(None, 1.0), (float("nan"), 1.0), (200.0, 0.0)]
    points = [
        (-179.99, 0.0),
        (179.0, 0.0),
        (170.0, 89.99),
        (0.0, 89.0),
        (1.0, 0.0),
        (-1.0, 0.0),
        (1.0, 0.0),
    ]
    queries = [
        (179.99, 0.0),
        (0.0, 89.99),
        (0.0, 0.0),
        (1.0, 0.0),
        (1.0, 0.0),
        *invalid,
    ]
    result_df = with_nearest_point(
        table(spark, queries), table(spark, points + invalid)
    )
    assert [row[1] for row in collect_sorted(result_df, "id", "nearest.id")] == [
        0,
        2,
        4,
        4,
        4,
        None,
        None,
        None,
    ]
    assert collect_sorted(
        with_nearest_point(table(spark, queries[:1]), table(spark, invalid)), "metres"
    ) == [(None,)]


def test_validates_coordinates_against_stated_address(spark, source):
    assert call_nearest_addresses(spark, source.path).isEmpty()
    street = {"street": "Elm St", "city": "Ash", "longitude": -91.0}
    houses = [
        {"house_number": "1", "latitude": 41.0},
        {"house_number": "900", "latitude": 41.01},
    ]
    source.table("address_points", [street | house for house in houses])
    locations = [
        ("1 elm st", "41.0001"),
        ("1 ELM ST", "41.0099"),
        ("ELM ST/OAK ST", "41.009"),
        ("1 ELM ST", "0"),
    ]
    calls = [
        {"laddress": address, "lcity": "Ash", "latitude": lat, "longitude": "-91"}
        for address, lat in locations
    ]
    source.table("dispatch_calls", calls)
    result_df = call_nearest_addresses(spark, source.path)
    assert collect_sorted(
        result_df.selectExpr(
            "dis_id", "point_id", "round(metres)", "stated_point", "verdict"
        )
    ) == [
        (1, 1, 11, 1, "agrees"),
        (2, 2, 11, 1, "conflicts"),
        (3, 2, 111, None, "unlisted"),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_finds_nearest_address_for_every_call_with_coordinates(spark, tables, request):
    input_dir = request.getfixturevalue(tables)
    addresses_pdf = pq.read_table(
        f"{input_dir}/address_points.parquet", columns=["longitude", "latitude"]
    ).to_pandas()
    points = addresses_pdf[
        (addresses_pdf.longitude.abs() <= 180) & (addresses_pdf.latitude.abs() <= 90)
    ].to_numpy()
    calls_df = extract_call_locations(
        read_table(spark, input_dir, "dispatch_calls")
    ).dropna(subset="reported")
    locations = collect_sorted(
        calls_df, "dis_id", "reported.longitude", "reported.latitude"
    )
    actual = collect_sorted(
        call_nearest_addresses(spark, input_dir), "dis_id", "metres"
    )
    assert len(actual) == len(locations) > 0
    assert dict(actual) == pytest.approx(
        {
            call_id: haversine_distances(coords, points).min()
            for call_id, *coords in locations
        },
        abs=0.001,
    )
