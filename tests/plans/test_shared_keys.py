import random
from itertools import permutations

from casegraph.operators.inclusions import unpivot_to_cells, column_overlaps
from casegraph.plans.quality.references import shared_keys_discover
from casegraph.sources.literals import literal_table
from tests.support.tables import collect_sorted


def test_column_overlaps_match_pairwise_set_intersections(spark):
    rng = random.Random(1)
    column_names = ["a", "b.c", "d `e`"]
    values = [None, "", "x" * 64, "x" * 5000, *map(str, range(40))]
    tables = {
        source: [
            [
                rng.choice(["hot", *rng.sample(values[:limit], 2)])
                for limit in (8, 20, 40)
            ]
            for _ in range(num_rows)
        ]
        for source, num_rows in (("one", 60), ("other", 9))
    }
    dfs = {
        source: literal_table(spark, rows, "a string, b string, c string")
        for source, rows in tables.items()
    }
    left_df, right_df = (
        unpivot_to_cells(df.toDF(*column_names), source, column_names)
        for source, df in dfs.items()
    )
    non_null_values = {
        (source, name): [value for value in cells if value is not None]
        for source, rows in tables.items()
        for name, cells in zip(column_names, zip(*rows))
    }
    expected = [
        (
            *column,
            len(set(left)),
            *target,
            len(set(right)),
            len(right),
            len(set(left) & set(right)),
        )
        for (column, left), (target, right) in permutations(non_null_values.items(), 2)
    ]
    assert collect_sorted(column_overlaps(left_df.union(right_df))) == sorted(
        row for row in expected if row[-1]
    )


def test_distinguishes_foreign_keys_from_coincidental_overlaps(spark, source):
    source.table(
        "jail_bookings",
        [{"jail_id": f" {n}", "mni_no": f"P{n % 50}", "sex": "1"} for n in range(1000)],
    )
    charges = [
        {"jail_id": str(700 + n // 2), "sentencedays": str(n % 30)} for n in range(620)
    ]
    source.table("jail_charges", charges)
    source.feed("photo_index", *(f"I{n},P{n % 40}" for n in range(100)))
    source.feed("photo_list", *(f"I{n % 25},x" for n in range(50)))
    assert collect_sorted(shared_keys_discover(spark, source.path)) == [
        ("jail_charges", "jail_id", 310, "jail_bookings", "jail_id", 1000, 10),
        ("photo_list", "Image_ID", 25, "photo_index", "Image_ID", 100, 0),
    ]


def test_discovers_known_foreign_keys_in_sample_tables(spark, sample_tables):
    foreign_keys = collect_sorted(
        shared_keys_discover(spark, sample_tables),
        "source",
        "column",
        "target_source",
        "target_column",
    )
    assert set(foreign_keys) >= {
        ("dispatch_calls", "parentdis_id", "dispatch_calls", "dis_id"),
        ("dispatch_units", "dis_id", "dispatch_calls", "dis_id"),
        ("dispatch_units", "officerid", "dispatch_staff", "officerid"),
        ("jail_charges", "jail_id", "jail_bookings", "jail_id"),
        ("photo_index", "Image_ID", "photo_list", "Image_ID"),
    }
