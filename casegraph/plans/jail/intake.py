"""Graph mapping and load job for the intake file of a men's jail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casegraph.functions.addresses import address_line
from casegraph.functions.dates import short_us_date
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.plans.police.races import ethnicity_term, race_term
from casegraph.sources.feeds import FEED_COLUMNS, read_feed
from casegraph.sources.schemas import span
from casegraph.store import Store


def intake_mapping() -> GraphMapping:
    """Map each intake row to an inmate, their home address and their booking."""
    columns = FEED_COLUMNS["intake"]
    suspect = Entity(
        "suspects",
        "insno_a",
        columns=span(columns, "f_name", "hair"),
        parsed={"dt_ob": short_us_date},
        derived={
            "sex": lit("M"),
            "race": race_term("race", "intake"),
            "ethnicity": ethnicity_term("race", "intake"),
        },
    )
    address_columns = span(columns, "addr", "zip")
    address = Entity(
        "addresses",
        address_line("%s %s, %s %s", *address_columns),
        columns=address_columns,
    )
    booking = Entity(
        "bookings",
        "dockno",
        columns=span(columns, "bail", "rel_type"),
        parsed={"dt_asg": short_us_date, "dt_rel": short_us_date},
    )
    edges = [Edge("booked_in", suspect, booking), Edge("lives_at", suspect, address)]
    return GraphMapping("intake", [suspect, address, booking, *edges])


def jail_intake_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a jail's intake file as people, addresses and bookings, with standard race and ethnicity terms."""
    store = Store(spark, store_dir)
    mapping = intake_mapping()
    store.replace("intake", mapping.apply(read_feed(spark, source_dir, "intake")))
    return store.graph(*mapping.sets)
