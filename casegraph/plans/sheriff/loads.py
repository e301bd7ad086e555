"""Sheriff loads. Gang membership is a full refresh that creates new set versions; other loads merge into them."""

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, every, expr, unbase64, when

from casegraph.functions.identifiers import file_stem
from casegraph.functions.text import base64_text
from casegraph.operators.graph import GraphMapping
from casegraph.operators.set_rows import SetRows
from casegraph.plans.sheriff.cleaning import CLEAN_COLUMNS, clean_gangs, export_cleaned
from casegraph.plans.sheriff.mappings import (
    MEMBERSHIP_ROSTER,
    MUGSHOT_ROSTER,
    cad_mapping,
    custody_mapping,
    gang_mapping,
    member_mapping,
    mugshot_mapping,
)
from casegraph.plans.steps import run_steps
from casegraph.sources.csv_files import read_written_csv
from casegraph.sources.feeds import read_feed
from casegraph.sources.images import read_images
from casegraph.store import Load, Store
from casegraph.store.images import image_digest, store_images, with_base64

MUGSHOT_FOLDER = "mugshots"

_EDGE_COUNTS = {
    "member_of": "gangs",
    "subject_in": "subject_calls",
    "related_to": "related_calls",
    "was_booked": "bookings",
}


def _clean_and_map(load: Load, source_dir: str, mapping: GraphMapping) -> SetRows:
    feed = mapping.source
    _, export_future = export_cleaned(load, source_dir, feed)
    return mapping.apply(
        read_written_csv(load.spark, export_future.result(), CLEAN_COLUMNS[feed])
    )


def _read_mugshots(spark: SparkSession, source_dir: str) -> DataFrame:
    images_df = read_images(spark, source_dir, MUGSHOT_FOLDER)
    return images_df.select(
        "file_path",
        file_stem("file_path").alias("xref"),
        base64_text("file_bytes").alias("mugshot"),
    )


def _export_mugshots(load: Load, mugshots_df: DataFrame) -> Future[str]:
    return load.export_csv(
        "mugshots", mugshots_df.selectExpr("xref AS XREF", "mugshot")
    )


def load_gangs(load: Load, source_dir: str) -> None:
    """Clean the membership export and write its sets as new versions."""
    load.replace(_clean_and_map(load, source_dir, gang_mapping()))


def load_cad(load: Load, source_dir: str) -> None:
    """Clean the call export and merge it into the store."""
    load.merge(_clean_and_map(load, source_dir, cad_mapping()))


def load_custody(load: Load, source_dir: str) -> None:
    """Clean the custody report and merge it into the store."""
    load.merge(_clean_and_map(load, source_dir, custody_mapping()))


def load_mugshots(load: Load, source_dir: str) -> None:
    """Convert the image folder to CSV and merge it into the ``people`` set."""
    export_future = _export_mugshots(load, _read_mugshots(load.spark, source_dir))
    mugshots_df = read_written_csv(
        load.spark, export_future.result(), ["xref", "mugshot"]
    )
    load.merge(
        mugshot_mapping().apply(
            mugshots_df.withColumn("mugshot", image_digest(unbase64("mugshot")))
        )
    )
    store_images(load, mugshots_df.select(unbase64("mugshot")))


def _load_members(load: Load, source_dir: str) -> None:
    load.merge(
        member_mapping().apply(clean_gangs(read_feed(load.spark, source_dir, "gangs")))
    )


LOADS = {
    "gangs": load_gangs,
    "cad": load_cad,
    "jail": load_custody,
    "mugshots": load_mugshots,
}


def _load_graph(store: Store, source_dir: str, load_name: str) -> DataFrame:
    with store.load(load_name) as load:
        LOADS[load_name](load, source_dir)
    return store.graph(*set(load.sets) - {MEMBERSHIP_ROSTER})


def gang_members_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load cleaned membership rows as people, gangs, homes, birthplaces and warrant statuses."""
    return _load_graph(Store(spark, store_dir), source_dir, "gangs")


def cad_calls_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the sheriff's cleaned calls as calls, locations, subjects and related people."""
    return _load_graph(Store(spark, store_dir), source_dir, "cad")


def custody_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load cleaned custody rows as bookings and charges, linked to id-only person entities."""
    return _load_graph(Store(spark, store_dir), source_dir, "jail")


def image_folder_to_csv(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export a folder of images as a CSV of person id (from the file name) and Base64 content."""
    mugshots_df = _read_mugshots(spark, source_dir)
    with Store(spark, store_dir).load("mugshots") as load:
        _export_mugshots(load, mugshots_df)
    return mugshots_df


def mugshots_upsert(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert mugshots: update people from the membership export and insert those missing from it."""
    store = Store(spark, store_dir)
    steps = {"gangs": _load_members, "mugshots": load_mugshots}
    run_steps(store, source_dir, steps, list(steps))
    is_member, has_mugshot = (
        bool_or(col("set_name") == roster)
        for roster in (MEMBERSHIP_ROSTER, MUGSHOT_ROSTER)
    )
    facts_df = store.graph("people", MEMBERSHIP_ROSTER, MUGSHOT_ROSTER)
    is_image = col("property").eqNullSafe("mugshot")
    enriched_df = facts_df.filter(~is_image).union(
        with_base64(facts_df.filter(is_image), store.snapshot(), "value")
    )
    return enriched_df.groupBy(col("id").alias("xref")).agg(
        expr(
            "sort_array(collect_list(value) FILTER (WHERE property = 'name_sur')) AS surnames"
        ),
        expr(
            "sort_array(collect_list(value) FILTER (WHERE property = 'mugshot')) AS mugshots"
        ),
        when(~has_mugshot, "untouched")
        .when(is_member, "updated")
        .otherwise("inserted")
        .alias("outcome"),
    )


def sheriff_records_run(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    loads: Sequence[str] = tuple(LOADS),
) -> DataFrame:
    """Clean and load the chosen sources (gangs, cad, jail, mugshots) into one store; summarise each person.

    A person is a stub if the membership export, the only source with names, does not have them.
    """
    store = Store(spark, store_dir)
    run_steps(store, source_dir, LOADS, loads)
    return (
        store.graph("people", MEMBERSHIP_ROSTER, *_EDGE_COUNTS)
        .groupBy(col("id").alias("xref"))
        .agg(
            *(
                count_if(col("set_name") == edge_set).alias(name)
                for edge_set, name in _EDGE_COUNTS.items()
            ),
            count_if(col("property") == "mugshot").alias("mugshots"),
            every(col("set_name") != MEMBERSHIP_ROSTER).alias("is_stub"),
        )
    )
