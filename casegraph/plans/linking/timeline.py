"""Build a timeline of bookings, health visits and arrests for each resolved person."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    count_if,
    datediff,
    lag,
    lit,
    row_number,
    to_date,
    unix_date,
)

from casegraph.folders import materialize
from casegraph.functions.dates import parse_timestamp, to_utc_ntz
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.plans.linking.people import with_person_ids
from casegraph.plans.linking.signatures import person_rows, recorded_on
from casegraph.store import Store

TIMELINE = "person_timeline"
CONTACT_KINDS = {"jail": "booking", "health": "visit", "police": "arrest"}
DAYS_PER_YEAR = 365


def with_timeline_metrics(
    contacts: DataFrame, span_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Add ``position, days_since, contacts_year, kinds_year`` to each contact.

    ``contacts`` must contain distinct rows of ``person_id, kind, contact_id, contact_date``.

    Rolling counts cover the ``span_days`` ending on the contact date. Contacts are pre-aggregated by person and day,
    so window size is bounded by the number of days, not the number of contacts. Undated contacts get null metrics.
    """
    day_keys = ["person_id", "contact_date"]
    kinds = list(CONTACT_KINDS.values())
    dated = contacts.filter("contact_date IS NOT NULL")
    daily_counts = dated.groupBy(day_keys).agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in kinds)
    )
    date_window = Window.partitionBy("person_id").orderBy(unix_date("contact_date"))
    day_total = sum(map(col, kinds))
    rolling_window = date_window.rangeBetween(1 - span_days, 0)
    daily_metrics = daily_counts.select(
        *day_keys,
        (F.sum(day_total).over(date_window) - day_total).alias("earlier"),
        datediff("contact_date", lag("contact_date").over(date_window)).alias("pause"),
        F.sum(day_total).over(rolling_window).alias("contacts_year"),
        sum((F.sum(kind).over(rolling_window) > 0).cast("int") for kind in kinds).alias(
            "kinds_year"
        ),
    )
    ranked = dated.withColumn(
        "rank",
        row_number().over(Window.partitionBy(day_keys).orderBy("kind", "contact_id")),
    )
    enriched = skew_safe_join(ranked, daily_metrics, day_keys).selectExpr(
        *contacts.columns,
        "int(earlier + rank) AS position",
        "if(rank = 1, pause, 0) AS days_since",
        "contacts_year",
        "kinds_year",
    )
    return union_all([enriched, contacts.filter("contact_date IS NULL")])


def person_contact_timeline(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each person's timeline of bookings, visits and arrests, with rolling yearly counts to find high utilizers.

    Each contact uses the earliest date among its source rows. The timeline is written sorted by person, so
    :func:`get_person_timeline` can skip files that do not contain the requested person.
    """
    mentions = with_person_ids(
        union_all(_read_contacts(spark, source_dir, system) for system in CONTACT_KINDS)
    )
    by_contact = mentions.filter("contact_id IS NOT NULL").groupBy(
        "person_id", "kind", "contact_id"
    )
    timeline = with_timeline_metrics(
        materialize(by_contact.agg(F.min("contact_date").alias("contact_date")))
    )
    store = Store(spark, store_dir)
    with store.load(TIMELINE) as load:
        load.put(TIMELINE, timeline.orderBy("person_id", "position", "contact_id"))
    return store.read(TIMELINE)


def get_person_timeline(store: Store, person_id: str) -> DataFrame:
    """Return a person's stored contacts in chronological order, with undated contacts last."""
    return (
        store.read(TIMELINE)
        .filter(col("person_id") == person_id)
        .orderBy(asc_nulls_last("position"))
    )


def _read_contacts(spark: SparkSession, source_dir: str, system: str) -> DataFrame:
    arrest_date = to_date(to_utc_ntz(parse_timestamp("arrestdate", "M/d/yy H:mm")))
    return person_rows(spark, source_dir, system).select(
        "identity",
        "signature",
        lit(CONTACT_KINDS[system]).alias("kind"),
        array_join("contact", "-").alias("contact_id"),
        (arrest_date if system == "police" else recorded_on(system)).alias(
            "contact_date"
        ),
    )
