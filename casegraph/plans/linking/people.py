"""Entity resolution of people across jail, health and police ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, ifnull

from casegraph.folders import materialize
from casegraph.operators.components import components_by_shared_value
from casegraph.operators.joins import skew_safe_join, union_all, with_group_size
from casegraph.plans.linking.signatures import SYSTEM_TABLES, read_person_mentions
from casegraph.store import Store

_CONTACT_COUNTS = {"jail": "bookings", "health": "visits", "police": "arrests"}


def _read_all_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    mentions = union_all(
        read_person_mentions(spark, source_dir, system) for system in SYSTEM_TABLES
    )
    return mentions.selectExpr(
        "concat(system, ':', source_id) AS identity", "system", "contact", "signature"
    )


def with_person_ids(mentions: DataFrame) -> DataFrame:
    """Add ``person_id``: the minimum ``identity`` in each connected component formed by shared signatures."""
    mentions = materialize(mentions)
    components = components_by_shared_value(
        mentions.select("identity", "signature")
    ).toDF("identity", "person_id")
    resolved = skew_safe_join(mentions, components, "identity", "left")
    return resolved.withColumn("person_id", ifnull("person_id", "identity"))


def person_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster jail, health and police ids into people by transitive matching on name and birth date."""
    signatures = (
        _read_all_mentions(spark, source_dir).select("identity", "signature").distinct()
    )
    identities = with_person_ids(signatures).select("identity", "person_id").distinct()
    return with_group_size(identities, "person_id", "identities").select(
        "identity", "person_id", "identities"
    )


def master_person_index(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one record per resolved person, with their most frequent signature and contact counts per system.

    The result is stored as ``persons``, and ``person_identities`` maps each source id to its person id.
    """
    mentions = with_person_ids(_read_all_mentions(spark, source_dir))
    counts = mentions.groupingSets(
        [
            ("person_id", "signature"),
            ("person_id", "system", "identity"),
            ("person_id", "system", "contact"),
        ],
        *("person_id", "signature", "system", "identity", "contact"),
    ).count()
    persons = counts.groupBy("person_id").agg(
        expr(
            "min(struct(-count, signature)) FILTER (WHERE signature IS NOT NULL) AS best"
        ),
        expr("count(identity) AS identities"),
        expr("size(collect_set(system)) AS systems"),
        *(
            expr(f"count(contact) FILTER (WHERE system = '{system}') AS {count_col}")
            for system, count_col in _CONTACT_COUNTS.items()
        ),
    )
    signature = [
        f"best.signature.{field}" for field in ("given", "surname", "birth_date")
    ]

    store = Store(spark, store_dir)
    with store.load("person_index") as load:
        load.put(
            "persons",
            persons.select(
                "person_id",
                *signature,
                "identities",
                "systems",
                *_CONTACT_COUNTS.values(),
            ),
        )
        load.put(
            "person_identities", mentions.select("identity", "person_id").distinct()
        )
    return store.read("persons")
