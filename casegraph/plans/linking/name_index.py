"""Jobs that maintain a phonetic index of all names and run clerks' searches against it."""

from pyspark.sql import DataFrame, SparkSession

from casegraph.operators.joins import skew_safe_join
from casegraph.operators.sound_index import PhoneticIndex
from casegraph.plans.linking.names import TOP_MATCHES, phonetic_names
from casegraph.sources.tables import read_table
from casegraph.store import Store

INDEXED_TABLES = ("jail_bookings", "jail_charges", "health_visits", "police_arrests")

_INDEXED_METADATA_KEY = "index.names"


def name_index(store: Store) -> PhoneticIndex:
    """Return the store's phonetic index, which is empty until names are added."""
    return PhoneticIndex(store.spark, store.folder.path("tables/name_sounds"))


def metaphone_name_index(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add every property marked METAPHONE in the catalogue to the stored phonetic index and return its tokens.

    Later loads only add names that are not yet indexed.
    """
    store = Store(spark, store_dir)
    index = name_index(store)
    with store.load("name_index") as load:
        index.add(
            phonetic_names(spark, source_dir, INDEXED_TABLES).select("person.*", "name")
        )
        load.note(_INDEXED_METADATA_KEY, True)
    return index.entries()


def logged_name_searches(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    top: int = TOP_MATCHES,
) -> DataFrame:
    """Return the ``top`` entities from the stored phonetic index for each search in ``name_searches``.

    ``sounds`` counts the phonetic codes a query shares with the entity's best-matching name, and ``spelled`` those
    whose spelling also matches. A search with no matches returns one row of nulls. The index is built if missing.
    """
    store = Store(spark, store_dir)
    if _INDEXED_METADATA_KEY not in store.snapshot().notes:
        metaphone_name_index(spark, source_dir, store.folder.location)
    searches = read_table(spark, source_dir, "name_searches").selectExpr(
        "search_id", "search_text AS query"
    )
    results = name_index(store).search(searches.select("query"), top)
    return skew_safe_join(searches, results, "query", "left").drop("query")
