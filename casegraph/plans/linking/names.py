"""Fuzzy and phonetic matching of people by name alone."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    lit,
    sort_array,
    soundex,
    struct,
    upper,
)
from pyspark.sql.types import ArrayType

from casegraph.catalog.entries import read_modules
from casegraph.catalog.mappings import resolve_mappings
from casegraph.catalog.model import Catalog, PropertyType
from casegraph.functions.phonetics import to_ascii_letters
from casegraph.functions.text import Cell, clean, piece
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.graph import Entity
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.operators.name_search import search_names
from casegraph.operators.similarity import trigram_join
from casegraph.plans.linking.signatures import SYSTEM_TABLES, source_id
from casegraph.sources.literals import literal_table
from casegraph.sources.tables import read_table
from casegraph.store import Store

MIN_SIMILARITY = 0.7
TOP_MATCHES = 5
SOUNDEX_INDEX = "surname_soundex"


def link_names_approx(
    spark: SparkSession, source_dir: str, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Fuzzy-match dispatch and jail names, ignoring word order. Intended for parties without a birth date."""
    parties = read_table(spark, source_dir, "dispatch_persons").select(
        upper(clean("oname")).alias("dispatch_name")
    )
    subjects = read_table(spark, source_dir, "jail_bookings").select(
        upper(clean("jname")).alias("jail_name")
    )
    return trigram_join(parties, subjects, threshold)


def phonetic_name_index(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Index patients and jail subjects by the Soundex code of their surnames.

    The index is stored sorted by code, so :func:`find_similar_surnames` reads only the files that contain its code.
    """
    surnames = {"health": col("lastname"), "jail": piece("jname", ",", 1)}
    spellings = union_all(
        read_table(spark, source_dir, SYSTEM_TABLES[system])
        .select(lit(system), source_id(system), to_ascii_letters(surname))
        .toDF("source", "source_id", "spelling")
        for system, surname in surnames.items()
    )
    entries = (
        spellings.dropna()
        .groupBy("source", "source_id", soundex("spelling").alias("code"))
        .agg(sort_array(collect_set("spelling")).alias("spellings"))
    )
    # Soundex has at most 8,918 codes (a letter and three digits 0-6), so the block sizes are safe to broadcast.
    block_sizes = broadcast(entries.groupBy("code").agg(count("*").alias("block_size")))
    index = entries.join(block_sizes, "code").select(*entries.columns, "block_size")
    store = Store(spark, store_dir)
    with store.load(SOUNDEX_INDEX) as load:
        load.put(SOUNDEX_INDEX, index.orderBy("code", "source_id"))
    return store.read(SOUNDEX_INDEX)


def find_similar_surnames(store: Store, surname: str) -> DataFrame:
    """Return the stored index entries with the same Soundex code as ``surname``."""
    return store.read(SOUNDEX_INDEX).filter(
        col("code") == soundex(to_ascii_letters(lit(surname)))
    )


def phonetic_names(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> DataFrame:
    """Return ``person, name`` for every mention of an entity with properties marked METAPHONE in the catalogue.

    ``person`` is a struct of the entity's set and id, and ``name`` concatenates one row's values of those properties.
    """
    mentions = [
        literal_table(
            spark, [], "person struct<set_name: string, id: string>, name string"
        )
    ]
    for table, catalog in read_modules(spark, source_dir, *tables).items():
        df = clean_cells(read_table(spark, source_dir, table))
        name_structs = [
            struct(
                struct(lit(entity.set_name), entity.id), upper(concat_ws(" ", *values))
            )
            for entity in resolve_mappings(catalog, df.columns).members
            if isinstance(entity, Entity)
            and (values := _phonetic_values(entity, catalog))
        ]
        if name_structs:
            mentions.append(
                df.select(
                    inline(array(*name_structs).cast(ArrayType(mentions[0].schema)))
                )
            )
    return union_all(mentions).filter("person.id IS NOT NULL AND name != ''")


def phonetic_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct jail, health and police :func:`phonetic_names`, with each person's ``mentions`` count."""
    names = (
        phonetic_names(spark, source_dir, SYSTEM_TABLES.values())
        .groupBy("person", "name")
        .count()
    )
    totals = names.groupBy("person").agg(F.sum("count").alias("mentions"))
    return skew_safe_join(names, totals, "person").select("person", "name", "mentions")


def _phonetic_values(entity: Entity, catalog: Catalog) -> list[Cell]:
    return [
        value
        for fqn, value in entity.derived.items()
        if catalog.properties.get(fqn, PropertyType()).phonetic
    ]


def sound_alike_search(
    spark: SparkSession,
    source_dir: str,
    names: Sequence[str] = (),
    top: int = TOP_MATCHES,
    logged: bool = False,
) -> DataFrame:
    """Search people by every property marked METAPHONE in the catalogue and return the top matches per name.

    If ``logged`` is true, the queries are the clerks' searches in the ``name_searches`` table. If neither ``logged``
    nor ``names`` is set, every name on record is queried, which shows the people it could be confused with.
    """
    if logged:
        queries = read_table(spark, source_dir, "name_searches").selectExpr(
            "search_text AS name"
        )
    else:
        queries = (
            literal_table(spark, [[name] for name in names], "name string")
            if names
            else None
        )
    matches = search_names(phonetic_people(spark, source_dir), queries, top)
    return matches.select("query", "rank", "person.*", "name", "match", "mentions")
