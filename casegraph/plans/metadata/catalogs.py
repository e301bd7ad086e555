"""Load, register, merge and validate the catalogues of all modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from casegraph.catalog.entries import collect_catalog_rows, read_entries
from casegraph.catalog.maintenance import (
    INSTALLED_MODULE,
    build_catalog_tables,
    compare_with_stored,
    declarations,
    flatten_entries,
    find_mapping_problems,
    merge_types,
)
from casegraph.catalog.model import Catalog
from casegraph.operators.joins import union_all
from casegraph.operators.records import RecordMapping, least
from casegraph.sources.literals import literal_table
from casegraph.store import Store

DECLARATIONS = "catalog.declarations"


def catalog_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the nested catalogues into tables and return every declared item.

    Property types, entity types, association types and entity sets are stored as ``catalog.<kind>``.
    """
    entries = read_entries(spark, source_dir)
    with Store(spark, store_dir).load("catalog") as load:
        for name, table in build_catalog_tables(entries).items():
            load.put(f"catalog.{name}", table)
    return flatten_entries(entries)


def catalog_ensure(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create any missing catalogue elements that modules require, and report conflicting definitions.

    The first declaration of a name is never overwritten. Earlier runs and loads take precedence, then the
    ``installed`` module, then the earliest entry. The result is saved as the store's catalogue for loads to use;
    ``catalog.declarations`` records the source entry of each definition.
    """
    store = Store(spark, store_dir)
    entries = read_entries(spark, source_dir)
    snapshot = store.snapshot()
    run_number = snapshot.number
    module_declarations = declarations(entries).withColumn("run", lit(run_number))
    load_declarations = literal_table(
        spark,
        snapshot.catalog.definitions(),
        "kind string, name string, definition string",
    )
    candidates = union_all(
        [module_declarations, load_declarations.withColumn("run", lit(run_number))]
    )
    # Declarations made by loads have a null module and entry, so they sort before this run's entries.
    precedence = struct(
        "run", (~col("installed")).alias("is_required"), "entry_id", "definition"
    )
    mapping = RecordMapping(
        DECLARATIONS,
        {"kind": "kind", "name": "name"},
        {"declaration": least("declaration")},
        source="catalog_entries",
    )
    with store.load("catalog") as load:
        load.merge(mapping.apply(candidates.withColumn("declaration", precedence)))
        sorted_entries = collect_catalog_rows(
            entries.orderBy(col("module_name") != INSTALLED_MODULE, "entry_id")
        )
        resolved = load.preview().read(DECLARATIONS).orderBy(desc("declaration"))
        catalog = Catalog.from_entries(
            entry.asDict(recursive=True) for entry in sorted_entries
        )
        load.declare(
            catalog.redefined(
                collect_catalog_rows(
                    resolved.select("kind", "name", "declaration.definition")
                )
            )
        )
    stored = store.read(DECLARATIONS).selectExpr(
        "kind",
        "name",
        "declaration.entry_id AS stored_entry_id",
        "declaration.definition AS stored_definition",
        f"declaration.run = {run_number} AS is_new",
    )
    return compare_with_stored(module_declarations.filter("NOT installed"), stored)


def catalog_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all modules' definitions of each type into one, flagging conflicting keys and datatypes."""
    return merge_types(read_entries(spark, source_dir))


def mapping_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each mapping against its module's catalogue before reading any data; valid mappings return no rows."""
    return find_mapping_problems(read_entries(spark, source_dir))
