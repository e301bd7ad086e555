"""An incrementally updated person index, for downstream systems that store its person ids."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, ifnull, lit, to_json, when

from casegraph.folders import new_scratch_path
from casegraph.functions.text import quoted
from casegraph.operators.incremental_components import (
    ENTRY_SCHEMA,
    REDIRECT_SCHEMA,
    add_memberships,
    with_current_groups,
)
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.operators.records import latest_rows_by_key
from casegraph.operators.set_rows import SetRows
from casegraph.plans.linking.signatures import SYSTEM_TABLES, person_rows, recorded_on
from casegraph.sources.literals import literal_table
from casegraph.store import Snapshot, Store

ENTRIES = "person_index.entries"
REDIRECTS = "person_index.redirects"
MERGE_LOG = "person_index.merges"
HALF_YEARS = (date(2016, 7, 1), date(2017, 1, 1), date(2017, 7, 1))


def apply_person_batch(store: Store, batch: int, mentions: DataFrame) -> None:
    """Add one batch of ``identity, signature`` rows to the stored index and log the resulting merges.

    Only the batch and the index are read. The load is atomic and idempotent, so batches can be replayed after an
    interruption. Batches may arrive in any order: the clusters are the same, and an id's age is determined by
    when its batch was applied.
    """
    snapshot = store.snapshot()
    version = snapshot.number + 1
    signatures = mentions.select("identity", to_json("signature"))
    changes = add_memberships(
        *_read_index_tables(store.spark, snapshot), signatures, version
    )
    with store.load("person_index") as load:
        for table, df in ((ENTRIES, changes.entries), (MERGE_LOG, changes.merges)):
            load.merge(SetRows.table(table, df.select(lit(batch).alias("batch"), "*")))
        load.merge(
            latest_rows_by_key(changes.redirects, REDIRECTS, ["retired"], lit(version))
        )


def read_person_index(store: Store) -> DataFrame:
    """Return ``identity, first_batch, person_id, former_ids`` for every identity in the stored index."""
    entries, redirects = _read_index_tables(store.spark, store.snapshot())
    return with_current_groups(entries.filter("is_member"), redirects).selectExpr(
        "name AS identity",
        "batch AS first_batch",
        "current.id AS person_id",
        "former_ids",
    )


def with_current_person_ids(
    store: Store, df: DataFrame, column: str = "person_id"
) -> DataFrame:
    """Replace retired person ids from a downstream system with current ones, across any number of merges.

    Current, unknown and null ids are left unchanged.
    """
    _, redirects = _read_index_tables(store.spark, store.snapshot())
    id_mapping = redirects.select(
        col("retired.id").alias(column), col("current.id").alias("_current")
    )
    joined = skew_safe_join(df, id_mapping, column, "left")
    return joined.withColumn(column, ifnull("_current", column)).select(
        *map(quoted, df.columns)
    )


def person_index_update(
    spark: SparkSession, source_dir: str, store_dir: str | None = None, batch: int = 1
) -> DataFrame:
    """Apply all jail, health and police rows in ``source_dir`` to the stored person index as the given batch."""
    store = Store(spark, store_dir)
    apply_person_batch(store, batch, _read_dated_mentions(spark, source_dir))
    return read_person_index(store)


def person_index_incremental(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    cuts: Sequence[date] = HALF_YEARS,
) -> DataFrame:
    """Build the person index incrementally by period, with stable person ids and a merge log.

    Batch 1 has the rows recorded before the earliest cutoff date in ``cuts``, and so on. The last batch has the rest,
    including rows without a valid date. The source tables are read once and staged, partitioned by batch.
    """
    store = Store(spark, store_dir)
    staging_path = new_scratch_path(spark, "batches")
    periods = (
        when(col("recorded_on") < cutoff, number)
        for number, cutoff in enumerate(sorted(cuts), start=1)
    )
    mentions = _read_dated_mentions(spark, source_dir).withColumn(
        "batch", coalesce(*periods, lit(len(cuts) + 1))
    )
    mentions.write.partitionBy("batch").parquet(staging_path)
    batches = spark.read.schema(mentions.schema).parquet(staging_path)
    for batch in range(1, len(cuts) + 2):
        apply_person_batch(store, batch, batches.filter(col("batch") == batch))
    return read_person_index(store)


def _read_dated_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_all(
        person_rows(spark, source_dir, system).select(
            "identity", "signature", recorded_on(system).alias("recorded_on")
        )
        for system in SYSTEM_TABLES
    )


def _read_index_tables(
    spark: SparkSession, snapshot: Snapshot
) -> tuple[DataFrame, DataFrame]:
    if ENTRIES in snapshot:
        return snapshot.read(ENTRIES), snapshot.read(REDIRECTS)
    return literal_table(spark, [], f"batch int, {ENTRY_SCHEMA}"), literal_table(
        spark, [], REDIRECT_SCHEMA
    )
