"""Streaming ingestion of the dispatch system's 15-minute extracts, handling duplicates and late-arriving versions."""

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from casegraph.folders import materialize
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.operators.records import RecordMapping, greatest, latest_rows_by_key
from casegraph.operators.selection import compute_id_ranges
from casegraph.operators.versions import ROW_VERSION_COLUMN
from casegraph.sources.schemas import TABLES
from casegraph.store import Load, Store
from casegraph.streaming.runner import start, stream_loads

# Spark drops rows whose event time equals the watermark, so the extra second keeps rows exactly 90 days late.
DEDUP_WATERMARK_DELAY = "90 days 1 second"

_UNIT_VERSIONS_TABLE = "tables/unit_versions"


def upsert_calls(
    calls: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each call into the set ``live_calls``, ignoring older versions that arrive late."""

    def upsert_batch(load: Load, batch_df: DataFrame) -> None:
        load.merge(
            latest_rows_by_key(
                clean_cells(batch_df), "live_calls", ["dis_id"], ROW_VERSION_COLUMN
            )
        )

    return stream_loads(calls, store, "live_calls", upsert_batch, interval)


def current_calls(store: Store) -> DataFrame:
    """Return the current status of each call stored by :func:`upsert_calls`."""
    return store.read("live_calls").select(
        "dis_id",
        ROW_VERSION_COLUMN,
        "cfs_datetime",
        "type_id",
        "clearedby",
        "case_number",
        "assignedofficerid",
    )


def dedupe_units(
    units: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate unit assignment versions across overlapping extracts and append them to a table.

    A resent version carries its original delivery time. Including that time in the deduplication key lets Spark
    evict versions older than the watermark, so state is bounded to 90 days however long the stream runs.
    """
    deduped_df = units.withWatermark(
        "snapshot_at", DEDUP_WATERMARK_DELAY
    ).dropDuplicates(["dispatch_type_id", ROW_VERSION_COLUMN, "snapshot_at"])
    writer = deduped_df.writeStream.format("parquet").option(
        "path", store.folder.path(_UNIT_VERSIONS_TABLE)
    )
    return start(writer, store, "unit_versions", interval)


def unit_versions(store: Store) -> DataFrame:
    """Read the rows written by :func:`dedupe_units`, with all their columns."""
    return store.spark.read.schema(TABLES["dispatch_units"]).parquet(
        store.folder.path(_UNIT_VERSIONS_TABLE)
    )


def stream_graph(
    df: DataFrame, mapping: GraphMapping, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Apply a graph mapping to a stream, merging each micro-batch into the stored sets."""
    query_name = f"{mapping.source}_graph"
    return stream_loads(
        df,
        store,
        query_name,
        lambda load, batch_df: load.merge(mapping.apply(batch_df)),
        interval,
    )


def officer_mapping() -> GraphMapping:
    """Build the mapping from a unit row to its officer, its call and a ``sent_to`` edge between them."""
    has_officer = isnotnull("officerid")
    officer = Entity(
        "dispatched_officers",
        "officerid",
        columns=["unit_name", "timedisp"],
        when=has_officer,
    )
    call = Entity("calls", "dis_id", when=has_officer)
    return GraphMapping(
        "dispatch_units", [officer, call, Edge("sent_to", officer, call)]
    )


def summarize_officers(store: Store) -> DataFrame:
    """Return unit names, call count and first and last dispatch time per officer stored by :func:`officer_mapping`."""
    dispatched_at_sql = "CAST(if(property = 'timedisp', value, NULL) AS timestamp_ntz)"
    return (
        store.graph("dispatched_officers", "sent_to")
        .groupBy(col("id").alias("officerid"))
        .agg(
            expr(
                "sort_array(collect_list(value) FILTER (WHERE property = 'unit_name')) AS unit_names"
            ),
            expr("count(target) AS calls"),
            expr(f"min({dispatched_at_sql}) AS first_dispatched"),
            expr(f"max({dispatched_at_sql}) AS last_dispatched"),
        )
    )


def link_parties(
    calls: DataFrame, persons: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert an edge from each party to its call into the set ``party_edges``, regardless of arrival order.

    Either side may arrive arbitrarily late, so a stream-stream join would have to keep the full history in executor
    state. This job keeps it in the store instead. Each micro-batch writes its new edges, plus the call details for
    edges with either endpoint in the batch; the merge keeps the latest version of each endpoint.

    Both sets are written sorted by call id, and each batch reads only the id ranges it touches. Parquet statistics
    can then skip the rest of the history, even when one very late row has an id far from the others.
    """
    edge_key = {"dis_id": "dis_id", "person_row_id": "person_row_id"}
    edge_mapping = RecordMapping(
        "party_edges", edge_key, {"party": greatest("party"), "call": greatest("call")}
    )
    call_mapping = RecordMapping(
        "arrived_calls", {"dis_id": "dis_id"}, {"call": greatest("call")}
    )

    def link_batch(load: Load, batch_df: DataFrame) -> None:
        snapshot, batch_df = store.snapshot(), materialize(batch_df)
        new_calls = call_mapping.apply(
            batch_df.filter("NOT is_party").select("dis_id", "call")
        )
        new_edges = batch_df.filter("is_party").select(*edge_key, "party")
        all_edge_keys = new_edge_keys = new_edges.select(*edge_key)
        updates = [new_edges]
        if edge_mapping.set_name in snapshot:
            in_id_ranges = reduce(
                or_,
                (
                    col("dis_id").between(*bounds)
                    for bounds in compute_id_ranges(batch_df, "dis_id")
                ),
                lit(False),
            )
            updates.append(
                skew_safe_join(
                    new_edge_keys,
                    snapshot.read_unmerged(call_mapping.set_name).filter(in_id_ranges),
                    "dis_id",
                )
            )
            all_edge_keys = new_edge_keys.union(
                snapshot.read_unmerged(edge_mapping.set_name)
                .filter(in_id_ranges)
                .select(*edge_key)
            )
        updates.append(skew_safe_join(all_edge_keys, new_calls.rows, "dis_id"))
        for records in (new_calls, edge_mapping.apply(union_all(updates))):
            load.merge(replace(records, frame=records.frame.orderBy("dis_id")))

    input_streams = [
        persons.selectExpr(
            *edge_key,
            f"struct({ROW_VERSION_COLUMN}, person_type) AS party",
            "true AS is_party",
        ),
        calls.selectExpr(
            "dis_id",
            f"struct({ROW_VERSION_COLUMN}, type_id, cfs_datetime) AS call",
            "false AS is_party",
        ),
    ]
    return stream_loads(
        union_all(input_streams), store, "party_edges", link_batch, interval
    )


def party_edges(store: Store) -> DataFrame:
    """Return the edges stored by :func:`link_parties`, each ``linked`` or still ``waiting`` for its call."""
    return store.read("party_edges").selectExpr(
        "person_row_id",
        "dis_id",
        "if(call IS NULL, 'waiting', 'linked') AS status",
        "party.person_type",
        "call.type_id",
        "call.cfs_datetime",
    )
