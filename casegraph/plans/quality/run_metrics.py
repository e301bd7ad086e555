"""Row count metrics for load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casegraph.plans.jail.loads import jail_bookings_graph, jail_charges_graph
from casegraph.plans.police.suspects import city_suspects_graph
from casegraph.plans.run_log import RUN_LOG
from casegraph.store import Store


def load_run_metrics(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load city suspects, jail bookings and charges, and return each load's read, emitted, dropped and stored counts.

    The counts are collected during each load's writes and appended to ``report.run_log``, preserving earlier runs.
    """
    store = Store(spark, store_dir)
    start_snapshot_number = store.snapshot().number
    for job in (city_suspects_graph, jail_bookings_graph, jail_charges_graph):
        job(spark, source_dir, store.folder.location, logged=True)
    return (
        store.read(RUN_LOG)
        .filter(col("run") > start_snapshot_number)
        .drop("run", "logged_at")
    )
