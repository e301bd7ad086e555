"""Versioned datasets (*sets*) stored in plain Parquet directories.

::

    store = Store(spark, "s3a://records/county")
    with store.load("bookings") as load:
        load.merge(mapping.apply(df))
    store.snapshot().graph()

Directory layout under the store's location::

    data/<load>-<id>/set=<set>/    immutable Parquet files written by one load
    exports/<name>/<id>/           CSV and other files for external consumers
    commits/<number>.json          manifest listing the directories in each version of each set

Loads are atomic: a load becomes visible only when its commit file is published, and an interrupted
load leaves only unreferenced files. Files are never overwritten or deleted.
"""

from casegraph.store.loads import Load, Store
from casegraph.store.snapshot import Snapshot

__all__ = ["Load", "Snapshot", "Store"]
