"""A bucketed Parquet table that can be joined on its bucket key without being shuffled."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casegraph.folders import Folder, materialize
from casegraph.functions.text import quoted


class BucketedTable:
    """A bucketed table at ``location``, created with the given number of buckets if it does not exist.

    Spark only reads bucketing metadata from its catalogue, so the folder is registered as an external table. Any
    session can register it again with the same schema and key, so no persistent metastore is required.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        buckets: int,
    ):
        folder = Folder(spark, location)
        key_sql = ", ".join(map(quoted, key))
        if not folder.exists("_buckets"):
            folder.publish_text("_buckets", str(buckets))
        self._spark = spark
        self._key = list(key)
        self.buckets = int(folder.read_text("_buckets"))
        self._name = (
            f"casegraph_{hashlib.sha256(folder.uri().encode()).hexdigest()[:32]}"
        )
        escaped_path = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({schema}) USING parquet
                CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"""
        )

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows, partitioned by the bucket key."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def add(self, df: DataFrame) -> None:
        """Append distinct rows not already in the table, writing at most one new file per bucket.

        Rows must not contain nulls. The append is idempotent, so an interrupted write can be completed by retrying.
        """
        existing_df = self.read()
        if existing_df.isEmpty():
            df.select(existing_df.columns).repartition(
                self.buckets, *self._key
            ).distinct().write.insertInto(self._name)
            return
        new_df = materialize(df.select(existing_df.columns).distinct())
        # Semi-join first to keep only matching rows, so a small append does not shuffle the whole table.
        matched_df = existing_df.join(new_df, existing_df.columns, "left_semi")
        new_df.join(matched_df, existing_df.columns, "left_anti").repartition(
            self.buckets, *self._key
        ).write.insertInto(self._name)
