"""Parallel reads from a relational database over JDBC."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType, StructType

from casegraph.session import UsageError, get_setting

DEFAULT_NUM_PARTITIONS = 8


def timestamp_literal(timestamp: datetime) -> str:
    """Format a timestamp in JDBC escape syntax, which is portable across databases."""
    return f"{{ts '{timestamp:%Y-%m-%d %H:%M:%S}'}}"


@dataclass(frozen=True)
class Database:
    """A JDBC source. The URL and credentials are excluded from ``repr`` to keep them out of logs."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    readers: int = DEFAULT_NUM_PARTITIONS

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a source from the ``database.url``, ``.user``, ``.password`` and ``.readers`` settings."""
        url = url or get_setting(spark, "database.url")
        if not url:
            raise UsageError(
                "set spark.casegraph.database.url or CASEGRAPH_DATABASE_URL"
            )
        num_partitions = int(
            get_setting(spark, "database.readers") or DEFAULT_NUM_PARTITIONS
        )
        return cls(
            spark,
            url,
            get_setting(spark, "database.user"),
            get_setting(spark, "database.password"),
            num_partitions,
        )

    def read(
        self, table: str, schema: StructType, predicate: str = "1 = 1"
    ) -> DataFrame:
        """Read the rows of ``table`` matching ``predicate``, a SQL condition pushed down to the database.

        If the first column is an integer, the read is partitioned on its range within the matching rows.
        """
        key_field = schema[0]
        reader = self._reader(
            f"SELECT {', '.join(schema.names)} FROM {table} WHERE {predicate}"
        )
        if self.readers > 1 and isinstance(key_field.dataType, IntegralType):
            bounds_query = f"SELECT MIN({key_field.name}) AS low_id, MAX({key_field.name}) AS high_id FROM {table} WHERE {predicate}"
            lower_bound, upper_bound = self._reader(bounds_query).load().first()
            if lower_bound != upper_bound:
                reader = reader.options(
                    partitionColumn=key_field.name,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.readers,
                )
        return reader.option("customSchema", schema.toDDL()).load().toDF(*schema.names)

    def _reader(self, query: str) -> DataFrameReader:
        credentials = {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }
        reader = self.spark.read.format("jdbc")
        return reader.options(
            url=self.url, dbtable=f"({query}) selected", fetchsize=10_000, **credentials
        )
