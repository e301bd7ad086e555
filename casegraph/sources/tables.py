"""Read source tables by name from JDBC, Parquet or CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casegraph.folders import Folder
from casegraph.sources.csv_files import read_raw_csv
from casegraph.sources.database import Database
from casegraph.sources.schemas import TABLES


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema.

    ``source`` is a JDBC URL, or a folder containing either ``<table>.parquet`` or CSV files in ``<table>/``.
    """
    schema = TABLES[table]
    if str(source).startswith("jdbc:"):
        return Database.from_settings(spark, source).read(table, schema)
    folder = Folder(spark, source)
    if folder.exists(f"{table}.parquet") or not folder.exists(table):
        return spark.read.schema(schema).parquet(folder.path(f"{table}.parquet"))
    csv_columns = [column for column in schema.names if column != "row_id"]
    raw_df = read_raw_csv(spark, folder.path(table), csv_columns, strict=True)
    renamed_df = raw_df.withColumnRenamed("record_id", "row_id")
    return renamed_df.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )
