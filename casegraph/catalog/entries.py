"""Read the ``catalog_entries`` table, which has one row per declaration across all modules."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from casegraph.catalog.documents import read_documents
from casegraph.catalog.model import Catalog
from casegraph.folders import Folder
from casegraph.session import UsageError, get_setting
from casegraph.sources.tables import read_table

MAX_ENTRIES = 50_000


def read_entries(spark: SparkSession, source: str) -> DataFrame:
    """Read entries from ``<source>/catalog/`` if it exists, otherwise from the ``catalog_entries`` table."""
    folder = Folder(spark, source)
    if folder.exists("catalog"):
        return read_documents(spark, folder.path("catalog"))
    return read_table(spark, source, "catalog_entries")


def collect_catalog_rows(df: DataFrame) -> list[Row]:
    """Collect catalog rows to the driver. They are metadata, so exceeding ``catalog.max_entries`` is an error."""
    max_entries = int(
        get_setting(df.sparkSession, "catalog.max_entries") or MAX_ENTRIES
    )
    rows = df.take(max_entries + 1)
    if len(rows) > max_entries:
        raise UsageError(
            f"the catalogue has more than {max_entries} entries; raise spark.casegraph.catalog.max_entries"
        )
    return rows


def read_modules(spark: SparkSession, source: str, *modules: str) -> dict[str, Catalog]:
    """Load an in-memory catalog for each given module, or for all modules if none are given."""
    entries_df = read_entries(spark, source)
    by_module = {name: [] for name in modules}
    filtered_df = (
        entries_df.filter(col("module_name").isin(*modules)) if modules else entries_df
    )
    for row in collect_catalog_rows(filtered_df.orderBy("entry_id")):
        by_module.setdefault(row.module_name, []).append(row.asDict(recursive=True))
    return {
        name: Catalog.from_entries(module_entries)
        for name, module_entries in by_module.items()
    }
