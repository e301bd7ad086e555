"""Raw ingestion of a folder of CSV files, with reconciliation to verify that no data was lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    expr,
    ifnull,
    lit,
    nvl2,
    octet_length,
    when,
)

from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.rejects import (
    BAD_QUOTING,
    WRONG_WIDTH,
    build_reject,
    append_rejects,
)
from casegraph.sources.csv_files import list_file_sizes, read_csv_records
from casegraph.sources.csv_records import split_record
from casegraph.store import Store

RECORDS = "csv_records"
RECONCILIATION_REPORT = "report.csv_accounts"

_BOM_LENGTH = 3
# Extensions of files that Spark decompresses on read; their size on disk cannot be compared with the text read.
_COMPRESSED_FILE_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


class LineReconciliationError(OSError):
    """Raised when the records read do not reconcile with their source files."""


def reconcile_lines(records: DataFrame, file_sizes: DataFrame) -> DataFrame:
    """Return ``records``, ``lines``, ``text_bytes``, the on-disk ``file_bytes`` and an ``adds_up`` flag per file.

    A file reconciles if its record numbers have no gaps or duplicates, its line count equals the last record's end
    line, and the record text plus a one- or two-byte line ending per record matches the file size.
    """
    totals = records.groupBy("file_name").agg(
        count("*").alias("records"),
        F.sum("lines").alias("lines"),
        F.sum("text_bytes").alias("text_bytes"),
        expr(
            "count(*) = max(record_no) AND sum(lines) = max(first_line + lines - 1) AS gapless"
        ),
    )
    file_stats = (
        totals.join(file_sizes, "file_name", "full")
        .fillna(0, ["records", "lines", "text_bytes"])
        .fillna(True)
    )
    line_ending_bytes = col("file_bytes") - col("text_bytes")
    size_matches = line_ending_bytes.between(
        col("records") - 1, 2 * col("records") + _BOM_LENGTH
    )
    is_reconciled = col("gapless") & (
        size_matches | col("file_name").rlike(_COMPRESSED_FILE_PATTERN)
    )
    return file_stats.withColumn("adds_up", is_reconciled.eqNullSafe(True)).drop(
        "gapless"
    )


def csv_folder_load(
    spark: SparkSession, path: str, store_dir: str | None = None
) -> DataFrame:
    """Read all CSV files under a folder in parallel and return each complete record with its position in the file.

    The result has ``file_name, record_no, first_line, cells, accepted`` and excludes each file's header. Records with
    bad quoting or a different column count from the header are marked as not accepted and also quarantined. The load
    is committed only if every file reconciles; the totals are stored in ``report.csv_accounts``.
    """
    records = with_columns_evaluated_once(
        read_csv_records(spark, path), cells=split_record("record_text")
    )
    is_valid = ifnull(array_size("cells") == col("width"), lit(False))
    reason = nvl2("cells", lit(WRONG_WIDTH), lit(BAD_QUOTING))
    reject = when(
        ~is_valid,
        build_reject(col("file_name"), col("line_no"), reason, text=col("record_text")),
    )
    with_rejects = append_rejects(records, [reject]).withColumnRenamed(
        "line_no", "first_line"
    )
    validated = with_rejects.withColumns(
        {"accepted": is_valid, "text_bytes": octet_length("record_text")}
    )

    with Store(spark, store_dir).load("csv_folder") as load:
        load.put(RECORDS, validated.drop("record_id", "record_text", "width"))
        stored_records = load.preview().read(RECORDS)
        load.put(
            RECONCILIATION_REPORT,
            reconcile_lines(stored_records, list_file_sizes(spark, path)),
        )
        if (
            failures := load.preview()
            .read(RECONCILIATION_REPORT)
            .filter("NOT adds_up")
            .take(5)
        ):
            raise LineReconciliationError(
                f"files of {path} changed or were not read in full, among them {failures}"
            )
    return stored_records.filter("record_no > 1").select(
        "file_name", "record_no", "first_line", "cells", "accepted"
    )
