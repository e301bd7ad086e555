"""Read and write RFC 4180 CSV files, keeping every field as a string.

Source files are scanned as plain text lines. This lets many tasks read a large file in parallel, and stops a record
truncated inside quotes from consuming the records after it, as it would in Spark's multi-line reader.
"""

import csv
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nvl2,
    raise_error,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from casegraph.folders import Folder
from casegraph.functions.text import empty_to_null
from casegraph.operators.rejects import REJECT_COLUMN
from casegraph.sources.csv_records import assemble_records, parse_records, split_record

# Files written by the library are read back unsplit, which is faster, so keep each small enough for one task.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header in parallel, preserving whitespace, quotes and line breaks."""
    df.write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of :func:`write_csv`, assigning column names by position. Empty fields become null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all records in a folder, including headers, in the format of :func:`assemble_records`.

    The files may have different headers.
    """
    return assemble_records(
        _select_lines(
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True), [path]
        )
    )


def list_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, file_bytes`` for the files under a folder, without reading their content."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(_file_name(spark, [path]), col("length").alias("file_bytes"))


def read_raw_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read files that share one header as ``record_id, file_name, <columns>, reject``. Empty fields become null.

    Columns are selected by exact header name, so extra columns and any column order are allowed. ``file_name`` is
    relative to the paths' common prefix, so it is stable if the folder moves. A malformed record has ``reject``
    populated or, with ``strict``, fails the read unless it is an empty line.
    """
    paths = [paths] if isinstance(paths, str) else paths
    text_df = spark.read.text(paths, lineSep="\n")
    first_lines = text_df.filter("_metadata.file_block_start = 0").take(1)
    header = next(csv.reader(row.value for row in first_lines), list(columns or ()))
    missing_columns = [name for name in columns or () if name not in header]
    if missing_columns:
        raise ValueError(
            f"{paths} lacks the columns {missing_columns}; its header is {header}"
        )

    header_error = raise_error(
        concat("file_name", lit(f" does not have the header {header}"))
    )
    is_data = when(col("line_no") > 1, True).when(
        split_record("record_text") == lit(header), False
    )
    records_df = assemble_records(
        _select_lines(text_df, paths), max(1, len(header))
    ).filter(is_data.otherwise(header_error))
    parsed_df = parse_records(
        records_df.filter("record_text != ''") if strict else records_df,
        header,
        columns,
    )
    if strict:
        parsed_df = parsed_df.filter(
            nvl2(REJECT_COLUMN, raise_error(to_json(REJECT_COLUMN)), lit(True))
        )
    return parsed_df.withColumns(
        {name: empty_to_null(name) for name in columns or header}
    )


def watch_csv_folder(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a folder, to be parsed by :func:`read_csv_batch`."""
    reader = spark.readStream.options(recursiveFileLookup=True, lineSep="\n")
    limited_reader = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
    return _select_lines(limited_reader.text(path), [path])


def read_csv_batch(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse a micro-batch by field position into ``record_id, file_name, <columns>, reject``, skipping headers."""
    return parse_records(
        assemble_records(lines_df, len(columns)).filter("line_no > 1"), columns
    )


def _select_lines(text_df: DataFrame, paths: list[str]) -> DataFrame:
    lines_df = text_df.select(
        _file_name(text_df.sparkSession, paths), "_metadata.file_block_start", "value"
    )
    return lines_df.toDF("file_name", "split", "line")


def _file_name(spark: SparkSession, paths: list[str]) -> Column:
    qualified_paths = (Folder(spark, path).qualified() for path in paths)
    prefix_depth = len(
        os.path.commonprefix(
            [list(filter(None, path.split("/"))) for path in qualified_paths]
        )
    )
    return regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{0,{prefix_depth}}}", ""
    ).alias("file_name")
