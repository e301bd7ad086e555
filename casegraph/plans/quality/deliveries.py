"""Validation and profiling of incoming CSV files, covering all feeds in a single pass."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_first,
    col,
    concat_ws,
    count_if,
    element_at,
    ifnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)

from casegraph.folders import materialize
from casegraph.functions.codes import decode
from casegraph.functions.text import trim
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.profiling import profile_cells
from casegraph.operators.rejects import (
    BAD_QUOTING,
    REJECT_COLUMN,
    WRONG_WIDTH,
    build_reject,
    append_rejects,
)
from casegraph.operators.unique_columns import MAX_CANDIDATES, find_minimal_keys
from casegraph.sources.csv_records import split_record
from casegraph.sources.feeds import FEED_COLUMNS, HEADERS
from casegraph.sources.literals import literal_table
from casegraph.sources.tables import read_table
from casegraph.store import Store

RECORD_STATUSES = ("blank", "repeated_headers", BAD_QUOTING, WRONG_WIDTH, "accepted")

_FEED_COLUMN_COUNTS = {feed: len(columns) for feed, columns in FEED_COLUMNS.items()}


def classify_records(records: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: ``header`` or ``bad_header`` for line 1, one of ``RECORD_STATUSES`` for later lines."""
    line_no = col("line_no")
    text = col("record_text")
    is_header = text.eqNullSafe(decode("feed", HEADERS))
    column_count_matches = array_size(split_record(text)) == decode(
        "feed", _FEED_COLUMN_COUNTS, default=0
    )
    status = (
        when(line_no < 1, None)
        .when(line_no == 1, when(is_header, "header").otherwise("bad_header"))
        .when(trim(text) == "", "blank")
        .when(is_header, "repeated_headers")
        .otherwise(
            ifnull(
                decode(column_count_matches, {True: "accepted", False: WRONG_WIDTH}),
                lit(BAD_QUOTING),
            )
        )
    )
    return with_columns_evaluated_once(records, verdict=status)


def write_feed_folders(records: DataFrame, path: str) -> None:
    """Write valid records unchanged, partitioned by feed, with the feed's header at the top of every file.

    Spark's CSV writer supports only one header per job. Instead, each task emits a header for every feed in its
    partition and sorts it ahead of that feed's records, so all feeds are written with one scan and no shuffle.
    """
    headers = dict(HEADERS)

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_feeds = set()
        for batch in batches:
            new_feeds = set(pc.unique(batch["feed"]).to_pylist()) - seen_feeds
            seen_feeds |= new_feeds
            header_rows = [
                {"feed": feed, "record_id": None, "record_text": headers[feed]}
                for feed in new_feeds
            ]
            yield pa.RecordBatch.from_pylist(header_rows, batch.schema)
            yield batch

    lines = records.select("feed", "record_id", "record_text")
    ordered = lines.mapInArrow(add_headers, lines.schema).sortWithinPartitions(
        "feed", asc_nulls_first("record_id")
    )
    ordered.select("feed", "record_text").write.partitionBy("feed").text(path)


def csv_feed_validation(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate each incoming file against its feed's header and count its records by validation status.

    Accepted records are exported as ``accepted_feeds``; the rest are quarantined with their file name and line
    number. Counts are computed in the same pass as the quarantine and stored in ``report.feed_validation``.
    """
    classified = classify_records(read_table(spark, source_dir, "export_records"))
    status = col("verdict")
    reject = build_reject(
        col("file_name"), col("line_no"), status, text=col("record_text")
    )
    with_rejects = append_rejects(
        classified, [when(~status.isin("header", "accepted"), reject)]
    )
    counts = with_rejects.groupBy("feed", "file_name", REJECT_COLUMN).agg(
        F.expr(
            "count_if(verdict = 'header') > 0 AND count_if(verdict = 'bad_header') = 0 AS header_ok"
        ),
        F.expr("count_if(line_no > 1) AS records"),
        *(count_if(status == name).alias(name) for name in RECORD_STATUSES),
    )
    store = Store(spark, store_dir)
    with store.load("feed_validation") as load:
        load.export(
            "accepted_feeds",
            lambda path: write_feed_folders(
                classified.filter(status == "accepted"), path
            ),
        )
        load.put("report.feed_validation", counts)
    return store.read("report.feed_validation")


def catalog_stubs(profile: DataFrame) -> DataFrame:
    """Return ``feed, text`` with a YAML catalog stub for each profiled feed, keyed by the columns marked ``in_key``."""

    def string_agg_sql(expr: str, separator: str = r"\n") -> str:
        return f"array_join(sort_array(collect_list(struct(position, {expr} AS line))).line, '{separator}')"

    declaration = (
        "named_struct('datatype', datatype, 'piiField', false, 'analyzer', 'STANDARD',"
        " 'properties', array(named_struct('type', fqn, 'title', trim(header))))"
    )
    line_exprs = [
        "'propertyTypes:'",
        string_agg_sql(f"'- ' || to_json({declaration})"),
        "'entityTypes:\\n- type: ' || feed || '.Record'",
        f"'  key: [' || {string_agg_sql('if(in_key, fqn, NULL)', ', ')} || ']\\n  properties:'",
        string_agg_sql("'  - ' || fqn"),
        "'entitySets:\\n- name: ' || feed || '\\n  type: ' || feed || '.Record'",
        "'mappings:\\n- alias: record\\n  set: ' || feed || '\\n  properties:'",
        string_agg_sql(
            "'  - ' || to_json(named_struct('type', fqn, 'column', header))"
        ),
    ]
    return profile.groupBy("feed").agg(
        F.expr(f"concat_ws('\\n', {', '.join(line_exprs)}) AS text")
    )


def source_scaffold_profile(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Scaffold a property for every column of every feed, with the profile needed to choose types and keys.

    The ``catalog_stubs`` export contains an editable catalog for each feed, with the key left empty.
    """
    with Store(spark, store_dir).load("feed_profile") as load:
        load.put(
            "report.feed_profile", _profile_feeds(read_feed_cells(spark, source_dir))
        )
        profile = load.preview().read("report.feed_profile")
        load.export(
            "catalog_stubs", _stub_writer(profile.withColumn("in_key", lit(False)))
        )
    return profile


def candidate_keys_discover(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Find each feed's candidate keys (minimal unique column combinations) and suggest one as its primary key.

    Values are trimmed before rows are deduplicated. The keys are stored in ``report.feed_keys``, and the
    ``catalog_stubs`` export contains a catalog for each feed that uses the suggested key.
    """
    trimmed = materialize(
        read_feed_cells(spark, source_dir).withColumn("cells", transform("cells", trim))
    )
    names = literal_table(
        spark, FEED_COLUMNS.items(), "feed string, names array<string>"
    )
    with Store(spark, store_dir).load("feed_keys") as load:
        load.put("report.feed_profile", _profile_feeds(trimmed))
        candidates = (
            find_minimal_keys(trimmed, max_candidates)
            .withColumnRenamed("source", "feed")
            .join(names, "feed")
        )
        headers = transform("key", lambda position: element_at("names", position))
        load.put(
            "report.feed_keys", candidates.withColumn("headers", headers).drop("names")
        )
        profile, keys = map(
            load.preview().read, ("report.feed_profile", "report.feed_keys")
        )
        with_key = profile.join(keys.filter("suggested"), "feed")
        load.export(
            "catalog_stubs",
            _stub_writer(
                with_key.selectExpr("*", "array_contains(key, position) AS in_key")
            ),
        )
    positions = array_join(col("key").cast("array<string>"), ",")
    return keys.select(
        "feed", positions.alias("positions"), "headers", "incomplete", "suggested"
    )


def read_feed_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the well-formed records of all feeds as ``feed, cells``, skipping each file's header line."""
    records = read_table(spark, source_dir, "export_records").filter("line_no > 1")
    valid_rows = with_columns_evaluated_once(
        records, cells=split_record("record_text")
    ).filter(size("cells") == decode("feed", _FEED_COLUMN_COUNTS))
    return valid_rows.select("feed", "cells")


def _profile_feeds(df: DataFrame) -> DataFrame:
    cells = df.select("feed", posexplode("cells")).select(
        "feed", col("pos") + 1, trim("col")
    )
    statistics = profile_cells(
        cells.toDF("feed", "position", "cell"), ["feed", "position"], "cell"
    )
    header_rows = [
        (feed, pos, name)
        for feed, names in FEED_COLUMNS.items()
        for pos, name in enumerate(names, start=1)
    ]
    headers = literal_table(
        df.sparkSession, header_rows, "feed string, position int, header string"
    ).withColumn(
        "fqn", concat_ws(".", "feed", regexp_replace("header", "[^A-Za-z0-9]", ""))
    )
    return headers.join(statistics, ["feed", "position"])


def _stub_writer(profile: DataFrame) -> Callable[[str], None]:
    return catalog_stubs(profile).write.partitionBy("feed").text
