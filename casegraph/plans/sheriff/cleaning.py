"""Clean the sheriff's raw exports and write them back to CSV for the downstream loads."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from casegraph.functions.addresses import street_parts
from casegraph.functions.text import clean, piece
from casegraph.operators.cleaning import (
    clear_placeholder,
    drop_page_headers,
    explode_list,
    move_bracketed_note,
    normalize_spaces,
    trim_cells,
)
from casegraph.operators.rejects import accepted
from casegraph.sources.feeds import FEED_COLUMNS, read_valid_records, read_feed
from casegraph.store import Load, Store

# Column names for each cleaned feed, in header order.
CLEAN_COLUMNS = {
    "cad": "xref event_number related_xref address apt place_name how_received call_type".split(),
    "custody": (
        "xref custody_id event_number booking_code booked charge_sequence arrest_charge description "
        "release_code docket violation_count released"
    ).split(),
    "gangs": [name.lower() for name in FEED_COLUMNS["gangs"]],
}
HEADER_CORRECTIONS = {"Top Charge Descrition": "Top Charge Description"}


def _rename_columns(rows: DataFrame, feed: str) -> DataFrame:
    rename_map = dict(zip(FEED_COLUMNS[feed], CLEAN_COLUMNS[feed]))
    return rows.toDF(*(rename_map.get(name, name) for name in rows.columns))


def clean_cad(rows: DataFrame) -> DataFrame:
    """Explode calls to one row per related person and move bracketed notes from the address to the place name."""
    calls_df = move_bracketed_note(
        _rename_columns(rows, "cad"), "address", "place_name"
    )
    return trim_cells(
        explode_list(calls_df, "related_xref", position="piece_no"),
        CLEAN_COLUMNS["cad"],
    )


def clean_custody(rows: DataFrame) -> DataFrame:
    """Drop the report's repeated page headers and collapse the whitespace used to align its columns."""
    columns = CLEAN_COLUMNS["custody"]
    return normalize_spaces(
        drop_page_headers(_rename_columns(rows, "custody"), "CustodyID", columns),
        columns,
    )


def clean_gangs(rows: DataFrame) -> DataFrame:
    """Clear "NULL" placeholders, except in the id and name columns, since NULL is also a valid surname."""
    return clear_placeholder(
        _rename_columns(rows, "gangs"), "NULL", CLEAN_COLUMNS["gangs"][3:]
    )


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cad": clean_cad,
    "custody": clean_custody,
    "gangs": clean_gangs,
}


def export_cleaned(
    load: Load, source_dir: str, feed: str
) -> tuple[DataFrame, Future[str]]:
    """Clean a feed, export it with a corrected header and quarantine its malformed records.

    Returns the cleaned rows and a future for the output directory.
    """
    raw_df = read_feed(load.spark, source_dir, feed)
    cleaned_df = CLEANERS[feed](accepted(raw_df))
    header = [HEADER_CORRECTIONS.get(name, name) for name in FEED_COLUMNS[feed]]
    load.quarantine(raw_df)
    return cleaned_df, load.export_csv(
        f"{feed}_cleaned", cleaned_df.select(*CLEAN_COLUMNS[feed]).toDF(*header)
    )


def _run_cleaning_job(
    store: Store, source_dir: str, feed: str, *key_columns: str
) -> DataFrame:
    with store.load(feed) as load:
        cleaned_df, _ = export_cleaned(load, source_dir, feed)
    return cleaned_df.select(*key_columns, *CLEAN_COLUMNS[feed])


def cad_export_clean(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean the call export: one row per related person, bracketed notes moved out of the address."""
    return _run_cleaning_job(
        Store(spark, store_dir), source_dir, "cad", "record_id", "piece_no"
    )


def cad_related_expand(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the calls with one row per related person, leaving all other columns unchanged."""
    raw_df = read_feed(spark, source_dir, "cad")
    exploded_df = explode_list(
        _rename_columns(accepted(raw_df), "cad"), "related_xref", position="piece_no"
    )
    trimmed_df = trim_cells(exploded_df, ["related_xref"])
    with Store(spark, store_dir).load("cad") as load:
        load.quarantine(raw_df)
        load.export_csv(
            "cad_expanded",
            trimmed_df.select(*CLEAN_COLUMNS["cad"]).toDF(*FEED_COLUMNS["cad"]),
        )
    return trimmed_df.select("record_id", "piece_no", *CLEAN_COLUMNS["cad"])


def custody_export_clean(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean the custody report: drop repeated header rows, correct the header and normalise whitespace."""
    return _run_cleaning_job(
        Store(spark, store_dir), source_dir, "custody", "record_id"
    )


def gang_export_clean(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Clean the membership export: clear "NULL" placeholders, except in the id and name columns."""
    return _run_cleaning_job(Store(spark, store_dir), source_dir, "gangs", "record_id")


def street_address_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each distinct call location into number, street name and suffix. Special locations are not split."""
    address = clean(piece("LocationAddress", "[", 1)).alias("address")
    counts_df = (
        read_valid_records(spark, source_dir, "cad")
        .groupBy(address)
        .count()
        .filter("address IS NOT NULL")
    )
    parsed_df = counts_df.select("address", *street_parts("address"), "count")
    return parsed_df.toDF(
        "address", "street_number", "street_name", "street_suffix", "mentions"
    )
