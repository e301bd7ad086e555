"""Decoding of agency-specific race codes to standard terms."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from casegraph.functions.codes import decode
from casegraph.functions.descriptions import sex_and_race
from casegraph.functions.text import Cell, column, null_to_empty, quoted, trim
from casegraph.operators.joins import lookup, union_all
from casegraph.operators.rejects import REJECT_COLUMN
from casegraph.sources.feeds import FEED_COLUMNS, read_feed
from casegraph.sources.literals import literal_table
from casegraph.store import Store

# Race code to standard term, per feed; '' marks a known code with no corresponding race. The town's
# "I" maps to asian for consistency with previously loaded records; pass a custom code list to override it.
RACE_TERMS: Mapping[str, Mapping[str, str]] = {
    "intake": {
        "ASN": "asian",
        "BLA": "black",
        "CAU": "white",
        "IND": "amindian",
        "OTR": "other",
        "HSP": "",
    },
    "town_arrests": {
        "A": "asian",
        "B": "black",
        "I": "asian",
        "W": "white",
        "P": "pacisland",
        "U": "",
    },
    "arrest_log": {
        "ASIAN": "asian",
        "BLACK": "black",
        "WHITE": "white",
        "HISPANIC": "",
        "N.A.": "",
    },
}
HISPANIC_CODES = {"intake": "HSP", "arrest_log": "HISPANIC"}


def race_term(code: Cell, feed: str) -> Column:
    """Map a feed's race code to its standard term, or null if the code is unknown or has no corresponding race."""
    return decode(
        code,
        {source_code: term for source_code, term in RACE_TERMS[feed].items() if term},
    )


def ethnicity_term(code: Cell, feed: str) -> Column:
    """Return ``hispanic`` if the race code is the feed's Hispanic code, otherwise null."""
    return when(column(code) == HISPANIC_CODES.get(feed), "hispanic")


def decode_races(df: DataFrame, code_list: DataFrame) -> DataFrame:
    """Add ``listed, race, ethnicity`` by joining a ``feed, code, race`` lookup table on ``feed`` and ``code``."""
    terms = code_list.select(
        "feed", null_to_empty("code").alias("code"), null_to_empty("race").alias("race")
    )
    is_listed = isnotnull("race")
    ethnicity = when(is_listed & col("code").isin(*HISPANIC_CODES.values()), "hispanic")
    return lookup(df, terms, ["feed", "code"], order="race").select(
        *df.columns, is_listed.alias("listed"), "race", ethnicity.alias("ethnicity")
    )


def _extract_race_codes(records: DataFrame, feed: str) -> DataFrame:
    """Project a feed's records to a common schema with the race code and the source fields as JSON."""
    code = (
        null_to_empty(sex_and_race("sex_race")[1])
        if feed == "arrest_log"
        else trim("race")
    )
    cells = to_json(struct(*map(quoted, FEED_COLUMNS[feed])))
    return records.select(
        "record_id",
        lit(feed).alias("feed"),
        cells.alias("cells"),
        code.alias("code"),
        REJECT_COLUMN,
    )


def race_codes_decode(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    code_list_path: str | None = None,
) -> DataFrame:
    """Decode three agencies' race codes with one lookup table and count records per code, including unknown codes.

    ``code_list_path`` is a CSV with the header ``feed,code,race`` that replaces the built-in list. Every
    row is stored with its decoded terms in the ``race_terms`` set.
    """
    if code_list_path:
        code_list = spark.read.csv(code_list_path, header=True)
    else:
        entries = [
            (feed, code, race)
            for feed, terms in RACE_TERMS.items()
            for code, race in terms.items()
        ]
        code_list = broadcast(
            literal_table(spark, entries, "feed string, code string, race string")
        )
    race_codes = union_all(
        _extract_race_codes(read_feed(spark, source_dir, feed), feed)
        for feed in RACE_TERMS
    )
    store = Store(spark, store_dir)
    with store.load("race_terms") as load:
        load.put("race_terms", decode_races(race_codes, code_list))
    by_code = store.read("race_terms").groupBy(
        "feed", "code", "listed", "race", "ethnicity"
    )
    return by_code.agg(count("*").alias("records"))
