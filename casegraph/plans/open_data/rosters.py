"""Load rosters that have no person ids, using names and dates as composite keys."""

from pyspark.sql import DataFrame, SparkSession

from casegraph.functions.dates import iso_date, parse_month_name_date, short_us_date
from casegraph.functions.identifiers import build_surrogate_guid
from casegraph.functions.names import (
    split_at_first_comma,
    split_at_last_comma,
    split_surname_first,
)
from casegraph.operators.records import (
    RecordMapping,
    every,
    last,
    row_count,
    unique_rows,
)
from casegraph.plans.steps import replace_from_feed
from casegraph.sources.csv_records import position_in_file
from casegraph.sources.feeds import read_feed
from casegraph.store import Store


def service_calls_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the public call log, using all eight properties as a composite key."""
    name = split_at_last_comma("NAME")
    key = {
        "call_number": "CALL FOR SERVICE",
        "first_name": name.given,
        "last_name": name.surname,
        "birth_date": short_us_date("DOB"),
        "involvement": "PERSON TYPE",
        "address": "ADDRESS",
        "call_type": "TYPE OF CALL",
        "resolution": "CLEARED BY",
    }
    mapping = RecordMapping("service_calls", key, {"records": row_count()})
    return replace_from_feed(Store(spark, store_dir), source_dir, mapping)


def city_jail_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the city jail roster as stays, keyed by name, birth date, booking date and release date."""
    name = split_at_first_comma("Name")
    key = {
        "first_name": name.given,
        "last_name": name.surname,
        "birth_date": parse_month_name_date("Date of Birth"),
        "booked": "Date Booked",
        "released": "Date Released",
    }
    mapping = RecordMapping("city_jail", key, {"records": row_count()})
    return replace_from_feed(Store(spark, store_dir), source_dir, mapping)


def city_jail_rows_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load every row of the city jail roster with a surrogate key, keeping dates as strings.

    Unlike :func:`city_jail_load` this keeps incomplete rows, such as those of people still in custody.
    """
    name = split_at_first_comma("Name")
    values = {
        "first_name": name.given,
        "last_name": name.surname,
        "born": "Date of Birth",
        "booked": "Date Booked",
        "released": "Date Released",
    }
    key = {
        "guid": build_surrogate_guid("city_jail_rows", "file_name", position_in_file())
    }
    store = Store(spark, store_dir)
    records = read_feed(spark, source_dir, "city_jail")
    store.replace("city_jail_rows", unique_rows(records, "city_jail_rows", key, values))
    return store.read("city_jail_rows")


def county_roster_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate the county jail roster from one row per charge into one multi-valued record per person."""
    name = split_surname_first("Name")
    key = {
        "first_name": name.given,
        "last_name": name.surname,
        "birth_date": parse_month_name_date("Date of Birth"),
    }
    values = {
        "middle_names": every(name.middle_text),
        "jail_ids": every("Jail ID"),
        "booked": every(parse_month_name_date("Date Booked")),
        "released": every(parse_month_name_date("Date Released")),
        "statutes": every("Statute No"),
        "charges": every("Charge Desc"),
    }
    return replace_from_feed(
        Store(spark, store_dir), source_dir, RecordMapping("county_roster", key, values)
    )


def people_registry_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a database dump of the people table, keyed by first name, last name and birth date."""
    key = {
        "first_name": "first_name",
        "last_name": "last_name",
        "birth_date": iso_date("dob"),
    }
    values = {
        "uuids": every("uuid"),
        "ssns": every("ssn"),
        "sex": last("sex"),
        "race": last("race"),
        "records": row_count(),
    }
    mapping = RecordMapping("people_registry", key, values, source="people")
    return replace_from_feed(Store(spark, store_dir), source_dir, mapping)
