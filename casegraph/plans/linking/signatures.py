"""Person signatures for matching, built from the fields the sources share: given name, surname and birth date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, upper

from casegraph.functions.dates import iso_date, short_us_date, us_date
from casegraph.functions.identifiers import build_composite_id
from casegraph.functions.names import split_surname_first
from casegraph.functions.text import clean
from casegraph.sources.tables import read_table

# Placeholder surname for unidentified people.
UNKNOWN_NAME = "UNKNOWN"

SYSTEM_TABLES = {
    "jail": "jail_bookings",
    "health": "health_visits",
    "police": "police_arrests",
}


def source_id(system: str) -> Column:
    """Return a person's id in the source system, or null if it is blank."""
    id_cols = {
        "jail": ["mni_no"],
        "health": ["subject_id"],
        "police": ["agency", "suspect_id"],
    }
    return build_composite_id("-", *id_cols[system])


def _identity_columns(system: str) -> tuple[Column, Column, Column, list[str]]:
    """Return a system's given name, surname and birth date expressions, and the key columns of a contact."""
    if system == "jail":
        name = split_surname_first("jname")
        return name.given, name.surname, us_date("dob"), ["jail_id"]
    if system == "health":
        return (
            clean("firstname"),
            clean("lastname"),
            iso_date("birthdate"),
            ["visit_id"],
        )
    return (
        clean("firstname"),
        clean("lastname"),
        short_us_date("dateofbirth"),
        ["agency", "arrest_number"],
    )


def recorded_on(system: str) -> Column:
    """Return the date a row was recorded in its system: the booking, visit or police export date."""
    return {
        "jail": us_date("date_in"),
        "health": iso_date("visitdate"),
        "police": col("export_date"),
    }[system]


def person_rows(spark: SparkSession, source_dir: str, system: str) -> DataFrame:
    """Read a system's rows that have a person id, adding ``system, source_id, identity, contact, signature``.

    ``contact`` identifies the booking, visit or arrest. ``signature`` is a struct of ``surname, given,
    birth_date`` with names in upper case; it is null if a field is missing or the person is unidentified. Its
    fields are also added as top-level columns.
    """
    given, surname, birth_date, contact_cols = _identity_columns(system)
    df = read_table(spark, source_dir, SYSTEM_TABLES[system]).withColumn(
        "source_id", source_id(system)
    )
    fields = {
        "surname": upper(surname),
        "given": upper(given),
        "birth_date": birth_date,
    }
    parsed = df.filter("source_id IS NOT NULL").withColumns(
        {"contact": array(*map(clean, contact_cols)), **fields}
    )
    is_complete = (
        f"surname != '{UNKNOWN_NAME}' AND given IS NOT NULL AND birth_date IS NOT NULL"
    )
    return parsed.withColumns(
        {
            "system": lit(system),
            "identity": concat(lit(f"{system}:"), "source_id"),
            "contact": expr("if(element_at(contact, -1) IS NULL, NULL, contact)"),
            "signature": expr(f"if({is_complete}, struct({', '.join(fields)}), NULL)"),
        }
    )


def read_person_mentions(
    spark: SparkSession, source_dir: str, system: str
) -> DataFrame:
    """Return only ``system, source_id, contact, signature`` from :func:`person_rows`."""
    return person_rows(spark, source_dir, system).select(
        "system", "source_id", "contact", "signature"
    )
