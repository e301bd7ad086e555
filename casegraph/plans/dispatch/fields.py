"""Routing and field standardisation for dispatch rows, shared by the mappings and also exposed as jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    collect_set,
    concat,
    count,
    explode,
    ifnull,
    isnotnull,
    lit,
    sort_array,
)

from casegraph.functions.addresses import Address, standard_address
from casegraph.functions.descriptions import height_inches
from casegraph.functions.identifiers import badge_number, phone_number
from casegraph.functions.names import is_organisation, spaced_upper, split_either_order
from casegraph.functions.numbers import truncated_int, year_number
from casegraph.functions.text import any_non_blank, clean, null_to_empty
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.joins import union_all
from casegraph.operators.selection import route
from casegraph.operators.set_rows import SetRows
from casegraph.operators.versions import newest
from casegraph.sources.tables import read_table
from casegraph.store import Store

CALL_ADDRESS = ("laddress", "laddress_apt", "lcity", "lstate", "lzip")
HOME_ADDRESS = ("oaddress", "oaddress_apt", "ocity", "ostate", "ozip")
VEHICLE_KEY = ("make", "model", "lic", "lis")
NAME_COLUMNS = {
    "dispatch_calls": ["operator_name", "assigned_officer"],
    "dispatch_units": ["unit_name"],
    "dispatch_persons": ["oname"],
}


def call_address() -> Address:
    """Return the standardised address of a call."""
    return standard_address(*CALL_ADDRESS)


def home_address() -> Address:
    """Return a party's home address. Unlike a call's city, this city is free text, so it is also standardised."""
    street, apartment, city, state, postcode = HOME_ADDRESS
    return standard_address(street, apartment, spaced_upper(city), state, postcode)


def is_person_row() -> Column:
    """Return whether a party row has a non-blank name that is not an organisation."""
    return any_non_blank("oname") & ~is_organisation("oname")


def has_vehicle_identifier() -> Column:
    """Return whether any vehicle key column of a party row is non-blank."""
    return any_non_blank(*VEHICLE_KEY)


def dispatch_names_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each distinct dispatch name as an organisation or a person, and parse its badge and name parts."""
    raw_names = union_all(
        read_table(spark, source_dir, table).select(
            explode(array(*columns)).alias("name")
        )
        for table, columns in NAME_COLUMNS.items()
    )
    names = (
        raw_names.select(clean("name").alias("name"))
        .distinct()
        .filter("name IS NOT NULL")
    )
    parts = split_either_order("name")
    return names.withColumns(
        {
            "is_organisation": is_organisation("name"),
            "badge": badge_number("name"),
            "given": null_to_empty(parts.given),
            "middle": ifnull(parts.middle, array()),
            "surname": null_to_empty(parts.surname),
        }
    )


def dispatch_address_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign shared address ids to call locations and home addresses, and collect the spelling variants per id."""

    def read_addresses(
        table: str, columns: tuple[str, ...], address: Address
    ) -> DataFrame:
        non_blank_df = (
            read_table(spark, source_dir, table)
            .select(*columns)
            .filter(any_non_blank(*columns))
        )
        return (
            clean_cells(non_blank_df)
            .select(*address)
            .toDF("address_id", "streets", "intersections", "cities")
        )

    call_addresses = read_addresses("dispatch_calls", CALL_ADDRESS, call_address())
    home_addresses = read_addresses("dispatch_persons", HOME_ADDRESS, home_address())
    variant_aggs = (
        sort_array(collect_set(name)).alias(name) for name in call_addresses.columns[1:]
    )
    return (
        call_addresses.union(home_addresses)
        .groupBy("address_id")
        .agg(*variant_aggs, count("*").alias("mentions"))
    )


def dispatch_row_routes(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Route unit rows to two outputs and party rows to four, with each row in exactly one output.

    Each route is stored as the set ``route.<name>``. The load is committed only if the output row counts
    reconcile with the input row counts.
    """
    is_person = is_person_row()
    has_vehicle = has_vehicle_identifier()
    routing_rules = {
        "dispatch_units": ({"unit": is_organisation("unit_name")}, "officer"),
        "dispatch_persons": (
            {
                "person_vehicle": is_person & has_vehicle,
                "person": is_person,
                "vehicle": has_vehicle,
            },
            "neither",
        ),
    }
    tables = {name: read_table(spark, source_dir, name) for name in routing_rules}
    with Store(spark, store_dir).load("dispatch_routes") as load:
        for name, (routes, default) in routing_rules.items():
            destination = concat(lit("route."), route(routes, default))
            load.replace(
                SetRows.routed(
                    tables[name],
                    destination,
                    (f"route.{label}" for label in (*routes, default)),
                )
            )

        staged = load.preview()
        routed_df = union_all(
            staged.read(f"route.{label}").selectExpr(
                f"'{name}' AS source",
                f"{tables[name].columns[0]} AS source_id",
                "upsize_ts",
                f"'{label}' AS route",
            )
            for name, (routes, default) in routing_rules.items()
            for label in (*routes, default)
        )
        _validate_row_counts(tables, routed_df)
    return routed_df.groupBy(*routed_df.columns).agg(count("*").alias("copies"))


def _validate_row_counts(tables: dict[str, DataFrame], routed_df: DataFrame) -> None:
    input_dfs = (
        df.selectExpr(f"'{name}' AS source", "1 AS lost") for name, df in tables.items()
    )
    count_diffs = (
        union_all([*input_dfs, routed_df.selectExpr("source", "-1 AS lost")])
        .groupBy("source")
        .sum("lost")
    )
    mismatches = {source: diff for source, diff in count_diffs.collect() if diff}
    if mismatches:
        raise RuntimeError(
            f"routing did not keep every row exactly once; rows lost by table: {mismatches}"
        )


def person_measures_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each party's free-text height, weight, age, vehicle year and phone numbers into typed values."""
    persons = read_table(spark, source_dir, "dispatch_persons")
    return newest(
        persons, "height", "weight", "age", "vehyear", "ophone", "cellphone"
    ).select(
        "person_row_id",
        height_inches("height").alias("height_in"),
        truncated_int("weight").alias("weight"),
        truncated_int("age").alias("age"),
        year_number("vehyear").alias("vehicle_year"),
        phone_number("ophone").alias("phone"),
        phone_number("cellphone").alias("cellphone"),
        isnotnull("cellphone").alias("has_cellphone"),
    )
