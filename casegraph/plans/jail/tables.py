"""Flat tables derived from the jail exports: officers, typed dates and a trial sample."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, upper, when

from casegraph.functions.dates import parse_date, weekday_name
from casegraph.functions.text import (
    Cell,
    clean,
    null_to_empty,
    trim,
    nullify_placeholders,
)
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.joins import lookup, union_all
from casegraph.operators.rejects import append_rejects, unparsable
from casegraph.operators.selection import deterministic_sample
from casegraph.sources.schemas import OFFICER_ROLES
from casegraph.sources.tables import read_table
from casegraph.store import Store

DATE_COLUMNS = {
    "jail_bookings": ["dob", "arrest_date", "date_in", "date_out", "est_rel_date"],
    "jail_charges": [
        "exp_release_date",
        "start_date",
        "release_date",
        "off_date",
        "entrydate",
    ],
}


def officer_role_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot the four officer roles in bookings, aggregate per officer and enrich from the staff table."""
    stack_args = ", ".join(
        f"'{role}', {role}_officer_id, {role}_badge" for role in OFFICER_ROLES
    )
    mentions = read_table(spark, source_dir, "jail_bookings").selectExpr(
        "jail_id",
        "mni_no",
        f"stack({len(OFFICER_ROLES)}, {stack_args}) AS (role, officer_id, badge)",
    )
    officers = (
        clean_cells(mentions)
        .filter("officer_id IS NOT NULL")
        .selectExpr(
            "upper(officer_id) AS officer_id",
            "stack(4, 'role', role, 'badge', badge, 'booking', jail_id, 'subject', mni_no) AS (kind, value)",
        )
        .filter("value IS NOT NULL")
        .distinct()
        .groupBy("officer_id")
        .agg(
            expr(
                "sort_array(collect_list(value) FILTER (WHERE kind = 'role')) AS roles"
            ),
            expr(
                "sort_array(collect_list(value) FILTER (WHERE kind = 'badge')) AS badges"
            ),
            expr("count_if(kind = 'booking') AS bookings"),
            expr("count_if(kind = 'subject') AS subjects"),
        )
    )
    staff = read_table(spark, source_dir, "dispatch_staff").select(
        upper(clean("officerid")).alias("officer_id"),
        trim("systemuserid").alias("login"),
        "title",
    )
    return lookup(officers, staff, "officer_id", order="login").select(
        *officers.columns,
        null_to_empty(trim("title")).alias("title"),
        isnotnull("login").alias("on_staff"),
    )


def _parse_jail_date(cell: Cell) -> Column:
    return parse_date(cell, "M/d/yyyy", "d-MMM-yy")


def _is_date_candidate(cell: Cell) -> Column:
    """Return false for blanks and for spreadsheet placeholders from empty or too-narrow date cells."""
    return isnotnull(nullify_placeholders(cell, exactly=["0.00"], holding=["#"]))


def with_typed_dates(df: DataFrame, table: str) -> DataFrame:
    """Parse the date columns, keeping all rows. Add a reject per unparsable value, except blanks and placeholders."""
    temp_cols = {name: f"_{name}_typed" for name in DATE_COLUMNS[table]}
    parsed = df.withColumns(
        {temp: _parse_jail_date(name) for name, temp in temp_cols.items()}
    )
    errors = [
        when(
            _is_date_candidate(name),
            unparsable(table, "row_id", name, col(temp_cols[name])),
        )
        for name in temp_cols
    ]
    validated = append_rejects(parsed, errors)
    return validated.withColumns(
        {name: col(temp) for name, temp in temp_cols.items()}
    ).drop(*temp_cols.values())


def date_columns_standardize(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse all date columns in the jail exports, distinguishing placeholders from parse errors.

    Both tables are stored as ``typed.<table>``. Returns the parse status of each non-blank cell.
    """
    tables = {table: read_table(spark, source_dir, table) for table in DATE_COLUMNS}
    with Store(spark, store_dir).load("jail_dates") as load:
        for table, df in tables.items():
            load.put(f"typed.{table}", with_typed_dates(df, table))

    cells = union_all(
        df.unpivot("row_id", DATE_COLUMNS[table], "column_name", "cell").withColumn(
            "source", lit(table)
        )
        for table, df in tables.items()
    )
    status = (
        when(isnotnull("parsed"), "ok")
        .when(_is_date_candidate("cell"), "rejected")
        .otherwise("placeholder")
    )
    return (
        cells.filter(trim("cell") != "")
        .withColumn("parsed", _parse_jail_date("cell"))
        .withColumns({"status": status, "weekday": weekday_name("parsed")})
        .select("source", "row_id", "column_name", "status", "parsed", "weekday")
    )


def trial_sample(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Store a deterministic sample of the booking rows, with all columns, for a trial load."""
    store = Store(spark, store_dir)
    with store.load("trial_sample") as load:
        bookings = read_table(spark, source_dir, "jail_bookings")
        load.put(
            "sample.jail_bookings",
            deterministic_sample(bookings, "row_id", fraction, seed),
        )
    return store.read("sample.jail_bookings").select(
        "row_id", "jail_id", "mni_no", "jname"
    )
