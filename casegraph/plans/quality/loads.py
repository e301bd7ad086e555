"""Row count reconciliation, key profiling and referential integrity checks for load inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    upper,
)

from casegraph.functions.text import clean, column
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.operators.profiling import sketch_keys
from casegraph.operators.rejects import REJECT_COLUMN
from casegraph.operators.selection import route
from casegraph.plans.police.suspects import is_suspect
from casegraph.sources.feeds import read_feed
from casegraph.sources.literals import literal_table
from casegraph.sources.tables import read_table

# Key columns of the main entity in each reconciled source.
SOURCE_IDS = {
    "jail_bookings": ["jail_id"],
    "police_arrests": ["agency", "arrest_number"],
    "health_visits": ["visit_id"],
    "city_police": ["Arrest #"],
}
CANDIDATE_KEYS = {
    "dispatch_units": ["dispatch_type_id", "dis_id", "officerid"],
    "dispatch_calls": ["dis_id", "laddress"],
    "dispatch_persons": ["oname", "mni_no"],
    "jail_bookings": ["mni_no", "jail_id"],
}
# Foreign key relationships as (child table, parent table, join key).
RELATIONS = {
    "unit_call": ("dispatch_units", "dispatch_calls", "dis_id"),
    "person_call": ("dispatch_persons", "dispatch_calls", "dis_id"),
    "unit_officer": ("dispatch_units", "dispatch_staff", "officerid"),
    "charge_booking": ("jail_charges", "jail_bookings", "jail_id"),
}

_ROW_OUTCOMES = ("malformed", "filtered", "no_id", "loaded")


def load_reconciliation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the input rows of four loads by outcome: malformed, filtered out, missing an id, or loaded."""

    def classify_rows(source: str) -> DataFrame:
        exclusions: dict[str, Column] = {}
        if source == "city_police":
            df = read_feed(spark, source_dir, source)
            exclusions = {
                "malformed": isnotnull(REJECT_COLUMN),
                "filtered": ~is_suspect(),
            }
        else:
            df = read_table(spark, source_dir, source)
        key_cols = [clean(name) for name in SOURCE_IDS[source]]
        outcome = route({**exclusions, "no_id": isnull(concat(*key_cols))}, "loaded")
        return df.select(lit(source), outcome, array(*key_cols)).toDF(
            "source", "fate", "id"
        )

    id_counts = (
        union_all(map(classify_rows, SOURCE_IDS))
        .groupBy("source", "fate", expr("if(fate = 'loaded', id, NULL)"))
        .count()
    )
    all_sources = literal_table(
        spark, [[source] for source in SOURCE_IDS], "source string"
    )
    report = (
        union_all([all_sources, id_counts.select("source", "fate", "count")])
        .groupBy("source")
        .agg(
            expr("ifnull(sum(count), 0) AS rows_in"),
            *(
                expr(f"sum(if(fate = '{outcome}', count, 0)) AS {outcome}")
                for outcome in _ROW_OUTCOMES
            ),
            expr("count_if(fate = 'loaded') AS entities"),
        )
    )
    return report.withColumn("loaded_ratio", try_divide("loaded", "rows_in"))


def approx_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each candidate key's cardinality and hot values as a cheap pre-load check."""
    return union_all(
        sketch_keys(read_table(spark, source_dir, table), columns).selectExpr(
            f"'{table}' AS source", "*"
        )
        for table, columns in CANDIDATE_KEYS.items()
    )


def dangling_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values missing from their parent table and count the rows that reference each."""

    def read_keys(table: str, key_col: str) -> DataFrame:
        df = read_table(spark, source_dir, table)
        normalized_key = (
            upper(clean(key_col))
            if dict(df.dtypes)[key_col] == "string"
            else column(key_col)
        )
        return (
            df.select(normalized_key, df.columns[0])
            .toDF("missing_id", "source_id")
            .filter("missing_id IS NOT NULL")
        )

    unmatched = union_all(
        skew_safe_join(
            read_keys(child, key),
            read_keys(parent, key).select("missing_id").distinct(),
            "missing_id",
            "left_anti",
        ).selectExpr(
            f"'{relation}' AS relation", "string(missing_id) AS missing_id", "source_id"
        )
        for relation, (child, parent, key) in RELATIONS.items()
    )
    return unmatched.groupBy("relation", "missing_id").agg(
        count_distinct("source_id").alias("edges"),
        F.min("source_id").alias("first_source"),
    )
