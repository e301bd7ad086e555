"""Graph mapping and load job for health visits."""

from pyspark.sql import Column, DataFrame, SparkSession

from casegraph.functions.dates import iso_date
from casegraph.functions.identifiers import build_prefixed_id
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.sources.schemas import TABLES, span
from casegraph.sources.tables import read_table
from casegraph.store import Store


def patient_id() -> Column:
    """Build a patient's entity id from the ``subject_id`` column."""
    return build_prefixed_id("PERSON", "subject_id")


def visit_mapping() -> GraphMapping:
    """Map each visit to a patient, an admission record and a medical assessment."""
    columns = TABLES["health_visits"].names
    patient = Entity(
        "patients",
        patient_id(),
        columns=span(columns, "firstname", "ethnicity"),
        parsed={"birthdate": iso_date},
    )
    admission = Entity(
        "admissions",
        "visit_id",
        columns=span(columns, "drugtype", "provider"),
        parsed={"visitdate": iso_date, "lastused": iso_date},
    )
    assessment = Entity(
        "assessments",
        build_prefixed_id("ASSESSMENT", "visit_id"),
        columns=span(columns, "provider", "bloodpressure"),
        parsed={"visitdate": iso_date},
    )
    edges = [
        Edge("appears_in", patient, admission),
        Edge("visited_in", patient, assessment),
    ]
    return GraphMapping("health_visits", [patient, admission, assessment, *edges])


def health_visits_graph(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load health visits as patients, admission records and medical assessments."""
    store = Store(spark, store_dir)
    mapping = visit_mapping()
    store.replace(
        "health_visits", mapping.apply(read_table(spark, source_dir, "health_visits"))
    )
    return store.graph(*mapping.sets)
