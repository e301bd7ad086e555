"""Record linkage between patients and jail subjects by name and birth date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, struct

from casegraph.folders import materialize
from casegraph.operators.blocking import block_on_date_window, block_on_edit_distance
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.operators.similarity import generate_candidate_pairs, total_edit_distance
from casegraph.plans.health.visits import patient_id
from casegraph.plans.linking.signatures import read_person_mentions
from casegraph.store import Store

MAX_EDIT_DISTANCE = 2
MAX_DAY_GAP = 31


def _distinct_signatures(mentions: DataFrame) -> DataFrame:
    """Return the distinct non-null signatures for each source id."""
    parsed = with_columns_evaluated_once(mentions, signed=col("signature")).filter(
        "signed IS NOT NULL"
    )
    return parsed.selectExpr("system", "source_id", "signed AS signature").distinct()


def link_health_jail_exact(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Link patients to jail subjects by exact match on name and birth date.

    Matches are stored as ``same_person`` edges between entities of the health and jail graphs.
    """
    health, jail = (
        read_person_mentions(spark, source_dir, system) for system in ("health", "jail")
    )
    patients = _distinct_signatures(health).selectExpr(
        "source_id AS subject_id", "signature"
    )
    subjects = _distinct_signatures(jail).selectExpr("source_id AS mni_no", "signature")
    grouped_matches = skew_safe_join(patients, subjects, "signature").groupBy(
        "subject_id", "mni_no"
    )
    pairs = grouped_matches.agg(count("*").alias("signatures"))
    for mentions, id_col, count_col in (
        (health, "subject_id", "visits"),
        (jail, "mni_no", "bookings"),
    ):
        counts = mentions.groupBy(col("source_id").alias(id_col)).agg(
            count_distinct("contact").alias(count_col)
        )
        pairs = skew_safe_join(pairs, counts, id_col)
    links = materialize(
        pairs.select("subject_id", "mni_no", "signatures", "visits", "bookings")
    )

    patient = Entity("patients", patient_id())
    subject = Entity("subjects", "mni_no")
    mapping = GraphMapping(
        "links",
        [
            patient,
            subject,
            Edge("same_person", patient, subject, columns=["signatures"]),
        ],
    )
    Store(spark, store_dir).merge(
        "health_jail_links", mapping.apply(links), replacing=["same_person"]
    )
    return links


def link_health_jail_fuzzy(
    spark: SparkSession,
    source_dir: str,
    max_edits: int = MAX_EDIT_DISTANCE,
    max_day_gap: int = MAX_DAY_GAP,
) -> DataFrame:
    """Link patients to jail subjects, tolerating typos in either the names or the birth date.

    Signatures match if they have the same birth date and names within ``max_edits``, or the same names and
    birth dates within ``max_day_gap``. Blocking never drops a match. Only distinct signatures are compared, and
    ids are joined back afterwards.
    """
    mentions = union_all(
        read_person_mentions(spark, source_dir, system) for system in ("health", "jail")
    )
    signatures = materialize(_distinct_signatures(mentions))
    patients = signatures.filter("system = 'health'").selectExpr(
        "source_id AS subject_id", "signature AS left"
    )
    subjects = signatures.filter("system = 'jail'").selectExpr(
        "source_id AS mni_no", "signature AS right"
    )
    left = patients.select("left.*").distinct()
    right = subjects.select("right.*").distinct()

    name_cols = ["given", "surname"]
    name_rule = block_on_edit_distance("birth_date", name_cols, max_edits)
    date_rule = block_on_date_window(name_cols, "birth_date", max_day_gap)
    edits = total_edit_distance(name_cols, max_edits)
    day_gap = F.abs(datediff("left.birth_date", "right.birth_date"))
    pairs = generate_candidate_pairs(left, right, name_rule, date_rule).withColumns(
        {"edits": edits, "day_gap": day_gap}
    )
    matches = pairs.filter(
        f"day_gap <= {max_day_gap} AND edits <= if(day_gap = 0, {max_edits}, 0)"
    )
    linked = skew_safe_join(
        skew_safe_join(matches, patients, "left"), subjects, "right"
    )
    best_matches = linked.groupBy("subject_id", "mni_no").agg(
        F.min(struct("day_gap", "edits")).alias("best")
    )
    return best_matches.select("subject_id", "mni_no", "best.edits", "best.day_gap")
