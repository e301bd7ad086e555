"""Link patients to jail subjects with an unsupervised Fellegi-Sunter model.

Two records are candidates if they share a birth date and part of a name, or the full name. Same-name pairs grow
quadratically with table size for common names, so they are not enumerated. Unless their birth dates are close, the
model sees only the *profiles* of two same-name records: name, sex, and whether a birth date is present. Profiles are
therefore paired and counted, and only likely matches, such as those with a rare name, are expanded to record pairs.
"""

import logging
import math
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    day,
    expr,
    levenshtein,
    lit,
    make_date,
    month,
    struct,
    upper,
    when,
    year,
)

from casegraph.folders import materialize, materialize_all
from casegraph.functions.text import extract_group
from casegraph.operators.blocking import block_on_equality, block_on_date_window
from casegraph.operators.fellegi_sunter import (
    AGREEMENT_LEVELS,
    ComparisonField,
    LinkModel,
    fit_link_model,
    with_rarities,
)
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.operators.similarity import generate_candidate_pairs
from casegraph.plans.health.visits import patient_id
from casegraph.plans.linking.health_jail import MAX_DAY_GAP, MAX_EDIT_DISTANCE
from casegraph.plans.linking.signatures import UNKNOWN_NAME, person_rows
from casegraph.session import UsageError
from casegraph.sources.literals import literal_table
from casegraph.store import Store

MIN_PROBABILITY = 0.5
MODEL_METADATA_KEY = "model.health_jail_links"
WEIGHTS_REPORT = "report.health_jail_weights"
LINK_SET = "probably_same_person"
ONE_YEAR_DAY_OFFSETS = (-366, -365, 365, 366)

_NAME_FIELDS = ("given", "surname")
_SAME_NAME_CONDITION = "left.given = right.given AND left.surname = right.surname"
# Per-side placeholder for non-null birth dates. The two dates must be neither equal nor similar.
_PLACEHOLDER_DATES = {"left": date(2000, 1, 1), "right": date(2005, 6, 15)}

_log = logging.getLogger(__name__)


def _is_similar_spelling(one: Column, other: Column) -> Column:
    return levenshtein(one, other, MAX_EDIT_DISTANCE) >= 0


def _swap_day_and_month(date_col: Column) -> Column:
    return when(
        day(date_col) <= 12, make_date(year(date_col), day(date_col), month(date_col))
    )


def _is_similar_date(one: Column, other: Column) -> Column:
    """Check whether two dates are within a month, one year apart, or equal with day and month swapped."""
    day_gap = datediff(one, other)
    return (
        (F.abs(day_gap) <= MAX_DAY_GAP)
        | day_gap.isin(*ONE_YEAR_DAY_OFFSETS)
        | one.eqNullSafe(_swap_day_and_month(other))
    )


FIELDS = (
    ComparisonField("given", _is_similar_spelling, by_frequency=True),
    ComparisonField("surname", _is_similar_spelling, by_frequency=True),
    ComparisonField("birth_date", _is_similar_date, by_frequency=True),
    ComparisonField("sex"),
)


def extract_person_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct combinations of ``FIELDS`` for each ``system, source_id``, including those with nulls."""
    rows = union_all(
        person_rows(spark, source_dir, system).select(
            "system", "source_id", *(field.name for field in FIELDS)
        )
        for system in ("health", "jail")
    )
    valid_rows = rows.filter(~col("surname").eqNullSafe(UNKNOWN_NAME))
    return valid_rows.withColumn(
        "sex", extract_group(upper("sex"), r"\A[\x00-\x20]*+([FM])")
    ).distinct()


class CandidatePairs:
    """Candidate matches between two tables: blocked pairs in ``listed``, and other same-name pairs by profile."""

    def __init__(self, left: DataFrame, right: DataFrame):
        self._records = {"left": left, "right": right}
        birth_date = col("birth_date")
        date_variants = [
            _swap_day_and_month(birth_date),
            *(date_add(birth_date, days) for days in ONE_YEAR_DAY_OFFSETS),
        ]
        blocking_rules = [
            block_on_date_window(
                _NAME_FIELDS, birth_date, MAX_DAY_GAP, or_on=date_variants
            ),
            block_on_equality(
                birth_date, *(F.left(field, lit(1)) for field in _NAME_FIELDS)
            ),
            *(block_on_equality(birth_date, field) for field in _NAME_FIELDS),
        ]
        left_counts, right_counts = (
            self._members(side).groupBy(side).agg(count("*").alias(f"{side}s"))
            for side in _PLACEHOLDER_DATES
        )
        profile_pairs = left_counts.join(
            right_counts, expr(_SAME_NAME_CONDITION)
        ).selectExpr("left", "right", "lefts * rights AS pairs")
        self.listed, self._kinds = materialize_all(
            generate_candidate_pairs(left, right, *blocking_rules).distinct(),
            profile_pairs,
        )

    def counted(self) -> DataFrame:
        """Return ``left, right, pairs``, subtracting ``listed`` pairs from profile counts to avoid double counting."""
        same_name_pairs = self.listed.filter(_SAME_NAME_CONDITION)
        corrections = same_name_pairs.select(
            *(_record_profile(col(side), side) for side in self._records), lit(-1)
        )
        return self._kinds.union(corrections).union(
            self.listed.select("left", "right", lit(1))
        )

    def likely(self, probability: Column, threshold: float) -> DataFrame:
        """Return ``left, right, probability`` for candidates at or above ``threshold``. May contain duplicates."""
        expanded = self._kinds.filter(probability >= threshold).select("left", "right")
        for side in self._records:
            expanded = (
                skew_safe_join(expanded, self._members(side), side)
                .drop(side)
                .withColumnRenamed("record", side)
            )
        return (
            self.listed.unionByName(expanded)
            .filter(probability >= threshold)
            .withColumn("probability", probability)
        )

    def _members(self, side: str) -> DataFrame:
        """Return each ``record`` of one side, with its profile in a column named after that side."""
        return (
            self._records[side]
            .selectExpr("struct(*) AS record")
            .withColumn(side, _record_profile(col("record"), side))
        )


def _record_profile(record: Column, side: str) -> Column:
    masked = record.withField(
        "birth_date", when(record["birth_date"].isNotNull(), _PLACEHOLDER_DATES[side])
    )
    return masked.withField("birth_date_rarity", lit(None).cast("double"))


def build_weights_report(spark: SparkSession, model: LinkModel) -> DataFrame:
    """Report ``m``, ``u`` and the weight in ``bits`` per field and level, with the prior and convergence status."""
    rows = [
        (
            field.name,
            level,
            m,
            u,
            weight / math.log(2),
            model.prior,
            model.iterations,
            model.converged,
        )
        for field in FIELDS
        for level, m, u, weight in zip(
            AGREEMENT_LEVELS,
            model.m[field.name],
            model.u[field.name],
            model.weights(field.name),
        )
        if field.is_close or level != "close"
    ]
    schema = "field string, level string, m double, u double, bits double, prior double, iterations int"
    return literal_table(spark, rows, f"{schema}, converged boolean")


def link_health_jail_unlabelled(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    retrain: bool = True,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Link patients to jail subjects probabilistically, learning match weights from unlabelled data.

    Rare names weigh more than common ones, so people with a changed surname or a missing birth date can still match.
    Only distinct feature combinations are compared, and each pair of ids gets its highest match probability. Links
    are written to the edge set ``probably_same_person`` and weights to ``report.health_jail_weights``. The model is
    saved in the store, and later loads with ``retrain=False`` reuse it.
    """
    store = Store(spark, store_dir)
    field_names = [field.name for field in FIELDS]
    saved_params = store.snapshot().notes.get(MODEL_METADATA_KEY)
    if not retrain and not saved_params:
        raise UsageError("the store holds no model yet; run with retrain first")
    people = materialize(extract_person_features(spark, source_dir))
    records = with_rarities(people.drop("source_id").distinct(), FIELDS)
    left, right = (
        records.filter(col("system") == system).drop("system")
        for system in ("health", "jail")
    )
    candidates = CandidatePairs(left, right)
    model = (
        fit_link_model(left, right, candidates.counted(), FIELDS)
        if retrain
        else LinkModel(**saved_params)
    )
    if not model.converged:
        _log.warning(
            "the link weights still moved after %d iterations", model.iterations
        )

    feature_structs = (
        struct(*(f"{side}.{name}" for name in field_names)).alias(side)
        for side in ("left", "right")
    )
    matches = candidates.likely(model.probability(FIELDS), min_probability).select(
        *feature_structs, "probability"
    )
    for system, side, id_col in (
        ("health", "left", "subject_id"),
        ("jail", "right", "mni_no"),
    ):
        ids = (
            people.filter(col("system") == system)
            .select("source_id", struct(*field_names))
            .toDF(id_col, side)
        )
        matches = skew_safe_join(matches, ids, side)
    links = materialize(
        matches.groupBy("subject_id", "mni_no").agg(
            F.max("probability").alias("probability")
        )
    )

    patient = Entity("patients", patient_id())
    subject = Entity("subjects", "mni_no")
    edge = Edge(LINK_SET, patient, subject, columns=["probability"], bidirectional=True)
    with store.load("unlabelled_links") as load:
        load.note(MODEL_METADATA_KEY, asdict(model))
        load.put(WEIGHTS_REPORT, build_weights_report(spark, model))
        load.merge(
            GraphMapping("links", [patient, subject, edge]).apply(links),
            replacing=[LINK_SET],
        )
    return links
