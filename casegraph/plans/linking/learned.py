"""Supervised record linkage of dispatch parties to jail subjects, using clerks' lookups as labels.

Subjects are indexed by several blocking keys, each of which tolerates a different error: a misspelt
surname, a wrong birth year or a missing birth date. Each key yields its candidate subjects and its block size.
A logistic regression model then scores each candidate pair on field agreement and on how selective the key was.
The blocking join carries ids rather than features, and skewed keys are spread over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    day,
    explode,
    expr,
    ifnull,
    isnotnull,
    lit,
    max_by,
    month,
    pmod,
    soundex,
    struct,
    upper,
    when,
    xxhash64,
    year,
)

from casegraph.folders import materialize, materialize_all
from casegraph.functions.dates import database_date, short_us_date, us_date, to_utc_ntz
from casegraph.functions.descriptions import height_inches
from casegraph.functions.names import Name, split_either_order, split_surname_first
from casegraph.functions.numbers import truncated_int
from casegraph.functions.text import clean, piece
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.match_model import (
    Weights,
    comparison_levels,
    fit_folds,
    match_probability,
)
from casegraph.operators.similarity import tiled_join
from casegraph.operators.versions import newest
from casegraph.plans.linking.signatures import UNKNOWN_NAME
from casegraph.session import UsageError
from casegraph.sources.tables import read_table
from casegraph.store import Store

NUM_FOLDS = 5
MIN_SCORE = 0.5
MODEL_METADATA_KEY = "party_link_model"

BLOCKING_KEYS = (
    ("given", "surname"),
    ("given", "surname", "birth_year"),
    ("given", "surname", "birthday"),
    ("given", "surname", "born"),
    ("given", "surname", "born", "height"),
    ("given", "surname", "height", "eyes", "hair"),
    ("given", "born"),
    ("given", "born", "height"),
    ("surname", "born"),
    ("sound", "born"),
)


def _spelling(field: str) -> dict[str, str]:
    return {
        "equal": f"party.{field} = subject.{field}",
        "close": f"levenshtein(party.{field}, subject.{field}, 2) >= 0",
    }


def _agreement_levels(condition: str) -> dict[str, str]:
    return {"equal": condition, "unknown": f"({condition}) IS NULL"}


COMPARISONS = {
    "given": _spelling("given"),
    "surname": {
        "placeholder": f"party.surname = '{UNKNOWN_NAME}'",
        **_spelling("surname"),
    },
    "birth": {
        "equal": "party.born = subject.born",
        "close": "abs(datediff(party.born, subject.born)) <= 31 OR party.birthday = subject.birthday",
        "same_age": "party.born IS NULL AND abs(party.birth_year - subject.birth_year) <= 1",
        "unknown": "party.birth_year + subject.birth_year IS NULL",
    },
    "sex": _agreement_levels("party.sex = subject.sex"),
    "race": _agreement_levels("party.race = subject.race"),
    "colouring": _agreement_levels(
        "party.eyes = subject.eyes AND party.hair = subject.hair"
    ),
    "build": _agreement_levels(
        "abs(party.height - subject.height) <= 1 AND abs(party.weight - subject.weight) <= 20"
    ),
    "ambiguity": {"none": "namesakes = 1", "slight": "namesakes <= 3"},
}


def _with_features(
    df: DataFrame,
    name: Name,
    dob: Column,
    year_from_age: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add the ``description`` feature struct. ``columns`` lists sex, race, eyes, hair, height and weight, in order."""
    *trait_cols, height_col, weight_col = columns
    parsed = df.withColumns(
        {
            "_given": upper(name.given),
            "_surname": upper(piece(name.surname, " ", -1)),
            "_born": dob,
        }
    )
    features = {
        **{field: col(f"_{field}") for field in ("given", "surname", "born")},
        "sound": concat(soundex("_given"), soundex("_surname")),
        "birthday": month("_born") * 100 + day("_born"),
        "birth_year": ifnull(year("_born"), year_from_age).cast("bigint"),
        **{
            trait: upper(clean(column))
            for trait, column in zip(("sex", "race", "eyes", "hair"), trait_cols)
        },
        "height": height_inches(height_col),
        "weight": truncated_int(weight_col).cast("bigint"),
    }
    return with_columns_evaluated_once(
        parsed,
        description=struct(*(value.alias(field) for field, value in features.items())),
    )


def _blocking_key_hashes() -> Column:
    """Return the hashes of the ``BLOCKING_KEYS`` whose fields are all non-null in ``description``."""
    hash_exprs = []
    for key_index, key_fields in enumerate(BLOCKING_KEYS):
        fields = [f"description.{field}" for field in key_fields]
        is_complete = " AND ".join(f"{field} IS NOT NULL" for field in fields)
        hash_exprs.append(
            f"if({is_complete}, xxhash64({key_index}, {', '.join(fields)}), NULL)"
        )
    return expr(f"array_compact(array({', '.join(hash_exprs)}))")


def party_fold() -> Column:
    """Return a party's cross-validation fold, which depends only on its id and never on a label."""
    return pmod(xxhash64("person_row_id"), NUM_FOLDS)


def extract_party_features(persons: DataFrame) -> DataFrame:
    """Return ``person_row_id, label, description`` for the latest version of each party."""
    feature_cols = ["osex", "orace", "eyes", "hair", "height", "weight"]
    latest = newest(
        persons, "snapshot_at", "mni_no", "oname", "dob", "age", *feature_cols
    )
    dob = ifnull(database_date("dob"), short_us_date("dob"))
    year_from_age = year(to_utc_ntz("snapshot_at")) - truncated_int("age").cast(
        "bigint"
    )
    features = _with_features(
        latest, split_either_order("oname"), dob, year_from_age, feature_cols
    )
    return features.select(
        "person_row_id", clean("mni_no").alias("label"), "description"
    )


def extract_booking_features(bookings: DataFrame) -> DataFrame:
    """Return ``row_id, mni_no, description`` for each booking that has a subject id."""
    feature_cols = ["sex", "race", "oeyes", "ohair", "oheight", "oweight"]
    identified = bookings.withColumn("mni_no", clean("mni_no")).filter(
        "mni_no IS NOT NULL"
    )
    features = _with_features(
        identified,
        split_surname_first("jname"),
        us_date("dob"),
        lit(None),
        feature_cols,
    )
    return features.select("row_id", "mni_no", "description")


def build_blocking_index(bookings: DataFrame) -> DataFrame:
    """Return the last ``row_id`` and the ``bookings`` count per blocking ``key`` and subject.

    Subjects with identical features get the same score against any party, and ties go to the one with the most
    bookings. Only that subject is kept, with the group size in ``alike``, so deduplication never changes a prediction.
    """
    subjects = (
        bookings.withColumn("key", explode(_blocking_key_hashes()))
        .groupBy("key", "mni_no")
        .agg(
            count("*").alias("bookings"),
            F.max("row_id").alias("row_id"),
            max_by(xxhash64(col("description").cast("string")), "row_id").alias(
                "looks"
            ),
        )
        .groupBy("key", "looks")
        .agg(
            F.max(struct("bookings", "mni_no", "row_id")).alias("usual"),
            count("*").alias("alike"),
        )
    )
    return subjects.select("key", "usual.row_id", "usual.bookings", "alike")


def generate_candidate_pairs(parties: DataFrame, bookings: DataFrame) -> DataFrame:
    """Pair and compare parties and subjects that share a blocking key. Unmatched parties have a null ``mni_no``."""
    party_keys = parties.select(
        "person_row_id", explode(_blocking_key_hashes()).alias("key")
    ).withColumn("own_key", col("key"))
    pairs = (
        tiled_join(party_keys, build_blocking_index(bookings), "key")
        .repartition("person_row_id")
        .withColumn(
            "namesakes",
            F.sum("alike").over(Window.partitionBy("person_row_id", "own_key")),
        )
        .groupBy("person_row_id", "row_id")
        .agg(F.min("namesakes").alias("namesakes"), F.max("bookings").alias("bookings"))
    )
    with_subjects = skew_safe_join(
        pairs, bookings.withColumnRenamed("description", "subject"), "row_id"
    )
    candidates = parties.withColumnRenamed("description", "party").join(
        with_subjects, "person_row_id", "left"
    )
    return candidates.select(
        "person_row_id", "label", "mni_no", "bookings", *comparison_levels(COMPARISONS)
    )


def train_fold_models(candidates: DataFrame) -> list[Weights]:
    """Train one model per fold on the labelled parties of the other folds."""
    labelled = candidates.filter("label IS NOT NULL AND mni_no IS NOT NULL")
    return fit_folds(
        labelled, COMPARISONS, col("label") == col("mni_no"), party_fold(), NUM_FOLDS
    )


def predict_subjects(candidates: DataFrame, models: Sequence[Weights]) -> DataFrame:
    """Return ``person_row_id, predicted_mni, score, label``: each party's top candidate above ``MIN_SCORE``, if any."""
    scored = candidates.withColumn(
        "score", F.round(match_probability(models, party_fold()), 6)
    )
    likely_match = when(
        isnotnull("mni_no") & (col("score") > MIN_SCORE),
        struct("score", "bookings", "mni_no"),
    )
    best_matches = scored.groupBy("person_row_id", "label").agg(
        F.max(likely_match).alias("best")
    )
    return best_matches.selectExpr(
        "person_row_id", "best.mni_no AS predicted_mni", "best.score", "label"
    )


def evaluate_links(links: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute ``precision`` and ``recall`` of the predicted links on clerk-labelled parties."""
    booked_ids = bookings.select(
        clean("mni_no").alias("label"), lit(True).alias("is_booked")
    ).distinct()
    counts = skew_safe_join(
        links.filter("label IS NOT NULL"), booked_ids, "label", "left"
    ).selectExpr(
        "count(is_booked) AS findable",
        "count(predicted_mni) AS linked",
        "count_if(predicted_mni = label) AS correct",
    )
    return counts.selectExpr(
        "*",
        "try_divide(correct, linked) AS precision",
        "try_divide(correct, findable) AS recall",
    )


def link_dispatch_jail_learned(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict the matching jail subject, if any, for each dispatch party, using clerks' lookups as labels.

    Parties are assigned to folds by id and each is scored by a model trained without its fold's labels, so
    the precision and recall in ``report.party_links`` are out-of-fold metrics. The models are saved in the
    store and reused by later loads when ``retrain`` is false.
    """
    store = Store(spark, store_dir)
    bookings = read_table(spark, source_dir, "jail_bookings")
    saved_models = store.snapshot().notes.get(MODEL_METADATA_KEY)
    if not retrain and not saved_models:
        raise UsageError("the store holds no model yet; run with retrain first")
    parties = extract_party_features(read_table(spark, source_dir, "dispatch_persons"))
    candidates = materialize(
        generate_candidate_pairs(
            *materialize_all(parties, extract_booking_features(bookings))
        )
    )
    models = train_fold_models(candidates) if retrain else saved_models

    with store.load("party_links") as load:
        load.note(MODEL_METADATA_KEY, models)
        load.put("party_links", predict_subjects(candidates, models))
        links = load.preview().read("party_links")
        load.put("report.party_links", evaluate_links(links, bookings))
    return links.drop("label")
