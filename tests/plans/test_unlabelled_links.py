"""All person records in these tests are synthetic."""

import math
import random
import string
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from casegraph.operators.fellegi_sunter import (
    INITIAL_M_PROBABILITIES,
    RARITY_STEPS,
    ComparisonField,
    fit_link_model,
    with_rarities,
)
from casegraph.plans.linking.unlabelled import (
    FIELDS,
    LINK_SET,
    MODEL_METADATA_KEY,
    WEIGHTS_REPORT,
    CandidatePairs,
    link_health_jail_unlabelled,
)
from casegraph.session import UsageError
from casegraph.sources.literals import literal_table
from tests.support.expected import SQL_STATEMENTS, expected_rows
from tests.support.tables import collect_sorted


def reference_em(left, right):
    """Fit the Fellegi-Sunter model with pure-Python EM over all record pairs.

    Each record has three numeric fields. Only the first gets a term frequency adjustment.
    """
    counts = Counter(record[0] for record in left + right if record[0] is not None)
    mean_frequency = sum(count**2 for count in counts.values()) / counts.total()
    pairs = []
    for left_record, right_record in product(left, right):
        levels = [
            None if None in values else min(abs(values[0] - values[1]), 2)
            for values in zip(left_record, right_record)
        ]
        rarity = (
            math.log(
                mean_frequency / max(counts[left_record[0]], counts[right_record[0]])
            )
            if levels[0] in (0, 1)
            else 0
        )
        pairs.append((levels, round(rarity * RARITY_STEPS) / RARITY_STEPS))

    def estimate_level_probabilities(weights, field, pseudocounts):
        totals = list(pseudocounts)
        for (levels, _), weight in zip(pairs, weights):
            if levels[field] is not None:
                totals[levels[field]] += weight
        return [total / sum(totals) for total in totals]

    prior, m, u = 0.01, [INITIAL_M_PROBABILITIES] * 3, [(0.1, 0.1, 0.8)] * 3
    for _ in range(250):
        odds = (
            prior
            / (1 - prior)
            * math.exp(rarity)
            * math.prod(
                m[field][level] / u[field][level]
                for field, level in enumerate(levels)
                if level is not None
            )
            for levels, rarity in pairs
        )
        posteriors = [ratio / (1 + ratio) for ratio in odds]
        prior = (sum(posteriors) + 1) / (len(pairs) + 2)
        m = [
            estimate_level_probabilities(posteriors, field, INITIAL_M_PROBABILITIES)
            for field in range(3)
        ]
        u = [
            estimate_level_probabilities([1 - p for p in posteriors], field, (1, 1, 1))
            for field in range(3)
        ]
    return prior, m, u, posteriors


def test_fit_matches_reference_em_over_all_pairs(spark):
    rng = random.Random(1)
    people = [
        (int(rng.expovariate(0.08)), rng.randrange(60), rng.randrange(60))
        for _ in range(55)
    ]
    left = people[:40]
    right = [
        tuple(rng.choice([value] * 12 + [value + 1, None]) for value in person)
        for person in people[15:]
    ]
    fields = [
        ComparisonField(name, lambda x, y: F.abs(x - y) == 1, name == "a")
        for name in "abc"
    ]
    input_rows = [
        (side, index, *record)
        for side, rows in enumerate((left, right))
        for index, record in enumerate(rows)
    ]
    records_df = with_rarities(
        literal_table(spark, input_rows, "side int, at int, a int, b int, c int"),
        fields,
    )
    left_df = records_df.filter("side = 0")
    right_df = records_df.filter("side = 1")
    pairs_df = left_df.selectExpr("struct(*) AS left").crossJoin(
        right_df.selectExpr("struct(*) AS right")
    )

    model, (prior, m, u, posteriors) = fit_link_model(
        left_df, right_df, pairs_df, fields, partners=40
    ), reference_em(left, right)
    assert model.converged and model.prior == pytest.approx(prior, rel=1e-5)
    assert sum((*model.m.values(), *model.u.values()), []) == pytest.approx(
        sum(m + u, []), rel=1e-5
    )
    scored = collect_sorted(pairs_df, "left.at", "right.at", model.probability(fields))
    assert [row[2] for row in scored] == pytest.approx(posteriors, abs=1e-5)


def test_aggregated_same_name_pairs_give_same_model_and_links_as_full_enumeration(
    spark,
):
    rng = random.Random(3)

    def make_person(index):
        name = (
            ("JOHN", "SMITH")
            if index % 3 == 0
            else (rng.choice([*"ABCDEFG", None]), f"S{index**3}")
        )
        return (
            *name,
            date(1950, 1, 1) + timedelta(rng.randrange(20_000)),
            rng.choice(["F", "M", None]),
        )

    def perturb_birth_date(given, surname, birth_date, sex):
        swapped = (
            birth_date.replace(month=birth_date.day, day=birth_date.month)
            if birth_date.day <= 12
            else birth_date
        )
        noisy_dates = [
            None,
            swapped,
            *(birth_date + timedelta(days) for days in (-366, -31, 32, 365, 4000)),
        ]
        return given, surname, rng.choice([birth_date] * 10 + noisy_dates), sex

    people = list(map(make_person, range(600)))
    rows = {("health", *person) for person in people[:450]} | {
        ("jail", *perturb_birth_date(*person)) for person in people[150:]
    }
    schema = "system string, given string, surname string, birth_date date, sex string"
    records_df = with_rarities(literal_table(spark, rows, schema), FIELDS)
    left_df, right_df = (
        records_df.filter(col("system") == system).drop("system")
        for system in ("health", "jail")
    )
    all_pairs_df = left_df.selectExpr("struct(*) AS left").crossJoin(
        right_df.selectExpr("struct(*) AS right")
    )
    blocked_pairs_df = all_pairs_df.filter(
        """left.given = right.given AND left.surname = right.surname OR left.birth_date = right.birth_date AND (
               left.given = right.given OR left.surname = right.surname
               OR left(left.given, 1) = left(right.given, 1) AND left(left.surname, 1) = left(right.surname, 1))"""
    )

    candidates = CandidatePairs(left_df, right_df)
    model = fit_link_model(left_df, right_df, blocked_pairs_df, FIELDS)
    assert fit_link_model(left_df, right_df, candidates.counted(), FIELDS) == model
    probability = model.probability(FIELDS)
    matches = set(candidates.likely(probability, 0.5).collect())
    assert matches == set(
        blocked_pairs_df.select("*", probability).filter(probability >= 0.5).collect()
    )
    assert candidates.listed.count() < blocked_pairs_df.count() / 20 and any(
        not row.right.birth_date for row in matches
    )


def write_source_tables(source, patients, subjects):
    source.table(
        "health_visits",
        [
            {
                "subject_id": person_id,
                "firstname": given,
                "lastname": surname,
                "birthdate": birth_date and str(birth_date),
            }
            for person_id, (given, surname, birth_date) in patients.items()
        ],
    )
    source.table(
        "jail_bookings",
        [
            {
                "mni_no": person_id,
                "jname": f"{surname}, {given}",
                "dob": birth_date and f"{birth_date:%m/%d/%Y}",
            }
            for person_id, (given, surname, birth_date) in subjects.items()
        ],
    )


def test_finds_true_links_and_reuses_model_in_later_loads(spark, source, store):
    rng = random.Random(2)

    def make_name():
        return "".join(rng.choices(string.ascii_uppercase, k=7))

    given_names = [make_name() for _ in range(80)]
    surnames = [make_name() for _ in range(900)] + ["COMMON"] * 100

    def make_person(surname=None):
        name = rng.choice(given_names), surname or rng.choice(surnames)
        return *name, date(1950, 1, 1) + timedelta(rng.randrange(20_000))

    def perturb_person(given, surname, birth_date):
        noisy_records = [
            (given, make_name(), birth_date),
            (given[1:], surname, birth_date),
            (given, surname, birth_date + timedelta(365)),
        ]
        return rng.choice(
            [
                *[(given, surname, birth_date)] * 12,
                *noisy_records,
                (given, surname, None),
            ]
        )

    shared = {f"both{index}": make_person() for index in range(300)}
    exact_matches = {
        "rare": ("JO", "SELDOM", date(1940, 1, 1)),
        "common": ("JO", "COMMON", date(1945, 1, 1)),
    }
    skipped = {"unknown": ("X", "UNKNOWN", date(1970, 1, 1)), " ": make_person()}
    patients = {f"patient{index}": make_person() for index in range(700)} | shared
    subjects = {f"subject{index}": make_person() for index in range(700)}
    subjects |= {
        person_id: perturb_person(*person) for person_id, person in shared.items()
    }
    write_source_tables(
        source, patients | exact_matches | skipped, subjects | exact_matches | skipped
    )

    location = store.folder.location
    with pytest.raises(UsageError, match="no model"):
        link_health_jail_unlabelled(spark, source.path, location, retrain=False)
    links = {
        row[:2]: row[2]
        for row in link_health_jail_unlabelled(spark, source.path, location).collect()
    }
    true_links = {(person_id, person_id) for person_id in shared | exact_matches}
    assert (
        len(true_links - set(links)) <= 3
        and len(set(links) - true_links) <= 3
        and ("unknown", "unknown") not in links
    )
    assert (
        1
        >= links["rare", "rare"]
        > links["common", "common"]
        >= 0.5
        <= min(links.values())
    )
    assert store.graph(LINK_SET).filter("property = 'probability'").count() == len(
        links
    )
    weights_df = store.read(WEIGHTS_REPORT).filter(
        "field = 'surname' AND level != 'close'"
    )
    weight_signs = collect_sorted(weights_df, "level", col("bits") > 0, "converged")
    assert weight_signs == [("different", False, True), ("equal", True, True)]

    model = store.snapshot().notes[MODEL_METADATA_KEY]
    write_source_tables(source, exact_matches, {"rare": exact_matches["rare"]})
    assert collect_sorted(
        link_health_jail_unlabelled(spark, source.path, location, retrain=False),
        "mni_no",
    ) == [("rare",)]
    assert store.snapshot().notes[MODEL_METADATA_KEY] == model


def test_sample_links_cover_and_extend_rule_based_links(spark, sample_tables):
    links = {
        row[:2] for row in link_health_jail_unlabelled(spark, sample_tables).collect()
    }
    rule_links = {
        row[:2]: row[3]
        for row in expected_rows(sample_tables, "link_health_jail_fuzzy")
    }
    fields_by_id = {}
    person_sql = (
        f"SELECT id, born, given, surname FROM ({SQL_STATEMENTS['person_rows']})"
    )
    for person_id, *values in expected_rows(sample_tables, person_sql):
        fields_by_id.setdefault(person_id, set()).update(
            field for field in enumerate(values) if field[1]
        )
    matching_fields = [
        {index for index, _ in fields_by_id[patient] & fields_by_id[subject]}
        for patient, subject in links
    ]

    same_birth_date_linked = [
        pair in links for pair, day_gap in rule_links.items() if day_gap == 0
    ]
    assert sum(same_birth_date_linked) >= 0.95 * len(same_birth_date_linked) and len(
        links - set(rule_links)
    ) >= 0.02 * len(links)
    assert sum(0 in indices for indices in matching_fields) >= 0.85 * len(links)
    assert sum(len(indices) >= 2 for indices in matching_fields) >= 0.9 * len(links)


def test_empty_tables_produce_no_links(spark, source):
    assert link_health_jail_unlabelled(spark, source.path).collect() == []
