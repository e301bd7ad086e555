"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product
from math import prod

import pytest

from casegraph.llm.abuse_grammar import (
    WORD_CLASSES,
    CUE_WEIGHTS,
    AbuseGrammar,
    build_cascade,
    build_clause_transducer,
)
from casegraph.llm.queries import toxicity_scores
from casegraph.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from casegraph.llm.transducers import Transducer
from casegraph.session import UsageError
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    count_held_out_outcomes,
    make_random_words,
    labels,
    make_random_text,
)
from tests.support.tables import physical_plan, collect_sorted


def random_transducer(rng):
    arcs = {
        (state, symbol): [
            (rng.choice("ab"), rng.uniform(0.1, 2), rng.randrange(3)) for _ in range(2)
        ]
        for state, symbol in product(range(3), "ab")
    }
    return Transducer.from_rule(
        "ab", 0, lambda *key: arcs[key], lambda state: (str(state),) if state else None
    )


def paths(transducer, symbols, state=0):
    """Return ``(output_symbols, weight, cues)`` for every accepting path."""
    if not symbols:
        return (
            [((), 1.0, transducer.finals[state])] if state in transducer.finals else []
        )
    return [
        ((output_symbol, *suffix), weight * suffix_weight, cues)
        for output_symbol, weight, next_state in transducer.arcs[state][symbols[0]]
        for suffix, suffix_weight, cues in paths(transducer, symbols[1:], next_state)
    ]


def brute_force_cue_weights(transducers, words):
    """Sum weights by cue sequence over all word readings and all paths through the transducer cascade."""
    candidates = [
        ([symbol for symbol, _ in reading], prod(weight for _, weight in reading), ())
        for reading in product(*words)
    ]
    for transducer in transducers:
        candidates = [
            (output_symbols, weight * path_weight, cues + path_cues)
            for symbols, weight, cues in candidates
            for output_symbols, path_weight, path_cues in paths(transducer, symbols)
        ]
    return sum((Counter({cues: weight}) for _, weight, cues in candidates), Counter())


@pytest.mark.parametrize("seed", range(5))
def test_composed_transducer_weights_match_sequential_application(seed):
    first, second = (
        random_transducer(random.Random(seed + offset)) for offset in (0, 100)
    )
    for symbols in product("ab", repeat=4):
        words = [[(symbol, 1.0)] for symbol in symbols]
        assert first.compose(second).weights_by_cues(words) == pytest.approx(
            brute_force_cue_weights([first, second], words)
        )


@pytest.fixture(scope="module")
def grammar():
    return AbuseGrammar(build_clause_transducer(), {"grumpf": 0.8, "blorg*": 0.5})


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a stupid bug.", [1]),
        ("You’re an IDIOT!", [3]),
        ("You pathetic, worthless clown", [9]),
        ("You are a complete idiot", [4.5]),
        ("He is an idiot. I am an idiot.", [1.5, 0.3]),
        ("You are not an idiot.", [0.3]),
        ("No, you are an idiot", [3]),
        ("She said you are an idiot.", [0.6]),
        ("I said you are an idiot.", [3]),
        ('The note read "Go. You are an idiot." Stupid note.', [0.6, 1]),
        ('An open " mark\nYou idiot', [3]),
        ("You are not stupid but you are a clown", [0.3, 3]),
        ("I will kill you.", [3]),
        ("We will beat them on Sunday", [0.375]),
        ("Kill yourself", [1.5]),
        ("I will never hurt you.", [0.3]),
        ("I will kill the stalled process.", []),
        ("You are kind. The trash is full.", [1]),
        ("you grumpf", [2.4]),
        ("you blorgling, grumpfs", [1.5]),
        ("idiot " * 1000, [1000]),
    ],
    ids=lambda value: str(value)[:40],
)
def test_clause_weight_depends_on_context(grammar, text, weights):
    assert [clause.weight for clause in grammar.match(text)[1]] == pytest.approx(
        weights
    )


def test_scores_match_brute_force_path_enumeration(spark, grammar):
    rng = random.Random(0)
    transducers = build_cascade(CUE_WEIGHTS)
    vocabulary = [
        "grumpf",
        "blorgs",
        "x",
        "y",
        *(words.split()[0] for words in WORD_CLASSES.values()),
    ]
    texts = [
        [rng.choices(vocabulary, k=rng.randint(1, 9)) for _ in range(2)]
        for _ in range(300)
    ]
    model = ToxicityModel({"grumpf": 0.8, "blorg*": 0.5}, coefficients=(0.0, 1.0, 0.0))
    scored_df = score_toxicity(
        documents(spark, ["\n".join(map(" ".join, lines)) for lines in texts]), model
    )
    totals = [
        sum(
            brute_force_cue_weights(transducers, map(grammar.readings, line)).total()
            for line in lines
        )
        for lines in texts
    ]
    expected = [
        (doc_id, pytest.approx((1 + total) / (2 + total)))
        for doc_id, total in enumerate(totals)
    ]
    assert (
        collect_sorted(scored_df, "doc_id", "score") == expected
        and len(set(totals)) > 50
    )


def generate_labelled_clauses(count, reports_are_toxic):
    """Generate single-clause texts and labels, with each abusive word about equally common in both classes."""
    rng = random.Random(1)
    insults = ["idiot", "clown", "moron", "loser"]
    label_by_template = {
        "you are a {}": 1,
        "no, you are a {}": 1,
        "I said you are a {}": 1,
        "I will hurt you": 1,
        "you are not a {}": 0,
        "I am such a {}": 0,
        "I will never hurt you": 0,
        "Al said you are a {}": int(reports_are_toxic),
    }
    templates = rng.choices(list(label_by_template), k=count)
    texts = [
        f"{make_random_text(8, seed)}. {template.format(rng.choice(insults))}."
        for seed, template in enumerate(templates)
    ]
    return texts, [label_by_template[template] for template in templates]


@pytest.mark.parametrize("reports_are_toxic", [False, True])
def test_learned_cue_weights_outperform_word_count_baseline(spark, reports_are_toxic):
    texts, y_true = generate_labelled_clauses(600, reports_are_toxic)
    corpus_df = documents(spark, texts)
    model = fit_toxicity_model(
        corpus_df, labels(spark, list(enumerate(y_true[:400]))), max_fit_rows=300
    )

    def accuracy(candidate_model):
        scores = collect_sorted(
            score_toxicity(corpus_df.filter("doc_id >= 400"), candidate_model),
            "doc_id",
            "score",
        )
        return sum((score >= 0.5) == y_true[doc_id] for doc_id, score in scores) / len(
            scores
        )

    word_label_counts = Counter(
        (text.split()[-1], label) for text, label in zip(texts[400:], y_true[400:])
    )
    baseline_accuracy = (
        sum(
            max(word_label_counts[word, 0], word_label_counts[word, 1])
            for word in {word for word, _ in word_label_counts}
        )
        / 200
    )
    assert accuracy(model) == 1 and baseline_accuracy < 0.75
    assert accuracy(replace(model, cue_weights=dict.fromkeys(CUE_WEIGHTS, 1.0))) < 0.75
    assert (model.cue_weights["reported"] > 0.5) == reports_are_toxic


def test_classifies_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, input_dir)
    assert physical_plan(scored_df).count("EvalPython") == 1
    confusion = count_held_out_outcomes(spark, scored_df, input_dir, "toxic")
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 19 * confusion[0, 1]
        and confusion[1, 1]
    )


def test_learns_insults_but_ignores_rare_words_in_toxic_near_duplicates(cluster_like):
    rng = random.Random(0)
    vocabulary = make_random_words(300)

    def make_text(*words):
        return " ".join(
            rng.sample([*rng.choices(vocabulary, k=40), *words], 40 + len(words))
        )

    duplicated_text = make_text("grumpf", "bystander")
    toxic_texts = [
        *(make_text("grumpf") for _ in range(12)),
        *(f"{duplicated_text} {word}" for word in vocabulary[:20]),
    ]
    corpus_df = documents(
        cluster_like,
        [*toxic_texts, *(make_text() for _ in range(300)), *EDGE_CASE_ROWS[-3:]],
        "label",
        "word",
    )
    labels_df = labels(
        cluster_like, [(doc_id, int(doc_id < 32)) for doc_id in range(332)]
    )
    model = fit_toxicity_model(corpus_df, labels_df)
    assert set(model.insults) == {"grumpf", "grump*", "grumpf*"}
    scored_df = score_toxicity(
        documents(
            cluster_like,
            [make_text("grumpf"), make_text("bystander"), make_text("grumpfen")],
        ),
        model,
    )
    assert collect_sorted(scored_df.selectExpr("doc_id", "score >= 0.5")) == [
        (0, True),
        (1, False),
        (2, True),
    ]
    with pytest.raises(UsageError, match="3 words and stems look like insults"):
        fit_toxicity_model(corpus_df, labels_df, max_insults=1)


def test_scores_edge_case_rows_independently_without_truncation(spark):
    long_text = make_random_text(30_000) + ". You idiot"
    scored_df = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, (9, long_text)], "score", "clauses")
    )
    assert scored_df.filter(
        "score BETWEEN 0 AND 0.1 AND size(clauses) = 0"
    ).count() == len(EDGE_CASE_ROWS)
    expected_clause = (
        len(long_text) - 9,
        len(long_text),
        3.0,
        ["insult", "at the reader"],
    )
    assert collect_sorted(scored_df.filter("score > 0.9"), "doc_id", "clauses") == [
        (9, [expected_clause])
    ]


def test_empty_input_returns_default_model_and_no_scores(spark):
    empty_df = documents(spark, [])
    assert (
        fit_toxicity_model(empty_df, labels(spark, [])) == ToxicityModel()
        and score_toxicity(empty_df).collect() == []
    )
