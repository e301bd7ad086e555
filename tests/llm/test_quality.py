import numpy as np
import pytest

from casegraph.llm.byte_network import (
    ECHO_BYTES,
    ECHO_REACH,
    KERNEL_SIZE,
    HALF_BYTES,
    PADDING_ID,
    ByteNetwork,
    Texts,
)
from casegraph.llm.quality import fit_quality_model, score_quality
from casegraph.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    count_held_out_outcomes,
    make_random_words,
    labels,
    make_random_text,
)
from tests.support.tables import collect_sorted


def random_network():
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )


def reference_predict(network, text):
    def input_features(pos):
        ngram = text[pos : pos + ECHO_BYTES]
        previous_ngrams = (
            text[start : start + ECHO_BYTES]
            for start in range(max(0, pos - ECHO_REACH), pos)
        )
        is_repeat = len(ngram) == ECHO_BYTES and ngram in previous_ngrams
        return [
            *network.embedding[text[pos] if pos < len(text) else PADDING_ID],
            2 * is_repeat,
        ]

    def convolve(pos):
        window = [
            value
            for offset in range(KERNEL_SIZE)
            for value in input_features(pos + offset)
        ]
        return [np.dot(window, weights) for weights in network.filters.T]

    window_logits = []
    for start in range(0, max(1, len(text) - HALF_BYTES), HALF_BYTES):
        pooled = [
            max(channel)
            for channel in zip(*map(convolve, range(start, start + 2 * HALF_BYTES)))
        ]
        hidden = [
            max(0, np.dot(pooled, unit) + bias)
            for unit, bias in zip(network.hidden.T, network.hidden_bias)
        ]
        window_logits.append(np.dot(hidden, network.output))
    return 1 / (1 + np.exp(-np.mean(window_logits) - network.output_bias[0]))


def test_scores_match_reference_implementation():
    network = random_network()
    long_text = (
        make_random_text(300) + " né là 😀" * 9 + make_random_text(250, 1)
    ).encode()
    texts = [
        b"",
        b"a",
        b"aaaaaaa",
        b"again " * 30,
        *(long_text[:size] for size in (32, 64, 65, 96, 97)),
        long_text,
    ]
    expected = [reference_predict(network, text) for text in texts]
    assert network.probabilities(Texts.of(texts)) == pytest.approx(expected, rel=1e-9)


def test_gradients_match_finite_differences():
    network = random_network()
    y_true = np.array([1, 0])
    texts = Texts.of([make_random_text(8).encode()[:60], b"again again again again"])
    gradients = network.gradients(
        texts.windows(np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])), y_true
    )

    def loss():
        return -np.log(np.abs(1 - y_true - network.probabilities(texts))).mean()

    for weights, gradient in zip(network, gradients):
        for idx in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = loss()
            weights.flat[idx] += 1e-6
            assert (loss() - base_loss) / 1e-6 == pytest.approx(
                gradient.flat[idx], rel=1e-3
            )


def test_score_uses_entire_text_and_is_independent_of_batch():
    network = random_network()
    text = make_random_text(3000).encode()
    perturbed_texts = [
        text[:pos] + b"\xff" + text[pos + 1 :]
        for pos in (0, 31, 32, 3072, 3073, len(text) - 1)
    ]
    scores = network.probabilities(Texts.of([text, *perturbed_texts, b"", text]))
    assert np.abs(scores[1:-1] - scores[0]).min() > 1e-9
    assert (
        scores[0]
        == pytest.approx(scores[-1], abs=1e-12)
        == network.probabilities(Texts.of([text]))[0]
    )


def test_classifies_held_out_documents(spark, sample_tables):
    confusion = count_held_out_outcomes(
        spark, quality_scores(spark, sample_tables), sample_tables, "quality"
    )
    assert (
        confusion[0, 0] >= 12 * confusion[0, 1]
        and confusion[1, 1] >= 50 * confusion[1, 0]
        and confusion[0, 0]
    )


def test_model_fit_on_small_sample_is_partition_independent_and_scores_edge_cases(
    spark,
):
    repetitive_rows = [
        (100 + seed, f"{word} " * 40) for seed, word in enumerate(make_random_words(40))
    ]
    rows = [
        *((10 + seed, make_random_text(40, seed)) for seed in range(40)),
        *repetitive_rows,
        *EDGE_CASE_ROWS,
    ]
    corpus_df = documents(spark, rows, "label", "draw", "score")
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < 100)) for doc_id, _ in rows if doc_id and doc_id % 2],
    )
    network, refit_network = (
        fit_quality_model(df, labels_df, max_texts=30, steps=120)
        for df in (corpus_df, corpus_df.repartition(5))
    )
    assert all(map(np.array_equal, network, refit_network))
    scored_rows = collect_sorted(score_quality(corpus_df, network), "doc_id", "score")
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all(
        (score >= 0.5) == (doc_id < 100)
        for doc_id, score in scored_rows
        if (doc_id or 0) >= 10
    )


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, None)], 0.5)]
)
def test_score_is_constant_when_a_class_is_missing(spark, given, score):
    corpus_df = documents(spark, ["one", "two", None])
    assert (
        collect_sorted(
            score_quality(
                corpus_df, fit_quality_model(corpus_df, labels(spark, given))
            ),
            "score",
        )
        == [(score,)] * 3
    )


def test_empty_input_returns_no_scores(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, labels(spark, [(0, 1)]))
        ).collect()
        == []
    )
