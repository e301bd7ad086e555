"""Score document toxicity from the abusive clauses matched by a weighted grammar.

Three things are learned from labels: additional insults, the grammar's cue weights, and the mapping from total
clause weight to a probability. The last two are fitted by matching each labelled document against a leave-one-out
lexicon, so the model is calibrated to the lexicon's performance on unseen documents even with few labels.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    lit,
    log1p,
    when,
    xxhash64,
)

from casegraph.folders import materialize
from casegraph.llm.abuse_grammar import (
    CUE_WEIGHTS,
    AbuseGrammar,
    build_clause_transducer,
    get_lexicon_entries,
    words_of,
)
from casegraph.llm.batches import (
    select_id_and_text,
    map_batches,
    cache_per_worker,
    make_record_udf,
    to_string_list,
    make_text_udf,
    split_text_batches,
    sanitize_text,
)
from casegraph.llm.keys import prefilter
from casegraph.llm.labels import join_labels
from casegraph.session import UsageError

INSULT_PRECISION = 0.95  # Fraction of documents containing an insult that are toxic
EXPECTED_INSULTS = 100  # Prior on the number of insults in a corpus's vocabulary
MIN_STRENGTH = 0.25
TYPICAL_WORDS = 300
# L2 regularization strengths, towards the default coefficients and the log of the default cue weights respectively.
COEFFICIENT_PULL, CUE_PULL = 0.5, 2.0

_CLAUSE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "weight": pa.float64(),
        "cues": pa.list_(pa.string()),
    }
)
_MATCHES_TYPE = pa.struct({"n_words": pa.int64(), "clauses": pa.list_(_CLAUSE_TYPE)})
_ENTRY_COUNTS_SCHEMA = pa.schema(
    {"entry": pa.string(), "clean": pa.int64(), "toxic": pa.int64()}
)
_ENTRY_CONTEXTS_SCHEMA = pa.schema(
    {"entry": pa.string(), "before": pa.string(), "after": pa.string()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: extra ``insults`` for the grammar, its ``cue_weights``, and the logistic ``coefficients``.

    The coefficients are for the intercept, log total clause weight and log length. The defaults work without labels.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    cue_weights: Mapping[str, float] = field(default_factory=CUE_WEIGHTS.copy)
    coefficients: tuple[float, float, float] = (-4.0, 5.0, 0.0)


class _LeaveOneOutLexicons(NamedTuple):
    """Insult lexicons learned by holding out, for each entry, one clean document using it, one toxic one, or none."""

    without_clean: dict[str, float]
    without_toxic: dict[str, float]
    whole: dict[str, float]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_insults: int = 100_000,
    max_fit_rows: int = 200_000,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels`` (``doc_id, label``). Return the default model if there are none.

    Insults are counted over all labelled documents. The lexicon is sent to every executor, so exceeding
    ``max_insults`` raises an error rather than truncating it. The weights, about a dozen, are fitted on a
    deterministic sample of up to roughly ``max_fit_rows`` rows.
    """
    labelled_df = materialize(join_labels(select_id_and_text(documents), labels))
    n_labelled, toxic_rate = labelled_df.agg(count("*"), avg("label")).first()
    if not n_labelled:
        return ToxicityModel()
    lexicons = _learn_insults(labelled_df, toxic_rate, max_insults)

    def build_unweighted_grammars(
        lexicons_by_label: tuple[dict, dict],
    ) -> list[AbuseGrammar]:
        transducer = build_clause_transducer(dict.fromkeys(CUE_WEIGHTS, 1.0))
        return [AbuseGrammar(transducer, insults) for insults in lexicons_by_label]

    def match_batch(texts: pa.Array, batch_labels: pa.Array) -> pa.Array:
        pairs = zip(to_string_list(texts), batch_labels.to_pylist())
        return pa.array(
            [get_grammars()[label].match(text) for text, label in pairs], _MATCHES_TYPE
        )

    get_grammars = cache_per_worker(
        documents.sparkSession, lexicons[:2], build_unweighted_grammars
    )
    sample_df = labelled_df.filter(
        F.abs(xxhash64("doc_id") / 2.0**63) <= max_fit_rows / n_labelled
    )
    matched_df = sample_df.select(
        "label",
        make_record_udf(match_batch, _MATCHES_TYPE)(col("text"), col("label")).alias(
            "found"
        ),
    )
    cue_totals_sql = "cues -> struct(cues, aggregate(found.clauses, 0D, (sum, it) -> sum + if(it.cues = cues, it.weight, 0)))"
    features_df = matched_df.selectExpr(
        "label",
        "found.n_words",
        f"transform(array_distinct(found.clauses.cues), {cue_totals_sql})",
    )
    return ToxicityModel(
        lexicons.whole,
        *_fit_weights(
            *(column.combine_chunks() for column in features_df.toArrow().columns)
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its ``clauses`` (``start, end, weight, cues``).

    Rows are scored independently with no shuffle, so ids and duplicates have no effect and empty input gives empty
    output. Null or empty text has no clauses. Text of any length is scanned in full, in linear time. Other columns
    are preserved unless they share a name with an output column.
    """

    def build_grammar(toxicity_model: ToxicityModel) -> AbuseGrammar:
        return AbuseGrammar(
            build_clause_transducer(toxicity_model.cue_weights), toxicity_model.insults
        )

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(get_grammar().match, to_string_list(texts))), _MATCHES_TYPE
        )

    get_grammar = cache_per_worker(documents.sparkSession, model, build_grammar)
    matches = make_text_udf(match_batch, _MATCHES_TYPE)(sanitize_text())
    total_weight = aggregate(
        matches["clauses"]["weight"], lit(0.0), lambda acc, x: acc + x
    )
    features = (1.0, log1p(total_weight), log1p(matches["n_words"] / TYPICAL_WORDS))
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, features)
    )
    return documents.withColumns(
        {"score": _sigmoid(logit), "clauses": matches["clauses"]}
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _learn_insults(
    labelled_df: DataFrame, toxic_rate: float, max_insults: int
) -> _LeaveOneOutLexicons:
    """Return the words and stems with a high posterior probability of being insults rather than label-independent.

    The first pass counts document frequencies. Near-duplicates of one toxic text would make all its rare words look
    like insults, so a second pass recounts the remaining candidates using only occurrences in distinct contexts.
    """
    if not 0 < toxic_rate < INSULT_PRECISION:
        return _LeaveOneOutLexicons({}, {}, {})
    counts_df = map_batches(labelled_df, _count_entries, _ENTRY_COUNTS_SCHEMA).groupBy(
        "entry"
    )
    counts_df = counts_df.agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    counts_df = materialize(counts_df.filter("clean + toxic > 1"))
    prior_log_odds = math.log(
        EXPECTED_INSULTS / (counts_df.count() + 10 * EXPECTED_INSULTS)
    )
    toxic_log_ratio = math.log(INSULT_PRECISION / toxic_rate)
    clean_log_ratio = math.log((1 - INSULT_PRECISION) / (1 - toxic_rate))

    def compute_strength(n_clean: Column, n_toxic: Column) -> Column:
        posterior = _sigmoid(
            prior_log_odds + n_toxic * toxic_log_ratio + n_clean * clean_log_ratio
        )
        return when((n_toxic > 1) & (posterior >= MIN_STRENGTH), posterior)

    n_clean, n_toxic = col("clean"), col("toxic")
    strengths = [
        compute_strength(greatest(n_clean - 1, lit(0)), n_toxic),
        compute_strength(n_clean, n_toxic - 1),
        compute_strength(n_clean, n_toxic),
    ]
    candidates_df = counts_df.filter(strengths[0].isNotNull()).drop("toxic")
    contexts_df = prefilter(
        map_batches(
            labelled_df.filter("label = 1"),
            _extract_first_occurrences,
            _ENTRY_CONTEXTS_SCHEMA,
        ),
        candidates_df,
        "entry",
    )
    deduplicated_df = contexts_df.groupBy("entry", "before").agg(
        F.min(xxhash64("after")).alias("after")
    )
    recounted_df = (
        deduplicated_df.groupBy("entry")
        .agg(count_distinct("after").alias("toxic"))
        .join(candidates_df, "entry")
    )
    insults_df = materialize(
        recounted_df.filter(strengths[0].isNotNull()).select(
            "entry", array(*strengths).alias("all")
        )
    )
    if (n_insults := insults_df.count()) > max_insults:
        raise UsageError(
            f"{n_insults} words and stems look like insults; check the labels, or raise max_insults"
        )
    rows = insults_df.collect()
    return _LeaveOneOutLexicons(
        *(
            {entry: values[i] for entry, values in rows if values[i]}
            for i in range(len(strengths))
        )
    )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_text_batches(batches):
        clean, toxic = doc_counts_by_label = Counter(), Counter()
        for text, label in zip(
            to_string_list(batch["text"]), batch["label"].to_pylist()
        ):
            doc_counts_by_label[label].update(get_lexicon_entries(set(words_of(text))))
        yield {
            "entry": list(clean),
            "clean": list(clean.values()),
            "toxic": np.zeros(len(clean), np.int64),
        }
        yield {
            "entry": list(toxic),
            "clean": np.zeros(len(toxic), np.int64),
            "toxic": list(toxic.values()),
        }


def _extract_first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the first occurrence of each word and stem in each text, with two words of context on either side."""
    for batch in split_text_batches(batches, 1 << 20):
        contexts = {name: [] for name in _ENTRY_CONTEXTS_SCHEMA.names}
        for words in map(words_of, to_string_list(batch["text"])):
            first_indices = sorted(
                dict(zip(reversed(words), reversed(range(len(words))))).values(),
                reverse=True,
            )
            for entry, i in {
                entry: i
                for i in first_indices
                for entry in get_lexicon_entries([words[i]])
            }.items():
                contexts["entry"].append(entry)
                contexts["before"].append(" ".join(words[max(i - 2, 0) : i]))
                contexts["after"].append(" ".join(words[i + 1 : i + 3]))
        yield contexts


def _fit_weights(
    labels: pa.Array, n_words: pa.Array, cue_totals: pa.ListArray
) -> tuple[dict, tuple[float, ...]]:
    """Compute MAP estimates of the cue weights and coefficients by damped Gauss-Newton, starting from the defaults.

    ``cue_totals`` holds each document's total unweighted clause strength for each combination of cues.
    """
    doc_indices, (cues, strengths) = (
        cue_totals.value_parent_indices().to_numpy(),
        cue_totals.flatten().flatten(),
    )
    has_cue = np.zeros((len(cues), len(CUE_WEIGHTS)))
    has_cue[
        cues.value_parent_indices(),
        pc.index_in(cues.flatten(), pa.array(list(CUE_WEIGHTS))),
    ] = 1
    labels, strengths, log_length = (
        labels.to_numpy(),
        strengths.to_numpy(),
        np.log1p(n_words.to_numpy() / TYPICAL_WORDS),
    )

    prior = np.array(
        [*ToxicityModel().coefficients, *np.log(list(CUE_WEIGHTS.values()))]
    )
    params = prior.copy()
    l2_penalty = np.repeat([COEFFICIENT_PULL, CUE_PULL], [3, len(CUE_WEIGHTS)])
    for _ in range(100):
        weights = strengths * np.exp(has_cue @ params[3:])
        total, *totals_by_cue = (
            np.bincount(doc_indices, weights * mask, len(labels))
            for mask in (1, *has_cue.T)
        )
        jacobian = np.array(
            [
                np.ones(len(labels)),
                np.log1p(total),
                log_length,
                *(params[1] / (1 + total) * totals_by_cue),
            ]
        )
        probs = 0.5 + 0.5 * np.tanh(params[:3] @ jacobian[:3] / 2)
        gradient = jacobian @ (probs - labels) + l2_penalty * (params - prior)
        step = np.linalg.solve(
            jacobian * (probs * (1 - probs)) @ jacobian.T + np.diag(l2_penalty),
            gradient,
        )
        params -= step / max(2, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return dict(zip(CUE_WEIGHTS, np.exp(params[3:]).round(6).tolist())), tuple(
        params[:3].round(6).tolist()
    )
