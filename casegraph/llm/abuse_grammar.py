"""A weighted grammar for detecting abusive clauses, composed from five finite-state transducers.

A lexicon maps each word to a word class. Each path through a clause selects one insult or harm verb as its *focus*
and treats the rest as ordinary words. The insult and threat transducers mark the focus, the target transducer
identifies its target, and the negation and reported speech transducers down-weight it. Each transducer records what
it detected as a *cue* and multiplies the path weight by that cue's weight. A clause's score is the sum of its path
weights, with one path per focus and no limit on the number of paths.
"""

import re
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from math import prod
from typing import NamedTuple

from casegraph.llm.transducers import Arc, Cues, Readings, Transducer

ALPHABET = """word insult intensifier violence rough intent you other self negation report quote pause
    abuse threat""".split()
(
    WORD,
    INSULT,
    INTENSIFIER,
    VIOLENCE,
    ROUGH,
    INTENT,
    YOU,
    OTHER,
    SELF,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    *FOCUS,
) = ALPHABET
ABUSE, THREAT = FOCUS

# Built-in English lexicon by word class. Additional insults, in any language, are learned from labeled data.
WORD_CLASSES = {
    INSULT: """idiot idiots idiotic stupid moron morons imbecile imbeciles dumb loser losers pathetic worthless
        disgusting scum scumbag trash clown clowns jerk fool fools cretin vermin bastard bitch asshole""",
    INTENSIFIER: "so very really total totally complete completely utter utterly absolute absolutely bloody",
    VIOLENCE: "kill murder hurt stab shoot strangle punch",
    ROUGH: "beat crush destroy smash hang burn",
    INTENT: "will i'll we'll gonna going shall should must want wanna",
    YOU: "you you're youre your yourself yourselves u",
    OTHER: "he he's him she she's her they they're them",
    SELF: "i i'm me myself",
    NEGATION: "not never no nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't ain't",
    REPORT: "said says told called calls calling wrote writes claimed claims shouted yelled quoted reported according",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : – —",
}
# Default path weight multiplier for each cue, used until weights are learned from labeled data.
CUE_WEIGHTS = {
    "insult": 1.0,
    "intensified": 1.5,
    "threat": 1.0,
    "figurative": 0.25,
    "without intent": 0.5,
    "at the reader": 3.0,
    "at another": 1.5,
    "at oneself": 0.3,
    "negated": 0.1,
    "reported": 0.2,
}
INTENT_REACH = 3
PERSON_REACH = 5
OBJECT_REACH = 2
NEGATION_REACH = 4
# A stem of one of these lengths followed by "*" is a lexicon entry that matches any word with that prefix.
STEM_LENGTHS = (5, 6, 7)

_TARGET_CUES = {YOU: "at the reader", OTHER: "at another", SELF: "at oneself"}
_WORD_PATTERN = re.compile(r"\w+(?:'\w+)*")
_TOKEN_PATTERN = re.compile(
    rf"{_WORD_PATTERN.pattern}|[{(WORD_CLASSES[QUOTE] + WORD_CLASSES[PAUSE]).replace(' ', '')}]"
)
_CLAUSE_PATTERN = re.compile(r"(?i)[^.!?;\s](?:[^.!?;\nb]++|(?!\bbut\b)b)*+")
_DEFAULT_READINGS: Readings = ((WORD, 1.0),)

Transitions = Iterable[tuple[str, Hashable]]  # (output symbol, next state) pairs


def words_of(text: str, pattern: re.Pattern = _WORD_PATTERN) -> list[str]:
    return pattern.findall(text.lower().replace("’", "'"))


def get_lexicon_entries(words: Collection[str]) -> set[str]:
    """Return the lexicon entries matching any of the words: the words themselves, plus stems to cover inflections."""
    return {
        *words,
        *(
            word[:length] + "*"
            for length in STEM_LENGTHS
            for word in words
            if len(word) >= length
        ),
    }


@dataclass(frozen=True)
class _FinalState:
    """The state a transducer enters once it has processed the focus."""

    cues: Cues = ()


def _insult_transitions(intensified: bool, symbol: str) -> Transitions:
    if symbol == INSULT:
        yield ABUSE, _FinalState(
            ("insult", "intensified") if intensified else ("insult",)
        )
    else:
        yield symbol, symbol == INTENSIFIER


def _threat_transitions(reach: int, symbol: str) -> Transitions:
    """Mark harm verbs as threats. Full weight requires a recent intent word and a verb with no figurative sense."""
    if symbol in (VIOLENCE, ROUGH):
        yield THREAT, _FinalState(
            (
                "threat",
                *["figurative"] * (symbol == ROUGH),
                *["without intent"] * (not reach),
            )
        )
    else:
        yield symbol, (
            _FinalState()
            if symbol == ABUSE
            else INTENT_REACH if symbol == INTENT else max(reach - 1, 0)
        )


def _target_transitions(state: tuple[str | None, int], symbol: str) -> Transitions:
    """Resolve the target: the last person before an insult, or else one just after. A threat requires one after it."""
    last_symbol, reach = state
    if (
        last_symbol in FOCUS
        and symbol in _TARGET_CUES
        or symbol == ABUSE
        and last_symbol in _TARGET_CUES
    ):
        yield symbol, _FinalState(
            (_TARGET_CUES.get(symbol) or _TARGET_CUES[last_symbol],)
        )
    elif symbol in FOCUS or symbol in _TARGET_CUES:
        yield symbol, (symbol, OBJECT_REACH if symbol in FOCUS else PERSON_REACH)
    elif reach > 1:
        yield symbol, (last_symbol, reach - 1)
    elif last_symbol != THREAT:
        yield symbol, _FinalState() if last_symbol == ABUSE else (None, 0)


def _negation_transitions(reach: int, symbol: str) -> Transitions:
    """Track negation scope, which covers ``NEGATION_REACH`` tokens and ends early at a pause such as a comma."""
    if symbol in FOCUS:
        yield symbol, _FinalState(("negated",) if reach else ())
    else:
        yield symbol, (
            NEGATION_REACH
            if symbol == NEGATION
            else 0 if symbol == PAUSE else max(reach - 1, 0)
        )


def _reported_speech_transitions(
    state: tuple[bool, bool, bool], symbol: str
) -> Transitions:
    """Detect reported speech: text inside quotation marks, or after a reporting verb not in the first person."""
    quoted, reported, after_self = state
    if symbol in FOCUS:
        yield symbol, _FinalState(("reported",) if quoted or reported else ())
    else:
        yield symbol, (
            quoted != (symbol == QUOTE),
            reported or symbol == REPORT and not after_self,
            symbol == SELF,
        )


def build_cascade(weights: Mapping[str, float]) -> list[Transducer]:
    """Build the five transducers in the order they are applied to a clause."""

    def build_stage(
        start: Hashable,
        transitions: Callable[..., Transitions],
        accepts: Callable[[Hashable], bool],
    ) -> Transducer:
        def get_arcs(state: Hashable, symbol: str) -> Iterable[Arc]:
            if not isinstance(state, _FinalState):
                for output, next_state in transitions(state, symbol):
                    yield output, prod(
                        weights[cue] for cue in getattr(next_state, "cues", ())
                    ), next_state
            elif symbol not in focus_symbols:
                yield symbol, 1.0, state

        def get_final_cues(state: Hashable) -> Cues | None:
            return (
                state.cues
                if isinstance(state, _FinalState)
                else () if accepts(state) else None
            )

        return Transducer.from_rule(ALPHABET, start, get_arcs, get_final_cues)

    focus_symbols = (INSULT, VIOLENCE, ROUGH, *FOCUS)
    return [
        build_stage(False, _insult_transitions, lambda state: True),
        build_stage(0, _threat_transitions, lambda state: False),
        build_stage((None, 0), _target_transitions, lambda state: state[0] == ABUSE),
        build_stage(0, _negation_transitions, lambda state: False),
        build_stage(
            (False, False, False), _reported_speech_transitions, lambda state: False
        ),
    ]


def build_clause_transducer(weights: Mapping[str, float] = CUE_WEIGHTS) -> Transducer:
    return reduce(Transducer.compose, build_cascade(weights))


class ClauseMatch(NamedTuple):
    """One abusive interpretation of a clause: its span (code points, end exclusive), weight and cues."""

    start: int
    end: int
    weight: float
    cues: Cues


class AbuseGrammar:
    """Scores clauses for abuse. ``learned_insults`` maps additional words and stems to a strength of up to 1."""

    def __init__(self, transducer: Transducer, learned_insults: Mapping[str, float]):
        self._transducer = transducer
        self._learned = learned_insults
        self._known = {
            word: (
                ((symbol, 1.0), *_DEFAULT_READINGS)
                if symbol in (INSULT, VIOLENCE, ROUGH)
                else ((symbol, 1.0),)
            )
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        abusive_entries = [
            *learned_insults,
            *(word for word, readings in self._known.items() if len(readings) > 1),
        ]
        self._beginnings = {entry[: STEM_LENGTHS[0]] for entry in abusive_entries}
        self._quotes = set(WORD_CLASSES[QUOTE].split())

    def readings(self, word: str) -> Readings:
        """Return a word's weighted classes. A potential focus word also gets the generic ``WORD`` class."""
        if word in self._known:
            return self._known[word]
        strength = max(
            self._learned.get(entry, 0) for entry in get_lexicon_entries([word])
        )
        return (
            ((INSULT, strength), *_DEFAULT_READINGS) if strength else _DEFAULT_READINGS
        )

    def match(self, text: str) -> tuple[int, list[ClauseMatch]]:
        """Return the text's word count and its matching clauses."""
        words = words_of(text)
        prefixes = self._beginnings
        prefix_length = STEM_LENGTHS[0]
        candidates = {word for word in words if word[:prefix_length] in prefixes}
        focus_words = {word for word in candidates if len(self.readings(word)) > 1}
        return len(words), list(self._clauses(text, focus_words)) if focus_words else []

    def _clauses(self, text: str, focus_words: set[str]) -> Iterator[ClauseMatch]:
        """Yield matches per clause, splitting at sentence ends and before "but". Quotations never span lines."""
        quoted, previous_end = False, 0
        for clause in _CLAUSE_PATTERN.finditer(text):
            still_quoted = quoted and "\n" not in text[previous_end : clause.start()]
            tokens = ['"'] * still_quoted + words_of(clause[0], _TOKEN_PATTERN)
            if not focus_words.isdisjoint(tokens):
                weights = self._transducer.weights_by_cues(map(self.readings, tokens))
                yield from (
                    ClauseMatch(*clause.span(), weight, cues)
                    for cues, weight in sorted(weights.items())
                )
            quoted = sum(map(self._quotes.__contains__, tokens)) % 2 == 1
            previous_end = clause.end()
