"""Compute exact token counts for every prefix of a text with a byte-level BPE tokenizer.

Truncating a text changes how its end is tokenized, so the counts cannot be derived from a single encoding and
are not even monotonic. The algorithm relies on a property of BPE: a token sequence is the encoding of its text if
and only if every adjacent pair is the encoding of that pair's text. The last token of a prefix is therefore the
unique suffix in the vocabulary that can follow the last token of the text before it, and
``count[end] = count[last_token_start] + 1``.
"""

import json
import re
from array import array
from collections.abc import Callable
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    get,
    greatest,
    least,
    left,
    lit,
    reverse,
    size,
    transform,
    when,
)

from casegraph.llm.batches import (
    cache_per_worker,
    to_string_list,
    make_text_udf,
    sanitize_text,
)
from casegraph.llm.keys import unique_column_name
from casegraph.llm.tokenization import (
    SegmentCache,
    load_tokenizer,
    read_tokenizer,
    stands_alone,
)
from casegraph.session import UsageError

# Contractions that the byte-level pre-tokenizer splits into two pieces when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_BUDGET_COUNTS_TYPE = pa.struct(
    {"n_tokens": pa.int32(), "chars_within_budget": pa.int32()}
)


def count_prefix_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``prefix_tokens``, whose element ``i`` is the token count of the first ``i`` code points, and ``n_tokens``.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token in the text counts as
    one. Persist the result to use :func:`tokens_in_prefix` and :func:`longest_prefix_within` without a tokenizer.

    Rows are counted independently with no shuffle, so ids and duplicates have no effect and empty input gives empty
    output. Null or empty text gives ``[0]``, and text of any length is counted in full. Other columns are preserved
    unless they share a name with an output column.
    """
    get_counter = _make_counter_factory(documents.sparkSession, tokenizer)
    counts = make_text_udf(lambda texts: get_counter()(texts), pa.list_(pa.int32()))(
        sanitize_text()
    )
    return documents.withColumn("prefix_tokens", counts).withColumn(
        "n_tokens", element_at("prefix_tokens", -1)
    )


def count_tokens_with_budget(
    documents: DataFrame, tokenizer: str, budget: int
) -> DataFrame:
    """Add ``n_tokens`` and ``chars_within_budget``, the result of :func:`longest_prefix_within` for a fixed budget.

    Both are derived from the prefix counts inside the UDF, which avoids transferring four bytes per code point.
    Null, empty and long texts, duplicates and other columns are handled as in :func:`count_prefix_tokens`.
    """
    get_counter = _make_counter_factory(documents.sparkSession, tokenizer)
    temp_col = unique_column_name(documents, "answers")
    counts = make_text_udf(
        lambda texts: _compute_budget_counts(get_counter()(texts), budget),
        _BUDGET_COUNTS_TYPE,
    )(sanitize_text())
    counted_df = documents.withColumn(temp_col, counts)
    return counted_df.withColumns(
        {name: col(temp_col)[name] for name in _BUDGET_COUNTS_TYPE.names}
    ).drop(temp_col)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up in ``prefix_tokens`` the count for the first ``n_chars`` code points, or the whole text if shorter."""
    return get(
        "prefix_tokens", least(lit(n_chars).cast("int"), size("prefix_tokens") - 1)
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix whose ``prefix_tokens`` count is at most ``budget``."""
    within_budget = transform(
        "prefix_tokens", lambda count: count <= greatest(lit(budget), lit(0))
    )
    position_from_end = when(col("n_tokens") <= budget, 1).otherwise(
        array_position(reverse(within_budget), True)
    )
    return size("prefix_tokens") - position_from_end


def truncate_to_budget(counted_df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate the text and counts from :func:`count_prefix_tokens` to the longest prefix within ``budget``."""
    truncated_df = counted_df.withColumn(
        "prefix_tokens", F.slice("prefix_tokens", 1, longest_prefix_within(budget) + 1)
    )
    return truncated_df.withColumns(
        {
            "text": left(sanitize_text(), size("prefix_tokens") - 1),
            "n_tokens": element_at("prefix_tokens", -1),
        }
    )


class PrefixCounter:
    """Count prefix tokens by dynamic programming, once per distinct segment.

    Consecutive pieces reuse the results for their common prefix.
    """

    MAX_KNOWN_PAIRS = 500_000

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._pairs: dict[tuple[str, str], bool] = {}
        self._piece = ""
        self._last_tokens = [""]
        self._counts = [0]
        self._steps_of = SegmentCache(
            lambda segments: pa.array(
                map(self._steps, to_string_list(segments)), "large_binary"
            ),
            np.int16,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a list of prefix token counts for each text."""
        deltas, delta_offsets = self._steps_of(texts)
        offsets = delta_offsets + np.arange(len(delta_offsets))
        counts = np.zeros(offsets[-1], np.int32)
        for row in range(len(texts)):
            row_counts = counts[offsets[row] + 1 : offsets[row + 1]]
            np.cumsum(
                deltas[delta_offsets[row] : delta_offsets[row + 1]],
                dtype=np.int32,
                out=row_counts,
            )
        return pa.ListArray.from_arrays(offsets, counts)

    def _steps(self, segment: str) -> bytes:
        """Return the token count delta at each code point of a segment, packed as 16-bit integers."""
        counts, cursor = [0], 0
        for match in self._special.finditer(segment):
            # A special token is tokenized as ordinary text until its last character completes it.
            self._extend(counts, segment[cursor : match.end() - 1])
            counts.append(counts[match.start()] + 1)
            cursor = match.end()
        self._extend(counts, segment[cursor:])
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the count at each code point of ordinary text, tokenized on its own and offset by ``counts[-1]``."""
        base_index, total = len(counts), counts[-1]
        prev_piece, total_before_prev = "", total
        for piece, (start, end) in self._split(text):
            piece_counts = self._piece_counts(piece)
            if len(piece) > end - start:
                piece_counts = [
                    piece_counts[n_bytes - 1]
                    for n_bytes in accumulate(
                        len(char.encode()) for char in text[start:end]
                    )
                ]
            counts += (
                [total + count for count in piece_counts] if total else piece_counts
            )
            if piece in _LONG_CONTRACTIONS:
                counts[-2] = total + 2
            elif (
                start
                and (char_pair := text[start - 1 : start + 1]).isspace()
                and len(pair_pieces := self._split(char_pair)) == 1
            ):
                # The pre-tokenizer splits the last character off a whitespace run only when more text follows.
                whitespace_run = (
                    prev_piece + pair_pieces[0][0][len(char_pair[0].encode()) :]
                )
                counts[base_index + start] = (
                    total_before_prev + self._piece_counts(whitespace_run)[-1]
                )
            prev_piece, total_before_prev, total = (
                piece,
                total,
                total + piece_counts[-1],
            )

    def _piece_counts(self, piece: str) -> list[int]:
        """Return the token count after each byte of ``piece``, which is given in the tokenizer's byte alphabet."""
        prefix_len = min(len(piece), len(self._piece))
        prefix_len = next(
            (i for i in range(prefix_len) if piece[i] != self._piece[i]), prefix_len
        )
        last_tokens = self._last_tokens
        counts = self._counts
        vocabulary = self._vocabulary
        pair_cache = self._pairs
        del last_tokens[prefix_len + 1 :], counts[prefix_len + 1 :]
        self._piece = piece
        for end in range(prefix_len + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                if token := vocabulary.get(piece[start:end]):
                    is_valid = pair_cache.get(pair := (last_tokens[start], token))
                    if is_valid or is_valid is None and self._may_follow(pair):
                        break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE merges leave a token pair unchanged. The first token is empty at the start of a piece."""
        if len(self._pairs) >= self.MAX_KNOWN_PAIRS:
            self._pairs.clear()
        tokens = self._model.tokenize(pair[0] + pair[1])
        self._pairs[pair] = is_valid = (
            len(tokens) == 1 + bool(pair[0]) and tokens[-1].value == pair[1]
        )
        return is_valid


def _make_counter_factory(
    spark: SparkSession, tokenizer: str
) -> Callable[[], PrefixCounter]:
    definition = read_tokenizer(tokenizer)
    _require_byte_level_bpe(definition)
    return cache_per_worker(spark, definition, PrefixCounter)


def _compute_budget_counts(prefix_tokens: pa.ListArray, budget: int) -> pa.StructArray:
    counts = prefix_tokens.values.to_numpy()
    offsets = prefix_tokens.offsets.to_numpy()
    totals = counts[offsets[1:] - 1]
    chars_within_budget = np.diff(offsets) - 1
    for row in np.flatnonzero(totals > budget):
        chars_within_budget[row] = np.flatnonzero(
            counts[offsets[row] : offsets[row + 1]] <= max(budget, 0)
        )[-1]
    return pa.StructArray.from_arrays(
        [totals, chars_within_budget], fields=list(_BUDGET_COUNTS_TYPE)
    )


def _require_byte_level_bpe(definition: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = load_tokenizer(definition).get_added_tokens_decoder().values()
    if not (
        is_plain_bpe
        and is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and all(map(stands_alone, added_tokens))
    ):
        raise UsageError(
            "prefix counts need a plain byte-level BPE tokenizer, without normalizer or prefix space"
        )
