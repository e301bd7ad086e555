"""Encode texts with a ``tokenizers`` file, caching the result for each distinct word per worker."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from casegraph.llm.batches import to_binary_array, flatten_bytes, to_string_list
from casegraph.session import UsageError

TOKEN_ID_DTYPE = np.dtype("<u4")
MEMO_BYTES = 64 << 20
_ENCODE_BATCH_SIZE = 512
_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x400, 0x460)])
    )
)
_PROBE_TEXT = "It's one of the  best.\n\nWe'll pay 12,50 €, naïve \n friend...  \tOK, go(\"now\")!\n"


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against ``TOKENIZER_DIR``."""
    resolved_path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    if not os.path.isfile(resolved_path):
        raise UsageError(
            f"there is no tokenizer file {resolved_path}; give its full path or set TOKENIZER_DIR"
        )
    with open(resolved_path, encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a word-splitting tokenizer always splits. Return the segments and each text's segment offsets.

    Splits occur before a space or newline that follows a visible character, and before any of ``!"#$%&()*+,.``
    that follows an ASCII letter.
    """
    data, offsets = flatten_bytes(texts)
    split_points = np.flatnonzero(data <= ord("."))
    current, prev1, prev2, prev3 = (
        data.take(split_points - lag, mode="clip") for lag in range(4)
    )
    is_space = (current == ord(" ")) | (current == ord("\n"))
    # All non-ASCII whitespace has one of these UTF-8 lead bytes, so never split after such a character.
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_punctuation = (
        (current > ord(" ")) & (current != ord("'")) & (current != ord("-"))
    )
    follows_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points], is_boundary[offsets] = (is_space & follows_visible) | (
        is_punctuation & follows_letter
    ), True
    split_points = np.flatnonzero(is_boundary)
    return to_binary_array(data, split_points).view(pa.large_string()), np.searchsorted(
        split_points, offsets
    )


class SegmentCache:
    """Map each text to an array by concatenating cached per-segment arrays.

    ``compute`` takes sorted segments and returns each one's array as bytes. It is called only for cache misses,
    and the cache is cleared when it exceeds ``MEMO_BYTES``.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], dtype: np.dtype):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all texts and each text's offsets into them."""
        if self._segments.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget()
        segments, text_offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        data, byte_offsets = flatten_bytes(
            self._results_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            data.view(self._dtype),
            byte_offsets[text_offsets] // self._dtype.itemsize,
        )

    def _forget(self) -> None:
        self._segments, self._results = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _results_of(self, distinct_segments: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            misses = misses[pc.sort_indices(distinct_segments.take(misses)).to_numpy()]
            cache_indices[misses] = len(self._segments) + np.arange(len(misses))
            results = pa.concat_arrays(
                [self._results, self._compute(distinct_segments.take(misses))]
            )
            self._segments, self._results = (
                pa.concat_arrays([self._segments, distinct_segments.take(misses)]),
                results,
            )
        return self._results.take(cache_indices)


class DocumentEncoder:
    """Encode texts to the ids that ``tokenizers`` returns for whole texts without special tokens, plus an end id."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._spelling = self._spelling_of_letters()
        self._encode = (
            SegmentCache(self._segment_ids, TOKEN_ID_DTYPE)
            if self._splits_words()
            else self._encode_whole
        )

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and each text's offsets into them."""
        ids, offsets = self._encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _segment_ids(self, segments: pa.Array) -> pa.Array:
        """Encode segments, using a fast path for the common case of a space followed by letters.

        The fast path skips the normalizer and pre-tokenizer, which are the most expensive steps.
        """
        is_plain = np.asarray(
            pc.match_substring_regex(segments, rf"\A [{_LETTERS}]+\z")
        ) & bool(self._spelling)
        plain_words, other_segments = (
            to_string_list(segments.filter(mask)) for mask in (is_plain, ~is_plain)
        )
        ids = pa.concat_arrays(
            [self._word_ids(plain_words, self._spelling), self._ids(other_segments)]
        )
        return ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _word_ids(
        self, words: list[str], translation_table: dict[int, str]
    ) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(translation_table))]
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    def _spelling_of_letters(self) -> dict[int, str]:
        """Build a translation table from a space and each of ``_LETTERS`` to its normalized, pre-tokenized form.

        The table is empty if per-character translation is not enough to encode plain words correctly.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.strip().isalpha() for token in added_tokens
        ):
            return {}

        def preprocess(text: str) -> str:
            pieces = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return "".join(piece for piece, _ in pieces)

        table = {ord(" "): preprocess(" a")[:-1]} | {
            ord(char): preprocess(f" a{char}")[len(preprocess(" a")) :]
            for char in _LETTERS
        }
        probes = [
            f" {_LETTERS}",
            " the",
            " THE",
            " McDonald",
            " iPhone",
            *(f" {char}s{char}" for char in _LETTERS),
        ]
        return table if self._word_ids(probes, table) == self._ids(probes) else {}

    def _ids(self, texts: list[str]) -> pa.Array:
        parts = [pa.array([], pa.large_binary())]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            # Each "word" of pre-tokenized input is encoded independently, which is cheaper than batch encoding.
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(
                np.array(encoding.word_ids, np.int64), np.arange(len(batch) + 1)
            )
            parts.append(
                to_binary_array(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)
            )
        return pa.concat_arrays(parts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = flatten_bytes(self._ids(to_string_list(texts)))
        return data.view(TOKEN_ID_DTYPE), byte_offsets // TOKEN_ID_DTYPE.itemsize

    def _splits_words(self) -> bool:
        """Check whether the tokenizer encodes segments independently. If not, texts are encoded whole."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            pre_tokenizer is None
            or len(pre_tokenizer.pre_tokenize_str("of the")) < 2
            or not all(map(stands_alone, added_tokens))
        ):
            return False
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(
            self._encode_whole(split_segments(probe)[0])[0],
            self._encode_whole(probe)[0],
        )


def stands_alone(added_token: AddedToken) -> bool:
    """Check whether an added token fits in one segment and is matched regardless of the surrounding text."""
    segments, _ = split_segments(pa.array([added_token.content]))
    return len(segments) == 1 and not (
        added_token.lstrip or added_token.rstrip or added_token.single_word
    )
