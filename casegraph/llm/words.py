"""Vectorized tokenization of texts into 64-bit word hashes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from casegraph.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_string_list,
)


def hash_words(
    texts: pa.Array, alphanumeric: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes of the lowercased words in all texts, and each text's offsets into it.

    Words are split on whitespace or, if ``alphanumeric`` is set, on any non-alphanumeric character.
    """
    # Trim first, as Arrow can treat trailing whitespace at the end of a batch as a word.
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = tokens.flatten().dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary)
    token_offsets = np.arange(len(encoded.dictionary) + 1)
    if alphanumeric:
        subtokens = _extract_alphanumeric_runs(words)
        words = subtokens.flatten()
        token_offsets = subtokens.offsets.to_numpy()
    non_empty_mask = pc.binary_length(words).to_numpy() > 0
    hashes = np.fromiter(
        map(
            xxh3_64_intdigest,
            to_string_list(words.filter(non_empty_mask).cast(pa.large_binary())),
        ),
        np.uint64,
    )
    data, byte_offsets = flatten_bytes(
        to_binary_array(hashes, sizes_to_offsets(non_empty_mask)[token_offsets]).take(
            encoded.indices
        )
    )
    return (
        data.view(np.uint64),
        byte_offsets[tokens.offsets.to_numpy()] // hashes.itemsize,
    )


def _extract_alphanumeric_runs(tokens: pa.Array) -> pa.ListArray:
    """Split tokens into alphanumeric runs, using the slow regex only where trimming punctuation is not enough."""
    tokens = pc.ascii_trim(tokens, string.punctuation)
    needs_regex = pc.invert(pc.utf8_is_alnum(tokens))
    replacements = pc.replace_substring_regex(
        tokens.filter(needs_regex), r"[^\pL\pM\pN]+", " "
    )
    return pc.split_pattern(
        pc.replace_with_mask(tokens, needs_regex, replacements), " "
    )
