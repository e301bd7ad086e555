"""Content-based row keys, and Bloom filters for pruning rows before a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from casegraph.llm.batches import sanitize_text

FILTER_WORDS, BITS_PER_KEY = 1 << 18, 3


def text_digest() -> Column:
    """Return the SHA-256 digest of a row's text, truncated to 16 bytes."""
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def row_key(doc_id: Column, digest: Column) -> Column:
    """Build a non-null join key that is equal only for rows with the same id and text."""
    return concat(
        digest, coalesce(doc_id.cast("long").cast("string"), lit("")).cast("binary")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, max_words: int = FILTER_WORDS
) -> DataFrame:
    """Drop most ``rows`` whose key is not in ``wanted`` using a Bloom filter, without shuffling them.

    Each key in ``wanted`` sets a few bits in one of ``max_words`` 64-bit words. Only non-zero words are broadcast, so
    the filter grows with the number of keys up to that limit. There are no false negatives, but an exact join must
    follow to remove false positives: a saturated filter passes every row.
    """
    return rows.join(*_build_bloom_filter(wanted, key, max_words), "left_semi")


def surely_absent(
    rows: DataFrame, wanted: DataFrame, key: str, max_words: int = FILTER_WORDS
) -> DataFrame:
    """Return exactly the rows that :func:`prefilter` drops."""
    return rows.join(*_build_bloom_filter(wanted, key, max_words), "left_anti")


def _build_bloom_filter(
    wanted: DataFrame, key: str, max_words: int
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(max_words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    filter_df = wanted.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    return broadcast(filter_df), (word_index == col("filter_word")) & (
        bitmask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
