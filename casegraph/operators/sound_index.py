"""A persistent index of names by Metaphone code, queried in place.

Each entity is indexed by the phonetic code of every word in its names and by every pair of codes within a name. The
table is bucketed by that key and a salt (``lane``, a hash of the entity), which spreads very common names over several
buckets. Query keys are replicated across all salt values, so the index itself is never shuffled.

An entity is scored by its best-matching name: first by the number of codes shared with the query, then by how many of
those codes also have an exact word match. Ties are broken by ascending set name and ID. Entities indexed with the same
words tie on every query, so only the first N can appear in any top-N result, however common the name is. Of those, a
query is joined only to the first N for each of its patterns (see :mod:`casegraph.operators.name_patterns`).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    concat,
    desc,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from casegraph.folders import materialize
from casegraph.functions.phonetics import metaphone, tokenize_name
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.joins import skew_safe_join
from casegraph.operators.name_patterns import (
    repartition_by_query,
    top_n_per_group,
    is_long_name,
    patterns,
    explode_shared_keys,
)
from casegraph.operators.similarity import tiled_join
from casegraph.sources.bucketed import BucketedTable

SALT_BUCKETS = 16
# Names with more words, such as pasted text, are stored in full under each phonetic code instead of each code pair.
MAX_PAIRED_WORDS = 8

_BUCKET_KEY = ["key", "lane"]
_ENTITY_KEY = ("set_name", "id")
_SCHEMA = "key string, lane int, words array<struct<sound: string, word: string>>, set_name string, id string"


class PhoneticIndex:
    """A phonetic index stored at ``location``. For a new index, ``buckets`` defaults to the shuffle partition count."""

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._table = BucketedTable(spark, location, _SCHEMA, _BUCKET_KEY, buckets)

    def add(self, names_df: DataFrame) -> None:
        """Index ``set_name, id, name`` rows. Idempotent: adding existing rows has no effect."""
        encoded_df = _with_words(
            names_df.select("set_name", "id", "name").dropna().distinct(), "name"
        )
        full_name_keys = when(
            size("words") <= MAX_PAIRED_WORDS, _phonetic_pair_keys()
        ).otherwise(array_distinct("words.sound"))
        keyed_df = encoded_df.select(
            "*", posexplode(concat("words.sound", full_name_keys)).alias("at", "key")
        )
        # The leading per-word keys store only their own word; the remaining keys store the full name.
        words = expr("if(at < size(words), slice(words, at + 1, 1), words)")
        salt = pmod(xxhash64("set_name", "id"), SALT_BUCKETS).cast("int")
        self._table.add(keyed_df.withColumns({"words": words, "lane": salt}))

    def entries(self) -> DataFrame:
        """Return ``set_name, id, word, sound`` for each distinct word of each entity."""
        single_word_df = self._table.read().filter("size(words) = 1")
        return single_word_df.selectExpr(
            "set_name", "id", "words[0].word AS word", "key AS sound"
        )

    def search(self, queries_df: DataFrame, top_n: int) -> DataFrame:
        """Return the ``top_n`` entities for each distinct query in a single-column DataFrame.

        The result has ``query, rank, set_name, id, sounds, spelled``. A query that shares no phonetic code
        with any indexed name returns no rows.
        """
        encoded_df = _with_words(queries_df.toDF("query").distinct(), "query")
        numbered_queries_df = materialize(
            encoded_df.withColumn("number", monotonically_increasing_id())
        )
        candidates_df = materialize(
            self.leaders(numbered_queries_df.select(_explode_query_keys()), top_n)
        )
        hits_df = _find_hits_by_pattern(
            numbered_queries_df, candidates_df, top_n
        ).unionByName(
            _find_hits_by_comparison(numbered_queries_df, candidates_df, top_n)
        )
        by_entity = repartition_by_query(
            hits_df, top_n * numbered_queries_df.count()
        ).groupBy("number", "set_name", "id")
        scored_df = by_entity.agg(F.max(struct("sounds", "spelled")).alias("score"))
        top_hits_df = _top_n_per_group(scored_df, top_n, ["number"], desc("score"))
        return top_hits_df.join(numbered_queries_df.hint("merge"), "number").select(
            "query", "rank", "set_name", "id", "score.*"
        )

    def leaders(self, keys_df: DataFrame, top_n: int) -> DataFrame:
        """Return ``key, words, set_name, id`` for the first ``top_n`` entities per requested key and word list."""
        salted_keys_df = (
            keys_df.select("key")
            .distinct()
            .withColumn("lane", explode(sequence(lit(0), lit(SALT_BUCKETS - 1))))
        )
        # Match the partition count to the bucket count so that Spark shuffles the keys rather than the index.
        partitioned_keys_df = salted_keys_df.repartition(
            self._table.buckets, *_BUCKET_KEY
        )
        top_per_salt_df = _top_n_per_group(
            self._table.read().join(partitioned_keys_df, _BUCKET_KEY, "left_semi"),
            top_n,
            [*_BUCKET_KEY, "words"],
        )
        return _top_n_per_group(top_per_salt_df, top_n, ["key", "words"]).drop(
            "lane", "rank"
        )


def _find_hits_by_pattern(
    queries_df: DataFrame, candidates_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` entities that match each pattern of each query."""
    names_df = (
        candidates_df.filter(~is_long_name("words"))
        .select(*_ENTITY_KEY, "words")
        .distinct()
    )
    name_patterns_df = patterns(
        names_df.withColumn("length", size("words")), *_ENTITY_KEY, "length"
    )
    # Each word is also indexed on its own, so single-code patterns of multi-word names are redundant.
    top_entities_df = top_n_per_group(
        name_patterns_df.filter("sounds > 1 OR length = 1").select("key", *_ENTITY_KEY),
        top_n,
        ["key"],
        *_ENTITY_KEY,
    )
    return skew_safe_join(
        patterns(queries_df, "number"), top_entities_df.hint("merge"), "key"
    ).drop("key")


def _find_hits_by_comparison(
    queries_df: DataFrame, candidates_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` entities per query and score, for pairs where the query or the name is long."""
    names_df = candidates_df.filter("size(words) > 1").withColumn(
        "key", xxhash64("key", is_long_name("words"))
    )
    expanded_queries_df = queries_df.withColumn(
        "long_names", explode(array_distinct(array(lit(True), ~is_long_name("words"))))
    )
    query_keys_df = expanded_queries_df.select("*", _explode_query_keys()).select(
        "number", xxhash64("key", "long_names").alias("key")
    )
    keyed_queries_df = explode_shared_keys(
        queries_df.drop("query"), query_keys_df, names_df
    )
    hits_df = tiled_join(
        keyed_queries_df, names_df.withColumnRenamed("words", "filed"), "key"
    ).selectExpr(
        "number",
        *_ENTITY_KEY,
        "size(array_intersect(words.sound, filed.sound)) AS sounds",
        "size(array_distinct(array_intersect(words, filed).sound)) AS spelled",
    )
    return top_n_per_group(
        hits_df, top_n, ["number", "sounds", "spelled"], *_ENTITY_KEY
    )


def _explode_query_keys() -> Column:
    """Explode ``words`` into one row per index lookup ``key``: each phonetic code and each pair of codes."""
    return explode(array_union("words.sound", _phonetic_pair_keys())).alias("key")


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Add a sorted ``words`` array of tokens and their Metaphone codes, dropping tokens with an empty code."""
    words = transform(
        tokenize_name(text_col),
        lambda word: struct(metaphone(word).alias("sound"), word.alias("word")),
    )
    return with_columns_evaluated_once(
        df, words=sort_array(F.filter(words, lambda word: word["sound"] != ""))
    )


def _phonetic_pair_keys() -> Column:
    """Build a key for each pair of distinct phonetic codes in ``words``."""
    codes_sql = "array_distinct(words.sound)"
    pairs_sql = f"transform({codes_sql}, (one, at) -> transform(slice({codes_sql}, 1, at), other -> other || ' ' || one))"
    return flatten(expr(pairs_sql))


def _top_n_per_group(
    df: DataFrame, top_n: int, group_cols: list[str], *order_cols: Column
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(group_cols).orderBy(*order_cols, "set_name", "id")
    )
    return df.withColumn("rank", rank).filter(col("rank") <= top_n)
