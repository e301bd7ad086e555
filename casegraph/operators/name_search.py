"""Ranked phonetic search for people by name. Word order does not matter.

Hits are ranked by how much of the full name matches: exact text, then all words by spelling, then all words
phonetically, then by the number of phonetic and exact word matches. Ties go to the name with fewer unmatched
words, and then to the person with more mentions.

Names that have the same overlap with a query rank in an order that is independent of the query. So a person outside
the ``top_n`` for that pattern (see :mod:`casegraph.operators.name_patterns`) cannot be in the query's ``top_n``
either. Two names are compared in full only when no pattern captures their overlap: they share two phonetic codes,
and either one name is long or both contain a duplicate code.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from casegraph.folders import materialize, materialize_all
from casegraph.functions.phonetics import metaphone, tokenize_name, without_accents
from casegraph.functions.text import clean
from casegraph.operators.cleaning import with_columns_evaluated_once
from casegraph.operators.joins import skew_safe_join, union_all
from casegraph.operators.name_patterns import (
    repartition_by_query,
    top_n_per_group,
    is_long_name,
    patterns,
    explode_shared_keys,
)
from casegraph.operators.similarity import tiled_join

_FULL_MATCH_SQL = """CASE WHEN asked.text = filed.text THEN 3 WHEN asked.words = filed.words THEN 2
                       WHEN asked.sounds = filed.sounds THEN 1 ELSE 0 END"""
_FULL_PATTERN_MATCH_SQL = "coalesce(whole, if(sounds = asked_length AND sounds = length, 1 + int(spelled = sounds), 0))"
_MATCH_TYPE_SQL = """CASE WHEN whole > 1 THEN 'same_name' WHEN whole = 1 THEN 'name_sounds_alike'
                         WHEN sounds > 1 THEN if(words = sounds, 'same_words', 'words_sound_alike')
                         ELSE if(words = 1, 'same_word', 'word_sounds_alike') END"""
# Two names are compared in full if their kinds sum to at least _LONG.
_PLAIN, _REPEATING, _LONG = range(3)


def with_name_forms(names: DataFrame) -> DataFrame:
    """Keep rows that have a ``name`` and add its ``form``: normalised ``text`` and sorted ``words`` and ``sounds``.

    Also adds ``words``, an array of ``sound, word`` structs, and ``length``, the word count.
    """

    def encode_word(word: Column) -> Column:
        # Fall back to the word itself if its phonetic code is empty (all letters are silent).
        return struct(
            regexp_replace(metaphone(word), lit(r"\A\z"), word).alias("sound"),
            word.alias("word"),
        )

    text = without_accents(clean("name"))
    words = sort_array(transform(tokenize_name("name"), encode_word))
    form = struct(
        text.alias("text"),
        sort_array("words.word").alias("words"),
        col("words.sound").alias("sounds"),
    )
    tokenized = with_columns_evaluated_once(
        names.filter(isnotnull(clean("name"))), words=words
    )
    return tokenized.withColumns({"form": form, "length": size("words")})


def search_names(people: DataFrame, queries: DataFrame | None, top_n: int) -> DataFrame:
    """Return the ``top_n`` people per distinct name in ``queries`` as ``query, rank, person, name, match, mentions``.

    ``people`` has ``person, name, mentions``, where ``mentions`` is the person's total. If ``queries`` is None,
    the names in ``people`` are used as queries.
    """
    entries = _assign_entry_ids(people)
    query_forms = (
        entries
        if queries is None
        else with_name_forms(queries.select("name").distinct())
    )
    query_names = query_forms.select("name", "words", "form", "length").distinct()
    person_entries = entries.withColumn("owner", struct("person", "mentions")).drop(
        "person", "mentions"
    )
    person_stats = person_entries.groupBy("owner").agg(
        F.min("entry").alias("standing"), count("*").alias("names")
    )
    query_names, indexed_names = materialize_all(
        query_names.withColumn("number", monotonically_increasing_id()),
        skew_safe_join(person_entries, person_stats.hint("merge"), "owner").drop(
            "owner"
        ),
    )

    hits = _find_hits_by_pattern(query_names, indexed_names, top_n).unionByName(
        _find_hits_by_comparison(query_names, indexed_names, top_n)
    )
    score = struct(
        "whole", "sounds", "words", -col("length"), (-col("entry")).alias("earliness")
    )
    best_hits = (
        repartition_by_query(hits, top_n * query_names.count())
        .groupBy("number", "standing")
        .agg(F.max(score).alias("fit"))
    )
    ranked = best_hits.withColumn(
        "rank", row_number().over(Window.partitionBy("number").orderBy(desc("fit")))
    )
    top_hits = ranked.filter(col("rank") <= top_n).select("number", "rank", "fit.*")
    matches = top_hits.join(
        query_names.selectExpr("number", "name AS query").hint("merge"), "number"
    ).selectExpr("query", "rank", "-earliness AS entry", f"{_MATCH_TYPE_SQL} AS match")
    results = skew_safe_join(
        matches,
        entries.select("entry", "person", "name", "mentions").hint("merge"),
        "entry",
    )
    return results.select("query", "rank", "person", "name", "match", "mentions")


def _assign_entry_ids(people: DataFrame) -> DataFrame:
    """Add name forms and an ``entry`` id to each name. The smallest id wins ties between hits."""
    sorted_people = people.select("person", "name", "mentions").orderBy(
        desc("mentions"), "person", desc("name")
    )
    return materialize(
        with_name_forms(
            sorted_people.withColumn("entry", monotonically_increasing_id())
        )
    )


def _find_hits_by_pattern(
    query_names: DataFrame, indexed_names: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` people for each key of each query, with each person's best name for that key."""
    single_names = _keys(indexed_names.filter("names = 1"), "standing", "entry").select(
        "key", "standing", "length", "entry"
    )
    by_person = _keys(indexed_names.filter("names > 1"), "standing", "entry").groupBy(
        "key", "standing"
    )
    best_names = by_person.agg(F.min(struct("length", "entry")).alias("best")).select(
        "key", "standing", "best.*"
    )
    top_candidates = top_n_per_group(
        single_names.union(best_names), top_n, ["key"], "length", "entry"
    )
    query_keys = _keys(query_names, "number").withColumnRenamed(
        "length", "asked_length"
    )
    return skew_safe_join(query_keys, top_candidates.hint("merge"), "key").selectExpr(
        "number",
        "standing",
        "entry",
        f"{_FULL_PATTERN_MATCH_SQL} AS whole",
        "sounds",
        "spelled AS words",
        "length",
    )


def _keys(names: DataFrame, *keep_cols: str) -> DataFrame:
    """Return a key per pattern, plus keys for the normalised and exact text with their match level in ``whole``."""
    count_exprs = ("length", "length AS sounds", "length AS spelled")
    text_keys = (
        names.selectExpr(
            *keep_cols,
            *count_exprs,
            f"'{match_level}:' || {text_col} AS key",
            f"{match_level} AS whole",
        )
        for match_level, text_col in ((3, "form.text"), (4, "name"))
    )
    return union_all([patterns(names, *keep_cols, "length"), *text_keys])


def _find_hits_by_comparison(
    query_names: DataFrame, indexed_names: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` people per query and match score, among pairs whose overlap no pattern captures."""
    has_duplicate_codes = size(array_distinct("form.sounds")) < col("length")
    kind = (
        when(is_long_name("form.sounds"), _LONG)
        .when(has_duplicate_codes, _REPEATING)
        .otherwise(_PLAIN)
    )

    def build_blocking_keys(names: DataFrame, id_col: str, kinds: Column) -> DataFrame:
        keyed = names.withColumn("kind", kinds).withColumn(
            "key", _explode_phonetic_keys("form")
        )
        return keyed.select(id_col, xxhash64("key", "kind").alias("key"))

    index_keys = build_blocking_keys(indexed_names, "entry", kind)
    query_keys = build_blocking_keys(
        query_names, "number", explode(sequence(_LONG - kind, lit(_LONG)))
    )
    left = explode_shared_keys(
        query_names.selectExpr("number", "name AS query", "form AS asked"),
        query_keys,
        index_keys,
    )
    right = explode_shared_keys(
        indexed_names.selectExpr(
            "entry", "standing", "length", "name", "form AS filed"
        ),
        index_keys,
        left,
    )
    hits = tiled_join(left, right, "key").selectExpr(
        "number",
        "standing",
        "entry",
        f"{_FULL_MATCH_SQL} + int(name = query) AS whole",
        f"{_overlap_count_sql('sounds')} AS sounds",
        f"{_overlap_count_sql('words')} AS words",
        "length",
    )
    return top_n_per_group(
        hits, top_n, ["number", "whole", "sounds", "words", "length"], "standing"
    )


def _explode_phonetic_keys(form_col: str) -> Column:
    """Explode a name into one phonetic key for the full name and one for each pair of its words."""
    sounds_col = f"{form_col}.sounds"
    pair_keys = f"transform({sounds_col}, (one, at) -> transform(slice({sounds_col}, 1, at), other -> xxhash64(one, other)))"
    full_name_key = (
        f"xxhash64(0, if(size({sounds_col}) > 0, {sounds_col}, array({form_col}.text)))"
    )
    return expr(
        f"explode(array_distinct(array_append(flatten({pair_keys}), {full_name_key})))"
    )


def _overlap_count_sql(field: str) -> str:
    """Build SQL that counts the words or phonetic codes the two names have in common."""
    sides = (("asked", "filed"), ("filed", "asked"))
    counts = (
        f"size(filter({left}.{field}, item -> array_contains({right}.{field}, item)))"
        for left, right in sides
    )
    return f"least({', '.join(counts)})"
