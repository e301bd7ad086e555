"""Small corpora for the tests. All texts are synthetic."""

import random
import string

from pyspark.sql.functions import lit

from casegraph.sources.literals import literal_table

# Fragments for building texts that exercise tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    *("a", "the", "Word", "naïve", " Été", " Мир", "中", "😀", "e\u0301", "İ", "ΟΣ"),
    *("12", ".", ",", "$$", "(", "-", "_", "\0"),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
    ),
    *("'", "re", "'s", "'ll", "'ve", "<|endoftext|>", "<|startoftext|>", "<|"),
]


def make_edge_case_texts(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


def make_random_words(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7))) + "q"
        for _ in range(count)
    ]


def make_random_text(word_count, seed=0):
    return " ".join(make_random_words(word_count, seed))


# Null, empty, blank and very long texts; duplicate rows, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n "),
    (4, make_random_text(30_000)),
    (5, "twice the same row"),
    (5, "twice the same row"),
    (5, "one id, another text"),
    (None, "a row without an id"),
    (None, None),
    (-(2**62), "x" * 20_000),
]


def documents(spark, rows, *extra_columns):
    """Build a multi-partition ``doc_id, text`` DataFrame, with dummy ``extra_columns`` for testing name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = literal_table(spark, rows, "doc_id long, text string").repartition(3)
    return df.select("*", *(lit("clash").alias(name) for name in extra_columns))


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, label int")


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_held_out_outcomes(spark, predictions, source_dir, label_col):
    """Return the confusion matrix of the held-out rows as ``{(actual, predicted): count}``."""
    labeled_df = predictions.filter("held_out").join(
        spark.read.parquet(f"{source_dir}/labels.parquet"), "doc_id"
    )
    counts = {
        row[:2]: row[2]
        for row in labeled_df.groupBy(label_col, "predicted").count().collect()
    }
    return {
        (actual, predicted): counts.get((actual, predicted), 0)
        for actual in (0, 1)
        for predicted in (0, 1)
    }
