"""Small document tables for the corpus operators' tests."""

import random

SCHEMA = "doc_id long, text string, source string, TEXT string, kept int, `a.b` string, mark string"


def documents(spark, rows):
    """Rows of (doc_id, text[, source]) with further columns whose names clash with the operators' own."""
    filled = [(r[0], r[1], r[2] if len(r) > 2 else "s", "other", 7, "x", "y") for r in rows]
    return spark.createDataFrame(filled, SCHEMA)


def prose(seed, words, vocabulary=4000):
    """Made-up text of a number of words."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def odd_rows():
    """NULL and empty texts, white space only, one very long text, repeated texts and rows, a NULL id."""
    long = prose(1, 60_000)
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "one  two"), (5, "one  two"), (6, long), (7, long + " end"),
            (8, "é 'ñ' 漢字 ß"), (None, "one two"), (None, None), (9, "a" * 5000)]
