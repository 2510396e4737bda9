"""Small test corpora. All text is synthetic."""

import random
from itertools import product

from pyspark.sql import functions as F

WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprstvz", "aeiouéö", "lmnrst", ("", "a", "o"))
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "kept",
    "cut",
    "passages",
    "spans",
    "copy",
    "toxic",
    "host",
)


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def apply_random_edits(text, n_edits, seed):
    """Return the text after `n_edits` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_removed] = [f"x{rng.random():.6f}"] * n_added
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering nulls, duplicate rows and IDs, and empty, blank, unusual or long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text("unnamed", 70)),
        (None, None),
        (9004, generate_text("twice", 80)),
        (9004, generate_text("twice", 80)),
        (9005, generate_text("one version", 60)),
        (9005, generate_text("another version", 60)),
        (9006, "One"),
        (-9007, "oNE"),
        (
            9008,
            "É é\u00a0é \u2003\n 日本語のテキスト 🙂🙂 nul\x00byte it's <|endoftext|>  \n\n<|endoftext|>",
        ),
        (9009, "a" * 5_000),
        (9010, "la " * 3_000),
        (2**62, generate_text("long", 40_000)),
    ]


def documents(spark, rows, *, clashing=False):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return (
        docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else docs_df
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def split_words(text):
    return (text or "").encode().lower().split()
