"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

ODD_ROWS = [
    (None, "a text without an id that has a few words", "en", "web", 1),
    (9001, None, "en", "web", 2),
    (9002, "", None, None, 3),
    (9003, " \n\t ", "en", "web", 4),
    (9004, "one", "en", "books", 5),
    (9005, "repeated row of the table with some words in it to fill the line", "en", "web", 6),
    (9005, "repeated row of the table with some words in it to fill the line", "en", "web", 6),
    (9006, "ÄÖÜ straße 日本語 naïve. ÄÖÜ straße!", "de", "web", 7),
]
SCHEMA = "doc_id bigint, text string, lang string, source string, size int"
"""``size`` stands for any further column, with a name that operators use themselves."""


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    """``n`` random words in sentences and lines."""
    out = []
    while n > 0:
        k = min(n, rng.randint(3, 14))
        out.append(" ".join(words(rng, k)).capitalize() + "." + rng.choice([" ", " ", "\n"]))
        n -= k
    return "".join(out).strip()


def documents(spark, texts: dict[int, str], odd: bool = True):
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows + (ODD_ROWS if odd else []), SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
