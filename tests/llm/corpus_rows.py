"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SYLLABLES = ["ka", "ro", "mi", "ten", "sul", "va", "dor", "pe", "lin", "go", "shu", "bra"]
# Columns whose names the operators use inside; they must not get in the way.
SCHEMA = "doc_id long, text string, id long, fp string, component string, length int, task int, r string"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def table(spark, texts, first=0):
    """A documents table with the texts, numbered from ``first``, and clashing columns."""
    return spark.createDataFrame(
        [(k, t, 7, "x", "y", 1, 2, "z") for k, t in enumerate(texts, first)], SCHEMA)


def odd_texts(draw: random.Random) -> list[str | None]:
    """Null, empty, blank, repeated, non-Latin and very long texts."""
    long = "\n".join(sentence(draw, 12) for _ in range(3000))
    return [None, "", " \n\t ", "one", "one", "漢字かな交じり文のテスト", "é́ ü \x1c\x85 ß", long, long]
