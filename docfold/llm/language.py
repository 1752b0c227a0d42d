"""Language identification by compression.

A zstandard dictionary of raw text is kept for every language.  A text is
compressed with each; the language whose dictionary makes it smallest shares the
most words with it.  When the runner-up comes close the answer is not certain.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.texts import text_udf

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")

# Labelled documents per language that its dictionary is made of, at most.
SAMPLE_ROWS = 200
# Steps in which the share of texts to choose from is set.
SHARES = 1 << 40
LEVEL = 6
# Bytes compressed at once: in longer pieces the text itself outweighs the dictionary.
PIECE = 2_000
# Saving over the runner-up, as a share of the compressed size, under which the
# answer is not certain.
LEAST_MARGIN = 0.01
# Share of the size by which the runner-up must be larger for a score near 0.75.
SCORE_WIDTH = 0.02


def letters(text: str) -> str:
    """All words of the text in lower case, without digits, number signs and marks, which
    say nothing about the language."""
    return " ".join(w for w in WORD.findall(text.lower()) if any(map(str.isalpha, w)))


def sample_languages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     lang: str = "lang", rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """Raw dictionary content by language, the most common one first: the whole texts of
    at most ``rows`` documents of each, chosen by the hashes of text and key.  Rows without
    text or language are left out; of equal texts of a language only one counts."""
    common = (docs.groupBy(F.col(lang).cast("string").alias("lang")).count()
              .orderBy(F.desc("count"), "lang"))
    known = docs.where(F.col(lang).isNotNull() & (F.trim(text) != "")).select(
        F.col(lang).cast("string").alias("lang"), F.xxhash64(key).alias("h"),
        F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    # Only hashes are ranked, and only of about four times as many rows as are wanted, however
    # common the language is.  The texts of the chosen rows are fetched afterwards.
    share = F.pmod("copy", F.lit(SHARES)) / SHARES
    few = known.join(F.broadcast(common), "lang").where(share * F.col("count") <= 4 * rows)
    first = Window.partitionBy("lang").orderBy("h", "copy")
    chosen = (few.groupBy("lang", "copy").agg(F.min("h").alias("h"))
              .withColumn("n", F.row_number().over(first)).where(F.col("n") <= rows))
    found: dict[str, dict[int, str]] = {}
    for r in (known.join(F.broadcast(chosen), ["lang", "copy", "h"])
              .select("lang", "n", "text").toLocalIterator()):
        found.setdefault(r.lang, {})[r.n] = letters(r.text)
    return {r.lang: "\n".join(t for _, t in sorted(found[r.lang].items())).encode()
            for r in common.collect() if r.lang in found}


def identify_language(samples: dict[str, bytes]):
    """Column function from a text to a struct: ``lang`` is the language that
    compresses it best, ``score`` says from 0 to 1 how clearly, and ``certain`` is
    false where the margin is narrow.  A text that is null or has no letter is
    ``und`` with score 0; so is every text when there are no languages.  Where languages
    compress a text equally well the first of them is given.  Repeated rows get equal results."""

    def start():
        names = list(samples)
        packers = []
        for name in names:
            content = zstandard.ZstdCompressionDict(samples[name],
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(
                dict_data=content, write_checksum=False, write_content_size=False,
                write_dict_id=False))

        def identify(text: str | None) -> tuple[str, float, bool]:
            body = letters(text or "").encode()
            if not names or not body:
                return UNKNOWN, 0.0, False
            pieces = [body[at:at + PIECE] for at in range(0, len(body), PIECE)]
            sizes = np.array([sum(len(p.compress(x)) for x in pieces) for p in packers], float)
            best = int(sizes.argmin())
            more = sizes / sizes[best] - 1
            score = 1 / np.exp2(-more / SCORE_WIDTH * 1.6).sum()
            margin = np.delete(more, best).min(initial=1.0)
            return names[best], float(score), bool(margin >= LEAST_MARGIN)

        return lambda texts: pd.DataFrame([identify(t) for t in texts],
                                          columns=["lang", "score", "certain"])

    return text_udf("lang string, score double, certain boolean", start)


def language_or_unknown(found: Column) -> Column:
    """The language of an ``identify_language`` result, ``und`` where not certain."""
    return F.when(found["certain"], found["lang"]).otherwise(UNKNOWN)
