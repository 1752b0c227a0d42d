"""Filtering documents by rules and an isolation forest over the rules' statistics.

Two fixed rules reject a document outright: too few words, or too many words in
passages that the text repeats.  For the rest, random splits on the statistics
isolate unusual documents after few steps.  The forest grows on labelled good
documents, and the path length below which a document goes is read off all
labelled rows: as many bad documents as possible, while hardly any good one is
lost.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.texts import SPACES, text_udf, words
from docfold.session import stored

SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# An isolation tree is grown on a few rows drawn from all usual ones; with more, unusual
# rows would hide among them.
TREES, TREE_ROWS, MOST_DEPTH = 100, 256, 16
# Decimals to which path lengths are told apart when the threshold is chosen.
DECIMALS = 5
# How many bad documents, as a share of all bad ones, weigh as much as losing the
# same share of the good ones.
GOOD_WEIGHT = 20


def count_rules(text: str | None) -> tuple[int, ...]:
    """The statistics named in ``COUNTS`` and, for the forest only, the numbers of
    words in capitals, of digits, of sentence marks and of words equal to the one before."""
    text = text or ""
    found = words(text)
    n = len(found)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    repeated = 0
    if n > WINDOW:
        grams = np.fromiter(map(hash, zip(*(found[k:] for k in range(WINDOW)))), np.int64,
                            n - WINDOW + 1)
        ranked = np.sort(grams)
        if (ranked[1:] == ranked[:-1]).any():
            order = np.argsort(grams, kind="stable")
            same = grams[order[1:]] == grams[order[:-1]]
            again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            edge = np.zeros(n + 1, np.int64)
            np.add.at(edge, again, 1)
            np.add.at(edge, again + WINDOW, -1)
            repeated = int((np.cumsum(edge)[:n] > 0).sum())
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, sum(map(str.isupper, found)), sum(map(text.count, "0123456789")),
            sum(map(text.count, ".,;:!?")), sum(map(eq, found, found[1:])))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Which rows of counts break a fixed rule."""
    return (counts[:, 0] < LEAST_WORDS) | (
        100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])


def rates(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: roots of counts per word or character, so that
    length alone makes no document unusual; one odd word in a short text counts
    for little."""
    x = counts.astype(float)
    n, chars = x[:, :1] + 20, x[:, 1:2] + 100
    return np.sqrt(np.hstack([x[:, [2, 6]] / chars, x[:, [1, 3, 4, 5, 7, 8]] / n]))


def _usual_depth(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which random splits isolate one of ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n,
                    n - 1)


class IsolationForest:
    """Random splits over the box that all rows span, grown until they isolate the
    usual rows.  A part of the box without usual rows ends a path at once, so a
    document unlike any usual one has a short path even where all usual ones agree.

    Trees are arrays: the feature, the split and the first child of each node; a
    leaf has feature -1 and the depth of its rows as split."""

    def __init__(self, usual: np.ndarray, box: tuple[np.ndarray, np.ndarray],
                 seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.usual = float(_usual_depth(min(len(usual), TREE_ROWS)))
        self.trees = [self._grow(usual[draw.permutation(len(usual))[:TREE_ROWS]], *box, draw)
                      for _ in range(TREES)]

    def _grow(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
              draw: np.random.Generator) -> tuple[np.ndarray, ...]:
        nodes, todo = [[-1, 0.0, 0]], [(0, rows, low, high, 0)]
        while todo:
            at, part, low, high, depth = todo.pop()
            open_ = np.flatnonzero(high > low)
            if depth >= MOST_DEPTH or len(part) < 2 or not len(open_):
                nodes[at][1] = depth + float(_usual_depth(len(part)))
                continue
            f = draw.choice(open_)
            split = draw.uniform(low[f], high[f])
            nodes[at] = [f, split, len(nodes)]
            for above in (False, True):
                nodes.append([-1, float(depth + 1), 0])
                side = part[(part[:, f] > split) == above]
                if len(side):
                    ends = low.copy(), high.copy()
                    ends[not above][f] = split
                    todo.append((len(nodes) - 1, side, *ends, depth + 1))
        return tuple(np.array(c) for c in zip(*nodes))

    def depth(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length relative to the usual one; small is anomalous."""
        total = np.zeros(len(rows))
        for feature, split, child in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (live := np.flatnonzero(feature[at] >= 0)).size:
                node = at[live]
                at[live] = child[node] + (rows[live, feature[node]] > split[node])
            total += split[at]
        return total / (TREES * self.usual)


class QualityModel:
    """An isolation forest, if there is one, with the path length below which documents go."""

    def __init__(self, forest: IsolationForest | None = None, least: float = 0.0) -> None:
        self.forest, self.least = forest, least

    def judge(self, texts: list[str | None]) -> pd.DataFrame:
        counts = np.array([count_rules(t) for t in texts], np.int64).reshape(-1, 9)
        out = pd.DataFrame(counts[:, :5], columns=COUNTS)
        out["base_failed"] = base_failed(counts)
        out["path_length"] = self.forest.depth(rates(counts)) if self.forest else 1.0
        out["kept"] = ~out["base_failed"] & (out["path_length"] >= self.least)
        return out


def least_path_length(found: pd.DataFrame) -> float:
    """The path length that parts good from bad documents at the least cost.  ``found`` has
    a row for every ``path_length`` of labelled documents: how many ``good`` and ``bad``
    ones that pass the fixed rules have it."""
    found = found.sort_values("path_length")
    good, bad = found["good"].to_numpy(), found["bad"].to_numpy()
    if not good.sum() or not bad.sum():
        return 0.0
    at = found["path_length"].to_numpy()
    limits = np.concatenate([[0.0], (at[1:] + at[:-1]) / 2])
    below = [np.concatenate([[0], np.cumsum(n)[:-1]]) / n.sum() for n in (good, bad)]
    return float(limits[(GOOD_WEIGHT * below[0] - below[1]).argmin()])


def fit_quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality") -> QualityModel:
    """The model from all documents with ``label`` 1 (good) or another value (bad).

    The range of the statistics and the threshold come from every labelled document; each
    tree has its own draw from all good ones.  What comes to the driver does not grow with
    the table: the rows of the trees, and a count for each path length.  Without labelled
    good documents the model applies the fixed rules alone."""
    def count(texts: list[str | None]) -> pd.DataFrame:
        counts = np.array([count_rules(t) for t in texts], np.int64).reshape(-1, 9)
        return pd.DataFrame({"passed": ~base_failed(counts), "rates": list(rates(counts))})

    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("k"), (F.col(label) == 1).alias("good"))
    counted = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("k"), text_udf("passed boolean, rates array<double>", lambda: count)(F.col(text)).alias("r"))
    passed = stored(counted.join(known, "k").where("r.passed").select("k", "good", "r.rates"), "labelled-rates")

    usual = (passed.where("good").orderBy(F.xxhash64("k"), "k").limit(TREES * TREE_ROWS)
             .orderBy("k").select("rates").collect())
    if len(usual) < 2:
        return QualityModel()
    width = len(usual[0].rates)
    ends = passed.select(*[f(F.col("rates")[i]) for f in (F.min, F.max) for i in range(width)]).first()
    forest = IsolationForest(np.array([r.rates for r in usual]),
                             (np.array(ends[:width]), np.array(ends[width:])))

    @F.pandas_udf("double")
    def path_length(rows: pd.Series) -> pd.Series:
        return pd.Series(forest.depth(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

    found = (passed.select("good", F.round(path_length("rates"), DECIMALS).alias("path_length"))
             .groupBy("path_length").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    return QualityModel(forest, least_path_length(found.toPandas()))


def judge_quality(model: QualityModel):
    """Column function from a text to its statistics and verdict: a struct with the
    fields of ``COUNTS``, base_failed, path_length and kept.  A null text counts as
    empty and fails the fixed rules."""
    return text_udf(", ".join(f"{c} long" for c in COUNTS)
                    + ", base_failed boolean, path_length double, kept boolean",
                    lambda: model.judge)
