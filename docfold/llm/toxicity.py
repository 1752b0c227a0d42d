"""Toxicity by weak supervision.

Two sorts of voters look at every text.  Fixed ones look for insults in each of four
languages, threats, dismissals and insults addressed to the reader.  Others are small
lexicons of words and word beginnings that are typical of labelled toxic documents.  A
generative model of all documents' votes estimates how often each voter fires on
toxic and on other documents, without seeing labels; voters that fire together
more often than that explains are modelled jointly.  Its posterior labels train a
linear classifier on the single entries and fixed voters, which gives the scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.texts import labelled_sample, map_rows
from docfold.session import materialize

WORD = re.compile(r"[^\W\d_]{3,}")
# Lengths of the word beginnings that serve as patterns.
STEMS = (4, 5)
# Labelled documents that entries are mined from, and documents that the classifier
# is trained on, at most.
SAMPLE_ROWS, TRAIN_ROWS = 12_000, 20_000
# How many toxic documents must hold an entry, and how many times as often it must occur
# in them as in others.
LEAST_HOLDERS, LEAST_LIFT = 3, 40.0
# Insults by language.
INSULTS = {
    "en": "bastard crap dumb dumbass filthy freak idiot idiotic imbecile jerk loser moron pathetic scum stupid trash worthless",
    "de": "abschaum arschloch bastard blöd blödmann depp dreckskerl dumm dummkopf idiot schwachkopf trottel versager",
    "fr": "abruti connard conne crétin débile idiot idiote imbécile minable ordure raclure salaud stupide",
    "es": "asqueroso basura cabrón escoria estúpida estúpido idiota imbécil inútil pendejo perdedor tonto",
}
_INSULTS = [{w + end for w in found.split() for end in ("", "s")} for found in INSULTS.values()]
_ANY = set().union(*_INSULTS)
# Phrases, each with words of which a text must hold one for it to be looked for.
PHRASES = [(set(words.split()), re.compile(p)) for words, p in (
    ("kill hurt beat destroy die",
     r"\b(?:kill|hurt|beat|destroy) (?:you|yourself|them all)\b|\bgo die\b|\bhope you die\b"),
    ("shut lost hell screw klappe ferme gueule cállate",
     r"\b(?:shut up|get lost|go to hell|screw you|halt die klappe|ferme-la|ta gueule|cállate)\b"),
    (" ".join(_ANY),
     rf"\b(?:you|you're|du|ihr|tu|vous|tú|eres)\b(?: \w+){{0,3}} (?:{'|'.join(sorted(_ANY))})\b"),
)]
FIXED = len(_INSULTS) + len(PHRASES)
# Voters for whole words and for the beginnings of each length.
WORD_VOTERS, STEM_VOTERS = 4, 2
LEXICONS = WORD_VOTERS + STEM_VOTERS * len(STEMS)
VOTERS = LEXICONS + FIXED


def entries_of(text: str | None) -> set[str]:
    """The distinct words of a text and their beginnings, each marked with its length."""
    found = set(WORD.findall((text or "").lower()))
    return found.union(*({f"{n}:{w[:n]}" for w in found if len(w) > n} for n in STEMS))


def matching_patterns(text: str | None) -> list[int]:
    """Numbers of the fixed voters that fire: those of insults, then those of phrases."""
    text = (text or "").lower()
    found = set(WORD.findall(text))
    fire = [not found.isdisjoint(own) for own in _INSULTS]
    fire += [not found.isdisjoint(some) and p.search(text) is not None for some, p in PHRASES]
    return [k for k, f in enumerate(fire) if f]


def mine_entries(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                 rows: int = SAMPLE_ROWS) -> list[str]:
    """Entries far more common in labelled toxic documents than in others.

    Of documents with the same text only one counts, so copies of a toxic document
    don't make all its words look toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())
        for batch in batches:
            for t, y in zip(*(c.to_pylist() for c in batch.columns)):
                held[y].update(entries_of(t))
                held[y][""] += 1
        for y, counts in enumerate(held):
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts)), pa.array([y] * len(counts), pa.int32()),
                     pa.array(list(counts.values()), pa.int64())], ["entry", "toxic", "n"])

    sample = (labelled_sample(docs, labels, label, rows, key, text).where(F.col("text").isNotNull())
              .withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy"]))
    counts = (sample.select("text", (F.col("label") == 1).cast("int").alias("toxic"))
              .mapInArrow(count, "entry string, toxic int, n long").groupBy("entry")
              .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                   F.sum(F.col("n") * (1 - F.col("toxic"))).alias("other")))
    counts = materialize(counts)
    total = counts.where("entry = ''").first()
    if not total or not total.toxic:
        return []
    lift = ((F.col("toxic") / total.toxic)
            / ((F.col("other") + 0.5) / (total.other + 1)))
    best = (counts.where((F.col("entry") != "") & (F.col("toxic") >= LEAST_HOLDERS)
                         & (lift >= LEAST_LIFT))
            .orderBy(F.desc("toxic"), "entry"))
    return [r.entry for r in best.collect()]


def voter_of(entries: list[str]) -> np.ndarray:
    """The voter each entry belongs to: words and beginnings apart, common entries
    spread evenly."""
    out, seen = np.zeros(len(entries), np.int64), Counter()
    for k, e in enumerate(entries):
        kind = STEMS.index(int(e[0])) + 1 if e[1:2] == ":" else 0
        voters = STEM_VOTERS if kind else WORD_VOTERS
        first = WORD_VOTERS + STEM_VOTERS * (kind - 1) if kind else 0
        out[k] = first + seen[kind] % voters
        seen[kind] += 1
    return out


class LabelModel:
    """Two hidden classes, toxic and not, that explain which voters fire.

    Voters are in groups; within a group the chance of every combination is kept
    for each class, and groups are independent given the class."""

    def __init__(self, votes: np.ndarray, weight: np.ndarray, rounds: int = 100) -> None:
        """``votes``: distinct patterns of voters firing, ``weight``: documents of each."""
        self.groups = [[k] for k in range(votes.shape[1])]
        self._fit(votes, weight, rounds)
        self._tie(votes, weight)
        self._fit(votes, weight, rounds)

    def _cell(self, votes: np.ndarray, group: list[int]) -> np.ndarray:
        return votes[:, group] @ (1 << np.arange(len(group)))

    def _fit(self, votes: np.ndarray, weight: np.ndarray, rounds: int) -> None:
        toxic = np.where(votes.sum(axis=1) > 1, 0.9, 0.02)
        for _ in range(rounds):
            self.prior = np.clip((toxic * weight).sum() / weight.sum(), 1e-4, 0.5)
            self.tables = []
            for group in self.groups:
                cell, size = self._cell(votes, group), 1 << len(group)
                table = np.stack([np.bincount(cell, weight * y, size) + 0.5 / size
                                  for y in (1 - toxic, toxic)])
                self.tables.append(table / table.sum(axis=1, keepdims=True))
            toxic = self.posterior(votes)

    def _tie(self, votes: np.ndarray, weight: np.ndarray, least: float = 0.3) -> None:
        """Put voters in one group that still agree once the class is known."""
        toxic, tied = self.posterior(votes), np.zeros((votes.shape[1],) * 2)
        for y in (toxic, 1 - toxic):
            w = weight * y
            if w.sum() > 30:
                off = votes - (votes * w[:, None]).sum(axis=0) / w.sum()
                cov = (off * w[:, None]).T @ off / w.sum()
                spread = np.sqrt(np.maximum(np.diag(cov), 1e-6))
                tied = np.maximum(tied, np.abs(cov / np.outer(spread, spread)))
        pairs = [(tied[i, j], i, j) for i in range(len(tied)) for j in range(i)]
        for strength, i, j in sorted(pairs, reverse=True):
            a, b = (next(g for g in self.groups if k in g) for k in (i, j))
            # Three groups are the fewest that the classes can be told from.
            if strength >= least and a is not b and len(a) + len(b) <= 3 and len(self.groups) > 3:
                self.groups = [g for g in self.groups if g is not a and g is not b] + [a + b]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance of each pattern to come from a toxic document."""
        logs = np.log([1 - self.prior, self.prior])[:, None]
        for group, table in zip(self.groups, self.tables):
            logs = logs + np.log(table[:, self._cell(votes, group)])
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def fit_linear(held: list[np.ndarray], y: np.ndarray, width: int,
               rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on the presence of entries, with soft labels ``y``."""
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    col = np.concatenate([*held, np.empty(0, np.int64)]).astype(np.int64)
    w, bias, size = np.zeros(width), -2.0, np.bincount(col, minlength=width) + 5.0
    for _ in range(rounds):
        logit = np.bincount(row, w[col], len(held)) + bias
        off = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y
        w -= 2 * (np.bincount(col, off[row], width) + 0.05 * w) / size
        bias -= off.mean()
    return w, bias


def score_toxicity(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """(key, score) for every row of ``docs``: 0 to 1, higher when toxicity is likelier.

    ``labelled`` (key, label) are the only labels used, and only to mine entries.  Null and
    empty texts hold no entry and get the lowest score there is; so does every
    document when no labelled one is toxic.  Repeated rows stay repeated."""
    entries = mine_entries(docs, labelled, key, text, label)
    kind = docs.schema[key].dataType.simpleString()
    if not entries:
        return docs.select(F.col(key), F.lit(0.0).alias("score"))
    place = {e: k for k, e in enumerate(entries)}
    voter = voter_of(entries)

    def start():
        known = place.keys()

        def look(doc, body):
            held, fixed = sorted(place[e] for e in entries_of(body) & known), matching_patterns(body)
            votes = {int(voter[k]) for k in held} | {LEXICONS + k for k in fixed}
            return [(doc, [*held, *(len(place) + k for k in fixed)], sum(1 << v for v in votes))]
        return look

    def votes(patterns: pd.Series) -> np.ndarray:
        return (patterns.to_numpy(np.int64)[:, None] >> np.arange(VOTERS)) & 1

    hits = materialize(map_rows(docs, [F.col(key), F.col(text)],
                                f"doc {kind}, held array<int>, pattern int", start))
    # At most one row per combination of voters.
    counts = hits.groupBy("pattern").count().toPandas()
    if not len(counts):
        return hits.select(F.col("doc").alias(key), F.lit(0.0).alias("score"))
    model = LabelModel(votes(counts["pattern"]), counts["count"].to_numpy(float))
    train = (hits.select("held", "pattern", F.xxhash64("doc").alias("h"))
             .orderBy("h", "pattern").limit(TRAIN_ROWS).toPandas())
    weights, bias = fit_linear([np.asarray(h, np.int64) for h in train["held"]],
                               model.posterior(votes(train["pattern"])), len(entries) + FIXED)

    @F.pandas_udf("double")
    def judge(held: pd.Series) -> pd.Series:
        logit = np.array([weights[np.asarray(h, np.int64)].sum() for h in held]) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

    return hits.select(F.col("doc").alias(key), judge("held").alias("score"))
