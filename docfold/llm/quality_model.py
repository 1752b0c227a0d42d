"""Document quality by attention-based multiple-instance learning.

Labels belong to whole documents, but what makes a document bad may sit in one
passage.  Every passage is encoded on its own; a gated attention, learned from
the document labels alone, weighs the passages; and the weighted mean of their
representations gives the document's score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.texts import labelled_sample, text_udf

PASSAGE = 1_000
# Labelled documents that the model is trained on, at most.
SAMPLE_ROWS = 6_000
HIDDEN, GATES = 16, 8
STEPS, BATCH, RATE = 1_500, 128, 0.01

# Kinds of characters a passage is described by; all others are of one more kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r",
         ".", ",", "!?", ";:", "|", "#*$%&<>", "\"'()[]{}", "-_/=+@~^\\`"]


def _kind(char: str) -> int:
    """The kind of a character: letters, digits and spaces of every script are alike."""
    for k, chars in enumerate(KINDS):
        if char in chars:
            return k
    tests = [char.isalpha() and not char.isupper(), char.isupper(), char.isdecimal(), char.isspace()]
    return tests.index(True) if True in tests else len(KINDS)


# By code point; those above the basic plane, mostly pictures, are of the last kind.
_KIND = np.array([*map(_kind, map(chr, range(0xFFFF))), len(KINDS)])
WIDTH = len(KINDS) + 5


def encode_passages(text: str | None) -> np.ndarray:
    """One row of ``WIDTH`` numbers for each passage of the whole text; a text
    without characters has one passage of zeros."""
    text = text or ""
    n = max(1, -(-len(text) // PASSAGE))
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF)
    place = np.arange(len(codes)) // PASSAGE
    counts = np.bincount(place * (len(KINDS) + 1) + _KIND[codes], minlength=n * (len(KINDS) + 1))
    size = np.maximum(np.bincount(place, minlength=n), 1)[:, None]
    more = np.zeros((n, 4))
    for k in range(n):
        found = text[k * PASSAGE:(k + 1) * PASSAGE].split()
        if found:
            more[k] = (len(set(found)) / len(found),
                       sum(a == b for a, b in zip(found, found[1:])) / len(found),
                       sum(map(str.isupper, found)) / len(found), len(found) / PASSAGE)
    return np.hstack([np.sqrt(counts.reshape(n, -1) / size), more])


class AttentionModel:
    """Encoder, gated attention and classifier, as plain arrays."""

    def __init__(self, seed: int = 11) -> None:
        draw = np.random.default_rng(seed)
        self.w = {"encode": draw.normal(0, 0.5, (WIDTH + 1, HIDDEN)),
                  "value": draw.normal(0, 0.3, (HIDDEN, GATES)),
                  "gate": draw.normal(0, 0.3, (HIDDEN, GATES)),
                  "weigh": draw.normal(0, 0.3, GATES),
                  "judge": np.zeros(HIDDEN + 1)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``x``: the passages of all documents, one after the other; ``first``: where the
        passages of each document start."""
        w = self.w
        owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(x)))
        x = np.hstack([x, np.ones((len(x), 1))])
        h = np.tanh(x @ w["encode"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = value * gate @ w["weigh"]
        share = np.exp(raw - np.maximum.reduceat(raw, first)[owner])
        share /= np.add.reduceat(share, first)[owner]
        mean = np.add.reduceat(share[:, None] * h, first)
        logit = mean @ w["judge"][:-1] + w["judge"][-1]
        return {"x": x, "h": h, "value": value, "gate": gate, "share": share, "mean": mean,
                "owner": owner, "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30)))}

    def _gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.w, self._forward(x, first)
        off = (f["score"] - y) / len(y)
        d_mean = (off[:, None] * w["judge"][:-1])[f["owner"]]
        d_share = (d_mean * f["h"]).sum(axis=1)
        d_raw = f["share"] * (d_share - np.add.reduceat(f["share"] * d_share, first)[f["owner"]])
        d_both = d_raw[:, None] * w["weigh"]
        d_value = d_both * f["gate"] * (1 - f["value"] ** 2)
        d_gate = d_both * f["value"] * f["gate"] * (1 - f["gate"])
        d_h = (f["share"][:, None] * d_mean
               + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ d_h, "value": f["h"].T @ d_value, "gate": f["h"].T @ d_gate,
                "weigh": d_raw @ (f["value"] * f["gate"]),
                "judge": np.append(off @ f["mean"], off.sum())}

    def fit(self, documents: list[np.ndarray], y: np.ndarray, seed: int = 5) -> AttentionModel:
        """Adam steps on random batches of documents."""
        draw = np.random.default_rng(seed)
        slow = {k: np.zeros_like(v) for k, v in self.w.items()}
        spread = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, STEPS + 1):
            pick = draw.integers(0, len(documents), BATCH)
            rate = RATE * (1 - step / (STEPS + 1))
            held = [documents[k] for k in pick]
            first = np.cumsum([0, *map(len, held[:-1])])
            for k, g in self._gradients(np.concatenate(held), first, y[pick]).items():
                g = g + 1e-5 * self.w[k]
                slow[k] = 0.9 * slow[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                self.w[k] = self.w[k] - rate * (slow[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def score(self, passages: np.ndarray) -> float:
        """The chance that a document with these passages is good."""
        return float(self._forward(passages, np.zeros(1, int))["score"][0])


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", rows: int = SAMPLE_ROWS) -> AttentionModel:
    """A model from at most ``rows`` labelled documents, with all their passages.
    Without labels every score is 0.5."""

    def encode(texts: list[str | None]) -> pd.DataFrame:
        return pd.DataFrame({"x": [encode_passages(t).astype(np.float32).ravel() for t in texts]})

    column = text_udf("x array<float>", lambda: encode)
    found = (labelled_sample(docs, labels, label, rows, key, text)
             .select("k", column(F.col("text"))["x"].alias("x"), "label").toPandas())
    model = AttentionModel()
    if not len(found):
        return model
    found = found.sort_values(["k", "label"])
    return model.fit([np.asarray(x, float).reshape(-1, WIDTH) for x in found["x"]],
                     found["label"].to_numpy(float))


def score_quality(model: AttentionModel):
    """Column function from a text to a struct with ``score``, 0 to 1, higher for
    good documents.  Null and empty texts are scored as one empty passage."""
    return text_udf("score double", lambda: lambda texts: pd.DataFrame(
        {"score": [model.score(encode_passages(t)) for t in texts]}))
