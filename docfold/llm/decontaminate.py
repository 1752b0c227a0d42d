"""Finding benchmark passages in documents by greedy string tiling.

Five-word seeds that a document shares with a benchmark item are found with
Karp-Rabin hashes that run over the document.  For every item with a shared
seed, the longest match of words that no earlier match has marked is marked in
document and item, again and again, until none of at least a seed's length is
left.  The share of the item's words that are marked does not depend on the
order in which the document has them, so reordered passages are caught too.

The benchmark is worked off in blocks of bounded size: each is sent to the
executors and held against all documents, which are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.texts import text_udf

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
# Words of benchmark items sent to the executors at once: some tens of megabytes.
BLOCK_WORDS = 1_000_000


def _hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` ids, a polynomial modulo 2 ** 64."""
    if len(ids) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(ids) - n + 1, np.uint64)
    for k in range(n):
        out = out * BASE + ids[k:len(ids) - n + 1 + k]
    return out


def greedy_tiles(text: np.ndarray, item: np.ndarray, at: np.ndarray, to: np.ndarray,
                 least: int) -> list[tuple[int, int, int]]:
    """(start in text, start in item, length) of the tiles, longest first.

    ``at`` and ``to`` are the starts, in text and item, of equal runs of ``least``
    words; every equal run of that length must be among them."""
    order = np.lexsort((at, at - to))
    at, to = at[order], to[order]
    # Seeds in a row on one diagonal make one match.
    new = np.flatnonzero((np.diff(at) != 1) | (np.diff(at - to) != 0)) + 1
    starts = np.concatenate([[0], new])
    sizes = np.diff(np.append(starts, len(at))) + least - 1
    matches = [(int(n), int(at[s]), int(to[s])) for s, n in zip(starts, sizes)]
    in_text, in_item, tiles = np.zeros(len(text), bool), np.zeros(len(item), bool), []
    by_size: dict[int, list[tuple[int, int]]] = {}
    for n, a, b in matches:
        by_size.setdefault(n, []).append((a, b))
    for n in range(max(by_size), least - 1, -1):
        for a, b in sorted(by_size.pop(n, [])):
            taken = in_text[a:a + n] | in_item[b:b + n]
            if not taken.any():
                in_text[a:a + n] = in_item[b:b + n] = True
                tiles.append((a, b, n))
                continue
            # What earlier tiles have left of this match waits for its own length.
            edge = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(int)))
            for s, e in zip(edge[::2], edge[1::2]):
                if e - s >= least:
                    by_size.setdefault(int(e - s), []).append((a + int(s), b + int(s)))
        if in_item.all():
            break
    return tiles


class Index:
    """Seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, list[str]]], least: int) -> None:
        self.least, self.names = least, [name for name, _ in items]
        self.ids: dict[str, int] = {}
        self.items = [np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in found],
                               np.uint64) for _, found in items]
        hashes = [_hashes(x, least) for x in self.items]
        owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.seeds, self.owner, self.place = every[order], owner[order], place[order]

    def search(self, text: str | None, share: float) -> list[dict]:
        """Items of which the document's tiles cover at least ``share``."""
        known = self.ids.get
        ids = np.array([known(w, 0) for w in WORD.findall((text or "").lower())], np.uint64)
        if len(ids) < self.least:
            return []
        seen = np.append(0, np.cumsum(ids == 0))
        spots = np.flatnonzero(seen[self.least:] == seen[:-self.least])
        if not len(spots):
            return []
        found = _hashes(ids, self.least)[spots]
        first = np.searchsorted(self.seeds, found, "left")
        n = np.searchsorted(self.seeds, found, "right") - first
        at = np.repeat(spots, n)
        seed = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out = []
        for k in np.unique(self.owner[seed]):
            own, item = self.owner[seed] == k, self.items[k]
            a, b = at[own], self.place[seed[own]]
            run = np.arange(self.least)
            same = (ids[a[:, None] + run] == item[b[:, None] + run]).all(axis=1)
            if same.any():
                tiles = greedy_tiles(ids, item, a[same], b[same], self.least)
                covered = sum(t[2] for t in tiles) / len(item)
                if covered >= share:
                    out.append({"item": self.names[k], "coverage": covered,
                                "tiles": [{"start": a, "item_start": b, "words": n}
                                          for a, b, n in sorted(tiles)]})
        return out


def _blocks(benchmark: DataFrame, key: str, text: str, least: int) -> Iterator[list]:
    """The items that have at least one seed, in lists of bounded size."""
    block, size = [], 0
    rows = benchmark.select(key, text).where(F.col(text).isNotNull()).distinct()
    for name, body in rows.toLocalIterator():
        found = WORD.findall(body.lower())
        if len(found) >= least:
            block.append((name, found))
            size += len(found)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searches(benchmark: DataFrame, item_key: str, item_text: str, least: int,
              share: float) -> list:
    """A column function for every block of the benchmark: the items found in a text."""
    kind = benchmark.schema[item_key].dataType.simpleString()
    out = []
    for block in _blocks(benchmark, item_key, item_text, least):
        def start(search=Index(block, least).search):
            return lambda texts: pd.DataFrame({"found": [search(t, share) for t in texts]})

        out.append(text_udf(
            f"found array<struct<item: {kind}, coverage: double, "
            "tiles: array<struct<start: long, item_start: long, words: long>>>>", start))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", least: int = 5,
               share: float = 0.8) -> DataFrame:
    """(key, item key, coverage, tiles) for every document and benchmark item of
    which tiles of at least ``least`` words cover ``share`` or more.

    Words are runs of letters, digits and underscores in lower case.  Null and
    short texts match nothing; items of fewer than ``least`` words are never
    found; equal benchmark rows count once, repeated documents are reported each
    time; other columns are ignored."""
    found = [docs.select(F.col(key).alias("k"), F.explode(search(F.col(text))["found"]).alias("f"))
             for search in _searches(benchmark, item_key, item_text, least, share)]
    if not found:
        kind = benchmark.schema[item_key].dataType
        return docs.limit(0).select(
            key, F.lit(None).cast(kind).alias(item_key), F.lit(None).cast("double").alias("coverage"),
            F.expr("CAST(NULL AS array<struct<start: long, item_start: long, words: long>>)")
            .alias("tiles"))
    return reduce(DataFrame.unionByName, found).select(
        F.col("k").alias(key), F.col("f.item").alias(item_key), "f.coverage", "f.tiles")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text",
               item_key: str = "item_id", item_text: str = "text", least: int = 5,
               share: float = 0.8) -> DataFrame:
    """``docs``, all columns, without the documents that ``find_leaks`` reports."""
    for search in _searches(benchmark, item_key, item_text, least, share):
        docs = docs.where(F.size(search(F.col(text))["found"]) == 0)
    return docs
