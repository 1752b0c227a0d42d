"""Removing near-duplicate lines across documents.

Lines are compared by their character shingles: every few characters in a row, in
lower case.  MinHash signatures are cut into bands; lines that share a band are
candidates, and the exact Jaccard similarity of their shingles decides.
Linked lines form components, and of each component only the first line stays.

Thousands of alike lines may share a band.  Such a band is split further by the other
hashes of the signatures: its lines are sorted by a sketch of them, in another order for
every band, and each is held against those next to it.  Each line so meets the ones most
like it, through which most others of its component are reached.  What is then still apart
within a band is compared in full, component against component, so the order decides only
how much work is left, not which lines are linked.

Before the texts of two lines are compared, their outlines are: a few bits per line that show
at least how many shingles the two do not share.  Only pairs that cannot be similar fall away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.sizing import broadcast_if_small
from docfold.llm.graph import components
from docfold.llm.texts import map_rows, share_code
from docfold.session import stored

# Characters of a shingle.
WIDTH = 5
# Shorter lines recur by chance and stay.
LEAST_CHARS = 30
SIMILARITY = 0.8
# Hashes of a signature, one bit of each in a sketch, and bands of six of them.  Lines of
# similarity 0.8 share a band with a chance of 0.99.
HASHES, BANDS, ROWS = 64, 18, 6
# Lines on either side in a band that a line is held against at first.
NEAR = 3
# Numbers of 64 bits in an outline.
OUTLINE = [f"bits{k}" for k in range(16)]
# Pairs whose texts one task compares.
TASK_PAIRS = 10_000
# Characters worked on at once.
CHUNK = 1 << 16

_DRAW = np.random.default_rng(7)
_FACTORS = (_DRAW.integers(0, 2 ** 32, HASHES, np.uint64) | 1).astype(np.uint32)
_PICKS = np.stack([_DRAW.permutation(HASHES)[:ROWS] for _ in range(BANDS)])
_MIX = _DRAW.integers(0, 2 ** 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def _scrambled(h: np.ndarray) -> np.ndarray:
    """32-bit numbers with every bit depending on all others."""
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return h ^ (h >> np.uint32(16))


def _shingles(lines: list[str], width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The shingles of some ``lines`` after the other, as hashes: which lines, the hashes, and
    where those of each line start.  A line is at least ``width`` characters long."""
    sizes = np.array([len(x) for x in lines])
    ends = np.cumsum(sizes)
    first = 0
    while first < len(lines):
        last = max(int(np.searchsorted(ends, ends[first] - sizes[first] + CHUNK)), first + 1)
        text = "".join(lines[first:last]).encode("utf-32-le", "surrogatepass")
        chars = _scrambled(np.frombuffer(text, np.uint32))
        count = len(chars) - width + 1
        mixed = np.zeros(count, np.uint32)
        for k in range(width):
            mixed = mixed * np.uint32(0x9E3779B1) + chars[k:k + count]
        # Shingles that reach into the next line do not count.
        own = np.ones(count, bool)
        starts = np.cumsum(sizes[first:last]) - sizes[first:last]
        for k in range(1, width):
            own[starts[1:] - k] = False
        yield slice(first, last), _scrambled(mixed[own]), starts - np.arange(last - first) * (width - 1)
        first = last


def signatures(lines: list[str], width: int = WIDTH) -> np.ndarray:
    """(lines, hashes): for each hash function its least value over the shingles of each
    line, which is at least ``width`` characters long."""
    out = np.empty((len(lines), HASHES), np.uint32)
    for part, shingles, starts in _shingles(lines, width):
        for k, factor in enumerate(_FACTORS):
            out[part, k] = np.minimum.reduceat(shingles * factor, starts)
    return out


def outlines(lines: list[str], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The number of shingles of each line, repeats included, and its outline: every different
    shingle turns over one bit.  A shingle that two lines share turns over the same bit in both,
    so their outlines differ in no more bits than there are shingles in only one of them."""
    sizes, bits = np.empty(len(lines), np.int32), np.empty((len(lines), len(OUTLINE)), np.int64)
    width_bits = 64 * len(OUTLINE)
    for part, shingles, starts in _shingles(lines, width):
        sizes[part] = np.diff(starts, append=len(shingles))
        owner = np.repeat(np.arange(len(starts), dtype=np.uint64), sizes[part])
        different = np.unique(owner << np.uint64(32) | shingles).view(np.int64)
        turned = np.bincount((different >> 32) * width_bits + different % width_bits,
                             minlength=len(starts) * width_bits) % 2
        bits[part] = np.packbits(turned.reshape(-1, width_bits).astype(bool), axis=1).view(np.int64)
    return sizes, bits


def _keys(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bands, lines) keys of the bands, and the sketch of each line."""
    keys = np.stack([(found[:, pick].astype(np.uint64) * mix).sum(axis=1, dtype=np.uint64)
                     for pick, mix in zip(_PICKS, _MIX)])
    # Forty bits name a band; the number of the band goes into them by its factors.
    bits = np.packbits(_scrambled(found) & np.uint32(1), axis=1, bitorder="little")
    return (keys >> np.uint64(24)).astype(np.int64), bits.view(np.int64).ravel()


def _banded(docs: DataFrame, text: str, width: int, least: int) -> DataFrame:
    """(band, id, sketch) for every band of every line; ``id`` is the line's hash.  Lines that
    come again in one batch of documents are given once."""
    share_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {x for t in batch.column(0) if t.is_valid for x in t.as_py().split("\n") if len(x) >= least}
            if not lines:
                continue
            ids = np.array([xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass"), 42) for x in lines],
                           np.uint64).view(np.int64)
            keys, sketches = _keys(signatures([x.lower().ljust(width) for x in lines], width))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), pa.array(np.tile(ids, BANDS)), pa.array(np.tile(sketches, BANDS))],
                names=["band", "id", "sketch"])

    return docs.where(F.col(text).isNotNull()).select(text).mapInArrow(run, "band long, id long, sketch long")


def _neighbours(rows: DataFrame) -> DataFrame:
    """Pairs and members of bands, told apart by ``member``.  If false, (a, b) are ids that
    stand close to each other in a band.  If true, a is a band and b the id of a line in it
    that was not held against all others there."""
    by = F.pmod(F.col("band"), F.lit(63)).cast("int") + 1
    turned = F.expr("shiftleft(sketch, s) | shiftrightunsigned(sketch, 64 - s)")
    ordered = (rows.withColumn("s", by).withColumn("s", turned).repartition("band")
               .sortWithinPartitions("band", "s", "id").select("band", "id"))

    def table(a: np.ndarray, b: np.ndarray, member: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), member))],
                                          names=["a", "b", "member"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            now = np.stack([np.asarray(c) for c in batch.columns])
            # An id repeats where its line comes in several batches of documents.
            now = now if tail is None else np.concatenate([tail, now], axis=1)
            new = np.ones(now.shape[1], bool)
            new[1:] = (now[:, 1:] != now[:, :-1]).any(axis=0)
            now = now[:, new]
            for step in range(1, NEAR + 1):
                x, y = now[:, :-step], now[:, step:]
                a, b = x[1, x[0] == y[0]], y[1, x[0] == y[0]]
                yield table(np.minimum(a, b), np.maximum(a, b), False)
            x, y = now[:, :-NEAR - 1], now[:, NEAR + 1:]
            apart = x[0] == y[0]
            yield table(*np.unique(np.concatenate([x[:, apart], y[:, apart]], axis=1), axis=1), True)
            tail = now[:, -NEAR - 1:]

    return ordered.mapInArrow(run, "a long, b long, member boolean").distinct()


def _candidate_lines(pairs: DataFrame, docs: DataFrame, text: str, width: int, least: int) -> DataFrame:
    """(id, line, size, and the outline) of every line in ``pairs``."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-lines")
    lines = (docs.select(F.explode(F.split(text, "\n")).alias("line")).where(F.length("line") >= least)
             .withColumn("id", F.xxhash64("line")).join(broadcast_if_small(wanted), "id")
             .dropDuplicates(["id"]))
    share_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bits = outlines([x.lower().ljust(width) for x in batch.column(1).to_pylist()], width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), *map(pa.array, bits.T.copy())],
                                             names=["id", "line", "size", *OUTLINE])

    kinds = ", ".join(f"{c} long" for c in OUTLINE)
    return stored(lines.select("id", "line").mapInArrow(run, f"id long, line string, size int, {kinds}"),
                  "candidate-texts")


def _may_be_similar(similarity: float) -> Column:
    """Whether the outlines of the rows ``x`` and ``y`` allow this similarity: of all their
    shingles, counted per line, at most (1 - s) / (1 + s) are then in only one of them."""
    differing = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in OUTLINE)
    share = F.lit((1 - similarity) / (1 + similarity))
    return F.expr(differing) <= (F.col("x.size") + F.col("y.size")) * share + F.lit(1e-6)


def _still_apart(members: DataFrame, groups: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """(a, b) of all ids that share a band and may be similar, but are of different
    components.  Those outside a band's largest component are held against the whole band, so
    no pair within that one is ever made."""
    members = members.select(F.col("a").alias("band"), F.col("b").alias("id"))
    placed = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("of"))
    largest = (placed.groupBy("band", "of").count().groupBy("band")
               .agg(F.max(F.struct("count", "of"))["of"].alias("main"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    placed = stored(placed.join(largest, "band").join(lines.drop("line"), "id"), "open-bands")
    x, y = placed.where("of != main").alias("x"), placed.alias("y")
    return (x.join(y, (F.col("x.band") == F.col("y.band")) & _may_be_similar(similarity)
                   & F.expr("x.of != y.of AND (y.of = y.main OR x.id < y.id)"))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def _links(pairs: DataFrame, lines: DataFrame, similarity: float, width: int) -> DataFrame:
    """Those ``pairs`` whose lines are similar enough, by all their shingles."""
    # Pairs are small, but comparing their texts takes long: their number decides on the tasks.
    dealt = pairs.repartition(pairs.count() // TASK_PAIRS + 1, "a").sortWithinPartitions("a")
    both = (dealt.join(lines.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
            .join(lines.select(F.col("id").alias("b"), F.col("line").alias("y")), "b"))

    def start() -> Callable[..., list[tuple[int, int]]]:
        # The pairs of a line come one after the other.
        @lru_cache(maxsize=16)
        def shingles(line: str) -> set[str]:
            line = line.lower().ljust(width)
            return {line[k:k + width] for k in range(len(line) - width + 1)}

        def check(a: int, b: int, x: str, y: str) -> list[tuple[int, int]]:
            x, y = shingles(x), shingles(y)
            shared = len(x & y)
            return [(a, b)] if shared >= similarity * (len(x) + len(y) - shared) - 1e-9 else []

        return check

    return stored(map_rows(both, [F.col(c) for c in "abxy"], "a long, b long", start), "line-links")


def similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                  width: int = WIDTH, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc, at, component) of every line that equals or resembles another one: its
    document, its number from 0, and the hash that names its group.  Lines of under
    ``least_chars`` characters are left out."""
    docs = docs.where(F.col(key).isNotNull()).select(key, text)
    found = stored(_neighbours(_banded(docs, text, width, least_chars)), "line-pairs")
    # The members of a band are all in its pairs, too.
    pairs, members = found.where("NOT member").select("a", "b"), found.where("member")
    texts = _candidate_lines(pairs, docs, text, width, least_chars)
    shapes = texts.drop("line")
    near = (pairs.join(shapes.alias("x"), F.col("a") == F.col("x.id"))
            .join(shapes.alias("y"), (F.col("b") == F.col("y.id")) & _may_be_similar(similarity))
            .select("a", "b"))
    links = _links(stored(near, "near-pairs"), texts, similarity, width)
    groups = stored(components(links), "line-components")
    rest = stored(_still_apart(members, groups, texts, similarity)
                  .join(pairs, ["a", "b"], "left_anti"), "line-pairs")
    if not rest.isEmpty():
        more = _links(rest, texts, similarity, width)
        groups = stored(components(links.unionByName(more)), "line-components")

    lines = (docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
             .where(F.length("line") >= least_chars).select("doc", "at", F.xxhash64("line").alias("id")))
    # Only ids that repeat or are linked go on; counts are added up before they move.
    repeated = lines.groupBy("id").count().join(groups, F.col("id") == F.col("node"), "left").where(
        "count > 1 OR component IS NOT NULL").select("id", F.coalesce("component", "id").alias("component"))
    return lines.join(broadcast_if_small(stored(repeated, "line-groups")), "id").select("doc", "at", "component")


def drop_similar_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       similarity: float = SIMILARITY, width: int = WIDTH,
                       least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs``, all columns, with only the first line of each group of similar ones.

    First means in the document with the smallest key, then by place.  Lines of under
    ``least_chars`` characters stay, as short lines recur by chance; with 1, all equal lines
    but the first go.  Null texts and rows with a null key stay.  Rows with the same key
    count as copies of one document and lose the same lines.  A text of which no line
    stays becomes empty."""
    found = stored(similar_lines(docs, key, text, similarity, width, least_chars), "similar-lines")
    kept = found.groupBy("component").agg(F.min(F.struct("doc", "at")).alias("kept"))
    gone = (found.join(broadcast_if_small(stored(kept, "kept-lines")), "component")
            .where(F.struct("doc", "at") != F.col("kept"))
            .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("at").alias("_gone")))
    lines = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("_gone", at))
    shorter = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))
    joined = docs.join(broadcast_if_small(stored(gone, "dropped-lines")), F.col(key) == F.col("_doc"), "left")
    return joined.select(*[shorter.alias(text) if c == text else F.col(c) for c in docs.columns])
