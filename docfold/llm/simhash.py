"""Near-duplicate documents by SimHash, linked with the generalised pigeonhole rule.

Two fingerprints that differ in at most ``t`` bits must, for any split of the
bits into ``m`` blocks with radii adding up to ``t - m + 1``, differ by at most
the block's radius in some block.  Bits that tend to agree are grouped into the
same block, which keeps the other blocks selective, and the radii are chosen by
dynamic programming on the number of candidates each block is expected to
bring.  A radius of -1 skips a block.

Equal fingerprints are merged before any comparison.  A block value that many
fingerprints share is worked off by absorption: whatever lies near an absorbed
fingerprint leaves the pool, so a dense group costs about one comparison and
exactly one link per member instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.graph import components
from docfold.llm.texts import map_rows
from docfold.session import materialize

BITS = 64
SEED = 42
# Shingles hashed at once, so that a very long text needs little memory.
CHUNK = 1 << 15
# Relative cost of shuffling one probe and of comparing one candidate pair.
PROBE_COST, COMPARE_COST = 100.0, 1.0


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text: ASCII letters lower-cased,
    words split at ASCII white space, a bit set when it is set in over half of
    the shingle hashes.  A text shorter than a shingle is one shingle; a text
    without words has fingerprint zero."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    total = max(1, len(found) - shingle + 1)
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, total, CHUNK):
        part = found[at:min(at + CHUNK, total) + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(found) >= shingle else [found]
        hashes = b"".join([digest(b" ".join(g), SEED) for g in grams])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint, lowest bit first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little")


def _agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are and how many have both bit i and bit j set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            x = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += x.T @ x
            yield_n = np.full(1, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1]), pa.array([-1]), pa.array(yield_n)], ["i", "j", "n"])
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), pa.array(total[i, j].astype(np.int64))], ["i", "j", "n"])

    both, n = np.zeros((BITS, BITS)), 0
    sums = prints.select("fp").mapInArrow(count, "i long, j long, n long")
    for i, j, c in sums.groupBy("i", "j").agg(F.sum("n")).collect():
        if i < 0:
            n = c
        else:
            both[i, j] = c
    return n, both


def bit_blocks(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """``m`` blocks of bits, correlated bits together.  ``both[i, j]`` counts the
    fingerprints with bits i and j set, of ``n`` in all."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tied = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    free, blocks = set(range(BITS)), []
    for k in range(m):
        size = (BITS - sum(map(len, blocks))) // (m - k)
        order = sorted(free)
        block = [max(order, key=lambda b: tied[b, order].sum())]
        free.remove(block[0])
        while len(block) < size:
            order = sorted(free)
            block.append(max(order, key=lambda b: tied[b, block].sum()))
            free.remove(block[-1])
        blocks.append(sorted(block))
    return blocks


def allot_radii(n: int, p: np.ndarray, blocks: list[list[int]],
                distance: int) -> tuple[float, list[int]]:
    """The cheapest radii adding up to ``distance - blocks + 1`` and their cost.

    ``p`` is the share of fingerprints that have each bit set.  The candidates
    of a block and radius are estimated from the chance that two fingerprints
    differ in so many of its bits."""
    table = {0: (0.0, [])}
    for block in blocks:
        differ = np.zeros(distance + 1)
        differ[0] = 1
        for q in 2 * p[block] * (1 - p[block]):
            differ = differ * (1 - q) + np.append(0, differ[:-1]) * q
        cost, probes, ways = [0.0], 0, 1
        for radius in range(distance + 1):
            probes += ways
            ways = ways * (len(block) - radius) // (radius + 1)
            pairs = n * n / 2 * differ[:radius + 1].sum()
            cost.append(PROBE_COST * n * probes + COMPARE_COST * pairs)
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, radii) in table.items():
            for radius in range(-1, distance + 1):
                new = (spent + cost[radius + 1], [*radii, radius])
                if used + radius not in step or new < step[used + radius]:
                    step[used + radius] = new
        table = step
    return table[distance - len(blocks) + 1]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits signed fingerprints differ."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def absorb(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Positions linked into a forest that connects exactly the values that a
    chain of steps of at most ``distance`` bits connects."""
    rest, links = np.arange(len(values)), []
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            p = front.pop()
            near = _apart(values[rest], values[p]) <= distance
            if near.any():
                links += [(p, q) for q in rest[near]]
                front += list(rest[near])
                rest = rest[~near]
    return links


def _links(prints: DataFrame, blocks: list[list[int]], radii: list[int],
           distance: int) -> DataFrame:
    """(a, b): ids of fingerprints to link, found by probing the blocks."""
    from itertools import combinations

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp, ids = (c.to_numpy() for c in batch.columns)
            for k, (block, radius) in enumerate(zip(blocks, radii)):
                mask = np.int64(np.array([sum(1 << b for b in block)], np.uint64).view(np.int64)[0])
                for size in range(radius + 1):
                    for flip in combinations(block, size):
                        turn = np.array([sum(1 << b for b in flip)], np.uint64).view(np.int64)[0]
                        # One of two values that differ in a bit has it clear, and probes.
                        own = (fp & turn) == 0 if size == 1 else slice(None)
                        key = (fp[own] & mask) ^ turn
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(key), k)), pa.array(key), pa.array(fp[own]),
                             pa.array(ids[own])], ["block", "key", "fp", "id"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def work(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Whole groups of (block, key, fp, id) rows, sorted by group."""
            new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            sizes = np.diff(np.append(starts, len(rows)))
            group = np.repeat(np.arange(len(starts)), sizes)
            pairs, small = [], np.flatnonzero(sizes[group] <= 32)
            for lag in range(1, 32):
                x = small[small + lag < len(rows)]
                small = x = x[group[x] == group[x + lag]]
                if not len(x):
                    break
                near = _apart(rows[x, 2], rows[x + lag, 2]) <= distance
                pairs.append(np.stack([rows[x[near], 3], rows[x[near] + lag, 3]]))
            for g in np.flatnonzero(sizes > 32):
                part = rows[starts[g]:starts[g] + sizes[g]]
                ends = np.array(absorb(part[:, 2], distance), np.int64).reshape(-1, 2)
                pairs.append(np.stack([part[ends[:, 0], 3], part[ends[:, 1], 3]]))
            if pairs:
                a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            if not len(rows):
                continue
            last = np.flatnonzero(np.any(rows[:, :2] != rows[-1, :2], axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if held and (cut or np.any(held[-1][-1, :2] != rows[0, :2])):
                yield from work(np.concatenate([*held, rows[:cut]]))
                held = []
            elif cut:
                yield from work(rows[:cut])
            held.append(rows[cut:])
        if held:
            yield from work(np.concatenate(held))

    probes = prints.select("fp", "id").mapInArrow(probe, "block long, key long, fp long, id long")
    return (probes.repartition("block", "key").sortWithinPartitions("block", "key")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``key`` is an integer column.  ``component_id`` is the smallest key reachable
    over fingerprints that differ in at most ``distance`` bits.  Null, empty and
    blank texts share fingerprint zero and are linked like any other; rows with a
    null key keep their fingerprint and have the component of their equals.
    Repeated rows stay repeated; other columns are ignored; no rows, no result."""
    prints = materialize(map_rows(
        docs, [F.col(key).cast("long"), F.col(text).cast("binary")], "id long, fp long",
        lambda: lambda i, t: [(i, simhash(t, shingle))]))
    firsts = materialize(prints.groupBy("fp").agg(F.min("id").alias("id")))
    n, both = _agreement(firsts)
    if not n:
        return prints.select(F.col("id").alias(key), F.lit("").alias("fingerprint"),
                             F.col("id").alias("component_id"))
    share = np.diag(both) / n
    plans = []
    for m in range(1, distance + 3):
        blocks = bit_blocks(n, both, m)
        plans.append((*allot_radii(n, share, blocks, distance), blocks))
    _, radii, blocks = min(plans, key=lambda plan: plan[0])
    found = components(_links(firsts.where("id IS NOT NULL"), blocks, radii, distance))
    classes = (firsts.join(found, firsts.id == found.node, "left")
               .select("fp", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "fp").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")
