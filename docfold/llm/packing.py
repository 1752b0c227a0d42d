"""Packing documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  Which
lengths share a sequence depends only on how many pieces there are of each
length, a table of at most one row per token of a sequence, so the packing is
computed on that table and then dealt out to the pieces by their number within
their length.

The packing first applies the dominance reduction of Martello and Toth: a
sequence holding the longest remaining piece is fixed for good when its set of
pieces provably is at least as good as any other set holding that piece.  What
cannot be fixed is packed best fit, longest pieces first.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.texts import map_rows
from docfold.llm.tokens import word_ids
from docfold.session import materialize

END_OF_DOCUMENT = 1

# A group of equal sequences: how many, and (length, pieces of it) in each.
Group = tuple[int, list[tuple[int, int]]]


def _fits(lengths: list[int], most: int) -> int:
    """The largest of the ascending ``lengths`` up to ``most``, or 0."""
    at = np.searchsorted(lengths, most, "right")
    return int(lengths[at - 1]) if at else 0


def _dominant(left: Counter, longest: int, room: int) -> tuple[int, ...] | None:
    """The pieces that belong with one of length ``longest`` whatever the rest of
    the packing is, or None where no set of up to two pieces is provably best."""
    lengths = sorted(w for w, n in left.items() if n > (w == longest) and w <= room)
    if not lengths:
        return ()
    count = {w: left[w] - (w == longest) for w in lengths}
    single = lengths[-1]
    least = sorted(w for w in lengths[:3] for _ in range(min(3, count[w])))[:3]
    if single == room or len(least) < 2 or least[0] + least[1] > room:
        return (single,)
    if len(least) == 3 and sum(least) <= room:
        return None
    other = _fits([w for w in lengths if w != single or count[w] > 1], room - single)
    if not other:
        return None
    for a in lengths:
        b = _fits([w for w in lengths if w <= a and (w != a or count[w] > 1)], room - a)
        if b > other and a + b > single:
            return None
    return (single, other)


def reduce_by_dominance(lengths: Counter, size: int) -> tuple[list[Group], Counter]:
    """Sequences fixed by dominance and the pieces left over."""
    left, fixed = Counter({w: n for w, n in lengths.items() if n}), []
    changed = True
    while changed:
        changed = False
        for w in sorted(left, reverse=True):
            while left[w]:
                mates = _dominant(left, w, size - w)
                if mates is None:
                    break
                need = Counter((w, *mates))
                times = min(left[x] // k for x, k in need.items())
                fixed.append((times, sorted(need.items(), reverse=True)))
                left.subtract({x: k * times for x, k in need.items()})
                changed = True
        left = +left
    return fixed, left


def best_fit(lengths: Counter, size: int) -> list[Group]:
    """Longest first, each piece into the sequence where it leaves the least room.
    Equal sequences are handled together."""
    room: dict[int, list[Group]] = {}

    def put(free: int, times: int, pieces: list[tuple[int, int]]) -> None:
        if times:
            room.setdefault(free, []).append((times, pieces))

    for w in sorted(lengths, reverse=True):
        n = lengths[w]
        while n:
            free = min((r for r in room if r >= w), default=size)
            times, pieces = room[free].pop() if free in room else (n, [])
            if free in room and not room[free]:
                del room[free]
            each = free // w
            full = min(times, n // each)
            rest = n - full * each if full < times else 0
            put(free - each * w, full, [*pieces, (w, each)])
            if rest:
                put(free - rest * w, 1, [*pieces, (w, rest)])
            if pieces:
                put(free, times - full - (rest > 0), pieces)
            n -= full * each + rest
    return [g for groups in room.values() for g in groups]


def plan_sequences(lengths: Counter, size: int) -> pd.DataFrame:
    """Where the pieces of each length go: the one numbered ``rank`` within its
    length, ``first`` or later, is piece ``(rank - first) % each`` of that length
    in sequence ``sequence + (rank - first) // each``, which has its pieces of
    that length from ``offset`` on."""
    fixed, left = reduce_by_dominance(lengths, size)
    rows, used, sequence = [], Counter(), 0
    for times, pieces in fixed + best_fit(left, size):
        offset = 0
        for w, each in pieces:
            rows.append((w, used[w], each, sequence, offset))
            used[w] += times * each
            offset += w * each
        sequence += times
    table = pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"],
                         dtype="int64")
    return table.sort_values(["length", "first"], ignore_index=True)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, key: str, text: str) -> DataFrame:
    """One row per piece of at most ``size`` tokens, numbered within its task and length."""

    def start():
        encode, task, seen = word_ids(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

        def cut(doc, body):
            ids = encode(body or "") + end
            for k, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at:at + 4 * size]
                n = len(part) // 4
                yield doc, k, at // 4, n, zlib.crc32(part), task, seen[n]
                seen[n] += 1
        return cut

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs, [F.col(key), F.col(text)],
                    f"doc {kind}, piece int, start long, length long, ids_crc32 long, "
                    "task int, number long", start)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    A document's tokens are its ids by ``tokenizer`` (a file) and one end mark.
    Only documents of more than ``size`` tokens are cut, into full pieces and a
    rest.  Null and empty texts are one token long; repeated rows and null keys are packed
    like any other; other columns are ignored; an empty table gives no rows.
    Columns: key, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = materialize(token_pieces(docs, tokenizer, size, key, text))
    dealt = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    dealt = materialize(dealt.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    # At most one row per token of a sequence.
    counts = Counter({w: n for w, n in dealt.groupBy("length").agg(F.sum("n")).collect()})
    plan = plan_sequences(counts, size)
    # Length and number in one sorted key: no length has 2 ** 48 pieces.
    keys = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()
    first, each, sequence, offset = (plan[c].to_numpy()
                                     for c in ("first", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        w, r = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, (w << 48) + r, "right") - 1
        past = r - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + past // each[at],
                             "offset": offset[at] + past % each[at] * w})

    placed = pieces.join(dealt.drop("n"), ["length", "task"]).withColumn(
        "at", place("length", F.col("number") + F.col("before")))
    return placed.select(F.col("doc").alias(key), "piece", "start", "length", "ids_crc32",
                         "at.sequence_id", "at.offset")
