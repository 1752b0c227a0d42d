"""Hard negatives for contrastive training, by exact search over whole-number vectors.

For an anchor, the nearest rows of its own label are its positives; rows of other
labels that score just below a positive are the hard negatives.  All scores are exact
inner products, by the method of the Four Russians: for every eight dimensions of an
anchor a table holds the sums of all 256 subsets of its components.  The bits of the
same weight of a candidate's eight components make a byte, which looks up in that table
what they add to the score; sums of higher bits are shifted and added.

Anchors are worked off in blocks of a fixed size.  Each block is held against every row
where that row is, so the rows are never paired up in a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.texts import share_code
from docfold.session import work_folder

# Components are multiplied by this and rounded down.
SCALE = 256
# Anchors sent to the tasks at once, and those whose tables stay in a processor's cache.
BLOCK, TILE = 2048, 256
# Rows scored at once, and rows of a partition.
SLICE, PARTITION_ROWS = 512, 200_000

Windows = tuple[np.ndarray, np.ndarray]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for each eight dimensions the sums of all subsets."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """(planes, groups, rows): the bits of every eight components, lowest first, as bytes.
    The last plane is the sign in two's complement."""
    width = max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0))).bit_length() + 1
    planes = [np.packbits(((vectors >> bit) & 1).astype(np.uint8), axis=1, bitorder="little").T
              for bit in range(min(width, 64))]
    return np.stack(planes)


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """(rows, anchors): the scores that the looked-up sums add up to."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for level, plane in enumerate(planes[::-1]):
        total <<= 1
        for group, at in enumerate(plane):
            np.take(sums[group], at, axis=0, out=found, mode="clip")
            total += found
        if level == 0:
            np.negative(total, out=total)
    return total


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows of ``dims`` numbers; missing ones are 0."""
    lengths = np.asarray(column.value_lengths())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), dims), np.int64)
    out[rows[places < dims], places[places < dims]] = column.flatten().to_numpy()[places < dims]
    return out


class _Best:
    """The ``keep`` best rows seen for each of several windows of scores.

    Rows come in the order of their ids, so one that only equals the last of a full
    window never replaces it."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int) -> None:
        self.low, self.high, self._keep = low, high, keep
        self._rows = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in the (rows, anchors) ``scores``; windows are (anchors, several)."""
        found = [self._rows]
        count = self.low.shape[1]
        for k in range(count):
            fits = allowed & (scores >= self.low[:, k]) & (scores <= self.high[:, k])
            row, anchor = np.nonzero(fits)
            found.append(np.stack([anchor * count + k, -scores[row, anchor].astype(np.int64), ids[row]]))
        if sum(f.shape[1] for f in found[1:]) == 0:
            return
        rows = np.concatenate(found, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        self._rows = rows[:, place < self._keep]
        last = rows[:, place == self._keep - 1]
        self.low.reshape(-1)[last[0]] = 1 - last[1]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, score, id) of all that is kept."""
        return self._rows[0], -self._rows[1], self._rows[2]


def _search(rows: DataFrame, anchors: pd.DataFrame, windows: Callable[[pd.DataFrame], Windows],
            same_label: bool, keep: int) -> DataFrame:
    """(anchor_id, slot, score, id, place): for each window of each anchor its best rows, which
    have or have not the anchor's label.  Each task gives its own best ones, and the best
    of these are taken."""
    share_code()
    dims = -(-max(map(len, anchors["vector"]), default=1) // 8) * 8
    queries = np.zeros((len(anchors), max(dims, 8)), np.int64)
    for at, vector in enumerate(anchors["vector"]):
        queries[at, :len(vector)] = vector
    keys, labels = anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    lows, highs = windows(anchors)
    largest = int(np.abs(queries).max(initial=0)) * queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [slice(at, at + TILE) for at in range(0, len(keys), TILE)]
        best = [_Best(lows[t].copy(), highs[t], keep) for t in tiles]
        tables: dict[type, list[np.ndarray]] = {}
        size = 16
        for batch in batches:
            ids, own = (np.asarray(batch.column(k)).astype(np.int64) for k in (0, 1))
            vectors = _matrix(batch.column(2), queries.shape[1])
            narrow = largest * (int(np.abs(vectors).max(initial=0)) + 1) < 2 ** 31
            kind = np.int32 if narrow else np.int64
            if kind not in tables:
                tables[kind] = [subset_sums(queries[t].astype(kind)) for t in tiles]
            planes, at = bit_planes(vectors), 0
            while at < len(ids):
                # Few rows fill the windows; most of the others then fail at once.
                part, at, size = slice(at, at + size), at + size, min(2 * size, SLICE)
                for tile, sums, kept in zip(tiles, tables[kind], best):
                    scores = inner_products(planes[:, :, part], sums)
                    alike = own[part, None] == labels[tile]
                    allowed = alike & (ids[part, None] != keys[tile]) if same_label else ~alike
                    kept.add(scores, ids[part], allowed)
        for tile, kept in zip(tiles, best):
            window, score, row = kept.rows()
            count = lows.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a) for a in (keys[tile][window // count], window % count, score, row)],
                names=["anchor_id", "slot", "score", "id"])

    found = rows.sortWithinPartitions("id").mapInArrow(run, "anchor_id long, slot long, score long, id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def _anywhere(anchors: pd.DataFrame) -> Windows:
    ends = np.iinfo(np.int64)
    return np.full((len(anchors), 1), ends.min), np.full((len(anchors), 1), ends.max)


def hard_negatives(table: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the best ``negatives``.

    ``anchor`` tells which rows are anchors.  Positives are the other rows of the anchor's label
    with the highest scores; negatives are the best-scoring rows of other labels between
    ``least_percent`` of the positive's score and that score.  Equal scores are ordered by
    key.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; an anchor without positives or negatives has no rows.

    Rows take no part whose key, label or vector is null or that have a null or
    non-finite component.  Shorter vectors count as filled up with zeros.  Other rows
    that share a key count one by one; an anchor's key is searched for once.  Scores
    are exact while they fit in 64 bits."""
    spark = table.sparkSession
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    rows = (table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & finite)
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("vector"),
                    anchor.alias("anchor")))
    # Scoring takes far longer than moving the rows, so they are spread evenly first.
    count, searched = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts = max(spark.sparkContext.defaultParallelism, -(-count // PARTITION_ROWS))
    blocks = max(-(-searched // BLOCK), 1)
    folder = work_folder(spark, "search-rows")
    rows.repartition(parts, "id").write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    chosen = (rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
              .select("id", "r.*", F.expr(f"pmod(xxhash64(id), {blocks})").alias("block")))
    folder = work_folder(spark, "search-anchors")
    chosen.write.partitionBy("block").parquet(folder)
    chosen = spark.read.schema(chosen.schema).parquet(folder)

    results = work_folder(spark, "hard-negatives")
    for block in range(blocks):
        anchors = chosen.where(F.col("block") == block).toPandas()
        near = _search(rows, anchors, _anywhere, True, positives).toPandas()
        scores = np.full((len(anchors), positives), np.iinfo(np.int64).min)
        partner = np.zeros_like(scores)
        at = pd.Index(anchors["id"]).get_indexer(near["anchor_id"])
        scores[at, near["place"] - 1] = near["score"]
        partner[at, near["place"] - 1] = near["id"]
        none = scores == np.iinfo(np.int64).min

        def below(_: pd.DataFrame) -> Windows:
            # A window without a positive is empty.
            low = np.where(none, 1, -((-np.where(none, 0, scores) * least_percent) // 100))
            return low, np.where(none, 0, scores)

        pairs = spark.createDataFrame(
            pd.DataFrame({"anchor_id": np.repeat(anchors["id"].to_numpy(np.int64), positives),
                          "slot": np.tile(np.arange(positives), len(anchors)),
                          "positive_id": partner.ravel(), "positive_score": scores.ravel()}),
            "anchor_id long, slot long, positive_id long, positive_score long")
        # The pairs of one block are few, so every executor gets them.
        (_search(rows, anchors, below, False, negatives).join(F.broadcast(pairs), ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(results))
    return spark.read.schema("anchor_id long, positive_id long, rank int, negative_id long, "
                             "positive_score long, negative_score long").parquet(results)
