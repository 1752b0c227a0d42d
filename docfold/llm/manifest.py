"""A Merkle manifest of a table, and proofs that single rows belong to it.

Every row is a leaf: the digest of its fields.  The leaves of each group, such as a
source, form a tree of their own, and the roots of these trees form one tree on top.

Nodes are labelled with the interval of leaf ranks that they cover, so ancestry is
containment.  The ancestors of a node are attached level by level: intervals of one
level have the same length, so the only one that can hold a node is found by the
node's own place, in an equi-join.  The siblings of a node are its parent's interval
without its own, which leaves those to its left and those to its right.  No key in
these joins has more than ``RUN`` rows, however large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.functions.sizing import broadcast_if_small
from docfold.session import work_folder

# Children of a node.
RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written to the shared folder and read from there."""
    folder = work_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text, or as
    ``-`` if it is null, so that no two different rows are written alike."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with the interval (lo, hi) of each: its rank in its ``tree``, from 0.

    Rows are sorted over all partitions and counted within each; what a tree has in
    the partitions before is added, so no tree has to fit in one task."""
    # The order is sampled first, so the digests have to be there already.
    rows = _stored(leaves, "manifest-leaves")
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    part = F.spark_partition_id()
    # The upper bits of this id are the partition, the others count its rows.
    at = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    rows = _stored(rows.select("*", part.alias("part"), at.alias("at")), "manifest-order")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
              .select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
                      .alias("shift")))
    shifts = broadcast_if_small(_stored(shifts, "manifest-shifts"))
    return (rows.join(shifts, ["tree", "part"]).withColumn("lo", F.col("at") + F.col("shift"))
            .withColumn("hi", F.col("lo") + 1).drop("part", "at", "shift"))


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels above ``leaves``, lowest first: (tree, lo, hi, digest, children, top).

    A tree ends with a ``top`` row, which stands for its only child and is no node."""
    levels, nodes, span = [], leaves, RUN
    while True:
        runs = (nodes.groupBy("tree", F.expr(f"lo div {span}").alias("run"))
                .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")))
        top = (F.col("run") == 0) & (F.size("children") == 1)
        first, last = F.col("children")[0], F.element_at("children", -1)
        runs = _stored(runs.select(
            "tree", first["lo"].alias("lo"), last["hi"].alias("hi"),
            F.when(top, first["digest"]).otherwise(F.sha2(_joined(F.col("children")), 256)).alias("digest"),
            "children", top.alias("top")), "manifest-level")
        levels.append(runs)
        nodes, span = runs.where("NOT top"), span * RUN
        if nodes.isEmpty():
            return levels


def _attach(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """``nodes`` with the columns that ``parents`` inherited, and with ``path``: what stands
    to the left and right of a node, and of each of its ancestors, from the node upwards."""
    own = {"tree", "lo", "hi", "digest", "children", "top", "path"}
    above = parents.select("tree", F.expr(f"lo div {span}").alias("run"), F.col("lo").alias("from"),
                           F.col("hi").alias("to"), "children", "path", F.col("top").alias("ended"),
                           *[c for c in parents.columns if c not in own])
    rest = [c for c in nodes.columns if c != "children"]
    kept = nodes.withColumnRenamed("children", "below") if "children" in nodes.columns else nodes
    found = (kept.withColumn("run", F.expr(f"lo div {span}")).join(above, ["tree", "run"])
             .where("from <= lo AND hi <= to"))
    step = F.struct(
        _joined(F.filter("children", lambda n: n["hi"] <= F.col("lo"))).alias("left"),
        _joined(F.filter("children", lambda n: n["lo"] >= F.col("hi"))).alias("right"))
    path = F.when(F.col("ended"), F.col("path")).otherwise(F.concat(F.array(step), F.col("path")))
    return found.select(
        *rest, *([F.col("below").alias("children")] if "children" in nodes.columns else []),
        path.alias("path"), *[c for c in parents.columns if c not in own])


def _descend(levels: list[DataFrame], tops: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaves`` with their whole ``path`` and the other columns of ``tops``, which has a row
    with a path for each tree."""
    above = None
    for level in range(len(levels) - 1, -1, -1):
        runs = levels[level]
        placed = runs.where("top").join(tops, "tree")
        if above is not None:
            inner = _attach(runs.where("NOT top"), above, RUN ** (level + 2))
            placed = placed.unionByName(inner)
        above = placed
    return _attach(leaves, above, RUN)


class Manifest:
    """The manifest of the rows of ``docs``: their order within a ``group`` is that of
    ``key`` and then of their digests, nulls first; groups are in the order of their names as bytes,
    the rows without one first.  ``keep`` names further columns for :meth:`proofs`.

    Any column may hold nulls.  Equal rows are leaves of their own with equal digests.
    An empty table has no nodes and no proofs."""

    def __init__(self, docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source",
                 key: str = "doc_id", keep: Mapping[str, Column] | None = None) -> None:
        # A mark before each name puts null before the empty name.
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        more = [c.alias(f"keep_{name}") for name, c in (keep or {}).items()]
        rows = docs.select(tree.alias("tree"), F.col(key).alias("key"),
                           leaf_digest(*map(F.col, fields)).alias("digest"), *more)
        self._key, self._keep = key, list(keep or {})
        self._leaves = _ranked(rows, ["key", "digest"])
        self._levels = _grow(self._leaves)
        tops = self._levels[0].where("top")
        for level in self._levels[1:]:
            tops = tops.unionByName(level.where("top"))
        self._roots = _ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"),
                              ["name"])
        self._upper = _grow(self._roots)

    def nodes(self) -> DataFrame:
        """(group, level, lo, hi, digest) of every node: leaves have level 0; ``lo`` and ``hi``
        are the ranks it covers.  The nodes over the roots of the groups have a null group and
        levels that begin at -1 for the root of all and fall; their ranks count groups."""
        parts = [self._leaves.select("tree", F.lit(0).alias("level"), "lo", "hi", "digest")]
        parts += [runs.where("NOT top").select("tree", F.lit(k).alias("level"), "lo", "hi", "digest")
                  for k, runs in enumerate(self._levels, 1)]
        height = len(self._upper)
        parts += [runs.where("NOT top").select(F.lit(None).cast("string").alias("tree"),
                                               F.lit(k - height).alias("level"), "lo", "hi", "digest")
                  for k, runs in enumerate(self._upper, 1)]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.select(F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("group"),
                          "level", "lo", "hi", "digest")

    def proofs(self) -> DataFrame:
        """Per row: its key, ``leaf``, the ``subroot`` of its group, the ``root`` of all, its
        ``path``, and the columns to keep."""
        root = self._upper[-1].where("top").select(
            "tree", F.col("digest").alias("root"),
            F.array().cast("array<struct<left:string,right:string>>").alias("path"))
        tops = _descend(self._upper, root, self._roots).select(
            F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
        return _descend(self._levels, _stored(tops, "manifest-roots"), self._leaves).select(
            F.col("key").alias(self._key), F.col("digest").alias("leaf"), "subroot", "root", "path",
            *[F.col(f"keep_{name}").alias(name) for name in self._keep])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(
        F.concat(step["left"], below, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def verify_copies(docs: DataFrame, copies: Mapping[str, str], fields: Sequence[str] = FIELDS,
                  group: str = "source", key: str = "doc_id") -> DataFrame:
    """Whether copies of the rows are still what the manifest of ``docs`` says.

    ``copies`` names, for each field that was copied, the column that holds the copy; other
    fields count as unchanged.  Returns per row its key, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, the ``folded_root`` that the copy leads to, and ``verified``."""
    same = F.lit(True)
    for field, copy in copies.items():
        same = same & F.col(field).eqNullSafe(F.col(copy))
    copied = F.when(~same, leaf_digest(*[F.col(copies.get(f, f)) for f in fields]))
    proofs = Manifest(docs, fields, group, key, {"copied": copied}).proofs()
    return (proofs.withColumn("folded_root", folded(F.coalesce("copied", "leaf"), F.col("path")))
            .select(key, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
