"""Connected components by alternating star contractions.

Each round hangs every node's neighbours on the smallest node it can see, in
two steps: first the larger neighbours (large star), then the smaller ones and
the node itself (small star).  The edges stay linear in number, and a logarithmic
number of rounds leaves one star per component.  Minima are pre-aggregated
before the shuffle and joined back, so a node with very many neighbours is never
gathered in one row; adaptive execution splits such a key in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.session import materialize


def _hang(edges: DataFrame) -> DataFrame:
    """Directed edges (u, v) with the smallest of u and all its v as ``m``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").withColumn("m", F.least("u", "m"))


def _mark(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free checksum of an edge set."""
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return row[0], row[1] or 0


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``links`` holds two columns of the same ordered type, in any direction,
    repeats allowed.  ``component`` is the smallest node reachable.  Rows with a
    null end and links of a node with itself are ignored; no links, no rows.
    """
    a, b = links.columns
    edges = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before, now = None, _mark(edges)
    while now[0] and now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = _hang(large.distinct())
        small = (hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(hung.select("u", F.col("m").alias("v"))))
        edges = materialize(small.distinct())
        before, now = now, _mark(edges)
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
