"""Consecutive numbering without a global window.

``SERIAL`` keys hand out 1, 2, 3 ... in request order.  A window over the
whole input would run in one task, so the numbering is distributed instead:
the rows are range-partitioned by the ordering, materialised, numbered within
each partition, and shifted by the row counts of the earlier partitions.  The
per-partition counts form a table of (partitions x groups) rows, whose size is
bounded by the partition count, so it is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.session import materialize


def number_rows(df: DataFrame, group: str, order: list[str], name: str = "k",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... within each ``group`` value, following
    ``order`` (which must be unique within a group)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, F.col(group), *[F.col(c) for c in order])
        .sortWithinPartitions(group, *order)
    )
    pos = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    pos = pos.withColumn("_ix", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = pos.groupBy("_pid", group).agg(
        F.min("_ix").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = pos.join(F.broadcast(offsets.select("_pid", group, "_first", "_before")),
                   ["_pid", group])
    k: Column = F.col("_before") + F.col("_ix") - F.col("_first") + 1
    return out.withColumn(name, k.cast("long")).drop("_pid", "_mono", "_ix", "_first", "_before")
