"""Broadcast only behind a size check.

A dimension such as the product catalogue is joined to every order line, and
a few products can sit on a large share of the lines.  Broadcasting the
dimension removes both the shuffle of the lines and that skew, but only while
the dimension is small.  The check reads the optimizer's size estimate of the
pruned plan (file statistics, no job is run); above the bound the plain join
stays, where adaptive execution can still switch to a broadcast from runtime
sizes or split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``,
    else ``df`` unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
