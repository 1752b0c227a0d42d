"""Running a plain Python function over every text of a table.

Texts are handed to a task as Arrow batches and worked off in small slices, so
a task never holds more than one slice of texts and results beside the batch
that Spark sent.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows turned into Python objects at once.
SLICE_ROWS = 256

SPACES = " \t\n\v\f\r"


def words(text: str | None) -> list[str]:
    """The maximal runs of characters other than the six ASCII white-space ones."""
    if not text:
        return []
    for c in "\t\n\v\f\r":
        if c in text:
            text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


_SHARED: set[str] = set()


def share_code() -> None:
    """Send this library to the executors of the active session, once, so that tasks
    can import it where it is not installed."""
    context = SparkSession.active().sparkContext
    if context.applicationId not in _SHARED:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _SHARED.add(context.applicationId)


def map_rows(df: DataFrame, columns: list[Column], schema: str,
             start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """A table of the tuples made from each row's ``columns``.

    ``start`` runs once in every task, to load models or open caches, and
    returns the function that turns one row's values into result tuples.
    """
    share_code()
    struct = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = None
        for batch in batches:
            make = make or start()
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows = [out for row in zip(*(c.to_pylist() for c in part.columns))
                        for out in make(*row)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, f.type) for values, f in zip(zip(*rows), arrow)],
                        schema=arrow)

    named = df.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)])
    return named.mapInArrow(run, struct)


def text_udf(schema: str, start: Callable[[], Callable[[list[str | None]], pd.DataFrame]],
             ) -> Callable[[Column], Column]:
    """A column function that makes one struct from each text.

    ``start`` runs once for every task and returns the function that turns a
    list of texts into a frame with a row for each and the fields of ``schema``.
    """
    share_code()

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        make = start()
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch]
            parts = [make(texts[at:at + SLICE_ROWS])
                     for at in range(0, max(len(texts), 1), SLICE_ROWS)]
            yield pd.concat(parts, ignore_index=True)

    return run


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, label) of at most ``rows`` labelled documents, chosen by the
    hash of their key.  Only ``label`` and ``key`` of ``labels`` are read; rows
    without a key or label are left out.  The chosen labels are so few that every
    executor gets them, and the documents are not shuffled."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("k"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("k"), "k", "label").limit(rows))
    return docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(
        F.broadcast(chosen), "k")


def in_split(key: str, buckets: int, held_out: int) -> Column:
    """Whether a row belongs to the held-out share: the checksum of its key as
    text, modulo ``buckets``, equals ``held_out``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % buckets == held_out
