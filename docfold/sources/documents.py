"""Document files and the bulk write path to a document store.

``write_documents`` persists a collection to a new folder and reads it back
with the declared schema, so null fields stay null and empty arrays stay
empty.  ``bulk_write`` sends keyed operations to a store through a client
created once per partition: operations are partitioned by document key and
sorted by (key, seq), so the operations of one document arrive in order and
in one batch stream, and the outcomes are written once.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.times import iso_literal
from docfold.spec import DOCUMENT_DDL


def write_documents(docs: DataFrame, path: str) -> None:
    """Write typed documents to a new folder (fails if it exists)."""
    docs.select(*[c.split(" ")[0] for c in _top_level(DOCUMENT_DDL)]).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back with the declared document schema."""
    return spark.read.schema(DOCUMENT_DDL).parquet(path)


def _top_level(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        depth += ch == "<"
        depth -= ch == ">"
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    out.append(cur.strip())
    return out


OUTCOME_SCHEMA = "op string, seq int, _id bigint, order_id bigint, batch long, ok boolean, error string"


class FolderClient:
    """A document-store client that writes each batch as a JSON-lines file under
    ``folder``, an absolute path or URI of shared storage.  Files are named after
    partition and batch, so a repeated task overwrites its own."""

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder)
        self.partition, self.batches = TaskContext.get().partitionId(), 0

    def bulk_write(self, ops: list[dict]) -> list[str | None]:
        self.batches += 1
        name = f"{self.folder}/part-{self.partition:05d}-batch-{self.batches:05d}.jsonl"
        with self.files.open_output_stream(name) as out:
            for op in ops:
                out.write((json.dumps(op, ensure_ascii=False) + "\n").encode())
        return [None] * len(ops)

    def close(self) -> None:
        return None


def bulk_write(ops: DataFrame, client_factory: Callable[[], object],
               batch_size: int = 1000) -> DataFrame:
    """Send operations (op, seq, _id, order_id, doc) in unordered bulk
    batches of at most ``batch_size``; a failed operation does not stop the
    rest and an empty partition sends nothing.  Returns one outcome row per
    operation (lazy: execute it once, by writing it)."""
    ordered = ops.repartition("_id").sortWithinPartitions("_id", "seq", "order_id")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = None
        n = 0
        try:
            pending: list[dict] = []

            def flush(items: list[dict]) -> pa.RecordBatch:
                nonlocal n
                errors = client.bulk_write(items)
                n += 1
                return pa.RecordBatch.from_pylist([
                    {"op": o["op"], "seq": o["seq"], "_id": o["_id"],
                     "order_id": o["order_id"], "batch": n, "ok": e is None, "error": e}
                    for o, e in zip(items, errors)
                ], schema=_OUTCOME_ARROW)

            for rb in batches:
                for row in rb.to_pylist():
                    if client is None:
                        client = client_factory()
                    pending.append(row)
                    if len(pending) >= batch_size:
                        yield flush(pending)
                        pending = []
            if pending:
                yield flush(pending)
        finally:
            if client is not None:
                client.close()

    return ordered.mapInArrow(send, OUTCOME_SCHEMA)


_OUTCOME_ARROW = pa.schema([
    ("op", pa.string()), ("seq", pa.int32()), ("_id", pa.int64()), ("order_id", pa.int64()),
    ("batch", pa.int64()), ("ok", pa.bool_()), ("error", pa.string()),
])


def operation_documents(ops: DataFrame, docs: DataFrame, run_ts: str | datetime) -> DataFrame:
    """Attach the JSON text of what each operation sets: the whole document of an
    upsert, ``deleted_at`` = the sync time of a tombstone, nothing for a pull."""
    body = docs.select(F.col("_id").alias("_doc_id"),
                       F.to_json(F.struct(*[c for c in docs.columns]),
                                 {"ignoreNullFields": "false"}).alias("doc"))
    j = ops.join(body, (ops._id == body._doc_id) & (ops.op == "upsert"), "left")
    stamp = F.to_json(F.struct(F.lit(iso_literal(run_ts)).alias("deleted_at")))
    return j.select("op", "seq", "_id", "order_id",
                    F.when(F.col("op") == "tombstone", stamp).otherwise(F.col("doc")).alias("doc"))


# The per-partition sender runs in Python workers; ship this module's code
# with it so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
