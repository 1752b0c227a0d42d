"""Runs that write only the documents whose content differs from what is stored.

The default run rebuilds every stale document, though many come out as they were.
Here the fresh documents are compared with the stored ones by a hash of what these
really hold; their ``_hash`` field does not count, since tombstones and pulls leave it
outdated.  ``send_changes`` sends the differences of one run as keyed operations;
``repair`` compares the whole replica, so it also finds changes that no run with a mark
can see, such as edited order lines and purged customers.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.times import iso_literal
from docfold.operators import extract
from docfold.operators import replica as R
from docfold.plans import sync
from docfold.session import stored
from docfold.sources import documents as docio
from docfold.sources.tables import ShopTables
from docfold.spec import REPLICA_DDL

Mark = str | datetime


def differing_documents(tables: ShopTables, replica: DataFrame, plan: DataFrame,
                        run_ts: Mark) -> DataFrame:
    """The fresh documents of ``plan`` that are new or differ from the stored ones, in the
    store's shape, each built once."""
    free = plan.where("present AND held_by IS NULL")
    fresh = R.to_stored(sync.rebuild_documents(tables, free, run_ts), ["segment"])
    held = R.normalize_replica(replica.join(free.select("_id"), "_id", "left_semi"))
    found = fresh.join(held.select("_id", R.typed_hash(held).alias("held_hash")), "_id", "left")
    return stored(found.where(~F.col("_hash").eqNullSafe(F.col("held_hash"))).drop("held_hash")
                  .withColumn("synced_at", F.lit(iso_literal(run_ts))), "differing-documents")


@dataclass
class KeyedReplica:
    """A replica that takes keyed operations: the documents of ``base`` and, under ``root``,
    the operations sent since.  Every send has its own number, and the last operation on
    a document decides, so an operation that arrives again changes nothing."""

    spark: SparkSession
    root: str
    base: DataFrame

    def send(self, operations: DataFrame, docs: DataFrame, run_ts: Mark) -> DataFrame:
        """Send ``operations`` (op, _id) with the documents they set through the bulk path;
        returns an outcome for each."""
        received = self._received()
        last = None if received is None else received.agg(F.max("send")).first()[0]
        target = f"{self.root}/operations/send={(last or 0) + 1}"
        keyed = operations.select("op", F.lit(1).alias("seq"), "_id",
                                  F.lit(None).cast("bigint").alias("order_id"))
        return stored(docio.bulk_write(docio.operation_documents(keyed, docs, run_ts),
                                       partial(docio.FolderClient, target)), "outcomes")

    def _received(self) -> DataFrame | None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/operations")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None
        return self.spark.read.schema("op string, _id bigint, doc string, send int").json(
            f"{self.root}/operations")

    def current(self) -> DataFrame:
        """All documents.  An upsert sets the fields that it carries and keeps ``segment``."""
        received = self._received()
        if received is None:
            return self.base
        last = received.groupBy("_id").agg(F.max_by(F.struct("op", "doc"), "send").alias("last"))
        sets = (last.where("last.op = 'upsert'")
                .select(F.from_json("last.doc", REPLICA_DDL).alias("d")).select("d.*").drop("segment")
                .join(self.base.select("_id", "segment"), "_id", "left"))
        return R.replaced(self.base, last.select("_id"), sets)


def send_changes(target: KeyedReplica, tables: ShopTables, mark: Mark,
                 run_ts: Mark) -> tuple[DataFrame, DataFrame]:
    """Bring ``target`` up to date by sending only what differs.

    Returns the operations, (op, _id, _hash) with op 'upsert' or 'remove', and the
    documents that the unique-email rule held back."""
    t, replica = tables, target.current()
    plan = sync.plan_rebuild(t.customers, replica, extract.affected_customers(
        t.customers, t.orders, t.lines, t.products, replica, mark))
    docs = differing_documents(t, replica, plan, run_ts)
    gone = plan.where("stored AND NOT present").select(
        F.lit("remove").alias("op"), "_id", F.lit(None).cast("string").alias("_hash"))
    operations = docs.select(F.lit("upsert").alias("op"), "_id", "_hash").unionByName(gone)
    target.send(operations, docs, run_ts)
    return operations, sync.held_back(plan)


def repair(tables: ShopTables, replica: DataFrame, run_ts: Mark) -> tuple[sync.RunResult, DataFrame]:
    """Compare every document with the source and mend what differs.

    Returns the run's result, in which only mended documents count as changed, and the
    action for every ``_id`` of either side: 'removed', 'held_back' by the unique-email
    rule, 'inserted', 'same' or 'rewritten', with the ``_hash`` of what was written."""
    ids = tables.customers.select("id").unionByName(replica.select(F.col("_id").alias("id")))
    plan = sync.plan_rebuild(tables.customers, replica, ids)
    docs = differing_documents(tables, replica, plan, run_ts)
    action = (F.when(~F.col("present"), "removed").when(F.col("held_by").isNotNull(), "held_back")
              .when(~F.col("stored"), "inserted").when(F.col("_hash").isNull(), "same")
              .otherwise("rewritten"))
    actions = plan.join(docs.select("_id", "_hash"), "_id", "left").select(
        "_id", action.alias("action"), "_hash")
    changed = plan.where("NOT present").select("_id").unionByName(docs.select("_id"))
    return sync.RunResult(R.replaced(replica, changed, docs), sync.held_back(plan), changed,
                          docs), actions
