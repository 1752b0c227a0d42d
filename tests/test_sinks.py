"""Sinks read back what they wrote: document files, bulk writes, JDBC."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from docfold.functions.times import iso_literal
from docfold.operators import extract, nest
from docfold.operators import replica as R
from docfold.sources import documents as docio
from shop_rows import RUN, W, shop_tables


def test_documents_round_trip(spark, scratch):
    t = shop_tables(spark)
    docs = nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN)
    docio.write_documents(docs, f"{scratch}/docs")
    back = docio.read_documents(spark, f"{scratch}/docs")
    assert sorted(docs.collect()) == sorted(back.collect())
    rows = back.select("_id", "orders", "_hash", R.typed_hash(back).alias("check")).collect()
    assert all(r["_hash"] == r["check"] for r in rows)
    assert any(r["orders"] == [] for r in rows)


def test_bulk_write_sends_every_operation_once(spark, scratch):
    t = shop_tables(spark)
    docs = nest.as_stored_text(
        nest.merge_order_deltas(t.customers, t.orders, t.lines, t.products, W), RUN)
    ops = R.write_operations(docs.select("id"), extract.deleted_customers(t.customers, W),
                             extract.deleted_orders(t.orders, W))
    target = f"{scratch}/store"
    outcomes = docio.bulk_write(docio.operation_documents(ops, docs, RUN),
                                lambda: docio.FolderClient(target), batch_size=2)
    outcomes.write.parquet(f"{scratch}/outcomes")
    back = spark.read.parquet(f"{scratch}/outcomes")
    assert back.where(~F.col("ok")).isEmpty()
    sent = [json.loads(line) for f in glob.glob(f"{target}/*.jsonl") for line in open(f)]
    assert len(sent) == back.count() == ops.count()
    assert all(op["doc"] is not None for op in sent if op["op"] == "upsert")
    stamps = [json.loads(op["doc"]) for op in sent if op["op"] == "tombstone"]
    assert stamps and all(s == {"deleted_at": iso_literal(RUN)} for s in stamps)


def test_bulk_write_takes_folder_uris_and_repeats_overwrite(spark, scratch):
    ops = spark.range(40).selectExpr("'pull' AS op", "3 AS seq", "id AS _id", "id AS order_id",
                                     "CAST(NULL AS STRING) AS doc")
    for _ in range(2):
        docio.bulk_write(ops, lambda: docio.FolderClient(f"file://{scratch}/uri"),
                         batch_size=3).write.format("noop").mode("overwrite").save()
    sent = [json.loads(line)["_id"] for f in glob.glob(f"{scratch}/uri/*") for line in open(f)]
    assert sorted(sent) == list(range(40))
