"""Columns that the source tables have gained reach documents, hashes and the store."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from docfold.operators import nest
from docfold.operators import replica as R
from docfold.plans import sync
from shop_rows import RUN, W, shop_tables


def grown(t):
    return t.replace(
        customers=t.customers.withColumns({"vip": F.col("id") == 1, "seen": F.col("updated_at"),
                                           "points": F.col("id") * 10}),
        orders=t.orders.withColumns({"placed_at": F.col("created_at"), "note": F.lit("é\"")}))


def test_documents_and_hashes_hold_added_columns(spark):
    t = grown(shop_tables(spark))
    docs = nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN)
    rows = docs.select("*", R.typed_hash(docs).alias("check")).collect()
    for r in rows:
        body = r.asDict(recursive=True)
        kept = {k: v for k, v in body.items() if k not in ("_id", "_hash", "synced_at", "check")}
        text = json.dumps(kept, sort_keys=True, default=lambda d: f"{d:.2f}")
        assert r["_hash"] == r["check"] == hashlib.md5(text.encode()).hexdigest()
    first = next(r for r in rows if r["_id"] == 1)
    assert (first["vip"], first["seen"], first["points"]) == (True, "2025-12-20T12:00:00.250000", 10)
    assert first["orders"][0]["placed_at"] == "2025-06-01T00:00:00" and first["orders"][0]["note"] == "é\""


def test_the_original_run_ignores_added_order_columns(spark):
    t = shop_tables(spark)
    old = R.to_stored(nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN))
    old = old.withColumn("segment", F.lit("s"))
    out = sync.delta_run(grown(t), old, W, RUN).replica
    assert dict(out.dtypes)["orders"] == dict(old.dtypes)["orders"] and out.count() == 7
