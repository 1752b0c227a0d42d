"""Large tables are dealt over more partitions, so that no task's share grows with them."""

from __future__ import annotations

from docfold.functions.sizing import estimated_bytes
from docfold.operators import nest
from docfold.plans.sync import RunResult
from docfold.sources import tables
from docfold.spec import REPLICA_COLUMNS
from shop_rows import RUN, raw_frames


def test_partitions_grow_with_the_tables(spark, scratch, monkeypatch):
    for name, df in raw_frames(spark).items():
        df.write.parquet(f"{scratch}/{name}.parquet")

    def documents(share):
        monkeypatch.setattr(tables, "PARTITION_BYTES", share)
        t = tables.ShopTables.load(spark, scratch)
        docs = nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN)
        return docs.rdd.getNumPartitions(), sorted(map(str, docs.collect()))

    size = sum(estimated_bytes(tables.read_table(spark, scratch, n))
               for n in ("customers", "customer_orders", "order_products"))
    small, few = documents(size)
    large, many = documents(-(-size // 23))
    assert small <= 8 and large == 23
    assert few == many and len(few) == 7


def test_orders_are_dealt_to_their_owners_over_as_many_partitions(spark, scratch, monkeypatch):
    for name, df in raw_frames(spark).items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    size = sum(estimated_bytes(tables.read_table(spark, scratch, n))
               for n in ("customers", "customer_orders", "order_products"))
    # More than the session has cores, fewer than its shuffles have partitions.
    monkeypatch.setattr(tables, "PARTITION_BYTES", -(-size // 6))
    t = tables.ShopTables.load(spark, scratch)
    docs = nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN)
    assert docs.rdd.getNumPartitions() == 6 and docs.count() == 7
