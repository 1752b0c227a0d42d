"""Replica maintenance on a small stored replica with both order shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from docfold.operators import replica as R
from docfold.spec import REPLICA_DDL


def _order(order_id=None, id_=None, customer_id=None, products=None):
    return (order_id, id_, customer_id, "pending", "2025-01-01T00:00:00", None, None, products)


PRODUCT = (7, "Widget", 10.005, 1, 9.5)
# Stored documents made up for the tests, in both order shapes.
REPLICA_ROWS = [
    (1, 1, "A", "a@x.test", None, None, None, [_order(10, products=[PRODUCT]), _order(11)],
     "h1", "s1", "gold"),
    (2, 2, "B", "b@x.test", None, None, None, [_order(id_=20, customer_id=2), None], "h2", "s2",
     None),
    (3, 3, "C", None, None, None, None, None, "h3", "s3", None),
    (4, 4, "D", None, None, None, None, [_order(41), _order(40), _order(41, products=[])], "h4",
     "s4", "blue"),
]


def replica(spark):
    return spark.createDataFrame(REPLICA_ROWS, REPLICA_DDL)


def _ids(df):
    return {r["_id"]: r["ids"] for r in
            df.select("_id", R.stored_order_ids(F.col("orders")).alias("ids")).collect()}


def test_pull_skips_second_shape_and_null_elements(spark):
    deleted = spark.createDataFrame([(10, 1), (20, 2), (99, None), (5, 77)],
                                    "id bigint, customer_id bigint")
    ids = _ids(R.pull_orders(replica(spark), deleted))
    assert ids == {1: [11], 2: [20, None], 3: None, 4: [41, 40, 41]}


def test_tombstone_sets_sync_time_only_on_existing(spark):
    keys = spark.createDataFrame([(1,), (8,)], "id bigint")
    out = {r["_id"]: r["deleted_at"] for r in
           R.tombstone_documents(replica(spark), keys, "2026-01-01 00:00:00").collect()}
    assert out == {1: "2026-01-01T00:00:00", 2: None, 3: None, 4: None}


def test_upsert_overwrites_supplied_fields_and_keeps_segment(spark):
    incoming = replica(spark).where("_id = 1").withColumns(
        {"email": F.lit(None).cast("string"), "name": F.lit("A2")}).unionByName(
        replica(spark).where("_id = 1").withColumns({"_id": F.lit(9).cast("bigint"),
                                                      "id": F.lit(9).cast("bigint")}))
    out = {r["_id"]: r for r in R.upsert_documents(replica(spark), incoming.drop("segment"))
           .collect()}
    assert out[1]["name"] == "A2" and out[1]["email"] is None and out[1]["segment"] == "gold"
    assert out[9]["segment"] is None and len(out) == 5


def test_quarantine_null_emails_clash_and_first_wins(spark):
    docs = spark.createDataFrame(
        [(5, "new@x.test"), (6, "new@x.test"), (7, None), (1, "a@x.test"), (2, "a@x.test")],
        "_id bigint, email string")
    verdicts = {r["_id"]: r["verdict"] for r in R.quarantine_unique(replica(spark), docs)
                .collect()}
    assert verdicts == {5: "accepted", 6: "rejected", 7: "rejected", 1: "accepted",
                        2: "rejected"}


def test_normalize_sorts_dedupes_and_rounds(spark):
    docs = {r["_id"]: r for r in R.normalize_replica(replica(spark)).collect()}
    assert [o["order_id"] for o in docs[4]["orders"]] == [40, 41]
    assert docs[4]["orders"][1]["products"] == []
    assert [o["order_id"] for o in docs[2]["orders"]] == [20]
    assert docs[3]["orders"] == []
    assert str(docs[1]["orders"][0]["products"][0]["price"]) == "10.01"


def test_clean_orders_keeps_shapes(spark):
    ids = _ids(R.clean_orders(replica(spark)))
    assert ids == {1: [10, 11], 2: [20], 3: [], 4: [41, 40, 41]}


def test_flatten_keeps_empty_documents(spark):
    rows = R.flatten_documents(R.normalize_replica(replica(spark))).collect()
    per_doc = {}
    for r in rows:
        per_doc.setdefault(r["_id"], []).append((r["order_id"], r["product_id"]))
    assert per_doc[3] == [(None, None)]
    assert sorted(per_doc[1], key=str) == [(10, 7), (11, None)]
