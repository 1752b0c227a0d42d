"""Write requests: validation, keys, defaults, updates, deletes and purges."""

from __future__ import annotations

import datetime as dt

from docfold.functions.sequence import number_rows
from docfold.operators import requests as Q
from docfold.spec import ORDERS, REQUESTS_DDL
from shop_rows import RUN, shop_tables

T = dt.datetime(2025, 12, 31, 18, 0)


def _req(i, table, action, row_id, payload, minute=0):
    return (i, table, action, row_id, payload, T + dt.timedelta(minutes=minute))


# Made-up requests, including malformed ones.
REQUESTS = [
    _req(1, "customers", "insert", None, '{"name": "New", "email": "n@x.test"}', 5),
    _req(2, "customers", "insert", None, '{"name": "Dup", "email": "n@x.test"}', 6),
    _req(3, "customers", "insert", None, '{"name": "Nameless"}', 7),
    _req(4, "customer_orders", "insert", None, '{"customer_id": 1}', 1),
    _req(5, "customer_orders", "insert", None, '{"customer_id": 2, "status": null}', 2),
    _req(6, "customer_orders", "insert", None, '{"customer_id": "c-12"}', 3),
    _req(7, "customer_orders", "insert", None, '{"customer_id": 1, "status": "pend', 4),
    _req(8, "order_products", "insert", None, '{"order_id": 10, "product_id": 9}', 8),
    _req(9, "order_products", "insert", None, '{"order_id": 30, "product_id": 7, "quantity": 3}', 9),
    _req(10, "customer_orders", "update", 10, '{"status": "cancelled"}', 10),
    _req(11, "customer_orders", "update", 10, '{"status": "completed"}', 11),
    _req(12, "customer_orders", "update", 30, '{"customer_id": 2}', 12),
    _req(13, "customer_orders", "delete", 60, None, 13),
    _req(14, "customer_orders", "delete", 555, None, 14),
    _req(15, "customers", "purge", 2, None, 15),
    _req(16, "products", "purge", 8, None, 16),
    _req(17, "carts", "insert", None, '{"x": 1}', 17),
    _req(18, "customer_orders", "delete", None, None, 18),
    _req(18, "customer_orders", "delete", None, None, 18),
]


def requests(spark):
    return spark.createDataFrame(REQUESTS, REQUESTS_DDL).dropDuplicates(["request_id"])


def test_validity(spark):
    valid = {r["request_id"]: r["valid"] for r in Q.parse_requests(requests(spark)).collect()}
    assert [i for i, v in sorted(valid.items()) if not v] == [3, 6, 7, 17, 18]


def test_defaults_keep_explicit_null(spark):
    rows = {r["request_id"]: r for r in Q.insert_with_defaults(requests(spark), RUN).collect()}
    assert rows[4]["status"] == "pending" and rows[5]["status"] is None
    assert rows[4]["created_at"] == dt.datetime(2026, 1, 1)


def test_assign_keys_consecutive_above_max(spark):
    t = shop_tables(spark)
    keyed = {r["request_id"]: r["id"] for r in
             Q.assign_keys(Q.key_requests(requests(spark)), t.customers, t.orders).collect()}
    assert keyed == {1: 8, 2: 9, 4: 93, 5: 94}


def test_number_rows_matches_sorting(spark):
    rows = [(g, i * 7919 % 300) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r["g"], r["v"]): r["k"] for r in number_rows(df, "g", ["v"], partitions=5).collect()}
    for g in ("a", "b"):
        ordered = sorted(v for gg, v in rows if gg == g)
        assert [got[(g, v)] for v in ordered] == list(range(1, 301))


def test_updates_take_last_and_touch(spark):
    t = shop_tables(spark)
    out = {r["id"]: r for r in Q.apply_updates(t.orders, requests(spark), ORDERS, RUN,
                                               ["status"]).collect()}
    assert out[10]["status"] == "completed" and out[10]["updated_at"] == dt.datetime(2026, 1, 1)
    assert out[30]["customer_id"] != 2 and out[30]["status"] == "pending"
    assert out[11]["updated_at"] != dt.datetime(2026, 1, 1)


def test_soft_delete_restamps(spark):
    t = shop_tables(spark)
    out = {r["id"]: r for r in Q.soft_delete(t.orders, requests(spark), ORDERS, RUN).collect()}
    assert out[60]["deleted_at"] == out[60]["updated_at"] == dt.datetime(2026, 1, 1)
    assert len(out) == 10


def test_cascade_purge(spark):
    t = shop_tables(spark)
    gone = {tuple(r) for r in Q.cascade_purge(t.customers, t.orders, t.products, t.lines,
                                               requests(spark)).collect()}
    assert gone == {("customers", 2, None), ("customer_orders", 20, None),
                    ("customer_orders", 21, None), ("products", 8, None),
                    ("order_products", 20, 9), ("order_products", 20, 77),
                    ("order_products", 10, 8)}


def test_insert_verdicts(spark):
    t = shop_tables(spark)
    out = {r["request_id"]: (r["verdict"], r["id"]) for r in
           Q.insert_verdicts(requests(spark), t.customers, t.orders, t.products, t.lines,
                             RUN).collect()}
    assert out[1] == ("accepted", 8) and out[2] == ("rejected", None)
    assert out[4] == ("accepted", 93) and out[5] == ("accepted", 94)
    assert out[8][0] == "accepted" and out[9][0] == "accepted"
    assert out[3][0] == out[17][0] == "rejected"


def test_capture_price(spark):
    t = shop_tables(spark)
    rows = {r["request_id"]: r for r in Q.capture_price(requests(spark), t.products, RUN).collect()}
    assert rows[8]["quantity"] == 1 and rows[8]["price_at_time"] is None
    assert rows[9]["quantity"] == 3 and str(rows[9]["price_at_time"]) == "10.50"
