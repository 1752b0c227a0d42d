"""Nesting and hashing against a brute-force Python build of the documents."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict


from docfold.operators import extract, nest
from docfold.operators import replica as R
from shop_rows import CUSTOMER_ROWS, LINE_ROWS, ORDER_ROWS, PRODUCT_ROWS, RUN, W, shop_tables


def _iso(t):
    if t is None:
        return None
    s = t.strftime("%Y-%m-%dT%H:%M:%S")
    return s if t.microsecond == 0 else f"{s}.{t.microsecond:06d}"


def _money(d):
    return None if d is None else f"{d:.2f}"


def brute_force_documents(order_filter):
    customers = {r[0]: r for r in set(CUSTOMER_ROWS)}
    orders = {r[0]: r for r in set(ORDER_ROWS)}
    products = {r[0]: r for r in PRODUCT_ROWS}
    folded = defaultdict(lambda: [None, None])
    for o, p, q, price in set(LINE_ROWS):
        acc = folded[(o, p)]
        if q is not None:
            acc[0] = (acc[0] or 0) + q
        if price is not None and (acc[1] is None or price > acc[1]):
            acc[1] = price
    docs = {}
    for cid, c in customers.items():
        elems = []
        for oid in sorted(orders):
            o = orders[oid]
            if o[1] != cid or not order_filter(o):
                continue
            lines = [
                {"product_id": p, "name": products[p][1], "price": _money(products[p][2]),
                 "quantity": q, "price_at_time": _money(pt)}
                for (lo, p), (q, pt) in sorted(folded.items()) if lo == oid and p in products
            ]
            elems.append({"order_id": oid, "status": o[2], "created_at": _iso(o[3]),
                          "updated_at": _iso(o[4]), "deleted_at": _iso(o[5]),
                          "products": lines})
        doc = {"id": cid, "name": c[1], "email": c[2], "created_at": _iso(c[3]),
               "updated_at": _iso(c[4]), "deleted_at": _iso(c[5]), "orders": elems}
        docs[cid] = (hashlib.md5(json.dumps(doc, sort_keys=True).encode()).hexdigest(),
                     [e["order_id"] for e in elems])
    return docs


def test_snapshot_matches_brute_force(spark):
    t = shop_tables(spark)
    got = nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN).collect()
    want = brute_force_documents(lambda o: o[5] is None)
    assert {r["_id"]: (r["_hash"], [o["order_id"] for o in r["orders"]]) for r in got} == want
    assert all(r["synced_at"] == "2026-01-01T00:00:00" for r in got)


def test_struct_hash_equals_row_hash(spark):
    t = shop_tables(spark)
    docs = nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN)
    rows = docs.select("_hash", R.typed_hash(docs).alias("again")).collect()
    assert all(r["_hash"] == r["again"] for r in rows)


def test_nest_orders_selects_changed_customers_and_embeddable_orders(spark):
    t = shop_tables(spark)
    docs = {r["id"]: [o["order_id"] for o in r["orders"]]
            for r in nest.nest_orders(t.customers, t.orders, t.lines, t.products, W).collect()}
    # 1 updated, 3 newly deleted, 4 old tombstone, 5 created after the mark; 6 at the mark is not.
    assert docs == {1: [11], 3: [], 4: [40], 5: []}


def test_nest_products_null_or_empty(spark):
    t = shop_tables(spark)
    folded = nest.fold_order_lines(t.lines)
    nullable = {r["id"]: r["products"] for r in
                nest.nest_products(t.orders, folded, t.products, empty_as_null=True).collect()}
    empty = {r["id"]: r["products"] for r in
             nest.nest_products(t.orders, folded, t.products).collect()}
    assert nullable[30] is None and empty[30] == []
    assert [p["product_id"] for p in empty[10]] == [7, 8]
    line = empty[11][0]
    assert (line["quantity"], str(line["price_at_time"])) == (3, "9.50")


def test_fold_keeps_unknown_orders_and_sums_non_null(spark):
    t = shop_tables(spark)
    rows = {(r["order_id"], r["product_id"]): (r["quantity"], r["price_at_time"])
            for r in nest.fold_order_lines(t.lines).collect()}
    assert rows[(20, 9)] == (None, None)
    assert (55, 7) in rows and len(rows) == 7


def test_merge_order_deltas_combines_each_order_once(spark):
    t = shop_tables(spark)
    docs = {r["id"]: [o["order_id"] for o in r["orders"]]
            for r in nest.merge_order_deltas(t.customers, t.orders, t.lines, t.products,
                                             W).collect()}
    # Customer 2 is backfilled for its changed order 20 and deleted order 21.
    assert docs[2] == [20, 21]
    assert docs[1] == [11]
    assert 99 not in docs


def test_change_counts(spark):
    t = shop_tables(spark)
    row = extract.change_counts(t.customers, t.orders, W).collect()[0].asDict()
    assert row == {"changed_customers": 4, "unchanged_customer_orders": 5,
                   "deleted_customers": 1, "deleted_orders": 1}


def test_document_sizes(spark):
    t = shop_tables(spark)
    sizes = {r["_id"]: (r["orders"], r["lines"]) for r in
             nest.document_sizes(t.customers, t.orders, t.lines, t.products).collect()}
    assert sizes[1] == (2, 3) and sizes[6] == (0, 0) and sizes[7] == (0, 0)
