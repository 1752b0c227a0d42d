"""Batches of write requests against a plain replay, one request after the other."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal as D

import pytest

from docfold.plans.loading import apply_changes, load_inserts
from docfold.spec import REQUESTS_DDL
from shop_rows import RUN, shop_tables

NOW = dt.datetime(2026, 1, 1)
T = dt.datetime(2025, 12, 31, 18, 0)


def replay(rows, requests):
    """Outcomes and final tables, by applying the requests to dictionaries."""
    customers, orders, products = ({r[0]: list(r) for r in rows[n]} for n in (0, 1, 2))
    lines = {tuple(r) for r in rows[3]}
    old = (set(customers), set(orders), set(products))
    held = {}
    out = {}

    def drop_order(k):
        orders.pop(k)
        lines.difference_update([x for x in lines if x[0] == k])

    for i, table, action, key, payload, _ in sorted(requests, key=lambda r: (r[5], r[0])):
        body = json.loads(payload) if payload else {}
        here = {"customers": customers, "customer_orders": orders, "products": products}.get(table)
        verdict = "applied"
        if action == "insert":
            if table == "customers":
                if any(c[2] == body["email"] for c in customers.values()):
                    verdict = "rejected"
                else:
                    customers[f"new{i}"] = [None, body["name"], body["email"], NOW, NOW, None]
            elif table == "customer_orders":
                if body["customer_id"] not in customers:
                    verdict = "rejected"
                else:
                    orders[f"new{i}"] = [None, body["customer_id"], "pending", NOW, NOW, None]
            else:
                o, p = body["order_id"], body["product_id"]
                if o not in orders or p not in products or any(x[:2] == (o, p) for x in lines):
                    verdict = "rejected"
                else:
                    lines.add((o, p, 1, products[p][2]))
        elif key not in here:
            verdict = "no_effect"
        elif action == "update":
            if "email" in body and any(c[2] == body["email"] and k != key for k, c in customers.items()):
                verdict = "rejected"
            elif "customer_id" in body and body["customer_id"] not in customers:
                verdict = "rejected"
            else:
                place = {"name": 1, "email": 2, "customer_id": 1, "status": 2, "price": 2}
                for name, value in body.items():
                    here[key][place[name]] = D(value) if name == "price" else value
                here[key][-2] = NOW
        elif action == "delete":
            here[key][-2:] = [NOW, NOW]
        elif table == "customers":
            customers.pop(key)
            for k in [k for k, o in orders.items() if o[1] == key]:
                drop_order(k)
        elif table == "customer_orders":
            drop_order(key)
        else:
            products.pop(key)
            lines.difference_update([x for x in lines if x[1] == key])
        out[i] = verdict
    def content(table):
        return sorted(map(repr, ([k if isinstance(k, int) else None, *r[1:]] for k, r in table.items())))
    return out, content(customers), content(orders), content(products), sorted(map(repr, lines))


def made_up_requests(seed, n):
    """Requests that often touch the same few rows and emails.  All are made up."""
    draw = random.Random(seed)
    emails = [f"{c}@example.test" for c in ("ann", "b", "c", "d", "new", "other")]
    out = []
    for i in range(n):
        customer, order = draw.choice([1, 2, 3, 4, 6, 777]), draw.choice([10, 11, 20, 30, 60, 888])
        product = draw.choice([7, 8, 9, 999])
        row = draw.choice([
            ("customers", "insert", None, {"name": "N", "email": draw.choice(emails)}),
            ("customers", "update", customer, {"email": draw.choice(emails)}),
            ("customers", "update", customer, {"name": f"n{i}"}),
            ("customers", draw.choice(["delete", "purge", "update"]), customer, None),
            ("customer_orders", "insert", None, {"customer_id": customer}),
            ("customer_orders", "update", order, {"customer_id": customer}),
            ("customer_orders", "update", order, {"status": f"s{i}"}),
            ("customer_orders", draw.choice(["delete", "purge"]), order, None),
            ("order_products", "insert", None, {"order_id": order, "product_id": product}),
            ("products", "update", product, {"price": f"{i}.50"}),
            ("products", draw.choice(["delete", "purge"]), product, None)])
        if row[1] == "update" and row[3] is None:
            row = (*row[:3], {"name": f"u{i}", "email": draw.choice(emails)})
        out.append((i + 1, *row[:3], row[3] and json.dumps(row[3]), T + dt.timedelta(minutes=draw.randrange(n))))
    return out


def outcome_and_tables(spark, requests, scratch):
    t = shop_tables(spark)
    df = spark.createDataFrame(requests, REQUESTS_DDL)
    out = {r["request_id"]: r["outcome"] for r in apply_changes(t, df, RUN, scratch).collect()}
    tables = []
    for name, old in (("customers", t.customers), ("customer_orders", t.orders), ("products", t.products)):
        known = {r["id"] for r in old.collect()}
        tables.append(sorted(repr([r[0] if r[0] in known else None, *r[1:]])
                             for r in spark.read.parquet(f"{scratch}/{name}").collect()))
    lines = sorted(repr(tuple(r)) for r in spark.read.parquet(f"{scratch}/order_products").collect())
    return out, *tables, lines


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_a_plain_replay(spark, scratch, seed):
    t = shop_tables(spark)
    rows = [[tuple(r) for r in df.collect()] for df in (t.customers, t.orders, t.products, t.lines)]
    requests = made_up_requests(seed, 60)
    want = replay(rows, requests)
    got = outcome_and_tables(spark, requests, scratch)
    for ours, plain in zip(got, want):
        assert ours == plain


def test_dependent_requests(spark, scratch):
    """All requests are made up."""
    def at(i, *row):
        return (i, *row, T + dt.timedelta(minutes=i))
    got = outcome_and_tables(spark, [
        at(1, "customers", "update", 1, '{"email": "b@example.test"}'),     # held by customer 2
        at(2, "customers", "purge", 2, None),
        at(3, "customers", "update", 2, '{"name": "late"}'),
        at(4, "customer_orders", "insert", None, '{"customer_id": 2}'),
        at(5, "customers", "insert", None, '{"name": "Heir", "email": "b@example.test"}'),
        at(6, "customers", "update", 1, '{"email": "b@example.test"}'),
        at(7, "customers", "delete", 1, '{"a": 1}] junk'),
        at(8, "customer_orders", "update", 10, '{"status": "x"}] junk'),
    ], scratch)
    assert got[0] == {1: "rejected", 2: "applied", 3: "no_effect", 4: "rejected", 5: "applied",
                      6: "rejected", 7: "rejected", 8: "rejected"}


def test_loading_products(spark, scratch):
    """All requests are made up."""
    t = shop_tables(spark)
    bodies = ['{"name": "Bolt", "price": "1.50"}', '{"name": "Nut"}', '{"name": null, "price": 1}',
              '{"name": "Dear", "price": "99999999.995"}', '{"name": "Cog", "price": 2, "description": null}']
    df = spark.createDataFrame([(k, "products", "insert", None, b, T) for k, b in enumerate(bodies)], REQUESTS_DDL)
    got = {r["request_id"]: (r["verdict"], r["id"]) for r in load_inserts(t, df, RUN, scratch).collect()}
    assert got == {0: ("accepted", 10), 1: ("rejected", None), 2: ("rejected", None),
                   3: ("rejected", None), 4: ("accepted", 11)}
    new = spark.read.parquet(f"{scratch}/products").orderBy("id").collect()
    assert [(r["id"], r["name"], r["price"], r["created_at"]) for r in new] == [
        (10, "Bolt", D("1.50"), NOW), (11, "Cog", D("2.00"), NOW)]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3
