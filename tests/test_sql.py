"""Jobs compared with their reference SQL on the smallest tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from docfold.plans import shop, shop_sql

TABLES = ["customers", "customer_orders", "products", "order_products", "replica_docs",
          "change_feed", "sync_runs", "dml_requests"]
NAMES = sorted(n[:-4].lower() for n in dir(shop_sql) if n.endswith("_SQL") and n[0] != "_")
STREAMS = {"feed_messages_dedupe", "feed_change_counts"}


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in NAMES if n not in STREAMS])
def test_job_equals_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    want = Counter(tuple(_norm(v) for v in r)
                   for r in con.execute(getattr(shop_sql, f"{name.upper()}_SQL")).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in getattr(shop, name)(spark, path).collect())
    assert got == want
