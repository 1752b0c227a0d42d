"""Loading write requests into the source tables.

``load_inserts`` turns insert requests into new rows (keys, defaults and
captured prices), quarantines the rejected requests, checks keys and foreign
keys of the new rows, and only then publishes them.  ``apply_changes`` applies
a whole batch of inserts, updates, deletes and purges.  Published data goes to
a folder of the caller's choosing; the input tables are never modified.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators import checks
from docfold.operators import requests as Q
from docfold.operators.ordered import decide
from docfold.session import materialize, stored
from docfold.sources.tables import ShopTables
from docfold.spec import CUSTOMERS, LINES, ORDERS, PRODUCTS

Mark = str | datetime


def new_rows(tables: ShopTables, requests: DataFrame, verdicts: DataFrame,
             run_ts: Mark) -> dict[str, DataFrame]:
    """Rows of accepted insert requests, ready to append."""
    parsed = Q.valid_requests(requests, action="insert")
    accepted = verdicts.where(F.col("verdict") == "accepted").select("request_id", "id")
    cust = Q.insert_rows(parsed.where(F.col("table_name") == CUSTOMERS.name), CUSTOMERS, run_ts)
    orders = Q.insert_rows(parsed.where(F.col("table_name") == ORDERS.name), ORDERS, run_ts)
    products = Q.insert_rows(parsed.where(F.col("table_name") == PRODUCTS.name), PRODUCTS, run_ts)
    lines = Q.capture_price(requests, tables.products, run_ts)
    return {
        PRODUCTS.name: products.join(accepted, "request_id").select(*PRODUCTS.column_names),
        CUSTOMERS.name: cust.join(accepted, "request_id").select(*CUSTOMERS.column_names),
        ORDERS.name: orders.join(accepted, "request_id").select(*ORDERS.column_names),
        LINES.name: lines.join(accepted.select("request_id"), "request_id").select(
            *LINES.column_names),
    }


def new_row_violations(tables: ShopTables, rows: dict[str, DataFrame]) -> DataFrame:
    """Key and foreign-key violations that the new rows would bring, checked
    on the combined tables but only for the keys the new rows hold."""
    combined = {
        CUSTOMERS.name: tables.customers.select(*CUSTOMERS.column_names)
        .unionByName(rows[CUSTOMERS.name]),
        ORDERS.name: tables.orders.select(*ORDERS.column_names).unionByName(rows[ORDERS.name]),
        LINES.name: tables.lines.unionByName(rows[LINES.name]),
    }
    scoped = {
        CUSTOMERS.name: combined[CUSTOMERS.name].join(
            rows[CUSTOMERS.name].select("id"), "id", "left_semi"),
        ORDERS.name: combined[ORDERS.name].join(rows[ORDERS.name].select("id"), "id",
                                                "left_semi"),
        LINES.name: combined[LINES.name].join(
            rows[LINES.name].select("order_id", "product_id"), ["order_id", "product_id"],
            "left_semi"),
    }
    email_scope = combined[CUSTOMERS.name].join(
        rows[CUSTOMERS.name].select("email"), "email", "left_semi")
    keys = checks.check_keys(scoped).where(F.col("rule") != "customers.email").unionByName(
        checks.check_keys({CUSTOMERS.name: email_scope}).where(
            F.col("rule") == "customers.email"))
    no_lines = rows[LINES.name].limit(0)
    order_fks = checks.check_foreign_keys(tables.customers, rows[ORDERS.name],
                                          tables.products, no_lines)
    line_fks = checks.check_foreign_keys(tables.customers, combined[ORDERS.name].limit(0),
                                         tables.products, rows[LINES.name])
    line_fks = line_fks.where(F.col("rule") == "order_products.product_id").unionByName(
        rows[LINES.name].join(combined[ORDERS.name].select(F.col("id").alias("order_id")),
                              "order_id", "left_anti")
        .select(F.lit("order_products.order_id").alias("rule"),
                F.concat_ws(",", "order_id", "product_id").alias("key")))
    fks = order_fks.unionByName(line_fks)
    return keys.select("rule", "key").unionByName(fks)


def load_inserts(tables: ShopTables, requests: DataFrame, run_ts: Mark,
                 out: str) -> DataFrame:
    """Verdicts of all insert requests.  Rejected requests are written to
    ``{out}/quarantine``; accepted rows are appended under ``{out}/{table}``
    only when they bring no key or foreign-key violation."""
    verdicts = materialize(Q.insert_verdicts(requests, tables.customers, tables.orders,
                                             tables.products, tables.lines, run_ts))
    rejected = requests.join(verdicts.where(F.col("verdict") == "rejected")
                             .select("request_id"), "request_id", "left_semi")
    rejected.write.parquet(f"{out}/quarantine")
    rows = new_rows(tables, requests, verdicts, run_ts)
    if not new_row_violations(tables, rows).isEmpty():
        raise ValueError("new rows would break a key or foreign key; nothing published")
    for name, df in rows.items():
        df.write.mode("append").parquet(f"{out}/{name}")
    return verdicts


def apply_changes(tables: ShopTables, requests: DataFrame, run_ts: Mark,
                  out: str) -> DataFrame:
    """Apply a batch of write requests to the four tables, one after the other in the order of
    (requested_at, request_id), and publish the new tables under ``out``.  Returns one
    row per request: request_id, table_name, action, outcome ('applied', 'rejected' or
    'no_effect', see :func:`docfold.operators.ordered.decide`) and the row key (the new
    key for inserts).  A request that fails changes nothing."""
    outcomes = stored(decide(tables, requests), "outcomes")
    applied = outcomes.where("outcome = 'applied'")
    done = requests.join(applied.select("request_id"), "request_id", "left_semi")
    inserted = (applied.where((F.col("action") == "insert") & (F.col("table_name") != LINES.name))
                .join(requests.select("request_id", "requested_at"), "request_id")
                .select("request_id", "table_name", "requested_at"))
    keys = stored(Q.assign_keys(inserted, tables.customers, tables.orders, tables.products)
                  .select("request_id", "id"), "new-keys")
    inserts = Q.valid_requests(done, action="insert")

    changed: dict[str, DataFrame] = {}
    for sp, table in ((CUSTOMERS, tables.customers), (ORDERS, tables.orders),
                      (PRODUCTS, tables.products)):
        rows = Q.insert_rows(inserts.where(F.col("table_name") == sp.name), sp, run_ts)
        df = table.select(*sp.column_names).unionByName(
            rows.join(keys, "request_id").select(*sp.column_names))
        df = Q.soft_delete(Q.apply_updates(df, done, sp, run_ts), done, sp, run_ts)
        gone = applied.where((F.col("action") == "purge") & (F.col("table_name") == sp.name))
        changed[sp.name] = df.join(gone.select(F.col("row_id").alias("id")), "id", "left_anti")
    # No request moves an order to a purged customer, so an order whose last owner is purged
    # goes with it; an order moved away before that stays.
    purged = applied.where((F.col("action") == "purge") & (F.col("table_name") == CUSTOMERS.name))
    changed[ORDERS.name] = changed[ORDERS.name].join(
        purged.select(F.col("row_id").alias("customer_id")), "customer_id", "left_anti").select(
        *ORDERS.column_names)
    lines = Q.insert_rows(inserts.where(F.col("table_name") == LINES.name), LINES, run_ts).drop(
        "price_at_time").join(applied.select("request_id", "price_at_time"), "request_id")
    lines = tables.lines.unionByName(lines.select(*LINES.column_names))
    # Lines of unknown orders and products were there before; only those of purged ones go.
    for key, sp, table in (("order_id", ORDERS, tables.orders), ("product_id", PRODUCTS, tables.products)):
        left = changed[sp.name].select("id")
        gone = table.select("id").join(left, "id", "left_anti")
        lines = lines.join(gone.select(F.col("id").alias(key)), key, "left_anti")
    changed[LINES.name] = lines.select(*LINES.column_names)
    for name, df in changed.items():
        df.write.parquet(f"{out}/{name}")
    return outcomes.join(keys, "request_id", "left").select(
        "request_id", "table_name", "action", "outcome", F.coalesce("id", "row_id").alias("id"))
