"""What each write request of a batch does when they apply one after the other.

Whether a request applies depends on earlier ones: an order cannot be placed for a
customer purged before it, and an email is free again once its holder has gone.  No row
is replayed.  Purges are final, so the first purge of a row ends it; an order ends when it is
purged, or with whoever owns it at that time.  Only emails depend on earlier verdicts: these are
worked out from the verdicts of the round before until nothing changes, which takes
as many rounds as the longest chain of requests that decide about each other.

Requests name rows by keys that existed before the batch.  All steps are joins and
windows by row key or by email over the requests and the rows they name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.operators import requests as Q
from docfold.session import stored
from docfold.sources.tables import ShopTables
from docfold.spec import CUSTOMERS, LINES, ORDERS, PRODUCTS

Mark = str | datetime


def _steps(requests: DataFrame) -> DataFrame:
    """Requests with their place in time ``at``, the values that matter to others, and
    whether they ``fit`` the schema on their own."""
    rows = Q.parse_requests(requests)
    table = F.col("table_name")
    return rows.select(
        "request_id", "table_name", "action", "row_id", F.struct("requested_at", "request_id").alias("at"),
        F.when(table == CUSTOMERS.name, Q.value("email", "string")).alias("email"),
        F.when(table == ORDERS.name, Q.value("customer_id", "bigint")).alias("owner"),
        F.when(table == LINES.name, Q.value("order_id", "bigint"))
        .otherwise(F.when(table == ORDERS.name, F.col("row_id"))).alias("order_id"),
        F.when(table == LINES.name, Q.value("product_id", "bigint"))
        .otherwise(F.when(table == PRODUCTS.name, F.col("row_id"))).alias("product_id"),
        F.when((table == PRODUCTS.name) & Q.has_key("price"),
               F.struct(Q.value("price", "decimal(12,2)").alias("price"))).alias("price"),
        (F.col("valid") & Q.fits_columns()).alias("fit"))


def _first_purge(steps: DataFrame, table: str) -> DataFrame:
    return (steps.where((F.col("table_name") == table) & (F.col("action") == "purge") & F.col("fit"))
            .groupBy(F.col("row_id").alias("key")).agg(F.min("at").alias("gone")))


def _alive(steps: DataFrame, key: str, rows: DataFrame, purges: DataFrame, name: str) -> DataFrame:
    """``steps`` with ``name``: whether the row that ``key`` names exists at that time."""
    known = (rows.select(F.col("id").alias("key")).join(purges, "key", "left")
             .withColumn("known", F.lit(True)))
    named = steps.join(known, F.col(key) == F.col("key"), "left")
    alive = F.col("known").isNotNull() & (F.col("gone").isNull() | (F.col("at") <= F.col("gone")))
    return named.withColumn(name, alive).drop("key", "known", "gone")


def _with_orders(steps: DataFrame, orders: DataFrame, ended: DataFrame) -> DataFrame:
    """``steps`` with ``order_alive``.  An order's owner is the one of the last update that gave
    it another owner, or the stored one; ``ended`` tells when owners go."""
    purges = _first_purge(steps, ORDERS.name)
    moved = ((F.col("table_name") == ORDERS.name) & (F.col("action") == "update") & F.col("fit")
             & F.col("owner").isNotNull() & F.col("owner_alive"))
    named = steps.where("order_id IS NOT NULL").select("order_id").distinct()
    first = (orders.join(named, orders.id == named.order_id, "left_semi")
             .select(F.col("id").alias("order_id"), F.lit(None).cast(steps.schema["at"].dataType).alias("from"),
                     F.col("customer_id").alias("by")))
    spans = first.unionByName(steps.where(moved).select("order_id", F.col("at").alias("from"),
                                                        F.col("owner").alias("by")))
    later = Window.partitionBy("order_id").orderBy("from")
    ends = (spans.withColumn("to", F.lead("from").over(later)).join(ended, F.col("by") == F.col("key"), "left")
            .where("gone > coalesce(from, gone) OR from IS NULL")
            .where("to IS NULL OR gone <= to").groupBy("order_id").agg(F.min("gone").alias("owner_gone")))
    known = (first.select(F.col("order_id").alias("key")).join(purges, "key", "left")
             .join(ends, F.col("key") == F.col("order_id"), "left")
             .select("key", F.least("gone", "owner_gone").alias("order_gone"), F.lit(True).alias("known")))
    alive = F.col("known").isNotNull() & (F.col("order_gone").isNull() | (F.col("at") <= F.col("order_gone")))
    return (steps.join(known, F.col("order_id") == F.col("key"), "left")
            .withColumn("order_alive", alive).drop("key", "known", "order_gone"))


def _free_emails(steps: DataFrame, customers: DataFrame, ended: DataFrame) -> DataFrame:
    """(request_id, free): for every request that gives a living or new customer an email,
    whether no other customer holds it at that time."""
    claims = stored(steps.where("fit AND email IS NOT NULL AND (action = 'insert' OR customer_alive)")
                    .select("request_id", "at", "email", F.coalesce("row_id", -F.col("request_id")).alias("by")),
                    "email-claims")
    wanted = claims.select("email").distinct()
    never = F.lit(None).cast(claims.schema["at"].dataType)
    held = stored(customers.select(F.col("id").alias("by"), "email", never.alias("at"))
                  .join(wanted, "email", "left_semi"), "emails-held")
    verdicts = stored(claims.select("request_id", F.lit(True).alias("free")), "email-verdicts")
    by_customer = Window.partitionBy("by").orderBy("at")
    while True:
        taken = claims.join(verdicts.where("free"), "request_id").select("by", "email", "at")
        spans = (held.unionByName(taken).withColumn("to", F.lead("at").over(by_customer))
                 .join(ended, F.col("by") == F.col("key"), "left")
                 .withColumn("to", F.least("to", "gone")))
        # A customer with a stored email outside of the wanted ones begins with its first claim.
        line = (spans.select("email", "by", "at", F.lit(1).alias("change"), F.lit(None).cast("bigint").alias("asks"))
                .unionByName(spans.where("to IS NOT NULL").select(
                    "email", "by", F.col("to").alias("at"), F.lit(-1).alias("change"),
                    F.lit(None).cast("bigint").alias("asks")))
                .unionByName(claims.select("email", "by", "at", F.lit(0).alias("change"),
                                           F.col("request_id").alias("asks"))))
        # A question comes before what its own request changes.
        order = [F.col("at"), F.col("asks").isNull()]
        before = (Window.unboundedPreceding, -1)
        holders = F.sum("change").over(Window.partitionBy("email").orderBy(*order).rowsBetween(*before))
        own = F.sum("change").over(Window.partitionBy("email", "by").orderBy(*order).rowsBetween(*before))
        others = F.coalesce(holders, F.lit(0)) - F.coalesce(own, F.lit(0))
        now = stored(line.select("asks", (others == 0).alias("free")).where("asks IS NOT NULL")
                     .withColumnRenamed("asks", "request_id"), "email-verdicts")
        if now.exceptAll(verdicts).isEmpty():
            return now
        verdicts = now


def _prices(steps: DataFrame, products: DataFrame) -> DataFrame:
    """(request_id, price_at_time): the price of a new line's product at that time."""
    lines = steps.where((F.col("table_name") == LINES.name) & (F.col("action") == "insert"))
    named = lines.select("product_id").distinct()
    first = (products.join(named, products.id == named.product_id, "left_semi")
             .select(F.col("id").alias("product_id"), F.struct("price").alias("price"),
                     F.lit(None).cast(steps.schema["at"].dataType).alias("at")))
    changes = steps.where((F.col("table_name") == PRODUCTS.name) & (F.col("action") == "update")
                          & F.col("fit") & F.col("price").isNotNull()).select("product_id", "price", "at")
    asked = lines.select("product_id", "at", "request_id")
    line = first.unionByName(changes).unionByName(asked, allowMissingColumns=True)
    last = F.last("price", ignorenulls=True).over(Window.partitionBy("product_id").orderBy("at"))
    return line.select("request_id", last["price"].alias("price_at_time")).where("request_id IS NOT NULL")


def decide(tables: ShopTables, requests: DataFrame) -> DataFrame:
    """(request_id, table_name, action, row_id, outcome, price_at_time) for every request.

    'applied'; 'rejected' when it breaks the schema, takes an email that another customer
    holds, or needs a row that does not exist; 'no_effect' when the row it is to change does
    not exist.  Order lines have no key of their own, so they can only be inserted."""
    t = tables
    steps = stored(_steps(requests), "requests")
    gone = _first_purge(steps, CUSTOMERS.name)
    own = F.col("table_name") == CUSTOMERS.name
    steps = steps.withColumn("customer", F.when(own, F.col("row_id")))
    steps = _alive(steps, "customer", t.customers, gone, "customer_alive")
    steps = _alive(steps, "owner", t.customers, gone, "owner_alive")
    steps = _alive(steps, "product_id", t.products, _first_purge(steps, PRODUCTS.name), "product_alive")
    steps = stored(_with_orders(stored(steps, "request-rows"), t.orders, gone), "request-rows")
    emails = _free_emails(steps, t.customers, gone)

    # Of the new lines for one order and product, the first counts.
    new = steps.where((F.col("table_name") == LINES.name) & (F.col("action") == "insert") & F.col("fit")
                      & F.col("order_alive") & F.col("product_alive"))
    pairs = new.join(t.lines.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    firsts = pairs.groupBy("order_id", "product_id").agg(F.min("at").alias("at")).select(
        F.col("at.request_id").alias("request_id"), F.lit(True).alias("first"))

    table, action = F.col("table_name"), F.col("action")
    exists = (F.when(own, F.col("customer_alive")).when(table == ORDERS.name, F.col("order_alive"))
              .otherwise(F.col("product_alive")))
    broken = (F.coalesce(~F.col("free"), F.lit(False))
              | (F.col("owner").isNotNull() & ~F.col("owner_alive")))
    outcome = (
        F.when(~F.col("fit"), "rejected")
        .when(table == LINES.name, F.when(F.col("first"), "applied").otherwise("rejected"))
        .when((action != "insert") & ~exists, "no_effect")
        .when(broken, "rejected").otherwise("applied"))
    return (steps.join(emails, "request_id", "left").join(firsts, "request_id", "left")
            .join(_prices(steps, t.products), "request_id", "left")
            .select("request_id", "table_name", "action", "row_id", outcome.alias("outcome"), "price_at_time"))
