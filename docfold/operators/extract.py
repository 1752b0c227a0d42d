"""Change extraction: which rows a run picks up since the high-water mark.

All comparisons are strict and false for a null time.  The selections are
plain filters, so they reach the Parquet scan as pushed predicates; the
relationships are semi, anti and left joins, never ``NOT IN``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.sizing import broadcast_if_small
from docfold.functions.times import after, any_after

Mark = str | datetime


def changed_customers(customers: DataFrame, mark: Mark) -> DataFrame:
    """Customers created or updated after the mark, plus every tombstone,
    however old (an old tombstone is selected on every run)."""
    return customers.where(
        after("updated_at", mark) | after("created_at", mark) | F.col("deleted_at").isNotNull()
    )


def embeddable_orders(orders: DataFrame, mark: Mark) -> DataFrame:
    """Orders to embed in changed customers' documents: updated after the
    mark, plus every tombstone.  ``created_at`` is not tested."""
    return orders.where(after("updated_at", mark) | F.col("deleted_at").isNotNull())


def changed_orders(orders: DataFrame, mark: Mark) -> DataFrame:
    """Orders updated or deleted after the mark; older tombstones are left out."""
    return orders.where(after("updated_at", mark) | after("deleted_at", mark))


def deleted_customers(customers: DataFrame, mark: Mark) -> DataFrame:
    """Keys of customers soft-deleted after the mark."""
    return customers.where(after("deleted_at", mark)).select("id").distinct()


def deleted_orders(orders: DataFrame, mark: Mark) -> DataFrame:
    """Keys and stored owners of orders soft-deleted after the mark."""
    return orders.where(after("deleted_at", mark)).select("id", "customer_id")


def customer_changed_orders(customers: DataFrame, orders: DataFrame, mark: Mark) -> DataFrame:
    """Each changed customer with each of its embeddable orders; a customer
    with none keeps one row with null order columns.  The order filter sits on
    the right side of the left join, as in an ``ON`` clause."""
    c = changed_customers(customers, mark).select(F.col("id").alias("customer_id"))
    o = embeddable_orders(orders, mark).select(
        F.col("customer_id").alias("_owner"), F.col("id").alias("order_id"), "status",
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
        F.col("deleted_at").alias("order_deleted_at"),
    )
    return c.join(o, c.customer_id == o._owner, "left").drop("_owner")


def touched_customers(customers: DataFrame, mark: Mark) -> DataFrame:
    """Customers updated or deleted after the mark (not created)."""
    return customers.where(after("updated_at", mark) | after("deleted_at", mark)).select("id")


def orders_of_unchanged_customers(customers: DataFrame, orders: DataFrame,
                                  mark: Mark) -> DataFrame:
    """Changed orders whose owner was neither updated nor deleted after the
    mark.  Not the complement of :func:`changed_customers`: an owner picked
    only by ``created_at`` or as an old tombstone lets its order through, and
    a null or unknown owner passes."""
    touched = touched_customers(customers, mark)
    co = changed_orders(orders, mark)
    return co.join(touched, co.customer_id == touched.id, "left_anti")


def backfill_parents(customers: DataFrame, orders: DataFrame, mark: Mark) -> DataFrame:
    """Owners of :func:`orders_of_unchanged_customers` orders that
    :func:`changed_customers` did not select; one lookup join instead of one
    query per owner."""
    owners = orders_of_unchanged_customers(customers, orders, mark).select(
        F.col("customer_id").alias("_owner")
    )
    picked = changed_customers(customers, mark).select(F.col("id").alias("_picked"))
    return customers.join(owners, customers.id == owners._owner, "left_semi").join(
        picked, customers.id == picked._picked, "left_anti"
    )


def change_counts(customers: DataFrame, orders: DataFrame, mark: Mark) -> DataFrame:
    """Sizes of the four change sets of one run, in one row."""
    cust = customers.select(
        F.count_if(
            after("updated_at", mark) | after("created_at", mark)
            | F.col("deleted_at").isNotNull()
        ).alias("changed_customers"),
        F.count_if(after("deleted_at", mark)).alias("deleted_customers"),
    )
    ords = orders.select(F.count_if(after("deleted_at", mark)).alias("deleted_orders"))
    unchanged = orders_of_unchanged_customers(customers, orders, mark).select(
        F.count(F.lit(1)).alias("unchanged_customer_orders")
    )
    parts = [
        cust.select(F.col("changed_customers").alias("a"), F.lit(0).alias("b"),
                    F.col("deleted_customers").alias("c"), F.lit(0).alias("d")),
        unchanged.select(F.lit(0).alias("a"), F.col("unchanged_customer_orders").alias("b"),
                         F.lit(0).alias("c"), F.lit(0).alias("d")),
        ords.select(F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c"),
                    F.col("deleted_orders").alias("d")),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.select(
        F.sum("a").cast("bigint").alias("changed_customers"),
        F.sum("b").cast("bigint").alias("unchanged_customer_orders"),
        F.sum("c").cast("bigint").alias("deleted_customers"),
        F.sum("d").cast("bigint").alias("deleted_orders"),
    )


TIMES = ["created_at", "updated_at", "deleted_at"]


def changed_products(products: DataFrame, mark: Mark) -> DataFrame:
    """Products with any of their three times after the mark."""
    return products.where(any_after(TIMES, mark)).select(F.col("id").alias("product_id"))


def repriced_product_buyers(products: DataFrame, lines: DataFrame, orders: DataFrame,
                            mark: Mark) -> DataFrame:
    """(product, customer) pairs: a changed product and the owner of any
    order, live or not, holding a line of it.  The changed products are a
    slice of a bounded catalogue and are broadcast after a size check, so the
    lines of a best-selling product never meet in one task."""
    changed = broadcast_if_small(changed_products(products, mark))
    hits = lines.select("order_id", "product_id").join(changed, "product_id").distinct()
    owners = orders.where(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id"
    )
    return hits.join(owners, "order_id").select("product_id", "customer_id").distinct()


def stored_order_keys(replica: DataFrame) -> DataFrame:
    """(_id, order key) for every element a stored document lists: its
    ``order_id``, or its ``id`` in the second shape."""
    return (
        replica.select("_id", F.explode("orders").alias("o"))
        .where(F.col("o").isNotNull())
        .select("_id", F.coalesce(F.col("o.order_id"), F.col("o.id")).alias("order_id"))
        .where(F.col("order_id").isNotNull())
    )


def affected_customers(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                       products: DataFrame, replica: DataFrame, mark: Mark) -> DataFrame:
    """Keys of the documents that changes since the mark make stale: changed
    customers; current owners of changed orders; documents that list a changed
    order (previous owners); and buyers of changed products.  A row is changed
    when any of its three times is after the mark."""
    cust = customers.where(any_after(TIMES, mark)).select("id")
    ch_orders = orders.where(any_after(TIMES, mark)).select("id", "customer_id")
    owners = ch_orders.select(F.col("customer_id").alias("id"))
    listed = stored_order_keys(replica)
    previous = listed.join(ch_orders.select(F.col("id").alias("order_id")), "order_id",
                           "left_semi").select(F.col("_id").alias("id"))
    buyers = repriced_product_buyers(products, lines, orders, mark).select(
        F.col("customer_id").alias("id")
    )
    return (
        cust.unionByName(owners).unionByName(previous).unionByName(buyers)
        .where(F.col("id").isNotNull()).distinct()
    )
