"""Order lines and nesting: customer -> orders[] -> products[].

Children are aggregated first and joined to their parent afterwards, so no
aggregate ever groups by a parent's whole row.  The plan shuffles the lines
once by ``order_id`` (distinct, fold and per-order nesting share it), joins
the bounded product catalogue by broadcast after a size check, and shuffles
order elements once by ``customer_id``.  JSON text for the content hash is
built at the level where each value first appears (product names once per
product, order text once per order), so the per-document step only joins
strings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions import jsontext as J
from docfold.functions.sizing import broadcast_if_small
from docfold.functions.times import iso_literal, iso_text
from docfold.operators import extract
from docfold.sources.tables import partitions_for
from docfold.spec import CUSTOMERS, ORDERS, TYPED_PRODUCT, added_columns

Mark = str | datetime

LINE_FIELDS = ["product_id", "name", "price", "quantity", "price_at_time"]
TIMES = ["created_at", "updated_at", "deleted_at"]


def fold_order_lines(lines: DataFrame) -> DataFrame:
    """One line per (order, product): the sum of the non-null quantities (null
    if none) and the largest captured price.  Input is already a set."""
    return lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").cast("int").alias("quantity"),
        F.max("price_at_time").alias("price_at_time"),
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """The columns of the catalogue that documents embed, with the JSON text
    of the name rendered once per product; broadcast after a size check."""
    dim = products.select(
        F.col("id").alias("product_id"), "name", "price",
        J.json_string("name").alias("name_json"),
    )
    return broadcast_if_small(dim)


def order_lines(folded: DataFrame, products: DataFrame) -> DataFrame:
    """Lines joined to their products (tombstoned products kept, lines of
    unknown products dropped); ``price`` is today's, ``price_at_time`` the
    captured one."""
    dim = broadcast_if_small(products.select(F.col("id").alias("product_id"), "name", "price"))
    return folded.join(dim, "product_id").select(
        "order_id", "product_id", "name", "price", "quantity", "price_at_time"
    )


def order_lines_outer(orders: DataFrame, folded: DataFrame, products: DataFrame) -> DataFrame:
    """Every order with each of its lines and their products; an order with
    no line keeps one row with null line columns."""
    dim = broadcast_if_small(products.select(F.col("id").alias("_pid"), "name", "price"))
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "status")
    return (
        o.join(folded, "order_id", "left")
        .join(dim, F.col("product_id") == F.col("_pid"), "left")
        .select("order_id", "customer_id", "status", F.col("_pid").alias("product_id"),
                "name", "price", "quantity", "price_at_time")
    )


def products_per_order(folded: DataFrame, dim: DataFrame) -> DataFrame:
    """(order_id, products, products_json): the order's lines whose product
    exists, sorted by product_id, with their JSON array text."""
    items = folded.join(dim, "product_id").select(
        "order_id",
        F.struct(
            *[F.col(c) for c in LINE_FIELDS],
            J.line_json(F.col("product_id"), F.col("name_json"), F.col("price"),
                        F.col("quantity"), F.col("price_at_time")).alias("json"),
        ).alias("item"),
    )
    grouped = items.groupBy("order_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return grouped.select(
        "order_id",
        F.transform("items", lambda x: F.struct(*[x[c].alias(c) for c in LINE_FIELDS]))
        .alias("products"),
        J.json_array(F.transform("items", lambda x: x["json"])).alias("products_json"),
    )


def nest_products(orders: DataFrame, folded: DataFrame, products: DataFrame,
                  empty_as_null: bool = False) -> DataFrame:
    """Each order with the array of its lines: ``[]`` when it has none, or
    null with ``empty_as_null``."""
    per_order = products_per_order(folded, product_dimension(products))
    joined = orders.join(per_order, orders.id == per_order.order_id, "left")
    prods = F.col("products") if empty_as_null else F.coalesce(
        F.col("products"), F.array().cast(f"array<{TYPED_PRODUCT}>"))
    return joined.select("id", "customer_id", "status", "created_at", "updated_at",
                         "deleted_at", prods.alias("products"))


def _as_text(df: DataFrame, columns: list[str]) -> list[Column]:
    """``columns`` of ``df`` with times as ISO text and all others as they are."""
    kinds = dict(df.dtypes)
    return [(iso_text(c) if kinds[c].startswith("timestamp") else F.col(c)).alias(c) for c in columns]


def order_elements(orders: DataFrame, folded: DataFrame, dim: DataFrame) -> DataFrame:
    """(customer_id, order_id, element, json) for each order: the order as a
    document element with times as text and products ``[]`` when none.
    Orders without an owner are dropped here, before the shuffle by owner.
    Texts are staged as columns first, so each is computed once."""
    owned = orders.where(F.col("customer_id").isNotNull())
    added = added_columns(orders.columns, ORDERS)
    relevant = folded.join(owned.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    per_order = products_per_order(relevant, dim)
    joined = owned.join(per_order, owned.id == per_order.order_id, "left")
    staged = joined.select(
        "customer_id", "id", "status",
        F.coalesce(F.col("products"), F.array().cast(f"array<{TYPED_PRODUCT}>"))
        .alias("products"),
        F.coalesce(F.col("products_json"), F.lit("[]")).alias("products_json"),
        *[iso_text(c).alias(f"{c}_text") for c in TIMES], *_as_text(orders, added),
    ).select("*", J.json_string("status").alias("status_json"))
    element = F.struct(
        F.col("id").alias("order_id"), F.col("status"),
        *[F.col(f"{c}_text").alias(c) for c in TIMES], F.col("products"), *added,
    )
    json = J.order_json(F.col("id"), F.col("status_json"),
                        *[J.json_plain(f"{c}_text") for c in TIMES], F.col("products_json"),
                        [(c, J.json_value(F.col(c), staged.schema[c].dataType)) for c in added])
    return staged.select("customer_id", F.col("id").alias("order_id"),
                         element.alias("element"), json.alias("json"))


def by_owner(elements: DataFrame, *tables: DataFrame) -> DataFrame:
    """``elements`` dealt out by ``customer_id``, over as many partitions as the source
    ``tables`` have, so that a task's share of them does not grow with the tables."""
    n = partitions_for(*tables)
    return elements.repartition(n, "customer_id") if n else elements


def nest_documents(customers: DataFrame, elements: DataFrame) -> DataFrame:
    """One document per customer row: its fields (times unchanged), ``orders``
    sorted by order_id (``[]`` when none) and the content ``_hash``."""
    # Orders of nobody here, such as those of a placeholder owner, may be very many.
    owned = elements.join(customers.select(F.col("id").alias("customer_id")), "customer_id",
                          "left_semi")
    grouped = owned.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("order_id", "element", "json"))).alias("_items")
    )
    docs = customers.join(grouped, customers.id == grouped.customer_id, "left")
    items = F.coalesce(F.col("_items"), F.array().cast(grouped.schema["_items"].dataType))
    added = added_columns(customers.columns, CUSTOMERS)
    staged = docs.select(
        "id", "name", "email", *TIMES, items.alias("_items"),
        *[iso_text(c).alias(f"_{c}_text") for c in TIMES], *_as_text(customers, added),
    ).select(
        "*", J.json_string("name").alias("_name_json"),
        J.json_string("email").alias("_email_json"),
        J.json_array(F.transform("_items", lambda x: x["json"])).alias("_orders_json"),
    )
    digest = F.md5(J.document_json(
        F.col("id"), F.col("_name_json"), F.col("_email_json"),
        *[J.json_plain(f"_{c}_text") for c in TIMES], F.col("_orders_json"),
        [(c, J.json_value(F.col(c), staged.schema[c].dataType)) for c in added],
    ))
    return staged.select(
        "id", "name", "email", *TIMES,
        F.transform("_items", lambda x: x["element"]).alias("orders"),
        digest.alias("_hash"), *added,
    )


def order_ids(orders: Column) -> Column:
    """order_id of each typed element, in array order."""
    return F.transform(orders, lambda o: o["order_id"])


def nest_orders(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                products: DataFrame, mark: Mark) -> DataFrame:
    """Two-level document of each customer changed since the mark, holding
    its embeddable orders, each with its lines.  Only lines of those orders
    are folded and nested."""
    changed = extract.changed_customers(customers, mark)
    emb = extract.embeddable_orders(orders, mark)
    elements = order_elements(emb, fold_order_lines(lines), product_dimension(products))
    return nest_documents(changed, by_owner(elements, customers, orders, lines))


def snapshot_documents(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                       products: DataFrame, run_ts: Mark) -> DataFrame:
    """Full load: one document per customer, tombstones included, with all
    its live orders; times as text, ``_id`` and ``synced_at`` stamped."""
    live = orders.where(F.col("deleted_at").isNull())
    elements = order_elements(live, fold_order_lines(lines), product_dimension(products))
    docs = nest_documents(customers, by_owner(elements, customers, orders, lines))
    return as_stored_text(docs, run_ts)


def as_stored_text(docs: DataFrame, run_ts: Mark) -> DataFrame:
    """Render the customer's times as text and stamp ``_id`` and
    ``synced_at`` (the run time, never the clock)."""
    added = [c for c in added_columns(docs.columns, CUSTOMERS) if c != "orders"]
    return stamp_documents(docs.select(
        "id", "name", "email",
        iso_text("created_at").alias("created_at"),
        iso_text("updated_at").alias("updated_at"),
        iso_text("deleted_at").alias("deleted_at"),
        "orders", "_hash", *added,
    ), run_ts).select("_id", "id", "name", "email", "created_at", "updated_at",
                      "deleted_at", "orders", "_hash", "synced_at", *added)


def stamp_documents(docs: DataFrame, run_ts: Mark) -> DataFrame:
    """Add ``_id`` (a copy of ``id``) and ``synced_at`` (run time as text)."""
    return docs.withColumns({"_id": F.col("id"), "synced_at": F.lit(iso_literal(run_ts))})


def merge_order_deltas(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                       products: DataFrame, mark: Mark) -> DataFrame:
    """One document per customer in :func:`extract.changed_customers` or
    :func:`extract.backfill_parents`: the changed customers' embeddable orders
    and, for all of them, the changed orders of unchanged customers, each
    order once.  Flat rows are combined first and nested once."""
    changed = extract.changed_customers(customers, mark)
    parents = changed.unionByName(extract.backfill_parents(customers, orders, mark))
    emb = extract.embeddable_orders(orders, mark).join(
        changed.select(F.col("id").alias("_owner")),
        F.col("customer_id") == F.col("_owner"), "left_semi")
    other = extract.orders_of_unchanged_customers(customers, orders, mark)
    picked = emb.unionByName(other).dropDuplicates(["id"])
    elements = order_elements(picked, fold_order_lines(lines), product_dimension(products))
    return nest_documents(parents, by_owner(elements, customers, orders, lines))


def document_sizes(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Per customer: its number of live orders and of product elements over
    them, counted without building the documents.  Repeated rows count once."""
    dim = broadcast_if_small(products.select(F.col("id").alias("product_id")))
    live = orders.where(F.col("deleted_at").isNull() & F.col("customer_id").isNotNull()).select(
        "id", "customer_id").repartition("id").distinct()
    pairs = lines.select("order_id", "product_id").repartition("order_id").distinct().join(
        dim, "product_id")
    per_order = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_customer = (
        live.join(per_order, live.id == per_order.order_id, "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"),
             F.coalesce(F.sum("_lines"), F.lit(0)).alias("_lines"))
    )
    out = customers.select("id").distinct().join(
        per_customer, F.col("id") == F.col("customer_id"), "left")
    return out.select(
        F.col("id").alias("_id"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )
