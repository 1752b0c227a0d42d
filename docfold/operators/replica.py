"""Replica maintenance as joins over the stored document collection.

Plain Parquet has no ``MERGE``; each operation returns a new DataFrame of the
whole replica, joined on ``_id``.  The stored collection keeps the store's own
shape: order elements either carry ``order_id`` or (an older shape) ``id`` and
``customer_id``, prices are doubles, and a ``segment`` field added by the store
itself must survive every rewrite.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.functions import jsontext as J
from docfold.functions.times import iso_literal
from docfold.spec import REPLICA_COLUMNS, STORED_ORDER, TYPED_PRODUCT

Mark = str | datetime

STORED_FIELDS = [c for c, _ in REPLICA_COLUMNS]
DOCUMENT_FIELDS = ["id", "name", "email", "created_at", "updated_at", "deleted_at",
                   "orders", "_hash", "synced_at"]


def stored_order_ids(orders: Column) -> Column:
    """For each stored element in array order: its ``order_id``, or its
    ``id`` in the older shape; null for a null element; null for a null array."""
    return F.transform(orders, lambda o: F.coalesce(o["order_id"], o["id"]))


def order_fields(docs: DataFrame) -> dict[str, T.DataType]:
    """The fields of an order element of ``docs`` and their types."""
    return {f.name: f.dataType for f in docs.schema["orders"].dataType.elementType.fields}


def added_fields(docs: DataFrame) -> tuple[J.Kinds, J.Kinds]:
    """The fields that documents, and their order elements, have beyond the usual ones:
    columns that the source tables have gained."""
    usual = {f.name for f in T.StructType.fromDDL(f"o {STORED_ORDER}")["o"].dataType.fields}
    return ([(f.name, f.dataType) for f in docs.schema.fields if f.name not in STORED_FIELDS],
            [(n, k) for n, k in order_fields(docs).items() if n not in usual])


def with_order_fields(docs: DataFrame, fields: dict[str, T.DataType]) -> DataFrame:
    """``docs`` whose order elements have exactly these fields; missing ones are null."""
    own = order_fields(docs)
    if list(own) == list(fields):
        return docs
    return docs.withColumn("orders", F.transform("orders", lambda o: F.when(o.isNotNull(), F.struct(
        *[(o[n] if n in own else F.lit(None).cast(kind)).alias(n) for n, kind in fields.items()]))))


def replaced(replica: DataFrame, changed: DataFrame, written: DataFrame) -> DataFrame:
    """``replica`` with the documents of the ids in ``changed`` replaced by ``written``.
    Fields that only one side has are null on the other."""
    parts = [replica.join(changed, "_id", "left_anti"), written]
    orders = order_fields(replica) | dict(added_fields(written)[1])
    more = dict(added_fields(replica)[0]) | dict(added_fields(written)[0])
    kept, new = [with_order_fields(p, orders).select(
        *STORED_FIELDS, *[(F.col(n) if n in p.columns else F.lit(None).cast(kind)).alias(n)
                          for n, kind in more.items()]) for p in parts]
    return kept.unionByName(new)


def clean_orders(replica: DataFrame) -> DataFrame:
    """A null ``orders`` becomes ``[]`` and null elements are dropped; the
    remaining elements keep their order and fields."""
    return replica.withColumn(
        "orders",
        F.filter(F.coalesce(F.col("orders"), F.array().cast(dict(replica.dtypes)["orders"])),
                 lambda o: o.isNotNull()),
    )


def _typed_products(products: Column) -> Column:
    typed = F.transform(
        products,
        lambda p: F.struct(
            p["product_id"].alias("product_id"), p["name"].alias("name"),
            p["price"].cast("decimal(12,2)").alias("price"),
            p["quantity"].alias("quantity"),
            p["price_at_time"].cast("decimal(12,2)").alias("price_at_time"),
        ),
    )
    return F.sort_array(F.coalesce(typed, F.array().cast(f"array<{TYPED_PRODUCT}>")))


def normalize_replica(replica: DataFrame) -> DataFrame:
    """The stored replica in the typed document shape.

    Orders: null becomes ``[]``, null elements go, an older-shape element takes
    ``order_id`` from its ``id``, elements are sorted by ``order_id`` and of two
    with the same ``order_id`` the first stored is kept.  Products: null
    becomes ``[]``, sorted by ``product_id``, prices as ``decimal(12,2)``
    rounded half up.  Top-level fields are kept as stored."""
    present = F.filter(F.coalesce(F.col("orders"), F.array().cast(dict(replica.dtypes)["orders"])),
                       lambda o: o.isNotNull())
    keyed = F.transform(present, lambda o, i: F.struct(
        F.coalesce(o["order_id"], o["id"]).alias("order_id"),
        i.alias("_pos"),
        o["status"].alias("status"),
        o["created_at"].alias("created_at"),
        o["updated_at"].alias("updated_at"),
        o["deleted_at"].alias("deleted_at"),
        _typed_products(o["products"]).alias("products"),
        *[o[name].alias(name) for name, _ in added_fields(replica)[1]],
    ))
    out = replica.withColumn("_sorted", F.sort_array(keyed))
    first_of_key = F.filter(
        "_sorted",
        lambda x, i: (i == 0) | x["order_id"].isNull()
        | F.coalesce(F.try_element_at(F.col("_sorted"), i)["order_id"] != x["order_id"],
                     F.lit(True)),
    )
    out = out.withColumn("orders", F.transform(first_of_key, lambda x: x.dropFields("_pos")))
    return out.drop("_sorted")


def normalized_lines(orders: Column) -> Column:
    """Every product element over typed orders, in array order, as
    (order_id, product_id, price, price_at_time)."""
    return F.flatten(F.transform(orders, lambda o: F.transform(
        o["products"], lambda p: F.struct(
            o["order_id"].alias("order_id"), p["product_id"].alias("product_id"),
            p["price"].alias("price"), p["price_at_time"].alias("price_at_time"),
        ))))


def typed_hash(docs: DataFrame) -> Column:
    """Content hash of typed documents (times already text)."""
    top, in_orders = added_fields(docs)
    return J.document_hash(F.col("id"), F.col("name"), F.col("email"), F.col("created_at"),
                           F.col("updated_at"), F.col("deleted_at"), F.col("orders"),
                           [(name, J.json_value(F.col(name), kind)) for name, kind in top], in_orders)


def to_stored(docs: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Typed documents (times as text) in the store's shape: elements with
    ``order_id`` set and ``id``/``customer_id`` null, prices as doubles.  ``more``
    names further columns to keep."""
    top, in_orders = added_fields(docs)
    orders = F.transform("orders", lambda o: F.struct(
        o["order_id"].alias("order_id"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("bigint").alias("customer_id"),
        o["status"].alias("status"),
        o["created_at"].alias("created_at"),
        o["updated_at"].alias("updated_at"),
        o["deleted_at"].alias("deleted_at"),
        F.transform(o["products"], lambda p: F.struct(
            p["product_id"].alias("product_id"), p["name"].alias("name"),
            p["price"].cast("double").alias("price"), p["quantity"].alias("quantity"),
            p["price_at_time"].cast("double").alias("price_at_time"),
        )).alias("products"),
        *[o[name].alias(name) for name, _ in in_orders],
    ))
    return docs.select("_id", "id", "name", "email", "created_at", "updated_at",
                       "deleted_at", orders.alias("orders"), "_hash", "synced_at", *more,
                       *[name for name, _ in top])


def upsert_documents(replica: DataFrame, incoming: DataFrame) -> DataFrame:
    """``$set`` with upsert: an incoming ``_id`` takes all supplied fields,
    nulls and whole arrays included; ``segment`` keeps the stored value (null
    for a new document); other documents are unchanged.  One full outer join
    on ``_id``."""
    incoming = with_order_fields(incoming, order_fields(replica))
    inc = incoming.select("_id", *[F.col(c).alias(f"_in_{c}") for c in DOCUMENT_FIELDS],
                          F.lit(True).alias("_in"))
    joined = replica.join(inc, "_id", "full")
    hit = F.col("_in").isNotNull()
    cols = [F.col("_id")]
    for c in STORED_FIELDS[1:]:
        if c in DOCUMENT_FIELDS:
            cols.append(F.when(hit, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def tombstone_documents(replica: DataFrame, keys: DataFrame, run_ts: Mark) -> DataFrame:
    """Documents whose ``_id`` is in ``keys.id`` get ``deleted_at`` = the sync
    time as text; nothing is inserted or removed."""
    k = keys.select(F.col("id").alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = replica.join(k, replica._id == k._k, "left")
    return joined.withColumn(
        "deleted_at",
        F.when(F.col("_hit"), F.lit(iso_literal(run_ts))).otherwise(F.col("deleted_at")),
    ).select(*replica.columns)


def pull_orders(replica: DataFrame, deleted: DataFrame) -> DataFrame:
    """``$pull``: each owner's document loses the elements whose ``order_id``
    is a deleted order of that owner.  Older-shape elements, null elements
    and null arrays are never matched; absent or null owners do nothing."""
    ids = (deleted.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.collect_set("id").alias("_pull")))
    joined = replica.join(ids, replica._id == ids.customer_id, "left")
    kept = F.filter("orders", lambda o: o.isNull() | o["order_id"].isNull()
                    | ~F.array_contains(F.col("_pull"), o["order_id"]))
    return joined.withColumn(
        "orders", F.when(F.col("_pull").isNull(), F.col("orders")).otherwise(kept)
    ).select(*replica.columns)


def email_holders(replica: DataFrame) -> DataFrame:
    """Per email (null is a value, as in the store's unique index): how many
    documents hold it and the smallest and largest ``_id``."""
    return replica.groupBy("email").agg(
        F.count(F.lit(1)).alias("_holders"), F.min("_id").alias("_min_id"),
        F.max("_id").alias("_max_id"),
    )


def quarantine_unique(replica: DataFrame, incoming: DataFrame) -> DataFrame:
    """``incoming`` plus ``verdict``: 'rejected' when its email is held by a
    stored document with another ``_id``, or by an incoming document with a
    smaller ``_id`` that is itself accepted; else 'accepted'.  Emails compare
    exactly and two nulls clash.  Stored emails are aggregated per value
    first, so a popular email never pairs documents up."""
    holders = email_holders(replica.select("_id", "email"))
    j = incoming.join(holders, incoming.email.eqNullSafe(holders.email), "left").drop(
        holders.email)
    clash = F.coalesce(
        (F.col("_holders") > 1) | (F.col("_min_id") != F.col("_id")), F.lit(False))
    j = j.withColumn("_store_clash", clash).drop("_holders", "_min_id", "_max_id")
    passing = j.where(~F.col("_store_clash")).groupBy("email").agg(
        F.min("_id").alias("_first"))
    j = j.join(passing, j.email.eqNullSafe(passing.email), "left").drop(passing.email)
    verdict = F.when(F.col("_store_clash"), "rejected").when(
        F.col("_first") == F.col("_id"), "accepted").otherwise("rejected")
    return j.withColumn("verdict", verdict).drop("_store_clash", "_first")


def write_metrics(replica: DataFrame, incoming: DataFrame) -> DataFrame:
    """Matched, modified (hash differs from the stored one) and upserted
    document counts of an upsert batch."""
    stored = replica.select("_id", F.col("_hash").alias("_stored_hash"),
                            F.lit(True).alias("_hit"))
    j = incoming.select("_id", "_hash").join(stored, "_id", "left")
    return j.select(
        F.count_if(F.col("_hit").isNotNull()).alias("matched"),
        F.count_if(F.col("_hit").isNotNull()
                   & ~F.col("_hash").eqNullSafe(F.col("_stored_hash"))).alias("modified"),
        F.count_if(F.col("_hit").isNull()).alias("upserted"),
    )


def write_operations(upserts: DataFrame, tombstones: DataFrame,
                     pulls: DataFrame) -> DataFrame:
    """One feed of a delta run's operations: upserts (seq 1) by ``id``,
    tombstones (seq 2) by ``id``, pulls (seq 3) of order ``id`` from owner
    ``customer_id``."""
    u = upserts.select(F.lit("upsert").alias("op"), F.lit(1).alias("seq"),
                       F.col("id").alias("_id"), F.lit(None).cast("bigint").alias("order_id"))
    t = tombstones.select(F.lit("tombstone").alias("op"), F.lit(2).alias("seq"),
                          F.col("id").alias("_id"),
                          F.lit(None).cast("bigint").alias("order_id"))
    p = pulls.select(F.lit("pull").alias("op"), F.lit(3).alias("seq"),
                     F.col("customer_id").alias("_id"), F.col("id").alias("order_id"))
    return u.unionByName(t).unionByName(p)


def flatten_documents(docs: DataFrame) -> DataFrame:
    """One row per (document, order, line) of typed documents; an order with
    no line, or a document with no order, keeps one row with nulls."""
    o = docs.select("_id", F.explode_outer("orders").alias("o"))
    p = o.select("_id", "o", F.explode_outer("o.products").alias("p"))
    return p.select(
        "_id", F.col("o.order_id").alias("order_id"), F.col("o.status").alias("status"),
        F.col("p.product_id").alias("product_id"), F.col("p.quantity").alias("quantity"),
        F.col("p.price_at_time").alias("price_at_time"),
    )
