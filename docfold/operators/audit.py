"""Audits of the stored replica against the source tables.

Each audit aggregates per key before joining, so a popular email or an order
listed by many documents never produces all pairs of its holders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.times import is_after
from docfold.operators.extract import stored_order_keys
from docfold.operators.replica import STORED_FIELDS, typed_hash

Mark = str | datetime


def table_counts(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                 replica: DataFrame) -> DataFrame:
    """Distinct rows of the source tables and documents of the replica."""
    parts = [("customers", customers), ("customer_orders", orders),
             ("order_products", lines), ("replica_docs", replica)]
    out = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n"))
        out = one if out is None else out.unionByName(one)
    return out


def replay_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare stored typed documents with fresh ones by content hash (that of the fresh
    ones is their ``_hash``): counts of 'same',
    'stale', 'missing' (after only), 'extra' (before only) and 'duplicate'
    (an ``_id`` held twice on one side, counted once and nowhere else)."""
    def side(df: DataFrame, digest: Column, tag: str) -> DataFrame:
        return df.select("_id", digest.alias("h")).groupBy("_id").agg(
            F.count(F.lit(1)).alias(f"{tag}_n"), F.first("h").alias(f"{tag}_h"))

    j = side(before, typed_hash(before), "b").join(side(after, F.col("_hash"), "a"), "_id", "full")
    status = (
        F.when((F.col("b_n") > 1) | (F.col("a_n") > 1), "duplicate")
        .when(F.col("b_n").isNull(), "missing")
        .when(F.col("a_n").isNull(), "extra")
        .when(F.col("b_h").eqNullSafe(F.col("a_h")), "same")
        .otherwise("stale")
    )
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


FIELDS = ["name", "email", "created_at", "updated_at", "deleted_at", "orders"]


def replica_field_diff(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """(_id, field) for every field that differs between two typed document
    sets, for ``_id`` values on both sides.  Orders compare as whole arrays."""
    s = stored.select("_id", *[F.col(c).alias(f"s_{c}") for c in FIELDS])
    f = fresh.select("_id", *[F.col(c).alias(f"f_{c}") for c in FIELDS])
    j = s.join(f, "_id")
    diffs = F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in FIELDS
    ])
    return j.select("_id", F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("field"))


def replica_integrity(replica: DataFrame, customers: DataFrame) -> DataFrame:
    """(rule, _id) for structural problems of stored documents."""
    r = replica
    dup_email = (
        r.where(F.col("email").isNotNull()).groupBy("email")
        .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("email")
    )
    e = r.join(dup_email, "email", "left_semi").select(
        F.lit("duplicate_email").alias("rule"), "_id")
    keys = stored_order_keys(r).distinct()
    shared = keys.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    s = keys.join(shared, "order_id", "left_semi").select(
        F.lit("order_in_several_docs").alias("rule"), "_id")
    flags = r.select(
        "_id",
        F.filter(F.array(
            F.when(F.exists("orders", lambda o: o.isNotNull() & o["order_id"].isNull()),
                   F.lit("second_shape")),
            F.when(F.col("orders").isNull(), F.lit("null_orders")),
            F.when(F.exists("orders", lambda o: o.isNull()), F.lit("null_element")),
            F.when(~F.col("_id").eqNullSafe(F.col("id")), F.lit("id_mismatch")),
        ), lambda x: x.isNotNull()).alias("rules"),
    ).select(F.explode("rules").alias("rule"), "_id")
    unknown = r.join(customers.select(F.col("id").alias("_cid")),
                     F.col("_id") == F.col("_cid"), "left_anti").select(
        F.lit("unknown_customer").alias("rule"), "_id")
    return e.unionByName(s).unionByName(flags).unionByName(unknown).distinct()


def moved_orders(replica: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders a stored document lists although the source gives them another
    owner (or none)."""
    keys = stored_order_keys(replica).distinct()
    o = orders.select(F.col("id").alias("order_id"), F.col("customer_id").alias("source_owner"))
    return keys.join(o, "order_id").where(
        ~F.col("source_owner").eqNullSafe(F.col("_id"))
    ).select("order_id", F.col("_id").alias("replica_owner"), "source_owner")


def replica_missing_orders(replica: DataFrame, orders: DataFrame, mark: Mark) -> DataFrame:
    """Live orders whose owner has a stored document that does not list
    them; ``stamped_by_mark`` flags those a delta run would never pick up."""
    live = orders.where(F.col("deleted_at").isNull() & F.col("customer_id").isNotNull())
    docs = replica.select(F.col("_id").alias("_doc"))
    owned = live.join(docs, live.customer_id == docs._doc, "left_semi")
    keys = stored_order_keys(replica).select(F.col("_id").alias("_k_owner"),
                                             F.col("order_id").alias("_k_order"))
    missing = owned.join(
        keys, (owned.id == keys._k_order) & (owned.customer_id == keys._k_owner), "left_anti")
    return missing.select(
        F.col("id").alias("order_id"), "customer_id",
        (~(is_after("updated_at", mark) | is_after("deleted_at", mark))).alias("stamped_by_mark"),
    )


def compare_versions(first: DataFrame, second: DataFrame) -> DataFrame:
    """Counts of 'same', 'changed', 'added' and 'removed' documents between
    two stored replica versions, comparing every field.  Only a digest of each
    document moves, not its orders."""
    digest = F.sha2(F.to_json(F.struct(*STORED_FIELDS), {"ignoreNullFields": "false"}), 256)
    a = first.select("_id", digest.alias("a"))
    b = second.select("_id", digest.alias("b"))
    j = a.join(b, "_id", "full")
    status = (
        F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed")
        .when(F.col("a").eqNullSafe(F.col("b")), "same").otherwise("changed")
    )
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
