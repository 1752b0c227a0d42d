"""Constraint checks the source schema declares, as set-based reports.

Each check is one scan (plus one aggregation or anti join) and reports
``(rule, key)`` rows; keys of link rows are ``order_id,product_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.sizing import broadcast_if_small
from docfold.spec import SOURCE_TABLES, TableSpec

MONEY_LIMIT = 100_000_000  # NUMERIC(10,2) holds absolute values below 10**8


def key_text(spec: TableSpec) -> Column:
    """The row key as text: the id, or the composite key joined by a comma."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in spec.key])


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, key, n): key values held by more than one distinct row, for the
    primary, composite and unique keys.  Tombstones count; null keys are not
    reported; emails compare exactly.  ``tables`` must hold distinct rows."""
    out = None
    for name, df in tables.items():
        spec = SOURCE_TABLES[name]
        for cols in [spec.key] + [(u,) for u in spec.unique]:
            rule = f"{name}.{','.join(cols)}"
            present = df
            for c in cols:
                present = present.where(F.col(c).isNotNull())
            rep = present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            one = rep.select(F.lit(rule).alias("rule"),
                             F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
                             .alias("key"), "n")
            out = one if out is None else out.unionByName(one)
    return out


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, key) for not-null, length (in code points) and NUMERIC(10,2)
    range violations; one scan per table and an explode of failed rules."""
    out = None
    for name, df in tables.items():
        spec = SOURCE_TABLES[name]
        rules: list[Column] = []
        for c in spec.not_null:
            rules.append(F.when(F.col(c).isNull(), F.lit(f"{name}.{c}.null")))
        for c, n in spec.lengths:
            rules.append(F.when(F.char_length(c) > n, F.lit(f"{name}.{c}.length")))
        for c in spec.money:
            rules.append(F.when(F.abs(F.col(c)) >= MONEY_LIMIT, F.lit(f"{name}.{c}.range")))
        if not rules:
            continue
        failed = df.select(key_text(spec).alias("key"),
                           F.filter(F.array(*rules), lambda x: x.isNotNull()).alias("r"))
        one = failed.select(F.explode("r").alias("rule"), "key")
        out = one if out is None else out.unionByName(one)
    return out.distinct()


def check_foreign_keys(customers: DataFrame, orders: DataFrame, products: DataFrame,
                       lines: DataFrame) -> DataFrame:
    """(rule, key) for child rows whose parent row does not exist.  A null
    key is valid, and so is a tombstoned parent.  Products are broadcast after a size
    check, so the lines of a best-selling one never meet in one task."""
    o = orders.where(F.col("customer_id").isNotNull()).join(
        customers.select(F.col("id").alias("_p")), F.col("customer_id") == F.col("_p"),
        "left_anti").select(F.lit("customer_orders.customer_id").alias("rule"),
                            F.col("id").cast("string").alias("key"))
    lk = F.concat_ws(",", F.col("order_id").cast("string"), F.col("product_id").cast("string"))
    lo = lines.where(F.col("order_id").isNotNull()).join(
        orders.select(F.col("id").alias("_p")), F.col("order_id") == F.col("_p"),
        "left_anti").select(F.lit("order_products.order_id").alias("rule"), lk.alias("key"))
    lp = lines.where(F.col("product_id").isNotNull()).join(
        broadcast_if_small(products.select(F.col("id").alias("_p"))), F.col("product_id") == F.col("_p"),
        "left_anti").select(F.lit("order_products.product_id").alias("rule"), lk.alias("key"))
    return o.unionByName(lo).unionByName(lp).distinct()
