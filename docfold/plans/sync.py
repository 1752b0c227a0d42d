"""The two sync runs, built from the same operators.

``delta_run`` keeps the original job's semantics: it upserts the documents of
changed customers with only their changed orders (so unchanged orders of an
upserted document are lost), tombstones deleted customers with the sync time
and pulls deleted orders.  ``rebuild_run`` is the default: every document a
change makes stale is rebuilt whole from the current tables, so the replica
converges to a fresh full load.

Both return the whole new replica in the store's shape plus the documents held
back by the unique-email rule; publishing is left to :mod:`docfold.plans.store`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.times import iso_literal
from docfold.operators import extract, nest
from docfold.operators import replica as R
from docfold.operators.audit import compare_versions
from docfold.session import materialize, stored
from docfold.sources.tables import ShopTables

Mark = str | datetime


@dataclass
class RunResult:
    """The whole new replica, and the documents that the unique-email rule held back.

    A run that knows which documents it touches also gives ``changed``, their ids, and
    ``written``, those of them that the new replica holds; all others are as before."""

    replica: DataFrame
    held_back: DataFrame
    changed: DataFrame | None = None
    written: DataFrame | None = None


def incoming_documents(docs: DataFrame, run_ts: Mark) -> DataFrame:
    """Typed documents with times as text, ``_id`` and ``synced_at``."""
    return nest.as_stored_text(docs, run_ts)


def delta_run(tables: ShopTables, replica: DataFrame, mark: Mark, run_ts: Mark) -> RunResult:
    """One run with the original semantics: quarantine, upsert, tombstone,
    pull.  Tombstones and pulls do not refresh ``_hash``."""
    t = tables
    docs = incoming_documents(
        nest.merge_order_deltas(t.customers, t.orders, t.lines, t.products, mark), run_ts)
    # Both the replica and the report of what was held back are made from these.
    verdicts = stored(R.quarantine_unique(replica, docs), "verdicts")
    accepted = verdicts.where(F.col("verdict") == "accepted").drop("verdict")
    rejected = verdicts.where(F.col("verdict") == "rejected")
    out = R.upsert_documents(replica, R.to_stored(accepted))
    out = R.tombstone_documents(out, extract.deleted_customers(t.customers, mark), run_ts)
    out = R.pull_orders(out, extract.deleted_orders(t.orders, mark))
    return RunResult(out, rejected)


def plan_rebuild(customers: DataFrame, replica: DataFrame, affected: DataFrame) -> DataFrame:
    """What is to happen to each stale document, decided before any is built.

    One row per affected id: ``present`` in the source or not; ``stored`` or not, with the
    old ``_hash``, ``synced_at`` and ``segment``; the current ``email``; and ``held_by``, the
    smallest id of another document that holds this email: an unaffected stored one, or a
    rebuilt one with a smaller id, itself written or not.  Emails compare exactly, and a null
    email clashes with a null one, as in the store's unique index."""
    keys = stored(affected.select(F.col("id").alias("_id")).distinct(), "affected")
    current = customers.select(F.col("id").alias("_id"), "email", F.lit(True).alias("present"))
    old = replica.select("_id", F.lit(True).alias("stored"), F.col("_hash").alias("old_hash"),
                         F.col("synced_at").alias("old_synced"), "segment")
    rows = keys.join(current, "_id", "left").join(old, "_id", "left").withColumns({
        c: F.coalesce(c, F.lit(False)) for c in ("present", "stored")})
    rows = stored(rows, "rebuild-rows")
    # Holders are counted per email first, so a popular one never pairs documents up.
    none = F.lit(None).cast("bigint")
    holders = (replica.join(keys, "_id", "left_anti")
               .select("email", F.col("_id").alias("kept"), none.alias("rebuilt"))
               .unionByName(rows.where("present")
                            .select("email", none.alias("kept"), F.col("_id").alias("rebuilt")))
               .groupBy("email").agg(F.min("kept").alias("kept"), F.min("rebuilt").alias("rebuilt"))
               .select(F.col("email").alias("_email"), "kept", "rebuilt"))
    rebuilt = F.when(F.col("rebuilt") < F.col("_id"), F.col("rebuilt"))
    return stored(
        rows.join(holders, F.col("present") & F.col("email").eqNullSafe(F.col("_email")), "left")
        .select(*rows.columns, F.least("kept", rebuilt).alias("held_by")), "rebuild-plan")


def rebuild_documents(tables: ShopTables, plan: DataFrame, run_ts: Mark) -> DataFrame:
    """The full-load documents of the ids in ``plan``, which keep their ``segment``, and their
    ``synced_at`` when the hash is the stored one.  Only their orders and lines are nested."""
    t = tables
    keys = plan.select(F.col("_id").alias("_aid"))
    cust = t.customers.join(keys, F.col("id") == F.col("_aid"), "left_semi")
    live = t.orders.where(F.col("deleted_at").isNull()).join(
        keys, F.col("customer_id") == F.col("_aid"), "left_semi")
    fresh = nest.snapshot_documents(cust, live, t.lines, t.products, run_ts)
    old = plan.select("_id", "old_hash", "old_synced", "segment")
    same = F.col("_hash").eqNullSafe(F.col("old_hash"))
    return fresh.join(old, "_id").withColumn(
        "synced_at", F.when(same, F.col("old_synced")).otherwise(F.col("synced_at"))
    ).drop("old_hash", "old_synced")


def held_back(plan: DataFrame) -> DataFrame:
    """(_id, email, held_by, stored) of the documents that the email rule keeps out."""
    return plan.where("held_by IS NOT NULL").select("_id", "email", "held_by", "stored")


def rebuild_run(tables: ShopTables, replica: DataFrame, mark: Mark, run_ts: Mark,
                affected: DataFrame | None = None, retry: DataFrame | None = None) -> RunResult:
    """Rebuild every affected document whole.

    An affected id present in ``customers`` gets its full-load document; an affected id
    absent from ``customers`` loses its document.  A document that :func:`plan_rebuild`
    holds back is not built, and its stored version stays.  ``retry`` holds further ids
    (``_id``), those that earlier runs held back."""
    t = tables
    if affected is None:
        affected = extract.affected_customers(t.customers, t.orders, t.lines, t.products,
                                              replica, mark)
    if retry is not None:
        affected = affected.select("id").unionByName(retry.select(F.col("_id").alias("id")))
    plan = plan_rebuild(t.customers, replica, affected)
    docs = rebuild_documents(t, plan.where("present AND held_by IS NULL"), run_ts)
    written = R.to_stored(docs, ["segment"])
    changed = plan.where("held_by IS NULL").select("_id")
    return RunResult(R.replaced(replica, changed, written), held_back(plan), changed, written)


def rerun_comparison(tables: ShopTables, replica: DataFrame, mark: Mark,
                     run_ts: Mark) -> DataFrame:
    """Run the rebuild twice with the same mark and compare the results."""
    first = materialize(rebuild_run(tables, replica, mark, run_ts).replica)
    second = rebuild_run(tables, first, mark, run_ts).replica
    return compare_versions(first, second)


def replay_until_stable(tables: ShopTables, replica: DataFrame, mark: Mark, run_ts: Mark,
                        max_rounds: int = 20) -> tuple[int, DataFrame]:
    """Repeat the rebuild until a round changes nothing; returns the number of
    rounds run (the unchanged one included) and the final replica.  Each round
    is materialised in the shared checkpoint folder to cut lineage."""
    current = replica
    for rounds in range(1, max_rounds + 1):
        nxt = materialize(rebuild_run(tables, current, mark, run_ts).replica)
        diff = compare_versions(current, nxt).where(F.col("status") != "same")
        if diff.isEmpty():
            return rounds, nxt
        current = nxt
    raise RuntimeError(f"replica did not converge in {max_rounds} rounds")
