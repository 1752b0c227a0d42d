"""Sync runs: convergence, idempotency and publishing with a run log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docfold.operators import audit, extract, nest
from docfold.operators import replica as R
from docfold.plans import sync
from docfold.sources.tables import ShopTables, replica_raw, runs_table

MARK = "2025-12-01 00:00:00"
RUN = "2026-01-01 00:00:00"


@pytest.fixture(scope="module")
def small(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return ShopTables.load(spark, folder), replica_raw(spark, folder), runs_table(spark, folder)


def test_rebuilt_documents_equal_snapshot(spark, small):
    tables, replica, _ = small
    result = sync.rebuild_run(tables, replica, MARK, RUN)
    fresh = nest.snapshot_documents(tables.customers, tables.orders, tables.lines,
                                    tables.products, RUN)
    affected = extract.affected_customers(tables.customers, tables.orders, tables.lines,
                                          tables.products, replica, MARK)
    keys = (affected.select(F.col("id").alias("_id"))
            .join(result.held_back.select("_id"), "_id", "left_anti"))
    after = R.normalize_replica(result.replica).join(keys, "_id", "left_semi")
    counts = {r["status"]: r["n"] for r in
              audit.replay_audit(after, fresh.join(keys, "_id", "left_semi")).collect()}
    assert set(counts) == {"same"}
    gone = affected.join(tables.customers.select("id"), "id", "left_anti")
    assert result.replica.join(gone.select(F.col("id").alias("_id")), "_id",
                               "left_semi").isEmpty()


def test_rerun_changes_nothing(spark, small):
    tables, replica, _ = small
    statuses = {r["status"] for r in sync.rerun_comparison(tables, replica, MARK, RUN).collect()}
    assert statuses == {"same"}


def test_rounds_until_stable(spark, small):
    tables, replica, _ = small
    rounds, final = sync.replay_until_stable(tables, replica, MARK, RUN)
    assert rounds == 2 and final.count() > 0


def test_delta_keeps_original_overwrite(spark, small):
    tables, replica, _ = small
    out = sync.delta_run(tables, replica, MARK, RUN).replica
    assert out.select("_id").distinct().count() == out.count()
    stamped = out.where(F.col("synced_at") == "2026-01-01T00:00:00").count()
    assert stamped > 0
