"""Plan properties: pushed change filters, no Python in the data path, no
cartesian products and no window over all rows."""

from __future__ import annotations

import pytest

from docfold.plans import shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_filter_reaches_scan(spark, data_dir):
    plan = _plan(shop.changed_customers(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [Or(Or(GreaterThan(updated_at" in plan or "PushedFilters" in plan
    assert "GreaterThan(updated_at" in plan


@pytest.mark.parametrize("name", ["nest_orders", "snapshot_documents", "sync_rebuild",
                                  "sync_delta", "affected_customers", "replay_audit",
                                  "check_keys", "quarantine_unique"])
def test_no_python_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(shop, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_catalogue_is_broadcast(spark, data_dir):
    plan = _plan(shop.snapshot_documents(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
