"""Runs that write only what differs, the run schedule, and buckets of a version."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docfold.operators import nest
from docfold.operators import replica as R
from docfold.plans import differences, sync
from docfold.session import materialize
from shop_rows import RUN, W, shop_tables


@pytest.fixture(scope="module")
def stored(spark):
    """The shop's full load with marks of its age: document 1 has an outdated name, 2 an
    outdated hash, 6 is gone and 50 has no customer any more."""
    t = shop_tables(spark)
    docs = R.to_stored(nest.snapshot_documents(t.customers, t.orders, t.lines, t.products,
                                               "2025-12-01 00:00:00"))
    docs = docs.withColumns({
        "segment": F.concat(F.lit("s"), F.col("_id")),
        "name": F.when(F.col("_id") == 1, "Old").otherwise(F.col("name")),
        "_hash": F.when(F.col("_id") == 2, "outdated").otherwise(F.col("_hash"))})
    lost = docs.where("_id = 3").withColumns({"_id": F.lit(50).cast("bigint"), "email": F.lit("lost")})
    return materialize(docs.where("_id != 6").unionByName(lost))


def by_id(df):
    return {r["_id"]: r for r in df.collect()}


def test_only_differences_are_sent_and_a_second_run_sends_nothing(spark, stored, scratch):
    t = shop_tables(spark)
    target = differences.KeyedReplica(spark, scratch, stored)
    sent, held = differences.send_changes(target, t, W, RUN)
    # 2, 3 and 5 are stale too, but hold what they should; 50 has no change since the mark.
    assert sorted((r["op"], r["_id"]) for r in sent.collect()) == [("upsert", 1), ("upsert", 6)]
    assert held.collect() == []
    now = by_id(target.current())
    assert now[1]["name"] == "Ann" and now[1]["segment"] == "s1"
    assert now[1]["synced_at"] == "2026-01-01T00:00:00"
    before = by_id(stored)
    assert now.pop(6)["segment"] is None
    assert {k: v for k, v in now.items() if k != 1} == {k: v for k, v in before.items() if k != 1}
    again, _ = differences.send_changes(target, t, W, RUN)
    assert again.collect() == []
    assert by_id(target.current()).keys() == before.keys() | {6}


def test_repeated_and_removing_operations(spark, stored, scratch):
    target = differences.KeyedReplica(spark, scratch, stored)
    ops = spark.createDataFrame([("remove", 50), ("upsert", 1)], "op string, _id bigint")
    for _ in range(2):
        outcomes = target.send(ops, stored, RUN)
        assert outcomes.where("ok").count() == 2
    assert sorted(by_id(target.current())) == [1, 2, 3, 4, 5, 7]
    assert by_id(target.current())[1] == by_id(stored)[1]


def test_repair_mends_everything_once(spark, stored):
    t = shop_tables(spark)
    result, actions = differences.repair(t, stored, RUN)
    assert {r["_id"]: r["action"] for r in actions.collect()} == {
        1: "rewritten", 2: "same", 3: "same", 4: "same", 5: "same", 6: "inserted", 7: "same",
        50: "removed"}
    _, again = differences.repair(t, result.replica, RUN)
    assert {r["action"] for r in again.collect()} == {"same"}


def test_email_rule_names_the_holder(spark, stored):
    t = shop_tables(spark)
    taken = t.customers.withColumn("email", F.when(F.col("id").isin(1, 3, 5), "b@example.test")
                                   .when(F.col("id") == 4, F.lit(None)).otherwise(F.col("email")))
    _, actions = differences.repair(t.replace(customers=taken), stored, RUN)
    assert sorted(r["_id"] for r in actions.where("action = 'held_back'").collect()) == [2, 3, 5, 7]
    affected = spark.createDataFrame([(3,), (5,), (7,)], "id bigint")
    plan = sync.plan_rebuild(taken, stored, affected)
    # Document 2 is stored with the email and not affected; 7 has no email, nor has any other.
    assert {r["_id"]: (r["held_by"], r["stored"]) for r in sync.held_back(plan).collect()} == {
        3: (2, True), 5: (2, True)}
