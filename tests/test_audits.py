"""Audits and write counts on worked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from docfold.operators import audit, nest
from docfold.operators import replica as R
from docfold.session import materialize
from docfold.spec import REPLICA_DDL
from shop_rows import RUN, shop_tables


def fresh_documents(spark):
    t = shop_tables(spark)
    return materialize(nest.snapshot_documents(t.customers, t.orders, t.lines, t.products, RUN))


def test_replay_audit_counts_every_status(spark):
    fresh = fresh_documents(spark)
    stored = R.to_stored(fresh).withColumn("segment", F.lit(None).cast("string"))
    changed = stored.withColumn("name", F.when(F.col("_id") == 1, "Old").otherwise(F.col("name")))
    extra = stored.where("_id = 2").withColumns({"_id": F.lit(70).cast("bigint")})
    replica = changed.where("_id != 3").unionByName(extra).unionByName(stored.where("_id = 4"))
    counts = {r["status"]: r["n"] for r in
              audit.replay_audit(R.normalize_replica(replica).drop("segment"), fresh).collect()}
    assert counts == {"same": 4, "stale": 1, "missing": 1, "extra": 1, "duplicate": 1}


def test_write_metrics_counts(spark):
    fresh = fresh_documents(spark)
    old = fresh.where("_id != 5").withColumn(
        "_hash", F.when(F.col("_id").isin(1, 2), "old").otherwise(F.col("_hash")))
    assert tuple(R.write_metrics(old, fresh).first()) == (6, 2, 1)


def test_versions_are_compared_by_digests_of_every_field(spark, capsys):
    rows = [(k, k, "null" if k == 1 else None, None, None, None, None, [], "h", "t", None) for k in range(4)]
    first = spark.createDataFrame(rows, REPLICA_DDL)
    second = (first.where("_id > 0").withColumn("name", F.when(F.col("_id") > 1, F.col("name")))
              .withColumn("orders", F.when(F.col("_id") != 2, F.col("orders")))
              .unionByName(first.where("_id = 0").withColumn("_id", F.lit(9).cast("long"))))
    found = audit.compare_versions(first, second)
    assert {r.status: r.n for r in found.collect()} == {"same": 1, "changed": 2, "added": 1, "removed": 1}
    found.explain()
    plan = capsys.readouterr().out
    # Further down means earlier: the digests are made before the rows are joined.
    assert 0 < plan.index("Join") < plan.index("sha2(")
