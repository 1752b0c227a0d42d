"""The change feed as a stream, with a restart, and the run log."""

from __future__ import annotations

import datetime as dt

import duckdb
from docfold.sources.tables import feed_raw
from docfold.spec import FEED_DDL
from docfold.streaming import feed as streams


def test_dedupe_survives_restart(spark, data_dir, scratch):
    feed = feed_raw(spark, f"{data_dir}/sf0.001")
    rows = feed.collect()
    half = len(rows) // 2
    src = f"{scratch}/feed"
    spark.createDataFrame(rows[:half], FEED_DDL).write.parquet(f"{src}/part1")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = streams.dedupe_feed(spark, f"{src}/part1", out, ck).count()
    assert first == len({r["seq"] for r in rows[:half]})
    # A restart from the same checkpoint: new files only, no message twice.
    spark.createDataFrame(rows[half:], FEED_DDL).coalesce(1).write.mode("append").parquet(
        f"{src}/part1")
    again = streams.dedupe_feed(spark, f"{src}/part1", out, ck)
    seqs = [r["seq"] for r in again.collect()]
    assert len(seqs) == len(set(seqs)) == len({r["seq"] for r in rows})


def test_counts_match_distinct_messages(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    got = {(r["table_name"], r["op"]): r["n"] for r in streams.count_feed(
        spark, folder, f"{scratch}/o", f"{scratch}/c", file_filter="change_feed.parquet")
        .collect()}
    want = {(t, o): n for t, o, n in duckdb.sql(
        f"SELECT table_name, op, COUNT(DISTINCT seq) FROM '{folder}/change_feed.parquet' "
        "GROUP BY ALL").fetchall()}
    assert got == want
