"""Final line breaks, skipped hours, stream batches and feeds of part files."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docfold.functions.jsontext import json_string
from docfold.functions.times import iso_text
from docfold.operators.requests import whole_json
from docfold.spec import FEED_DDL
from docfold.streaming import feed


def test_final_line_breaks_are_escaped(spark):
    texts = ["a\n", "a\r", "a ", "a", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_string("t")).collect()
    assert [r[0] for r in rows] == [json.dumps(t) for t in texts]


def test_iso_text_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2025-03-30 02:30:00',"
                          "TIMESTAMP_NTZ'2025-03-30 02:30:00.0105', NULL)) AS t")
        assert [r[0] for r in times.select(iso_text("t")).collect()] == [
            "2025-03-30T02:30:00", "2025-03-30T02:30:00.010500", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("payload, good", [
    ('{"a": 1}', True), (' {"a": 1} \n', True), ('{"a": 1} junk', False), ('{"a": 1}, {}', False),
    ('{"a": 1}, null', False), ('{"a": ', False)])
def test_text_after_the_payload_is_refused(spark, payload, good):
    row = spark.createDataFrame([(payload,)], "p string").select(
        whole_json("p").isNotNull() & (F.to_json(whole_json("p")) == '{"a":1}')).first()
    assert bool(row[0]) == good


def test_feed_of_part_files_loses_nothing(spark, scratch):
    now = dt.datetime(2025, 12, 1)
    rows = [(k % 40, "customers", k, "update", now, now) for k in range(40)] * 2
    for name in ("parts", "one"):
        table = f"{scratch}/{name}/change_feed.parquet"
        df = spark.createDataFrame(rows, FEED_DDL)
        df.repartition(3 if name == "parts" else 1).write.parquet(table)
        source, file = feed.feed_files(spark, f"{scratch}/{name}", "change_feed.parquet")
        out = feed.dedupe_feed(spark, source, f"{scratch}/{name}-out", f"{scratch}/{name}-check",
                               file_filter=file)
        assert out.count() == 40
