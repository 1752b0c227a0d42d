"""Canonical JSON text and ISO time text against Python's own encoder."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from docfold.functions import jsontext as J
from docfold.functions.times import iso_text

# Made-up strings covering every escaping rule.
SAMPLES = [
    "plain text", "", "Долодо Кулеми", 'quote " and \\ backslash', "new\nline\ttab\r",
    "bell\x07 and del\x7f", "emoji 😀 and é", "  leading and trailing  ", " sep",
]


def test_json_string_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    got = {r["s"]: r["j"] for r in df.select("s", J.json_string("s").alias("j")).collect()}
    for s in SAMPLES:
        assert got[s] == json.dumps(s), s
    assert got[None] == "null"


def test_iso_text_drops_zero_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 4, 5, 6, 7),), (dt.datetime(2025, 3, 4, 5, 6, 7, 120),), (None,)],
        "t timestamp_ntz")
    got = [r[0] for r in df.select(iso_text("t")).collect()]
    assert got == ["2025-03-04T05:06:07", "2025-03-04T05:06:07.000120", None]


def test_money_has_two_decimals(spark):
    df = spark.createDataFrame([("1234.5",), ("100000000.00",), (None,)], "p string")
    got = [r[0] for r in df.select(J.json_money(F.col("p").cast("decimal(12,2)"))).collect()]
    assert got == ['"1234.50"', '"100000000.00"', "null"]
