"""Id, time and text parsing against the plain-Python rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voclens.functions.parsing import parse_created_at, parse_feedback_id
from voclens.functions.text import clean_text
from voclens.plans import incoming as I
from voclens.sources.tables import read_incoming
from tests import brute

ID_CASES = [
    "7", " 7 ", "+7", "-7", "007", "\u00a07\u3000", "\t7\n", "7.0", "1_000", "abc", "", "   ", "12 34", "1e3",
    "0x1F", "#7", "\u0667", "9223372036854775807", "9223372036854775808", "-9223372036854775808", "+", "-", "++7",
    "\u200b7",
]
TS_CASES = [
    "2025-03-04", "2025-03-04T23:30:00-05:00", "2025-03-04 23:30", "2025-03-04T23:30:00Z", "2025-03-04T23:30:00.5",
    "2025-03-04T23:30:00.123456", "2025-03-04T23:30:00.1234567", "2025-02-29", "2024-02-29", "2025-3-4", "2025",
    "04/03/2025", "20250304", "2025-W10-2", "2025-03-04T24:00", "2025-03-04T23:60", "2025-03-04T23:59:60",
    " 2025-03-04", "2025-03-04 ", "2025-03-04T", "2025-03-04Z", "2025-03-04T10:00+05:30", "2025-03-04T10:00+5:30",
    "2025-03-04T10:00+24:00", "0000-01-01", "2025-13-01", "2025-00-10", "2025-03-04t10:00", "2025-03-04  10:00",
    "2025-03-04\n", "2025-03-04\u2028", "2025-03-04T10:00\r\n", "2025-03-04T10:00:00.", "yesterday", "n/a", "",
]
TEXT_CASES = [None, "", "a \u00a0b", "a  \u00e9 \u00e9", "a \u2028 ~ !", "\u00e9 \u0085", "a \U0001f600  b", "a \x7f b", "~ \t ~", "a b ",
              "   ", " a\tb\r\nc ", "a\u00a0\u00a0b", "x\u200by", "a\u001fb", "\u3000a\u2028b\u0085",
              "soft\u00adhyphen", "\ufeffbom", "a\x00b", "  lead", "trail\n\n"]


def _compare(spark, values, column_fn, brute_fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", column_fn("s").alias("v")).collect()}
    for v in values:
        assert got[v] == brute_fn(v), (repr(v), got[v], brute_fn(v))


def test_id_edge_cases(spark):
    _compare(spark, ID_CASES, parse_feedback_id, brute.parse_id)


def test_created_at_edge_cases(spark):
    _compare(spark, TS_CASES, parse_created_at, brute.parse_created_at)


def test_offset_converted_to_utc(spark):
    df = spark.createDataFrame([("2025-03-04T23:30:00-05:00",)], "s string")
    assert df.select(parse_created_at("s")).first()[0] == dt.datetime(2025, 3, 5, 4, 30)


def test_clean_text_edge_cases(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(TEXT_CASES)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", clean_text("s").alias("v")).collect()}
    for i, v in enumerate(TEXT_CASES):
        assert got[i] == brute.clean_text(v), (repr(v), got[i])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_raw_value(spark, request, which):
    incoming = read_incoming(spark, request.getfixturevalue(which))
    ids = I.parsed_ids(incoming).collect()
    assert ids and all(r["id"] == brute.parse_id(r["raw_id"]) for r in ids)
    times = I.parsed_created_at(incoming).collect()
    bad = [(r["raw_created_at"], r["created_at"]) for r in times
           if r["created_at"] != brute.parse_created_at(r["raw_created_at"])]
    assert not bad, bad[:5]
    texts = incoming.select("file_name", "row_no", "text").collect()
    cleaned = {(r["file_name"], r["row_no"]): r["text"] for r in I.clean_texts(incoming).collect()}
    for r in texts:
        assert cleaned[(r["file_name"], r["row_no"])] == brute.clean_text(r["text"])


def test_clean_text_is_idempotent(spark, odd):
    incoming = read_incoming(spark, odd)
    once = I.clean_texts(incoming)
    twice = once.select("file_name", "row_no", clean_text("text").alias("again"), "text")
    assert twice.where(F.col("again") != F.col("text")).count() == 0
    assert once.where(F.col("text").rlike(r"^ | $|  ")).count() == 0
