"""Properties over generated inputs and over the tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voclens.functions.parsing import parse_created_at, parse_feedback_id
from voclens.functions.text import clean_text
from voclens.plans import reports as R
from voclens.sources.tables import read_feedback
from tests import brute

WS_CHARS = sorted(brute.WS)
texts = st.text(alphabet=st.one_of(st.characters(), st.sampled_from(WS_CHARS + ["\u200b", "\u00ad", "\ufeff"])),
                max_size=40)
id_like = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.builds(lambda a, n, b: a + n + b, st.sampled_from(["", " ", "+", "-", "\u3000", "0"]),
              st.integers(min_value=0, max_value=10**20).map(str), st.sampled_from(["", " ", "\t", ".0", "x"])),
    texts,
)
digits = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
date_like = st.one_of(
    st.builds(lambda y, m, d, sep, h, mi, s, fr, z: f"{y:04d}-{m}-{d}{sep}{h}:{mi}{s}{fr}{z}",
              st.integers(min_value=0, max_value=9999), digits, digits, st.sampled_from(["T", " ", "t", "  "]),
              digits, digits, st.sampled_from(["", ":00", ":59", ":60", ":5"]),
              st.sampled_from(["", ".1", ".123456", ".1234567", "."]),
              st.sampled_from(["", "Z", "+05:30", "-23:59", "+24:00", "+5:30", "z"])),
    st.builds(lambda y, m, d: f"{y:04d}-{m}-{d}", st.integers(min_value=0, max_value=9999), digits, digits),
    texts,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _check(spark, values, fn, brute_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", fn("s").alias("v")).collect()}
    for i, v in enumerate(values):
        assert got[i] == brute_fn(v), (repr(v), got[i], brute_fn(v))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=60))
def test_clean_text_matches_python(spark, values):
    _check(spark, values, clean_text, brute.clean_text)


@SETTINGS
@given(st.lists(id_like, min_size=1, max_size=60))
def test_id_parse_matches_rules(spark, values):
    _check(spark, values, parse_feedback_id, brute.parse_id)


@SETTINGS
@given(st.lists(date_like, min_size=1, max_size=60))
def test_created_at_parse_matches_rules(spark, values):
    _check(spark, values, parse_created_at, brute.parse_created_at)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_do_not_depend_on_partitioning(spark, odd):
    fb = read_feedback(spark, odd)
    shuffled = fb.repartition(7, F.rand(11))
    for report in (R.feedback_summary, R.sentiment_trend, R.top_category_by_week, R.stale_urgent_issues,
                   R.summary_by_source, R.weekly_category_ranking):
        assert _rows(report(fb)) == _rows(report(shuffled)), report.__name__


def test_issues_and_review_queue_split_the_table(spark, odd):
    fb = read_feedback(spark, odd)
    issues = {r.id for r in R.issues(fb).collect()}
    failed = {r.id for r in R.failed_records(fb).collect()}
    unflagged = {r.id for r in fb.where("processing_failed is null").collect()}
    assert not issues & failed
    assert issues | failed | unflagged == {r.id for r in fb.collect()}
    s = R.feedback_summary(fb).first()
    assert s.total_reviews == len(issues)
    assert s.positive + s.negative + s.neutral + s.mixed <= s.total_reviews


def test_stale_rows_do_not_depend_on_as_of(spark, sf001):
    fb = read_feedback(spark, sf001)
    a = {r.id for r in R.stale_urgent_issues(fb, dt.datetime(2026, 1, 15)).collect()}
    b = {r.id for r in R.stale_urgent_issues(fb, dt.datetime(2031, 7, 1, 12, 30)).collect()}
    assert a == b and a
