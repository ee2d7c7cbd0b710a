"""Reports on a ten-row table with answers worked out by hand.

The rows cover a week boundary, ties in every ranking, a day with only a
failure, a row exactly at the mean age, and a day with no negatives.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voclens.functions.exact import days, micros_between, ntz
from voclens.plans import reports as R
from voclens.sources.tables import read_feedback
from voclens.schema import FEEDBACK_SCHEMA

D = dt.datetime
AS_OF = D(2025, 3, 20)
ROWS = [
    (1, D(2025, 3, 2, 23, 59, 59), "negative", "bug", "high", 0),
    (2, D(2025, 3, 3), "negative", "billing", "high", 0),
    (3, D(2025, 3, 3, 9), "positive", "praise", "low", 0),
    (4, D(2025, 3, 3, 18), "mixed", "bug", "medium", 0),
    (5, D(2025, 3, 4, 12), None, None, None, 1),
    (6, D(2025, 3, 7), "negative", "billing", "high", 0),
    (7, D(2025, 3, 7), "neutral", "feature_request", "low", 0),
    (8, D(2025, 3, 9, 12), "positive", "support_experience", "low", 0),
    (9, D(2025, 3, 10, 8), "negative", "bug", "medium", 0),
    (10, D(2025, 3, 15, 0, 0, 1), "negative", "billing", "high", 0),
]


def _table(spark, rows):
    full = [
        (i, "app_store" if i % 2 else "support_ticket", f"text {i}", ts, s, c, None if flag else f"summary {i}", u,
         None if flag else ts + dt.timedelta(hours=1), flag)
        for i, ts, s, c, u, flag in rows
    ]
    return spark.createDataFrame(full, FEEDBACK_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    return _table(spark, ROWS)


def test_summary(golden):
    r = R.feedback_summary(golden).collect()
    assert [tuple(x) for x in r] == [(9, 2, 5, 1, 1, 4, "bug")]


def test_issue_lists(golden):
    assert [r.id for r in R.issues(golden).collect()] == [10, 9, 8, 6, 7, 4, 3, 2, 1]
    assert [r.id for r in R.issues(golden, "high", "billing").collect()] == [10, 6, 2]
    assert R.issues(golden, "HIGH").count() == 0
    assert R.issues(golden, "", "").count() == 9
    assert [r.id for r in R.failed_records(golden).collect()] == [5]


def test_top_category_by_week(golden):
    got = [tuple(r) for r in R.top_category_by_week(golden).collect()]
    assert got == [(dt.date(2025, 2, 24), "bug", 1), (dt.date(2025, 3, 3), "billing", 2),
                   (dt.date(2025, 3, 10), "billing", 1)]


def test_stale_urgent(golden):
    got = [tuple(r) for r in R.stale_urgent_issues(golden, AS_OF).select("id", "age_days").collect()]
    assert got == [(1, 17.0), (2, 17.0)]
    later = [r.id for r in R.stale_urgent_issues(golden, D(2030, 1, 1)).collect()]
    assert sorted(later) == [1, 2]


def test_sentiment_trend(golden):
    got = [tuple(r) for r in R.sentiment_trend(golden).collect()]
    assert got == [
        (dt.date(2025, 3, 2), 1, 1, 1.0, 1.0),
        (dt.date(2025, 3, 3), 3, 1, 0.33, 0.67),
        (dt.date(2025, 3, 7), 2, 1, 0.5, 0.61),
        (dt.date(2025, 3, 9), 1, 0, 0.0, 0.28),
        (dt.date(2025, 3, 10), 1, 1, 1.0, 0.5),
        (dt.date(2025, 3, 15), 1, 1, 1.0, 0.67),
    ]


def test_mean_of_ratios_rounds_exactly(spark):
    # day 1: 3 negatives of 5, day 2: 19 of 20; mean 0.775 rounds to 0.78 (doubles give 0.77)
    rows = [(i, D(2025, 5, 1, 10), "negative" if i < 3 else "positive", "bug", "low", 0) for i in range(5)]
    rows += [(100 + i, D(2025, 5, 2, 10), "negative" if i < 19 else "positive", "bug", "low", 0) for i in range(20)]
    got = [r.negative_ratio_3day_avg for r in R.sentiment_trend(_table(spark, rows)).collect()]
    assert got == [0.6, 0.78]


def test_empty_and_all_failed(spark):
    empty = _table(spark, [])
    assert [tuple(r) for r in R.feedback_summary(empty).collect()] == [(0, 0, 0, 0, 0, 0, None)]
    assert R.sentiment_trend(empty).count() == 0
    assert R.stale_urgent_issues(empty).count() == 0
    assert [tuple(r) for r in R.mean_high_urgency_age(empty).collect()] == [(0, None)]
    failed = _table(spark, [(1, D(2025, 1, 1), None, None, None, 1), (2, D(2025, 1, 2), None, None, None, 1)])
    assert [tuple(r) for r in R.feedback_summary(failed).collect()] == [(0, 0, 0, 0, 0, 0, None)]
    assert R.failed_records(failed).count() == 2


def test_single_high_urgency_row_is_never_stale(spark):
    one = _table(spark, [(1, D(2025, 1, 1), "negative", "bug", "high", 0)])
    assert R.stale_urgent_issues(one).count() == 0


def test_null_flag_rows_count_nowhere(spark):
    rows = [(1, D(2025, 1, 1), "negative", "bug", "high", None), (2, D(2025, 1, 1), "negative", "bug", "high", 0)]
    table = _table(spark, rows)
    assert R.feedback_summary(table).first().total_reviews == 1
    assert R.failed_records(table).count() == 0
    assert [tuple(r) for r in R.feedback_invariant_check(table).collect()] == [(1, "flag_null")]


def test_null_category_can_lead(spark):
    rows = [(1, D(2025, 1, 6), "negative", None, "low", 0), (2, D(2025, 1, 6), "negative", None, "low", 0),
            (3, D(2025, 1, 6), "negative", "bug", "low", 0)]
    table = _table(spark, rows)
    assert R.feedback_summary(table).first().top_category is None
    assert [tuple(r) for r in R.top_category_by_week(table).collect()] == [(dt.date(2025, 1, 6), None, 2)]
    tie = _table(spark, rows[1:])
    assert [tuple(r) for r in R.top_category_by_week(tie).collect()] == [(dt.date(2025, 1, 6), "bug", 1)]


def test_quantiles_within_rank_error(spark, sf001):
    fb = read_feedback(spark, sf001)
    ages = sorted(r[0] for r in fb.where("processing_failed = 0 and urgency = 'high'")
                  .select(days(micros_between(F.col("created_at"), ntz(R.DEFAULT_AS_OF))))
                  .collect())
    out = R.high_urgency_age_quantiles(fb, R.DEFAULT_AS_OF).first()
    n = len(ages)
    assert out.n == n
    for q, v in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
        ranks = [i + 1 for i, a in enumerate(ages) if a == v]
        assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n
