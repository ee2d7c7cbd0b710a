"""All reports of a scheduled run describe the same state of the table."""

import datetime as dt
import json

from voclens.plans.refresh import write_reports
from voclens.schema import FEEDBACK_SCHEMA
from voclens.sources.store import FeedbackStore

DAY = dt.datetime(2025, 6, 2)


def feedback(spark, *issues):
    """Made up for the test: id, days after DAY, category, urgency; no category means that labelling failed."""
    rows = [
        (i, "web", "t", DAY + dt.timedelta(days=day), *(("negative", category, None, urgency, DAY, 0) if category else (None,) * 5 + (1,)))
        for i, day, category, urgency in issues
    ]
    return spark.createDataFrame(rows, FEEDBACK_SCHEMA)


def written(spark, folder, name):
    return [json.loads(r["value"]) for r in spark.read.text(f"{folder}/{name}").collect()]


def test_reports_are_written_and_counted(spark, scratch):
    store = FeedbackStore(f"{scratch}/store")
    store.append(feedback(spark, (1, 0, "bug", "high"), (2, 1, "bug", "high"), (3, 8, "praise", "low"), (4, 9, None, None), (5, 9, "bug", "low")))
    fixed = store.read(spark)
    store.append(feedback(spark, (6, 30, "bug", "high"), (7, 30, None, None)))
    counts = write_reports(fixed, f"{scratch}/out", urgency="high", category="bug", as_of=DAY + dt.timedelta(days=10))
    expected = {"summary": 1, "issues": 2, "failed": 1, "top-category-by-week": 2, "sentiment-trend": 4, "stale-urgent-issues": 1}
    assert {r["report"]: r["row_count"] for r in counts.collect()} == expected
    assert {name: len(written(spark, f"{scratch}/out", name)) for name in expected} == expected
    assert [r["id"] for r in written(spark, f"{scratch}/out", "issues")] == [2, 1]
    assert written(spark, f"{scratch}/out", "issues")[0]["issue_summary"] is None
    stale = written(spark, f"{scratch}/out", "stale-urgent-issues")[0]
    assert (stale["id"], stale["age_days"]) == (1, 10.0)
    assert written(spark, f"{scratch}/out", "summary")[0]["total_reviews"] == 4


def test_an_empty_table_has_one_summary(spark, scratch):
    counts = write_reports(spark.createDataFrame([], FEEDBACK_SCHEMA), f"{scratch}/out")
    assert {r["report"]: r["row_count"] for r in counts.collect() if r["row_count"]} == {"summary": 1}
