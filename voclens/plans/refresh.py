"""The scheduled run: load what has landed, then bring every report up to date."""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voclens.plans import reports
from voclens.plans.ingest import Labeller, ingest
from voclens.sources.store import FeedbackStore


def write_reports(
    feedback: DataFrame, folder: str, urgency: str | None = None, category: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """Write the six reports over ``feedback`` below ``folder``, as JSON lines, and return how many rows each has.

    ``urgency`` and ``category`` narrow the list of issues down, ``as_of`` is the
    instant that ages end at (default: now).
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    found = {
        "summary": reports.feedback_summary(feedback),
        "issues": reports.issues(feedback, urgency=urgency, category=category),
        "failed": reports.failed_records(feedback),
        "top-category-by-week": reports.top_category_by_week(feedback),
        "sentiment-trend": reports.sentiment_trend(feedback),
        "stale-urgent-issues": reports.stale_urgent_issues(feedback, as_of=as_of),
    }
    counts = []
    for name, report in found.items():
        written = Observation(name)
        report.observe(written, F.count("*").alias("rows")).write.option("ignoreNullFields", "false").json(f"{folder.rstrip('/')}/{name}")
        counts.append((name, written.get["rows"]))
    return feedback.sparkSession.createDataFrame(counts, "report string, row_count long")


def refresh_reports(
    spark: SparkSession, incoming: DataFrame, store: FeedbackStore, labeller: Labeller, folder: str,
    urgency: str | None = None, category: str | None = None, as_of: dt.datetime | None = None,
) -> DataFrame:
    """Load landed files into the store, then write all reports.

    The reports read the table as this load left it, also if other jobs change it meanwhile.
    """
    ingest(spark, incoming, store, labeller)
    return write_reports(store.read(spark), folder, urgency, category, as_of)
