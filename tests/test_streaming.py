"""Streaming jobs end in the same state as their batch counterparts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from voclens.plans import replies as RP
from voclens.sources.landing import write_export_files
from voclens.sources.tables import read_feedback, read_replies
from voclens.streaming import replies as SR
from voclens.streaming import reports as S
from voclens.plans import sql
from tests.compare import assert_same_rows


def _as_arrivals(df, folder, files=5):
    df.repartition(files, F.rand(3)).write.parquet(folder)


@pytest.mark.parametrize(
    "name,start",
    [
        ("sentiment_trend", S.sentiment_trend_stream),
        ("top_category_by_week", S.top_category_by_week_stream),
        ("feedback_summary", S.summary_stream),
        ("failed_records", S.review_queue_stream),
    ],
)
def test_stream_report_equals_batch(spark, odd, scratch, name, start):
    _as_arrivals(read_feedback(spark, odd), f"{scratch}/arrivals")
    stream = S.feedback_stream(spark, f"{scratch}/arrivals", files_per_batch=1)
    start(stream, f"{scratch}/result", f"{scratch}/progress").awaitTermination()
    # a restart from saved progress with nothing new changes nothing
    stream = S.feedback_stream(spark, f"{scratch}/arrivals", files_per_batch=1)
    start(stream, f"{scratch}/result", f"{scratch}/progress").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{scratch}/result"), odd, sql.load(name))


def test_reply_validation_stream(spark, odd, scratch):
    replies = read_replies(spark, odd)
    _as_arrivals(replies, f"{scratch}/arrivals")
    stream = SR.reply_stream(spark, f"{scratch}/arrivals", files_per_batch=1)
    SR.reply_validation_stream(stream, f"{scratch}/result", f"{scratch}/progress").awaitTermination()
    got = sorted(tuple(r) for r in SR.read_validated(spark, f"{scratch}/result").collect())
    want = sorted(tuple(r) for r in RP.validate_replies(replies).collect())
    assert got == want


def _small_exports(spark, landing, count):
    """Made-up export files of one row each."""
    at = dt.datetime(2025, 12, 1)
    rows = [(str(i), "email", f"made-up text {i}", "2025-11-30", f"export-{i:02d}.csv", 1, at + dt.timedelta(minutes=i)) for i in range(count)]
    write_export_files(spark.createDataFrame(rows, "id string, source string, text string, created_at string, file_name string, row_no long, landed_at timestamp_ntz"), landing)
