"""Rewrites the stored feedback table so that filtered reports read little of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.plans.ingest import ROWS_PER_FILE
from voclens.schema import CATEGORIES, URGENCIES
from voclens.sources.store import FeedbackStore


def arranged(feedback: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows in files of about equal size, each one for a stretch of time and few categories and urgencies.

    Parquet keeps the smallest and largest value of every column for each part
    of a file, so a filter on ``created_at``, ``category`` or ``urgency`` skips
    the other files' data. The calendar is cut into as many stretches as leave a
    file for each category and urgency; times far outside the usual ones, such as
    those of wrong clocks, join the first and last stretch.
    """
    at = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created_at"))
    row = feedback.agg(F.count("*").alias("n"), F.percentile_approx(at, [0.01, 0.99], 1000).alias("span")).first()
    files = max(1, -(-row["n"] // rows_per_file))
    stretches = max(1, round(files / (len(CATEGORIES) * len(URGENCIES))))
    low, high = row["span"] or (0, 1)
    width = max(1, -(-(high - low) // stretches))
    stretch = F.least(F.greatest(F.floor((at - F.lit(low)) / F.lit(width)), F.lit(0)), F.lit(stretches - 1))
    order = ["_stretch", "category", "urgency", "created_at", "id"]
    return feedback.withColumn("_stretch", stretch).repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_stretch")


def compact_feedback_store(spark: SparkSession, store: FeedbackStore, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the small files of many appends and arrange the table for filtered reports.

    The content stays the same. A run that stops leaves the table as it was.
    """
    store.replace(arranged(store.read(spark), rows_per_file))
