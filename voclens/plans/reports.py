"""Reports over the stored feedback table.

Each report is a function from the feedback DataFrame to a result
DataFrame, plus a ``*_job(spark, tables_dir)`` form that reads the table
from a deployment folder. Nothing is collected: every report is one lazy
plan whose filters and column choice reach the Parquet scan.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voclens.functions.exact import days, days_1dp, idiv, mean_of_ratios_2dp, micros_between, ntz, ratio_2dp
from voclens.operators.feedback import (
    day_of,
    failed,
    labelled,
    sentiment_counts,
    summarize,
    top_category,
    week_of,
)
from voclens.schema import CATEGORIES, LABEL_COLUMNS, MAX_SUMMARY_CHARS, SENTIMENTS, URGENCIES
from voclens.sources.tables import read_feedback

ISSUE_COLUMNS = ["id", "source", "issue_summary", "category", "urgency", "sentiment", "created_at"]
SUMMARY_COLUMNS = ["total_reviews", *SENTIMENTS, "high_urgency_count", "top_category"]

# Instant that the jobs over a deployment folder measure ages from. The
# reports themselves take the current time when none is given.
DEFAULT_AS_OF = dt.datetime(2026, 1, 15)
# Instant and length of the default look-back window of the summary.
DEFAULT_LOOKBACK_AS_OF = dt.datetime(2025, 12, 1)
DEFAULT_LOOKBACK_DAYS = 7


def _ts(value: dt.datetime):
    return ntz(value)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- overview


def feedback_summary(feedback: DataFrame) -> DataFrame:
    """One row over all labelled feedback: total, per-sentiment counts,
    high-urgency count and the most common category (ties: smallest id)."""
    return summarize(labelled(feedback), []).select(*SUMMARY_COLUMNS)


def feedback_summary_lookback(
    feedback: DataFrame, as_of: dt.datetime | None = None, days_back: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """The overview restricted to ``[as_of - days_back, as_of)``."""
    as_of = as_of or _now()
    start = as_of - dt.timedelta(days=days_back)
    window = labelled(feedback).where((F.col("created_at") >= _ts(start)) & (F.col("created_at") < _ts(as_of)))
    return summarize(window, []).select(*SUMMARY_COLUMNS)


def summary_by_source(feedback: DataFrame) -> DataFrame:
    """The overview per exact source value."""
    return summarize(labelled(feedback), ["source"]).select("source", *SUMMARY_COLUMNS)


# ---------------------------------------------------------------- issue lists


def issues(feedback: DataFrame, urgency: str | None = None, category: str | None = None) -> DataFrame:
    """Labelled issues, newest first (ties by id). An empty or absent filter
    value applies no filter; values match exactly."""
    rows = labelled(feedback)
    if urgency:
        rows = rows.where(F.col("urgency") == urgency)
    if category:
        rows = rows.where(F.col("category") == category)
    return rows.select(*ISSUE_COLUMNS).orderBy(F.col("created_at").desc(), F.col("id").asc())


def failed_records(feedback: DataFrame) -> DataFrame:
    """The manual-review queue: rows whose labelling failed, by id."""
    return failed(feedback).select("id", "text", "source").orderBy("id")


def review_queue_by_source(feedback: DataFrame) -> DataFrame:
    """Size and age range of the review queue per exact source value."""
    return failed(feedback).groupBy("source").agg(
        F.count(F.lit(1)).alias("failed"),
        F.min("created_at").alias("oldest"),
        F.max("created_at").alias("newest"),
    )


# ---------------------------------------------------------------- weekly categories


def category_weekly_counts(feedback: DataFrame) -> DataFrame:
    """Labelled rows per (week, category); a NULL category is its own group."""
    return (
        labelled(feedback)
        .groupBy(week_of().alias("week"), "category")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def weekly_category_ranking(feedback: DataFrame) -> DataFrame:
    """Every category's position within its week: 1, 2, ... with no gaps or
    shared ranks, most rows first, then by code point, a NULL category last."""
    by_rank = Window.partitionBy("week").orderBy(
        F.col("count").desc(), F.col("category").asc_nulls_last()
    )
    return category_weekly_counts(feedback).withColumn("rank_in_week", F.row_number().over(by_rank))


def top_category_by_week(feedback: DataFrame) -> DataFrame:
    """The leading category of each week that has labelled rows."""
    return top_category(category_weekly_counts(feedback), ["week"]).orderBy("week")


def top_category_by_week_by_source(feedback: DataFrame) -> DataFrame:
    """The leading category of each week, separately per source."""
    counts = (
        labelled(feedback)
        .groupBy("source", week_of().alias("week"), "category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_category(counts, ["source", "week"])


def top_category_changes(feedback: DataFrame) -> DataFrame:
    """Each week's leader next to the previous reported week's leader."""
    tops = top_category(category_weekly_counts(feedback), ["week"])
    by_week = Window.orderBy("week")
    first = F.lag("week").over(by_week).isNull()
    prev = F.lag("category").over(by_week)
    return tops.select(
        "week",
        "category",
        "count",
        prev.alias("previous_category"),
        F.when(first, F.lit(False)).otherwise(~F.col("category").eqNullSafe(prev)).alias("changed"),
    ).orderBy("week")


def urgency_by_category(feedback: DataFrame) -> DataFrame:
    """Labelled rows per (category, urgency), NULLs as their own groups."""
    return labelled(feedback).groupBy("category", "urgency").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- sentiment over time


def daily_sentiment_counts(feedback: DataFrame) -> DataFrame:
    """Labelled rows per calendar day, in total and per sentiment."""
    return (
        labelled(feedback)
        .groupBy(day_of().alias("day"))
        .agg(F.count(F.lit(1)).alias("total"), *sentiment_counts())
    )


def _daily_negatives(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_count"),
    )


def with_trend(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Add the negative share and its mean over this and the two previous rows."""
    w = Window.partitionBy(*keys).orderBy("day") if keys else Window.orderBy("day")
    nums = [F.col("negative_count"), F.lag("negative_count", 1).over(w), F.lag("negative_count", 2).over(w)]
    dens = [F.col("total"), F.lag("total", 1).over(w), F.lag("total", 2).over(w)]
    return daily.select(
        *keys,
        "day",
        "total",
        "negative_count",
        ratio_2dp(F.col("negative_count"), F.col("total")).alias("negative_ratio"),
        mean_of_ratios_2dp(nums, dens).alias("negative_ratio_3day_avg"),
    )


def sentiment_trend(feedback: DataFrame) -> DataFrame:
    """Daily negative share and its trailing three-row mean (rows, not
    calendar days), both exact and rounded half away from zero to 2 places.

    The window runs on one row per day, so its single partition holds a
    calendar's worth of rows however large the table is.
    """
    return with_trend(_daily_negatives(labelled(feedback), []), []).orderBy("day")


def sentiment_trend_by_source(feedback: DataFrame) -> DataFrame:
    """The daily trend separately per source, each over its own days."""
    return with_trend(_daily_negatives(labelled(feedback), ["source"]), ["source"])


def negative_share_by_week(feedback: DataFrame) -> DataFrame:
    """Weekly negative share, exact and rounded to 2 places."""
    weekly = (
        labelled(feedback)
        .groupBy(week_of().alias("week"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("sentiment") == "negative").alias("negative_count"),
        )
    )
    return weekly.select(
        "week", "total", "negative_count", ratio_2dp(F.col("negative_count"), F.col("total")).alias("negative_ratio")
    ).orderBy("week")


# ---------------------------------------------------------------- urgent issues and ages


def _high_urgency(feedback: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    rows = labelled(feedback).where(F.col("urgency") == "high")
    return rows.withColumn("age_us", micros_between(F.col("created_at"), _ts(as_of or _now())))


def mean_high_urgency_age(feedback: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Count of high-urgency issues and their mean age in days (exact sum,
    NULL when there are none; future rows count with negative ages)."""
    stats = _high_urgency(feedback, as_of).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("age_us").cast("decimal(38,0)")).alias("total_us")
    )
    per_day = F.col("n").cast("decimal(38,0)") * F.lit(86_400_000_000).cast("decimal(38,0)")
    whole = idiv(F.col("total_us"), per_day)
    rest = F.col("total_us") - whole.cast("decimal(38,0)") * per_day
    mean = whole.cast("double") + rest.cast("double") / per_day.cast("double")
    return stats.select("n", F.when(F.col("n") > 0, mean).alias("avg_age_days"))


def stale_urgent_issues(feedback: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """High-urgency issues strictly older than their mean age, oldest first.

    Ages are whole microseconds, so ``age > mean`` is exactly
    ``age > floor(sum / n)``: a row equal to the mean is excluded and the
    choice of rows does not depend on ``as_of``. The threshold is one scalar
    subquery: Spark computes the one-row aggregate first and inlines it
    into the filter, with no join.
    """
    rows = _high_urgency(feedback, as_of)
    total = F.sum(F.col("age_us").cast("decimal(38,0)"))
    n = F.count(F.lit(1)).cast("decimal(38,0)")
    truncated = idiv(total, n)
    floored = F.when(truncated.cast("decimal(38,0)") * n > total, truncated - F.lit(1)).otherwise(truncated)
    threshold = rows.agg(floored.alias("threshold")).scalar()
    stale = rows.where(F.col("age_us") > threshold)
    return stale.select(
        "id", "source", "issue_summary", "category", days_1dp(F.col("age_us")).alias("age_days")
    ).orderBy(F.col("age_days").desc(), F.col("id").asc())


def stale_urgent_by_category(feedback: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Stale high-urgency issues per category, with the oldest age."""
    return (
        stale_urgent_issues(feedback, as_of)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("stale"), F.max("age_days").alias("oldest_age_days"))
    )


def high_urgency_age_quantiles(
    feedback: DataFrame, as_of: dt.datetime | None = None, accuracy: int = 10_000
) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile ages in
    days of high-urgency issues; a cheap, mergeable staleness threshold.

    Each value is the age of an actual row whose rank is within
    ``n / accuracy`` of the exact rank, so small groups come out exact.
    """
    rows = _high_urgency(feedback, as_of).select(days(F.col("age_us")).alias("age_days"))
    q = F.percentile_approx("age_days", [0.5, 0.9, 0.99], accuracy)
    return rows.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---------------------------------------------------------------- table health


def failure_rate_by_day(feedback: DataFrame) -> DataFrame:
    """Per calendar day over all rows: total, failed, unflagged and failure share."""
    daily = feedback.groupBy(day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("processing_failed") == 1).alias("failed"),
        F.count_if(F.col("processing_failed").isNull()).alias("unflagged"),
    )
    return daily.withColumn("failure_ratio", F.col("failed").cast("double") / F.col("total")).orderBy("day")


def failure_rate_by_source(feedback: DataFrame) -> DataFrame:
    """Per exact source value over all rows: total, failed, unflagged and
    failure share, to see which channels' texts the model cannot label."""
    per_source = feedback.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("processing_failed") == 1).alias("failed"),
        F.count_if(F.col("processing_failed").isNull()).alias("unflagged"),
    )
    return per_source.withColumn("failure_ratio", F.col("failed").cast("double") / F.col("total"))


def sentiment_by_category(feedback: DataFrame) -> DataFrame:
    """Labelled rows per (category, sentiment), NULLs as their own groups."""
    return labelled(feedback).groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("count"))


def feedback_invariant_check(feedback: DataFrame) -> DataFrame:
    """Rows that break the table's rules, with the first rule broken."""
    flag = F.col("processing_failed")
    stamped = [*LABEL_COLUMNS, "processed_at"]
    any_missing = F.lit(False)
    any_present = F.lit(False)
    for c in stamped:
        any_missing = any_missing | F.col(c).isNull()
        any_present = any_present | F.col(c).isNotNull()
    bad_label = (
        (F.col("sentiment").isNotNull() & ~F.col("sentiment").isin(*SENTIMENTS))
        | (F.col("category").isNotNull() & ~F.col("category").isin(*CATEGORIES))
        | (F.col("urgency").isNotNull() & ~F.col("urgency").isin(*URGENCIES))
    )
    reason = (
        F.when(flag.isNull(), F.lit("flag_null"))
        .when(~flag.isin(0, 1), F.lit("flag_value"))
        .when((flag == 0) & any_missing, F.lit("missing_label"))
        .when((flag == 1) & any_present, F.lit("stray_label"))
        .when(bad_label, F.lit("bad_label"))
        .when(F.length("issue_summary") > MAX_SUMMARY_CHARS, F.lit("long_summary"))
    )
    return feedback.select("id", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- jobs over a deployment folder


def feedback_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_summary(read_feedback(spark, tables_dir))


def feedback_summary_lookback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_summary_lookback(read_feedback(spark, tables_dir), DEFAULT_LOOKBACK_AS_OF)


def summary_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_by_source(read_feedback(spark, tables_dir))


def issues_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues(read_feedback(spark, tables_dir))


def issues_high_bug_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues(read_feedback(spark, tables_dir), urgency="high", category="bug")


def failed_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_records(read_feedback(spark, tables_dir))


def review_queue_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_queue_by_source(read_feedback(spark, tables_dir))


def category_weekly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_weekly_counts(read_feedback(spark, tables_dir))


def weekly_category_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_category_ranking(read_feedback(spark, tables_dir))


def top_category_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_by_week(read_feedback(spark, tables_dir))


def top_category_by_week_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_by_week_by_source(read_feedback(spark, tables_dir))


def top_category_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_changes(read_feedback(spark, tables_dir))


def urgency_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return urgency_by_category(read_feedback(spark, tables_dir))


def daily_sentiment_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sentiment_counts(read_feedback(spark, tables_dir))


def sentiment_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_trend(read_feedback(spark, tables_dir))


def sentiment_trend_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_trend_by_source(read_feedback(spark, tables_dir))


def negative_share_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_share_by_week(read_feedback(spark, tables_dir))


def mean_high_urgency_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_high_urgency_age(read_feedback(spark, tables_dir), DEFAULT_AS_OF)


def stale_urgent_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_urgent_issues(read_feedback(spark, tables_dir), DEFAULT_AS_OF)


def stale_urgent_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_urgent_by_category(read_feedback(spark, tables_dir), DEFAULT_AS_OF)


def high_urgency_age_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_urgency_age_quantiles(read_feedback(spark, tables_dir), DEFAULT_AS_OF)


def failure_rate_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_rate_by_day(read_feedback(spark, tables_dir))


def feedback_invariant_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_invariant_check(read_feedback(spark, tables_dir))


def failure_rate_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_rate_by_source(read_feedback(spark, tables_dir))


def sentiment_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment_by_category(read_feedback(spark, tables_dir))
