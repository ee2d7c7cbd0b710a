"""Steps over the stored feedback table shared by several reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voclens.schema import SENTIMENTS


def labelled(feedback: DataFrame) -> DataFrame:
    """Rows whose labelling succeeded (flag 0); flag 1 and NULL never count."""
    return feedback.where(F.col("processing_failed") == 0)


def failed(feedback: DataFrame) -> DataFrame:
    """Rows waiting for manual review (flag 1)."""
    return feedback.where(F.col("processing_failed") == 1)


def day_of(c: str = "created_at") -> Column:
    """Calendar date of a TIMESTAMP_NTZ."""
    return F.to_date(F.col(c))


def week_of(c: str = "created_at") -> Column:
    """The Monday on or before the calendar date of a TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(F.col(c)), "week")


def sentiment_counts() -> list[Column]:
    """One count per allowed sentiment, exact match; 0 when absent."""
    return [F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]


def category_rank_key() -> Column:
    """Order of categories within a group: most rows first, then by code
    point, a NULL category last."""
    return F.struct((-F.col("count")).alias("c"), F.col("category").isNull().alias("n"), F.col("category"))


def top_category(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Leading category per key from per-(keys, category) counts.

    An aggregate rather than a window, so it runs as a partial and a final
    hash aggregate without sorting.
    """
    best = F.min_by(F.struct("category", "count"), category_rank_key()).alias("best")
    return counts.groupBy(*keys).agg(best).select(*keys, "best.category", "best.count")


def category_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """First stage of the overview: per (keys, category) the row count, the
    smallest id, the per-sentiment counts and the high-urgency count."""
    return rows.groupBy(*keys, "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("id").alias("first_id"),
        *sentiment_counts(),
        F.count_if(F.col("urgency") == "high").alias("high"),
    )


def combine_category_counts(per_category: DataFrame, keys: list[str]) -> DataFrame:
    """Second stage: totals per key and the top category (most rows, then
    smallest first id; a NULL category can win and gives NULL)."""
    zero = F.lit(0).cast("long")
    return per_category.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), zero).alias("total_reviews"),
        *[F.coalesce(F.sum(s), zero).alias(s) for s in SENTIMENTS],
        F.coalesce(F.sum("high"), zero).alias("high_urgency_count"),
        F.min_by("category", F.struct((-F.col("n")).alias("n"), F.col("first_id"))).alias("top_category"),
    )


def summarize(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Overview per key: total, count per sentiment, high urgency, top category.

    Counts are combined per (keys, category) first, so every input row is
    touched once and the top category falls out of the same pass. With no
    keys and no rows the result is still one row of zeros and a NULL
    category.
    """
    return combine_category_counts(category_counts(rows, keys), keys)
