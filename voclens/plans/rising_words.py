"""Words that gain ground in the issue summaries of each week, a first sign of a new problem."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voclens.operators.feedback import labelled, week_of
from voclens.sources.tables import read_feedback

#: Words reported for each week.
WORDS_PER_WEEK = 10


def rising_issue_words(feedback: DataFrame, words_per_week: int = WORDS_PER_WEEK) -> DataFrame:
    """The words whose share of the labelled issues rose most since the week before.

    Weeks without labelled issues are passed over, and the first week has
    nothing to compare with. An issue counts once for each of its different
    words, in lower case. Shares are compared as whole numbers, so that equal
    rises are ties; these go by code point. ``rise`` is the difference of the shares.
    """
    issues = labelled(feedback).select(week_of().alias("week"), F.lower("issue_summary").alias("summary"))
    # One row for each week, so a single ordered window is small.
    before = Window.orderBy("week")
    weeks = issues.groupBy("week").agg(F.count("*").alias("total"))
    weeks = weeks.select("week", "total", F.lag("week").over(before).alias("previous_week"), F.lag("total").over(before).alias("previous_total"))

    words = F.array_distinct(F.split("summary", r"[^\p{L}\p{M}\p{N}]+"))
    counts = issues.select("week", F.explode(words).alias("word")).where("word != ''").groupBy("week", "word").agg(F.count("*").alias("issues"))
    # The week in which a word was last seen need not be the one before.
    seen = Window.partitionBy("word").orderBy("week")
    counts = counts.select("*", F.lag("week").over(seen).alias("seen_week"), F.lag("issues").over(seen).alias("seen_issues"))

    found = counts.join(weeks, "week").where("previous_week is not null")
    found = found.withColumn("previous_issues", F.when(F.col("seen_week") == F.col("previous_week"), F.col("seen_issues")).otherwise(0))
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    found = found.withColumn("gain", whole("issues") * whole("previous_total") - whole("previous_issues") * whole("total"))
    best = Window.partitionBy("week").orderBy(F.desc("gain"), "word")
    ranked = found.where("gain > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= words_per_week)
    rise = F.col("issues") / F.col("total") - F.col("previous_issues") / F.col("previous_total")
    return ranked.select("week", "rank", "word", "issues", "previous_issues", rise.alias("rise"))


def rising_issue_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rising_issue_words(read_feedback(spark, tables_dir))
