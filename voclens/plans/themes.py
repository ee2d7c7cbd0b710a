"""Groups issue summaries into recurring problems.

People report one problem in many wordings: with a version, an order number, or
a few words more. Where a summary that recurs stands whole inside another one,
both are about the same problem. Finding it takes a lookup of each summary's
phrases among the recurring summaries, never a comparison of all pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.operators.feedback import labelled
from voclens.sources.tables import read_feedback

LEAST_WORDS = 2


def summary_words(c: Column) -> Column:
    """Words in lower case, without those that hold a digit (versions, numbers of orders or tickets)."""
    words = F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{M}\p{N}'#.]+|[.#](?!\p{N})")
    return F.filter(words, lambda w: (w != "") & ~w.rlike(r"\p{N}"))


def _phrases(words: Column) -> Column:
    """All runs of LEAST_WORDS words or more, each once, joined by a space."""
    last = F.size(words) - LEAST_WORDS + 1
    from_start = lambda start: F.transform(
        F.sequence(F.lit(LEAST_WORDS), F.size(words) - start + 1), lambda n: F.array_join(F.slice(words, start, n), " ")
    )
    runs = F.flatten(F.transform(F.sequence(F.lit(1), last), from_start))
    return F.array_distinct(F.when(last >= 1, runs))


def summary_themes(feedback: DataFrame) -> DataFrame:
    """Every different wording among labelled issues (``words``) with its ``theme`` and figures of its issues.

    The theme is the most frequent summary of two words or more that recurs and
    stands whole in the wording; of equally frequent ones the longest. A wording
    without one is a theme of its own.
    """
    issues = labelled(feedback).select("id", "created_at", "urgency", summary_words(F.col("issue_summary")).alias("words"))
    wordings = issues.groupBy("words").agg(
        F.count("*").alias("issues"), F.count_if(F.col("urgency") == "high").alias("high_urgency"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    )
    recurring = wordings.where((F.col("issues") > 1) & (F.size("words") >= LEAST_WORDS))
    recurring = recurring.select(F.array_join("words", " ").alias("phrase"), F.col("issues").alias("n"))
    phrases = wordings.select("words", F.explode(_phrases(F.col("words"))).alias("phrase"))
    found = phrases.join(recurring, "phrase").groupBy("words").agg(
        F.max_by("phrase", F.struct("n", F.length("phrase"), "phrase")).alias("theme")
    )
    return wordings.join(found, "words", "left").withColumn("theme", F.coalesce("theme", F.array_join("words", " ")))


def issue_themes(feedback: DataFrame) -> DataFrame:
    """Recurring problems: ``theme``, its ``issues`` and how many are urgent, its different ``wordings``, and when it was first and last seen.

    Every labelled issue counts in exactly one theme; those without any words have the empty one.
    """
    return summary_themes(feedback).groupBy("theme").agg(
        F.sum("issues").alias("issues"), F.sum("high_urgency").alias("high_urgency"), F.count("*").alias("wordings"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
    )


def issue_themes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issue_themes(read_feedback(spark, tables_dir))
