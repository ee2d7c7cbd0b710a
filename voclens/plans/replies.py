"""Outcomes of labelling calls, from the model-call log.

A logged call may appear twice (identical rows with one reply_id); such
copies count once. Labels are taken from the first valid reply among
attempts 1 to 3 of a feedback id; later attempts are never used.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voclens.functions.replies import (
    extract_labels,
    kind_of_text,
    let_last_key_win,
    parse_strict,
    strip_fences,
    with_reply_labels,
)
from voclens.schema import LABEL_COLUMNS, MAX_ATTEMPTS
from voclens.sources.tables import read_replies


def distinct_calls(replies: DataFrame) -> DataFrame:
    return replies.dropDuplicates(["reply_id"])


def strip_reply_fences(replies: DataFrame) -> DataFrame:
    calls = distinct_calls(replies.where(F.col("reply").isNotNull()))
    return calls.select("reply_id", strip_fences("reply").alias("stripped"))


def parse_reply_json(replies: DataFrame) -> DataFrame:
    """Whether each stripped reply is exactly one JSON value, and its kind."""
    let_last_key_win(replies.sparkSession)
    calls = replies.where(F.col("reply").isNotNull()).select("reply_id", "reply")
    stripped = calls.select("reply_id", strip_fences("reply").alias("s"))
    parsed = stripped.select("reply_id", "s", parse_strict("s").alias("v"))
    kinds = parsed.select(
        "reply_id",
        F.col("v").isNotNull().alias("is_json"),
        F.when(F.col("v").isNotNull(), kind_of_text("s")).alias("json_type"),
    )
    return kinds.dropDuplicates(["reply_id"])


def validate_replies(replies: DataFrame) -> DataFrame:
    """Every distinct call: valid or not, and its four labels when valid."""
    calls = replies.select("reply_id", "feedback_id", "attempt", "reply")
    checked = with_reply_labels(calls, "reply", "l").select(
        "reply_id",
        "feedback_id",
        "attempt",
        F.col("l").isNotNull().alias("valid"),
        *[F.col(f"l.{c}").alias(c) for c in LABEL_COLUMNS],
    )
    # Copies of a logged call share a reply_id and validate alike; dropping
    # them after validation shuffles the short labels, not the reply text.
    return checked.dropDuplicates(["reply_id"])


def first_valid_reply(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS, first_attempt: int = 1) -> DataFrame:
    """Per feedback id: the labels of its first valid attempt among
    ``max_attempts`` from ``first_attempt`` on, and that attempt's number, or a
    failure flag.

    Each reply is validated where it is read; one aggregate per feedback id
    then keeps, for every attempt, the outcome of its smallest reply_id.
    Only the short label values cross the shuffle, after a partial
    aggregate, never the raw reply text.
    """
    calls = replies.select("feedback_id", "attempt", "reply_id", "reply")
    attempts = range(first_attempt, first_attempt + max_attempts)
    checked = with_reply_labels(calls, "reply", "l")
    outcome = F.struct(F.col("l").isNotNull().alias("ok"), F.col("l"))
    per_id = checked.groupBy("feedback_id").agg(
        *[
            F.min_by(outcome, F.when(F.col("attempt") == a, F.col("reply_id"))).alias(f"a{a}")
            for a in attempts
        ]
    )
    labels = F.coalesce(*[F.when(F.col(f"a{a}.ok"), F.col(f"a{a}.l")) for a in attempts])
    attempt_used = F.coalesce(*[F.when(F.col(f"a{a}.ok"), F.lit(a)) for a in attempts])
    chosen = per_id.select("feedback_id", labels.alias("l"), attempt_used.cast("int").alias("attempt_used"))
    return chosen.select(
        "feedback_id",
        *[F.col(f"l.{c}").alias(c) for c in LABEL_COLUMNS],
        "attempt_used",
        F.when(F.col("attempt_used").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("processing_failed"),
    )


def attempts_distribution(replies: DataFrame) -> DataFrame:
    """How many ids were labelled at attempt 1, 2, 3, or failed (NULL), and their share."""
    counts = first_valid_reply(replies).groupBy("attempt_used").agg(F.count(F.lit(1)).alias("ids"))
    share = F.col("ids").cast("double") / F.sum("ids").over(Window.partitionBy())
    return counts.select("attempt_used", "ids", share.alias("share"))


def reply_failure_reasons(replies: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Calls per (attempt, outcome): ok, transport, not_json or schema."""
    let_last_key_win(replies.sparkSession)
    calls = replies.where(F.col("attempt").between(1, max_attempts)).select("reply_id", "attempt", "reply")
    stripped = calls.select("reply_id", "attempt", "reply", strip_fences("reply").alias("s"))
    parsed = stripped.select("reply_id", "attempt", "reply", "s", parse_strict("s").alias("v"))
    reason = (
        F.when(F.col("reply").isNull(), F.lit("transport"))
        .when(F.col("v").isNull(), F.lit("not_json"))
        .when(extract_labels("v", F.startswith(F.col("s"), F.lit("{"))).isNull(), F.lit("schema"))
        .otherwise(F.lit("ok"))
    )
    per_call = parsed.select("reply_id", "attempt", reason.alias("reason")).dropDuplicates(["reply_id"])
    return per_call.groupBy("attempt", "reason").agg(F.count(F.lit(1)).alias("calls"))


def model_calls_by_day(replies: DataFrame) -> DataFrame:
    """Labelling cost and health per calendar day of the call: distinct
    calls, calls that failed in transport, replies that were not a valid
    label object, valid replies, and distinct feedback ids called for."""
    calls = replies.select("reply_id", "feedback_id", "requested_at", "reply")
    checked = with_reply_labels(calls, "reply", "l").select(
        "reply_id",
        "feedback_id",
        F.to_date("requested_at").alias("day"),
        F.col("reply").isNull().alias("transport"),
        F.col("l").isNotNull().alias("valid"),
    )
    return checked.dropDuplicates(["reply_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("transport")).alias("transport_failures"),
        F.count_if(~F.col("transport") & ~F.col("valid")).alias("invalid_replies"),
        F.count_if(F.col("valid")).alias("valid_replies"),
        F.count_distinct("feedback_id").alias("feedback_ids"),
    )


# ---------------------------------------------------------------- jobs over a deployment folder


def strip_reply_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_reply_fences(read_replies(spark, tables_dir))


def parse_reply_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_reply_json(read_replies(spark, tables_dir))


def validate_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_replies(read_replies(spark, tables_dir))


def first_valid_reply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_valid_reply(read_replies(spark, tables_dir))


def attempts_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts_distribution(read_replies(spark, tables_dir))


def reply_failure_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_failure_reasons(read_replies(spark, tables_dir))


def model_calls_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_calls_by_day(read_replies(spark, tables_dir))
