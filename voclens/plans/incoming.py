"""Checks and views over rows of landed export files.

Rows equal in (file_name, row_no) are copies from a file landed twice and
count once. Ids are parsed strictly, creation times by ISO 8601 rules, and
text is cleaned the same way the ingest stores it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.functions.exact import MICROS_PER_DAY, days, micros_between
from voclens.functions.parsing import created_at_from_parts, created_at_parts, parse_feedback_id
from voclens.functions.text import clean_text
from voclens.sources.tables import read_feedback, read_incoming

# Instructions placed around each cleaned text when asking the model for labels.
PROMPT_HEAD = (
    "You label customer feedback. Read the feedback below and answer with one JSON object and nothing "
    "else: no code fences, no explanation. The object has exactly these keys:\n"
    '  "sentiment": one of "positive", "negative", "neutral", "mixed"\n'
    '  "category": one of "bug", "feature_request", "praise", "support_experience", "billing", "other"\n'
    '  "issue_summary": a one-line summary of at most 200 characters\n'
    '  "urgency": one of "low", "medium", "high"\n\n'
    'Feedback:\n"""'
)
PROMPT_TAIL = '"""\n'

LATE_AFTER_DAYS = 7


def distinct_rows(incoming: DataFrame) -> DataFrame:
    """One row per (file_name, row_no): a file landed twice counts once."""
    return incoming.dropDuplicates(["file_name", "row_no"])


def typed(incoming: DataFrame) -> DataFrame:
    """Typed view of distinct rows: parsed id and time with validity flags,
    source verbatim (NULL as ''), cleaned text. Nothing is dropped."""
    return typed_copies(distinct_rows(incoming))


def typed_copies(incoming: DataFrame) -> DataFrame:
    """As ``typed``, but rows of a file that landed twice stay as often as they are there, so nothing is shuffled."""
    staged = incoming.select(
        "file_name",
        "row_no",
        "landed_at",
        parse_feedback_id("id").alias("id"),
        F.col("id").alias("raw_id"),
        F.coalesce(F.col("source"), F.lit("")).alias("source"),
        clean_text("text").alias("text"),
        created_at_parts("created_at").alias("_parts"),
        F.col("created_at").alias("raw_created_at"),
    )
    parsed = staged.withColumn("created_at", created_at_from_parts("_parts")).drop("_parts")
    return parsed.select(
        "*",
        F.col("id").isNotNull().alias("id_valid"),
        F.col("created_at").isNotNull().alias("created_at_valid"),
    )


def csv_typed_scan(incoming: DataFrame) -> DataFrame:
    return typed(incoming).select(
        "file_name", "row_no", "id", "id_valid", "source", "text", "created_at", "created_at_valid"
    )


def clean_texts(incoming: DataFrame) -> DataFrame:
    """Cleaned text of every distinct incoming row."""
    return distinct_rows(incoming).select("file_name", "row_no", clean_text("text").alias("text"))


def parsed_ids(incoming: DataFrame) -> DataFrame:
    """Each distinct raw id string with its parsed value (NULL when invalid)."""
    raw = incoming.select(F.col("id").alias("raw_id")).where(F.col("raw_id").isNotNull()).distinct()
    return raw.select("raw_id", parse_feedback_id("raw_id").alias("id"))


def parsed_created_at(incoming: DataFrame) -> DataFrame:
    """Each distinct raw creation-time string with its parsed value."""
    raw = incoming.select(F.col("created_at").alias("raw_created_at")).where(F.col("raw_created_at").isNotNull())
    staged = raw.distinct().select("raw_created_at", created_at_parts("raw_created_at").alias("_parts"))
    return staged.select("raw_created_at", created_at_from_parts("_parts").alias("created_at"))


def quarantine_bad_rows(incoming: DataFrame) -> DataFrame:
    """Distinct rows whose id or creation time does not parse, with the reason
    ('bad_id' wins when both fail); raw values as given."""
    rows = typed(incoming).where(~F.col("id_valid") | ~F.col("created_at_valid"))
    reason = F.when(~F.col("id_valid"), F.lit("bad_id")).otherwise(F.lit("bad_created_at"))
    return rows.select(
        "file_name", "row_no", F.col("raw_id").alias("id"), F.col("raw_created_at").alias("created_at"),
        reason.alias("reason"),
    )


def _first_order():
    return F.struct("landed_at", "file_name", "row_no")


def first_occurrences(incoming: DataFrame) -> DataFrame:
    """Per valid id, its first row by (landed_at, file_name, row_no), with the
    row's fields and how many valid rows carry the id.

    A partial aggregate keeps one candidate per id per task before the
    shuffle, so an id repeated across a large share of rows costs no more
    than any other.
    """
    rows = typed(incoming).where(F.col("id_valid"))
    first = F.min_by(F.struct("file_name", "row_no", "source", "text", "created_at"), _first_order())
    return rows.groupBy("id").agg(first.alias("first"), F.count(F.lit(1)).alias("occurrences"))


def dedupe_first_occurrence(incoming: DataFrame) -> DataFrame:
    return first_occurrences(incoming).select("id", "first.file_name", "first.row_no", "occurrences")


def duplicate_incoming_ids(incoming: DataFrame) -> DataFrame:
    """Ids delivered more than once, with the files and distinct cleaned texts they span."""
    rows = typed(incoming).where(F.col("id_valid"))
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("text").alias("distinct_texts"),
        F.min_by("file_name", _first_order()).alias("first_file"),
    )
    return agg.where(F.col("occurrences") > 1)


def new_rows_only(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """First occurrence of each valid id that the stored table does not hold
    (failed stored rows count as stored). Deduplicating first shrinks the
    input of the anti-join, and takes repeated ids out of it."""
    firsts = first_occurrences(incoming)
    fresh = firsts.join(stored.select("id"), "id", "left_anti")
    return fresh.select("id", "first.file_name", "first.row_no", "first.source", "first.text", "first.created_at")


def skipped_known_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Per file, rows and distinct ids already held by the stored table.

    Rows are counted per (file, id) before the semi-join, so a hot id meets
    the join once per file rather than once per row.
    """
    per_id = (
        typed(incoming).where(F.col("id_valid")).groupBy("file_name", "id").agg(F.count(F.lit(1)).alias("rows"))
    )
    known = per_id.join(stored.select("id"), "id", "left_semi")
    return known.groupBy("file_name").agg(
        F.sum("rows").cast("long").alias("known_rows"), F.count(F.lit(1)).alias("known_ids")
    )


def late_incoming_rows(incoming: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file, rows landed more than ``late_after_days`` after they were
    written, and the largest such delay in days."""
    rows = typed(incoming).where(F.col("created_at_valid"))
    delay = micros_between(F.col("created_at"), F.col("landed_at"))
    late = rows.select("file_name", delay.alias("delay_us")).where(
        F.col("delay_us") > F.lit(late_after_days * MICROS_PER_DAY)
    )
    return late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_rows"), days(F.max("delay_us")).alias("max_delay_days")
    )


def render_prompts(new_rows: DataFrame) -> DataFrame:
    """The labelling request for each new row: fixed instructions around the
    cleaned text, inserted verbatim."""
    return new_rows.select("id", F.concat(F.lit(PROMPT_HEAD), F.col("text"), F.lit(PROMPT_TAIL)).alias("prompt"))


# ---------------------------------------------------------------- jobs over a deployment folder


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_texts(read_incoming(spark, tables_dir))


def parse_feedback_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_ids(read_incoming(spark, tables_dir))


def parse_created_at_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_created_at(read_incoming(spark, tables_dir))


def csv_typed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_typed_scan(read_incoming(spark, tables_dir))


def dedupe_first_occurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_first_occurrence(read_incoming(spark, tables_dir))


def duplicate_incoming_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_incoming_ids(read_incoming(spark, tables_dir))


def new_rows_only_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_rows_only(read_incoming(spark, tables_dir), read_feedback(spark, tables_dir))


def skipped_known_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skipped_known_rows(read_incoming(spark, tables_dir), read_feedback(spark, tables_dir))


def late_incoming_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_incoming_rows(read_incoming(spark, tables_dir))


def render_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_prompts(new_rows_only(read_incoming(spark, tables_dir), read_feedback(spark, tables_dir)))
