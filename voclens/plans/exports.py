"""Jobs that write data out: the store, the quarantine, CSV and JSON exports.

Each ``*_job(spark, tables_dir)`` writes into a fresh folder below the
session's shared work folder (``spark.checkpoint.dir``) and returns what it
reads back, so its output shows what a downstream reader gets.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.functions.exact import ntz
from voclens.plans.incoming import new_rows_only, quarantine_bad_rows
from voclens.plans.replies import first_valid_reply
from voclens.plans.reports import issues
from voclens.schema import LABEL_COLUMNS
from voclens.sources.landing import read_export_files, write_export_files
from voclens.sources.store import ensure_table, new_run_folder, read_table
from voclens.sources.tables import read_feedback, read_incoming, read_replies, table_path


def create_feedback_store(spark: SparkSession, path: str) -> DataFrame:
    """Make sure the feedback table exists at ``path`` (created empty with
    its fixed ten columns if absent, untouched if present); return it."""
    ensure_table(spark, path)
    return read_table(spark, path)


def write_issues_json(feedback: DataFrame, folder: str) -> None:
    """Write the labelled-issue report as JSON lines, NULL fields kept as null."""
    (
        issues(feedback)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(folder)
    )


def read_issues_json(spark: SparkSession, folder: str) -> DataFrame:
    """Records of an issues export, one JSON object text per row with its id."""
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.id").cast("long").alias("id"), F.col("value").alias("record"))


def label_new_feedback(
    incoming: DataFrame, stored: DataFrame, replies: DataFrame, clock: dt.datetime | None = None
) -> DataFrame:
    """New rows with a valid creation time merged with their labelling
    outcome into ready-to-store records (no file rejection applied)."""
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fresh = new_rows_only(incoming, stored).where(F.col("created_at").isNotNull())
    outcomes = first_valid_reply(replies)
    joined = fresh.join(outcomes.withColumnRenamed("feedback_id", "id"), "id", "left")
    ok = F.coalesce(F.col("processing_failed") == 0, F.lit(False))
    return joined.select(
        "id",
        "source",
        "text",
        "created_at",
        *[F.when(ok, F.col(c)).alias(c) for c in LABEL_COLUMNS],
        F.when(ok, ntz(clock)).alias("processed_at"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("processing_failed"),
    )


# ---------------------------------------------------------------- jobs over a deployment folder


def create_feedback_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return create_feedback_store(spark, table_path(tables_dir, "feedback"))


def quarantine_bad_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unparseable incoming rows to their own table and read it back."""
    target = f"{new_run_folder(spark, 'quarantine')}/bad_rows"
    quarantine_bad_rows(read_incoming(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the incoming rows as header CSV files, one per file name, and
    read them back by header name."""
    folder = f"{new_run_folder(spark, 'exports')}/landing"
    write_export_files(read_incoming(spark, tables_dir), folder)
    back = read_export_files(spark, folder)
    return back.select("file_name", "row_no", "id", "source", "text", "created_at")


def issues_json_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = f"{new_run_folder(spark, 'issues-json')}/issues"
    write_issues_json(read_feedback(spark, tables_dir), folder)
    return read_issues_json(spark, folder)


def label_new_feedback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_new_feedback(
        read_incoming(spark, tables_dir), read_feedback(spark, tables_dir), read_replies(spark, tables_dir)
    )

