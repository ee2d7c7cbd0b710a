"""Access to the tables of a feedback deployment.

A deployment folder holds ``feedback.parquet`` (the stored, labelled table),
``feedback_csv.parquet`` (rows of landed export files, as text),
``model_replies.parquet`` (the log of labelling calls) and
``feedback_relabels.parquet`` (labels that reviewers gave by hand).
"""

from pyspark.sql import DataFrame, SparkSession

from voclens.schema import FEEDBACK_COLUMNS, INCOMING_SCHEMA, LABEL_COLUMNS, REPLY_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feedback table, ten columns in their fixed order."""
    return spark.read.parquet(table_path(tables_dir, "feedback")).select(*FEEDBACK_COLUMNS)


def read_incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of landed export files, every field as text."""
    cols = [f.name for f in INCOMING_SCHEMA.fields]
    return spark.read.parquet(table_path(tables_dir, "feedback_csv")).select(*cols)


def read_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-call log."""
    cols = [f.name for f in REPLY_SCHEMA.fields]
    return spark.read.parquet(table_path(tables_dir, "model_replies")).select(*cols)


def read_relabels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels given by hand to feedback that the model could not label."""
    return spark.read.parquet(table_path(tables_dir, "feedback_relabels")).select("id", *LABEL_COLUMNS, "resolved_at")
