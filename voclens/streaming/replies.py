"""Validation of model replies while the call log grows."""

from pyspark.sql import DataFrame, SparkSession

from voclens.operators.joins import without_known_keys
from voclens.plans.replies import validate_replies
from voclens.schema import REPLY_SCHEMA
from voclens.sources.store import read_or_empty

VALIDATED_COLUMNS = ["reply_id", "feedback_id", "attempt", "valid", "sentiment", "category", "issue_summary", "urgency"]


def reply_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REPLY_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def reply_validation_stream(stream: DataFrame, result_path: str, progress: str, available_now: bool = True):
    """Append one validated row per new reply_id to the result table.

    Copies of a logged call can arrive in different micro-batches; each
    batch keeps one row per reply_id and skips ids already written.
    """

    def validate(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = validate_replies(batch).select(*VALIDATED_COLUMNS)
        held = read_or_empty(spark, result_path, checked.schema)
        without_known_keys(checked, held, "reply_id").write.mode("append").parquet(result_path)

    writer = stream.writeStream.foreachBatch(validate).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_validated(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select(*VALIDATED_COLUMNS)

