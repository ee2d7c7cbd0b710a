"""Live versions of the reports over a growing feedback table.

The feedback table is read as an append-only file stream. Each report
keeps a small aggregate as streaming state, in complete output mode and
without a watermark, so a row arriving late for an old day or week still
updates it. After every micro-batch the report is recomputed from that
state (a few hundred rows at most) and written over the result table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from voclens.operators.feedback import (
    category_counts,
    combine_category_counts,
    day_of,
    labelled,
    top_category,
    week_of,
)
from voclens.operators.joins import without_known_keys
from voclens.plans.reports import SUMMARY_COLUMNS, with_trend
from voclens.schema import FEEDBACK_SCHEMA
from voclens.sources.store import read_or_empty

QUEUE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("source", T.StringType())]
)


def feedback_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEEDBACK_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _overwrite(path: str, shape):
    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(path)

    return write


def _run(state: DataFrame, shape, result_path: str, progress: str, available_now: bool):
    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(_overwrite(result_path, shape))
        .option("checkpointLocation", progress)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def sentiment_trend_stream(stream: DataFrame, result_path: str, progress: str, available_now: bool = True):
    """Daily totals and negatives as state; the trend recomputed per batch."""
    daily = labelled(stream).groupBy(day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_count"),
    )
    return _run(daily, lambda b: with_trend(b, []), result_path, progress, available_now)


def top_category_by_week_stream(stream: DataFrame, result_path: str, progress: str, available_now: bool = True):
    """Per (week, category) counts as state; the weekly leader per batch."""
    counts = labelled(stream).groupBy(week_of().alias("week"), "category").agg(F.count(F.lit(1)).alias("count"))
    return _run(counts, lambda b: top_category(b, ["week"]), result_path, progress, available_now)


def summary_stream(stream: DataFrame, result_path: str, progress: str, available_now: bool = True):
    """Per-category counts as state; the one-row overview per batch."""
    per_category = category_counts(labelled(stream), [])

    def shape(state: DataFrame) -> DataFrame:
        return combine_category_counts(state, []).select(*SUMMARY_COLUMNS)

    return _run(per_category, shape, result_path, progress, available_now)


def review_queue_stream(stream: DataFrame, queue_path: str, progress: str, available_now: bool = True):
    """Deliver every failed row (id, text, source) to the queue table once.

    Each micro-batch appends only ids the queue does not hold yet, so a
    replayed batch after a restart delivers nothing twice.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        failed_rows = batch.where(F.col("processing_failed") == 1).select("id", "text", "source")
        held = read_or_empty(batch.sparkSession, queue_path, QUEUE_SCHEMA)
        fresh = without_known_keys(failed_rows.dropDuplicates(["id"]), held, "id")
        fresh.write.mode("append").parquet(queue_path)

    writer = stream.writeStream.foreachBatch(deliver).option("checkpointLocation", progress)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
