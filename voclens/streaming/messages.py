"""Ingest of feedback that arrives message by message, as from a queue.

Each micro-batch is labelled and appended on its own. A bad message is set aside
with the reason and holds up no others. Ids that are stored already cause no
model call, so messages may be delivered again, and a micro-batch that is
repeated after a stop adds only what is missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voclens.plans.ingest import Labeller, load_good_rows
from voclens.sources.store import FeedbackStore, read_or_empty

_RUN = "messages"
SET_ASIDE_SCHEMA = "file_name string, row_no long, raw_id string, raw_created_at string, reason string"


def start(messages: DataFrame, store: FeedbackStore, labeller: Labeller, progress: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of messages, and keep its progress in the folder ``progress``.

    ``messages`` has the columns of landed export rows; file_name and row_no name
    a message, for instance by topic partition and offset. Micro-batches must
    arrive in order; within one, landed_at, file_name and row_no give the order.
    """
    store.ensure(messages.sparkSession)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        load_good_rows(batch.sparkSession, batch, store, labeller, run=_RUN)

    writer = messages.writeStream.foreachBatch(per_batch).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def messages_set_aside(spark: SparkSession, store: FeedbackStore) -> DataFrame:
    """Bad messages so far, each once, with the reason.

    They are written before the table changes, so a repeated micro-batch loses none.
    """
    found = read_or_empty(spark, store.staging_path(f"{_RUN}-*", "set_aside"), spark.createDataFrame([], SET_ASIDE_SCHEMA).schema)
    return found.dropDuplicates(["file_name", "row_no"])
