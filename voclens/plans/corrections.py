"""Corrects stored feedback: labels gained later, labels given by hand, and texts that have changed since.

All of these change rows of the stored table in place, and only rows that need
it: a second run over the same input changes nothing.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voclens.functions.exact import days_1dp, micros_between, ntz
from voclens.functions.parsing import parse_feedback_id
from voclens.functions.text import clean_text
from voclens.operators.feedback import failed, labelled
from voclens.plans.ingest import Labeller, label_records
from voclens.plans.replies import first_valid_reply
from voclens.schema import CATEGORIES, LABEL_COLUMNS, MAX_SUMMARY_CHARS, SENTIMENTS, URGENCIES
from voclens.sources.store import FeedbackStore
from voclens.sources.tables import read_feedback, read_incoming, read_relabels

#: So many keys at most are sent to every task to pick out their texts; some 100 bytes each.
BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class Corrected:
    """Rows that have labels now, and rows that were tried and are still without."""

    labelled: int
    failed: int


def retry_failed_labelling(spark: SparkSession, store: FeedbackStore, labeller: Labeller, clock: dt.datetime | None = None) -> Corrected:
    """Label the rows of the review queue once more and store the labels that this gains.

    The labeller sees failed rows only. Those without a valid reply stay as they are.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    queue = failed(store.read(spark))
    gained = labeller(queue).where(F.col("sentiment").isNotNull())
    gained_rows = store.update(
        gained.select("id", *LABEL_COLUMNS, ntz(clock).alias("processed_at"), F.lit(0).alias("processing_failed"))
    )
    return Corrected(gained_rows, queue.count() - gained_rows)


def is_usable_relabel() -> F.Column:
    """Whether all four labels of a row are values that the table may hold, exactly as typed."""
    valid = (
        F.col("sentiment").isin(*SENTIMENTS) & F.col("category").isin(*CATEGORIES) & F.col("urgency").isin(*URGENCIES)
        & (F.length("issue_summary") <= MAX_SUMMARY_CHARS)
    )
    return F.coalesce(valid, F.lit(False))


def unusable_relabels(relabels: DataFrame) -> DataFrame:
    """Labels given by hand that cannot be stored, each once, for another look."""
    return relabels.where(~is_usable_relabel()).distinct()


def first_usable_relabels(relabels: DataFrame) -> DataFrame:
    """For each id the earliest labels given by hand that can be stored: ``id``, the labels and ``resolved_at``."""
    first = F.min_by(F.struct(*LABEL_COLUMNS), F.struct("resolved_at", *LABEL_COLUMNS))
    found = relabels.where(is_usable_relabel()).groupBy("id").agg(first.alias("labels"), F.min("resolved_at").alias("resolved_at"))
    return found.select("id", "labels.*", "resolved_at")


def apply_manual_relabels(spark: SparkSession, store: FeedbackStore, relabels: DataFrame) -> int:
    """Take labels given by hand over into the failed rows that they belong to; returns how many rows that were.

    Rows that have labels already, or no flag, keep what they have.
    """
    queue = failed(store.read(spark)).select("id")
    found = first_usable_relabels(relabels).join(queue, "id", "left_semi")
    return store.update(
        found.select("id", *LABEL_COLUMNS, F.col("resolved_at").alias("processed_at"), F.lit(0).alias("processing_failed"))
    )


def review_queue_resolution(feedback: DataFrame, relabels: DataFrame) -> DataFrame:
    """Items of the review queue that a reviewer has labelled, and the days from writing to that moment."""
    queue = failed(feedback).select("id", "source", "created_at")
    found = queue.join(first_usable_relabels(relabels).select("id", "resolved_at"), "id")
    return found.select("id", "source", "resolved_at", days_1dp(micros_between(F.col("created_at"), F.col("resolved_at"))).alias("waited_days"))


def audit_model_labels(feedback: DataFrame, relabels: DataFrame) -> DataFrame:
    """How often the model and a reviewer gave the same feedback which labels: ``field``, ``model_label``, ``reviewer_label`` and ``count``."""
    fields = ("sentiment", "category", "urgency")
    reviewed = first_usable_relabels(relabels).select("id", *[F.col(c).alias(f"reviewer_{c}") for c in fields])
    both = labelled(feedback).join(reviewed, "id")
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("model_label"), F.col(f"reviewer_{c}").alias("reviewer_label")) for c in fields])
    return both.select(F.inline(pairs)).groupBy("field", "model_label", "reviewer_label").agg(F.count("*").alias("count"))


def outdated_feedback_texts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored feedback whose newest delivery has another text: ``id``, where that delivery stands, and its cleaned text.

    Texts are compared by digest, so that only short rows are shuffled; then the
    texts that have changed are fetched from the deliveries.
    """
    digest = lambda text: F.sha2(text, 256)
    rows = incoming.select(parse_feedback_id("id").alias("id"), "file_name", "row_no", "landed_at", digest(clean_text("text")).alias("digest"))
    place = F.struct("landed_at", "file_name", "row_no")
    newest = rows.where("id is not null").groupBy("id").agg(F.max(F.struct("landed_at", "file_name", "row_no", "digest")).alias("last"))
    known = stored.select("id", digest(F.col("text")).alias("stored_digest"))
    changed = newest.join(known, "id").where("last.digest <> stored_digest").select("id", "last.file_name", "last.row_no", "last.landed_at")
    # With more changes than fit, the join shuffles the deliveries once.
    few = changed.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    texts = incoming.select("file_name", "row_no", "text").join(F.broadcast(changed) if few else changed, ["file_name", "row_no"])
    # A file that landed twice has each of its rows twice.
    return texts.select("id", "file_name", "row_no", "landed_at", clean_text("text").alias("text")).dropDuplicates(["id"])


def refresh_outdated_feedback(
    spark: SparkSession, store: FeedbackStore, incoming: DataFrame, labeller: Labeller, clock: dt.datetime | None = None
) -> Corrected:
    """Take the text of the newest delivery over into stored rows, and label those rows anew.

    The labeller sees changed rows only, with ``landed_at``, the moment their new
    text arrived. Rows without a valid reply lose their old labels, which were
    about another text, and go to the review queue.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    outdated = outdated_feedback_texts(incoming, store.read(spark)).select("id", "text", "landed_at")
    counted = Observation("refreshed")
    renewed = label_records(outdated, labeller, clock).drop("landed_at").observe(
        counted, F.count_if(F.col("processing_failed") == 0).alias("labelled"), F.count_if(F.col("processing_failed") == 1).alias("failed")
    )
    store.update(renewed)
    return Corrected(counted.get["labelled"], counted.get["failed"])


def later_replies_labeller(replies: DataFrame) -> Labeller:
    """Labels from a log of model calls, of those made since the text of a row arrived (``landed_at``)."""

    def label(rows: DataFrame) -> DataFrame:
        since = rows.select(F.col("id").alias("feedback_id"), "landed_at")
        later = replies.join(since, "feedback_id").where("requested_at >= landed_at").drop("landed_at")
        found = first_valid_reply(later).where("processing_failed = 0")
        return found.select(F.col("feedback_id").alias("id"), *LABEL_COLUMNS)

    return label


# ---------------------------------------------------------------- jobs over a deployment folder


def review_queue_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_queue_resolution(read_feedback(spark, tables_dir), read_relabels(spark, tables_dir))


def outdated_feedback_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outdated_feedback_texts(read_incoming(spark, tables_dir), read_feedback(spark, tables_dir))
