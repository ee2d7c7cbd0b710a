"""Labelling that keeps every reply of the model, so that a run that stopped does not pay for it twice.

The calls lie in a folder on shared storage, in the form of the model-call log.
They are written while the run goes on: each task saves its calls as it ends, and
the tasks that run at the same time have a bounded number of rows together.
"""

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.operators.labelling import BackendFactory, validate_reply_text
from voclens.plans.incoming import PROMPT_HEAD, PROMPT_TAIL
from voclens.plans.ingest import Labeller
from voclens.plans.replies import first_valid_reply
from voclens.schema import LABEL_COLUMNS, MAX_ATTEMPTS, REPLY_SCHEMA
from voclens.sources.store import new_run_folder, read_or_empty

#: Rows whose calls are being made at the same time: about what a stop can cost at most.
ROWS_PER_SAVE = 20_000
#: What a task has written counts when the task ends, also if the job stops later.
SAVED_BY_TASK = ("mapreduce.fileoutputcommitter.algorithm.version", "2")


def read_calls(spark: SparkSession, folder: str) -> DataFrame:
    """All calls saved in ``folder``, none if it is missing."""
    return read_or_empty(spark, folder, REPLY_SCHEMA)


def with_saved_calls(rows: DataFrame, saved: DataFrame) -> DataFrame:
    """``rows`` with the attempts already made for each, as ``_saved``."""
    known = saved.where(F.col("attempt") <= MAX_ATTEMPTS).groupBy("feedback_id", "attempt").agg(F.min_by(F.struct("reply"), "reply_id").alias("call"))
    known = known.groupBy(F.col("feedback_id").alias("id")).agg(F.collect_list(F.struct("attempt", "call.reply")).alias("_saved"))
    return rows.join(known, "id", "left")


def missing_calls(rows: DataFrame, saved: DataFrame | None, backend_factory: BackendFactory, backoff_seconds: float = 1.0, concurrency: int = 4) -> DataFrame:
    """Make the calls that ``rows`` (``id``, ``text``) still need and return these, as rows of the call log.

    A text needs attempts from the first on until one is valid, three at most. A
    saved attempt counts as made, also if it failed. The backend finds the number
    of the attempt in the row, as ``attempt``. Without ``saved``, ``rows`` come
    from ``with_saved_calls``.
    """
    if saved is not None:
        rows = with_saved_calls(rows, saved)
    prompts = rows.withColumn("_prompt", F.concat(F.lit(PROMPT_HEAD), F.col("text"), F.lit(PROMPT_TAIL)))
    columns = [f.name for f in REPLY_SCHEMA.fields]

    def ask(complete, row: dict) -> list[tuple]:
        replies = {call["attempt"]: call["reply"] for call in (row["_saved"] if row["_saved"] is not None else ())}
        made = []
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt not in replies:
                if made and backoff_seconds:
                    time.sleep(backoff_seconds * len(made))
                at, reply, error = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), None, None
                try:
                    reply = complete(row["_prompt"], row | {"attempt": attempt})
                except Exception as e:
                    error = f"call failed: {e}"
                made.append((attempt, row["id"], attempt, at, reply, error))
                replies[attempt] = reply
            if validate_reply_text(replies[attempt])[0] is not None:
                break
        return made

    def run(batches):
        complete = backend_factory()
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                calls = [call for made in pool.map(lambda row: ask(complete, row), batch.to_dict("records")) for call in made]
                yield pd.DataFrame(calls, columns=columns)

    return prompts.mapInPandas(run, REPLY_SCHEMA)


def saving_labeller(backend_factory: BackendFactory, folder: str, rows_per_save: int = ROWS_PER_SAVE, backoff_seconds: float = 1.0, concurrency: int = 4) -> Labeller:
    """An ingest labeller that saves every call in ``folder`` and makes none that is there already."""

    def label(rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        root, tasks = new_run_folder(spark, "to-label"), min(spark.sparkContext.defaultParallelism, rows_per_save)
        rows.write.parquet(f"{root}/rows")
        rows = spark.read.schema(rows.schema).parquet(f"{root}/rows")
        parts = -(-rows.count() // rows_per_save)
        if parts:
            # Rows meet the calls saved before once, and lie apart by job. Jobs double in size: a backend
            # that does not work shows early, and the fixed costs of a job hardly count.
            wanted = rows.select(F.col("id").alias("feedback_id"))
            part = F.pmod(F.xxhash64("id"), F.lit(parts)) + 1
            known = with_saved_calls(rows, read_calls(spark, folder).join(wanted, "feedback_id", "left_semi"))
            known.withColumn("_job", F.length(F.bin(part))).write.partitionBy("_job").parquet(f"{root}/jobs")
            for job in range(1, parts.bit_length() + 1):
                parts_here = min(2**job - 1, parts) - 2 ** (job - 1) + 1
                some = read_or_empty(spark, f"{root}/jobs/_job={job}", known.schema).repartition(parts_here * tasks, "id")
                made = missing_calls(some, None, backend_factory, backoff_seconds, concurrency)
                made.write.mode("append").option(*SAVED_BY_TASK).parquet(folder)
        asked = read_calls(spark, folder).join(rows.select(F.col("id").alias("feedback_id")), "feedback_id", "left_semi")
        return first_valid_reply(asked).where("processing_failed = 0").select(F.col("feedback_id").alias("id"), *LABEL_COLUMNS)

    return label


def calls_needed(calls: DataFrame, resumed_at: dt.datetime) -> DataFrame:
    """What labelling cost before and after a stop: for each ``id``, ``calls_saved`` and ``calls_made``.

    Counts the attempts up to the first valid one, or all three.
    """
    used = first_valid_reply(calls).select("feedback_id", F.coalesce("attempt_used", F.lit(MAX_ATTEMPTS)).alias("used"))
    each = calls.groupBy("feedback_id", "attempt").agg(F.min_by("requested_at", "reply_id").alias("requested_at"))
    needed = each.join(used, "feedback_id").where("attempt <= used")
    before = F.col("requested_at") < F.lit(resumed_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return needed.groupBy(F.col("feedback_id").alias("id")).agg(
        F.count_if(before).cast("int").alias("calls_saved"), F.count_if(~before).cast("int").alias("calls_made")
    )
