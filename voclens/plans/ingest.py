"""Idempotent ingest of landed export files into the stored feedback table.

Files are treated one at a time in (landed_at, file_name) order against the
table as it stands after the files before them:

1. a file with any invalid id is rejected (``bad_id``), as is one whose header
   lacks a column (``missing_column``);
2. otherwise each id keeps its lowest row_no, and ids already stored
   (failed ones included) are skipped;
3. if a remaining row's creation time is invalid the file is rejected
   (``bad_created_at``);
4. the remaining rows are labelled and appended; labelling failures are
   stored flagged for review.

The sequential rule is computed set-wise, not by looping over files. Only
step 3 depends on earlier files, and only for the few files holding an
invalid time: such a row blocks its file unless an earlier *loaded* file
carries the same id. Spark finds the ids whose answer is open; what reaches
the driver is each distinct list of such files that share an id, which is
resolved in file order. Every row-level step is a distributed
join or aggregate.

What happens to a file and an id is decided on keys and flags alone. Texts move
once, when each id to append gets its row, since they are most of the data.

Candidate keys are staged to the store's staging folder before anything is
appended, so later steps never re-read a table they are changing, and model
calls run exactly once, in the write of the labelled rows. A ledger of
treated files makes a restarted run skip finished files, and the anti-join
against the table makes a repeated append add nothing.
"""

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from voclens.functions.exact import ntz
from voclens.operators.joins import without_known_keys
from voclens.plans.incoming import typed, typed_copies
from voclens.plans.replies import first_valid_reply
from voclens.schema import FEEDBACK_COLUMNS, LABEL_COLUMNS
from voclens.sources.landing import NO_COLUMN
from voclens.sources.store import LOG_SCHEMA, FeedbackStore, read_or_empty

# A labeller takes the rows to append (id, text, ...) and returns one row per
# id it could label: id and the four label columns (NULL labels = failed).
Labeller = Callable[[DataFrame], DataFrame]


def reply_log_labeller(replies: DataFrame, first_attempt: int = 1) -> Labeller:
    """Labels from a log of model calls: the first valid reply per id, of three attempts from ``first_attempt`` on."""

    def label(rows: DataFrame) -> DataFrame:
        wanted = rows.select(F.col("id").alias("feedback_id"))
        outcomes = first_valid_reply(replies.join(wanted, "feedback_id", "left_semi"), first_attempt=first_attempt)
        labelled_ok = outcomes.where(F.col("processing_failed") == 0)
        return labelled_ok.select(F.col("feedback_id").alias("id"), *LABEL_COLUMNS)

    return label


def label_records(rows: DataFrame, labeller: Labeller, clock: dt.datetime) -> DataFrame:
    """Add the four labels, ``processed_at`` and ``processing_failed`` to rows with an id and a text."""
    labelled = rows.join(labeller(rows), "id", "left")
    ok = F.col("sentiment").isNotNull()
    return labelled.select(
        *rows.columns,
        *[F.when(ok, F.col(c)).alias(c) for c in LABEL_COLUMNS],
        F.when(ok, ntz(clock)).alias("processed_at"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("processing_failed"),
    )


# Rows per file written to the stored table by one run.
ROWS_PER_FILE = 500_000


@dataclass
class IngestResult:
    run_id: str
    processed: int
    failed: int
    files: DataFrame
    appended: DataFrame


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}landed_at").alias("l"), F.col(f"{prefix}file_name").alias("f"))


def _resolve_blocked(candidates: DataFrame) -> dict[str, int]:
    """Files that an invalid creation time keeps out, each with its number of such rows.

    An id that an earlier loaded file brings is skipped, so its time does not
    matter. Whether a file with an invalid time loads can thus depend on other
    such files before it, and only that is decided in file order.
    """
    rows = candidates.select("id", "file_name", _order_key().alias("at"), (~F.col("created_at_valid")).alias("bad"))
    blocked = rows.where("bad").select("file_name").distinct()
    sure = rows.join(blocked, "file_name", "left_anti").groupBy("id").agg(F.min("at").alias("sure_at"))
    # Ids with an invalid time in a file that no surely loaded file precedes: the files that hold them, in order.
    unsure = rows.join(blocked, "file_name", "left_semi").join(sure, "id", "left").where("sure_at is null or at < sure_at")
    holders = unsure.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("at", "bad"))).alias("files"), F.max("bad").alias("any_bad"))
    chains = [r["files"] for r in holders.where("any_bad").select("files").distinct().collect()]
    files: dict[tuple, list[tuple[int, bool]]] = {}
    for number, chain in enumerate(chains):
        for holder in chain:
            files.setdefault(tuple(holder["at"]), []).append((number, holder["bad"]))
    brought: set[int] = set()
    rejected = []
    for at in sorted(files):
        if all(number in brought for number, bad in files[at] if bad):
            brought.update(number for number, _ in files[at])
        else:
            rejected.append(at[1])
    if not rejected:
        return {}
    out = candidates.sparkSession.createDataFrame([(name,) for name in rejected], "file_name string")
    loaded = rows.join(out, "file_name", "left_anti").groupBy("id").agg(F.min("at").alias("loaded_at"))
    still_bad = rows.where("bad").join(out, "file_name", "left_semi").join(loaded, "id", "left").where("loaded_at is null or at < loaded_at")
    return {r["file_name"]: r["count"] for r in still_bad.groupBy("file_name").count().collect()}


def ingest(
    spark: SparkSession,
    incoming: DataFrame,
    store: FeedbackStore,
    labeller: Labeller,
    clock: dt.datetime | None = None,
    max_files: int | None = None,
) -> IngestResult:
    """Load landed export rows into ``store`` and report what happened.

    ``incoming`` has the columns of landed export rows (all text, plus
    file_name, row_no, landed_at). Files already in the store's ledger are
    skipped. ``max_files`` bounds the run to the first untreated files in
    landing order; a later run continues with the rest. ``clock`` is the
    processing time stamped on labelled rows (one UTC instant per run).
    """
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = uuid.uuid4().hex
    store.ensure(spark)
    finish_stopped_runs(spark, store)

    untreated = without_treated_files(incoming, store.read_log(spark))
    if max_files is not None:
        chosen = _landing_order(untreated).orderBy("landed_at", "file_name").limit(max_files).select("file_name")
        untreated = untreated.join(F.broadcast(chosen), "file_name", "left_semi")
    # Landed rows are parsed once and staged; every later step reads the copy.
    rows_path = store.staging_path(run_id, "rows")
    typed_copies(untreated).write.option("compression", "zstd").parquet(rows_path)
    result = _load(spark, spark.read.parquet(rows_path), store, labeller, clock, run_id)
    store.discard_staged(spark, run_id, "rows")
    return result


def without_treated_files(incoming: DataFrame, log: DataFrame) -> DataFrame:
    """Landed rows of the files that the ledger does not name."""
    return incoming.join(F.broadcast(log.select("file_name")), "file_name", "left_anti")


def _landing_order(incoming: DataFrame) -> DataFrame:
    """One row for each file: ``file_name`` and ``landed_at``."""
    return incoming.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))


def _load(spark: SparkSession, rows: DataFrame, store: FeedbackStore, labeller: Labeller, clock: dt.datetime, run_id: str) -> IngestResult:
    """Treat the files of ``rows``, which are staged and come from ``typed_copies``, as one run."""
    lacks_column = F.coalesce(F.startswith("raw_id", F.lit(NO_COLUMN)), F.lit(False))
    # A file that landed twice has each of its rows twice.
    each = rows.groupBy("file_name", "row_no").agg(
        F.min("landed_at").alias("landed_at"), F.bool_and("id_valid").alias("id_valid"), F.bool_or(lacks_column).alias("lacks_column")
    )
    files = each.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.col("id_valid")).alias("bad_id_rows"),
        F.bool_or("lacks_column").alias("lacks_column"),
    )
    files_path = store.staging_path(run_id, "files")
    files.coalesce(1).write.parquet(files_path)
    files = spark.read.parquet(files_path)

    # Step 2: per file and id the lowest row_no, without ids already stored.
    clean_files = files.where(F.col("bad_id_rows") == 0).select("file_name")
    clean_rows = rows.where(F.col("id_valid")).join(F.broadcast(clean_files), "file_name", "left_semi")
    per_file = clean_rows.groupBy("file_name", "id").agg(
        F.min("landed_at").alias("landed_at"), F.min_by("created_at_valid", "row_no").alias("created_at_valid")
    )
    candidates_path = store.staging_path(run_id, "candidates")
    without_known_keys(per_file, store.read(spark), "id").write.option("compression", "zstd").parquet(candidates_path)
    candidates = spark.read.parquet(candidates_path)

    # Step 3: files blocked by invalid creation times.
    rejected_dates = _resolve_blocked(candidates)

    # Step 4: each remaining id is appended by the first loaded file holding it.
    loaded_rows = clean_rows.where(~F.col("file_name").isin(*rejected_dates)) if rejected_dates else clean_rows
    first = loaded_rows.groupBy("id").agg(
        F.min_by(F.struct("file_name", "source", "text", "created_at"), F.struct("landed_at", "file_name", "row_no")).alias("r")
    ).join(candidates.select("id").distinct(), "id", "left_semi")
    records = label_records(first.select("id", "r.*"), labeller, clock)
    counters = Observation(f"ingest_{run_id}")
    observed = records.observe(
        counters,
        F.count_if(F.col("processing_failed") == 0).alias("processed"),
        F.count_if(F.col("processing_failed") == 1).alias("failed"),
    )
    appended_path = store.staging_path(run_id, "appended")
    observed.write.option("compression", "zstd").parquet(appended_path)
    metrics = counters.get
    appended = spark.read.parquet(appended_path)
    # Ledger: one row per file treated by this run.
    per_file_counts = appended.groupBy("file_name").agg(
        F.count_if(F.col("processing_failed") == 0).alias("processed"),
        F.count_if(F.col("processing_failed") == 1).alias("failed"),
    )
    date_rejects = spark.createDataFrame(
        [(n, c) for n, c in rejected_dates.items()], "file_name string, date_bad_rows long"
    )
    zero = F.lit(0).cast("long")
    ledger = (
        files.join(per_file_counts, "file_name", "left")
        .join(date_rejects, "file_name", "left")
        .select(
            "file_name",
            "landed_at",
            F.when((F.col("bad_id_rows") > 0) | F.col("date_bad_rows").isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("loaded"))
            .alias("status"),
            F.when(F.col("lacks_column"), F.lit("missing_column"))
            .when(F.col("bad_id_rows") > 0, F.lit("bad_id"))
            .when(F.col("date_bad_rows").isNotNull(), F.lit("bad_created_at"))
            .alias("reason"),
            "row_count",
            F.coalesce(F.col("processed"), zero).alias("processed"),
            F.coalesce(F.col("failed"), zero).alias("failed"),
            F.col("bad_id_rows"),
            F.col("date_bad_rows"),
        )
        .select(
            "*",
            F.when(F.col("status") == "loaded", F.col("row_count") - F.col("processed") - F.col("failed"))
            .otherwise(zero)
            .alias("skipped"),
            F.when(F.col("reason").isin("bad_id", "missing_column"), F.col("bad_id_rows"))
            .when(F.col("reason") == "bad_created_at", F.col("date_bad_rows"))
            .otherwise(zero)
            .alias("bad_rows"),
            F.lit(run_id).alias("run_id"),
        )
    )
    # The ledger is staged before the table changes: from here on a stopped run
    # is finished by the next one, not repeated.
    ledger_path = store.staging_path(run_id, "ledger")
    ledger.coalesce(1).write.parquet(ledger_path)
    n_rows = int(metrics.get("processed", 0)) + int(metrics.get("failed", 0))
    append_in_few_files(store, appended, n_rows)
    store.append_log(spark.read.parquet(ledger_path))
    store.discard_staged(spark, run_id, "files", "candidates", "ledger")
    treated = store.read_log(spark).where(F.col("run_id") == run_id)
    return IngestResult(
        run_id=run_id,
        processed=int(metrics.get("processed", 0)),
        failed=int(metrics.get("failed", 0)),
        files=treated,
        appended=appended.select(*FEEDBACK_COLUMNS),
    )


def append_in_few_files(store: FeedbackStore, rows: DataFrame, n_rows: int) -> None:
    """Append about one file per ROWS_PER_FILE rows, so that the table does not fill up with small files over many runs."""
    if n_rows:
        store.append(rows.select(*FEEDBACK_COLUMNS).coalesce(max(1, -(-n_rows // ROWS_PER_FILE))))


def ingest_in_runs(
    spark: SparkSession, incoming: DataFrame, store: FeedbackStore, labeller: Labeller, files_per_run: int, clock: dt.datetime | None = None
) -> DataFrame:
    """Load a large landing in successive runs of at most ``files_per_run`` files, and count what each run did.

    Each run starts from the table that the run before left, so a stop costs one
    run at most. Landed rows are parsed once, before the first run, and lie apart
    by run. One row per run: ``run``, ``files``, ``rejected``, ``processed``,
    ``failed`` and ``skipped``.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    landing_id = uuid.uuid4().hex
    store.ensure(spark)
    finish_stopped_runs(spark, store)
    untreated = without_treated_files(incoming, store.read_log(spark))
    # One row for each file, so one task can number them.
    number = F.row_number().over(Window.orderBy("landed_at", "file_name"))
    order_path, rows_path = store.staging_path(landing_id, "order"), store.staging_path(landing_id, "rows")
    _landing_order(untreated).select("file_name", F.ceil(number / files_per_run).alias("run")).write.parquet(order_path)
    order = spark.read.parquet(order_path)
    rows = typed_copies(untreated)
    rows.join(F.broadcast(order), "file_name").write.option("compression", "zstd").partitionBy("run").parquet(rows_path)
    runs = []
    for run in range(1, (order.agg(F.max("run")).first()[0] or 0) + 1):
        some = spark.read.schema(rows.schema).parquet(f"{rows_path}/run={run}")
        treated = _load(spark, some, store, labeller, clock, uuid.uuid4().hex).files
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("processed", "failed", "skipped")]
        found = treated.agg(F.count("*").alias("files"), F.count_if(F.col("status") == "rejected").alias("rejected"), *sums).first()
        runs.append((run, *found))
    store.discard_staged(spark, landing_id, "order", "rows")
    return spark.createDataFrame(runs, "run long, files long, rejected long, processed long, failed long, skipped long")


def load_good_rows(
    spark: SparkSession, rows: DataFrame, store: FeedbackStore, labeller: Labeller, clock: dt.datetime | None = None, run: str = "rows"
) -> tuple[DataFrame, DataFrame]:
    """Load landed rows one by one instead of file by file, so that a bad row keeps no other out.

    Of each id not stored yet, the first row in landing order with a valid
    creation time is labelled and appended. Returns the appended rows, with
    ``file_name``, and the rows set aside with the reason: ``bad_id``, or
    ``bad_created_at`` where nothing had stored the id by then. What the run
    stages lies in a folder whose name starts with ``run``.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = f"{run}-{uuid.uuid4().hex}"
    store.ensure(spark)
    typed(rows).write.parquet(store.staging_path(run_id, "rows"))
    given = spark.read.parquet(store.staging_path(run_id, "rows"))
    stored = store.read(spark)
    fresh = without_known_keys(given.where("id_valid"), stored)
    at = F.struct("landed_at", "file_name", "row_no")
    first = fresh.where("created_at_valid").groupBy("id").agg(F.min_by(F.struct("file_name", "source", "text", "created_at", at.alias("at")), at).alias("r"))
    label_records(first.select("id", "r.*"), labeller, clock).write.parquet(store.staging_path(run_id, "appended"))
    appended = spark.read.parquet(store.staging_path(run_id, "appended"))
    too_early = fresh.where("not created_at_valid").join(appended.select("id", F.col("at").alias("first_at")), "id", "left")
    bad_times = too_early.where(F.col("first_at").isNull() | (at < F.col("first_at")))
    kept = ["file_name", "row_no", "raw_id", "raw_created_at"]
    aside = given.where("not id_valid").select(*kept, F.lit("bad_id").alias("reason")).unionByName(
        bad_times.select(*kept, F.lit("bad_created_at").alias("reason"))
    )
    aside.write.parquet(store.staging_path(run_id, "set_aside"))
    append_in_few_files(store, appended, appended.count())
    store.discard_staged(spark, run_id, "rows")
    return appended.drop("at"), spark.read.parquet(store.staging_path(run_id, "set_aside"))


def recover_rejected_files(
    spark: SparkSession, incoming: DataFrame, store: FeedbackStore, labeller: Labeller, clock: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the good rows of files that the ingest rejected; what is returned is described at ``load_good_rows``."""
    rejected = store.read_log(spark).where("status = 'rejected'").select("file_name")
    return load_good_rows(spark, incoming.join(rejected, "file_name", "left_semi"), store, labeller, clock)


def finish_stopped_runs(spark: SparkSession, store: FeedbackStore) -> None:
    """Complete runs that stopped after deciding what to store: append the rows that are missing, then their ledger."""
    decided = read_or_empty(spark, store.staging_path("*", "ledger"), LOG_SCHEMA)
    open_runs = decided.join(store.read_log(spark).select("run_id"), "run_id", "left_anti").select("run_id").distinct()
    for run_id in sorted(r["run_id"] for r in open_runs.collect()):
        rows = spark.read.parquet(store.staging_path(run_id, "appended"))
        store.append(without_known_keys(rows, store.read(spark)))
        store.append_log(spark.read.parquet(store.staging_path(run_id, "ledger")))


def run_counts(files: DataFrame) -> DataFrame:
    """Per treated file: status and how many rows were labelled, failed or skipped."""
    return files.select("file_name", "landed_at", "status", "row_count", "processed", "failed", "skipped")


def rejected_files(files: DataFrame) -> DataFrame:
    """Treated files that were rejected, with the reason and offending rows."""
    return files.where(F.col("status") == "rejected").select("file_name", "landed_at", "reason", "bad_rows")


def totals(result: IngestResult) -> DataFrame:
    """The two counters of a run, as a one-row DataFrame."""
    return result.files.agg(
        F.coalesce(F.sum("processed"), F.lit(0)).cast("long").alias("processed"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"),
    )


def seed_if_empty(
    spark: SparkSession, store: FeedbackStore, incoming: DataFrame, labeller: Labeller, clock: dt.datetime | None = None
) -> DataFrame:
    """Run the ingest only when the stored table has no rows at all
    (failed rows count as rows). One row: was_empty, rows_added."""
    store.ensure(spark)
    was_empty = store.read(spark).isEmpty()
    added = 0
    if was_empty:
        result = ingest(spark, incoming, store, labeller, clock=clock)
        added = result.processed + result.failed
    return spark.createDataFrame([(was_empty, added)], "was_empty boolean, rows_added long")
