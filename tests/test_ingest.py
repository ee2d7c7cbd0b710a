"""The set-based ingest against a file-by-file simulation of its rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voclens.operators.joins import without_known_keys
from voclens.plans import ingest as G
from voclens.plans.incoming import distinct_rows
from voclens.schema import LABEL_COLUMNS
from voclens.sources.landing import read_export_files, write_export_files
from voclens.sources.store import FeedbackStore
from voclens.sources.tables import read_feedback, read_incoming, read_replies
from tests import brute

CLOCK = dt.datetime(2026, 2, 1, 12, 0, 0)


def _setup(spark, tables_dir, scratch):
    landing = f"{scratch}/landing"
    incoming = distinct_rows(read_incoming(spark, tables_dir))
    names = sorted(r[0] for r in incoming.select("file_name").distinct().collect())
    write_export_files(incoming, landing, {names[-1]: ["created_at", "text", "id", "source"]})
    store = FeedbackStore(f"{scratch}/store")
    store.seed_from(read_feedback(spark, tables_dir))
    labeller = G.reply_log_labeller(read_replies(spark, tables_dir))
    return landing, store, labeller, incoming


def _expected(spark, tables_dir, incoming):
    stored = [r["id"] for r in read_feedback(spark, tables_dir).select("id").collect()]
    outcomes = brute.first_valid(read_replies(spark, tables_dir).collect())
    return brute.ingest_sequential(stored, incoming.collect(), outcomes)


def _check_table(spark, store, tables_dir, appended):
    before = {r["id"]: tuple(r) for r in read_feedback(spark, tables_dir).collect()}
    after = {}
    for r in store.read(spark).collect():
        assert r["id"] not in after, r["id"]
        after[r["id"]] = r
    assert set(after) == set(before) | set(appended)
    for i, r in after.items():
        if i in before:
            assert tuple(r) == before[i]
            continue
        want = appended[i]
        assert (r["source"], r["text"], r["created_at"], r["processing_failed"]) == (
            want["source"], want["text"], want["created_at"], want["processing_failed"])
        labels = (r["sentiment"], r["category"], r["issue_summary"], r["urgency"])
        if want["labels"]:
            assert labels == want["labels"] and r["processed_at"] is not None
        else:
            assert labels == (None,) * 4 and r["processed_at"] is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batch_ingest_matches_sequential_rules(spark, request, which, scratch):
    tables_dir = request.getfixturevalue(which)
    landing, store, labeller, incoming = _setup(spark, tables_dir, scratch)
    appended, ledger = _expected(spark, tables_dir, incoming)
    result = G.ingest(spark, read_export_files(spark, landing), store, labeller, clock=CLOCK)
    _check_table(spark, store, tables_dir, appended)
    got = {r["file_name"]: (r["landed_at"], r["status"], r["reason"], r["row_count"], r["processed"], r["failed"],
                            r["skipped"], r["bad_rows"]) for r in result.files.collect()}
    assert got == ledger
    assert result.processed == sum(v[4] for v in ledger.values())
    assert result.failed == sum(v[5] for v in ledger.values())
    stamped = store.read(spark).where(F.col("processed_at") == F.lit(CLOCK)).count()
    assert stamped == result.processed
    again = G.ingest(spark, read_export_files(spark, landing), store, labeller, clock=CLOCK)
    assert (again.processed, again.failed) == (0, 0)
    assert store.read(spark).count() == len(set(r["id"] for r in read_feedback(spark, tables_dir).collect()) | set(appended))


def test_restart_after_stop_equals_one_run(spark, sf001, scratch):
    landing, store, labeller, incoming = _setup(spark, sf001, scratch)
    appended, ledger = _expected(spark, sf001, incoming)
    first = G.ingest(spark, read_export_files(spark, landing), store, labeller, max_files=len(ledger) // 2)
    kept = {r["id"]: tuple(r) for r in first.appended.collect()}
    G.ingest(spark, read_export_files(spark, landing), store, labeller)
    _check_table(spark, store, sf001, appended)
    now = {r["id"]: tuple(r) for r in store.read(spark).collect()}
    assert all(now[i] == row for i, row in kept.items())


def test_seed_only_when_empty(spark, sf001, scratch):
    landing, store, labeller, incoming = _setup(spark, sf001, scratch)
    out = G.seed_if_empty(spark, store, read_export_files(spark, landing), labeller).first()
    assert (out["was_empty"], out["rows_added"]) == (False, 0)
    empty = FeedbackStore(f"{scratch}/empty-store")
    out = G.seed_if_empty(spark, empty, read_export_files(spark, landing), labeller).first()
    assert out["was_empty"] and out["rows_added"] == empty.read(spark).count() > 0


def test_known_key_filter_equals_anti_join(spark, sf001):
    rows = read_incoming(spark, sf001).selectExpr("try_cast(trim(id) as bigint) as id", "file_name", "row_no")
    rows = rows.where("id is not null")
    stored = read_feedback(spark, sf001)
    found = sorted(tuple(r) for r in without_known_keys(rows, stored, "id").collect())
    plain = sorted(tuple(r) for r in rows.join(stored.select("id"), "id", "left_anti").collect())
    assert found == plain and found


class _FailingLedger(FeedbackStore):
    """A store whose first ledger append fails, as if the job died right after appending rows."""

    failed_once = False

    def append_log(self, rows):
        if not _FailingLedger.failed_once:
            _FailingLedger.failed_once = True
            raise RuntimeError("made-up failure before the ledger write")
        super().append_log(rows)


def test_rerun_after_failures_equals_one_run(spark, sf001, scratch):
    landing, store, labeller, incoming = _setup(spark, sf001, scratch)
    appended, ledger = _expected(spark, sf001, incoming)

    def broken(rows):
        # fails inside the tasks that write the labelled rows
        outage = F.raise_error(F.lit("made-up labelling outage"))
        return rows.select("id", *[outage.cast("string").alias(c) for c in
                                   ("sentiment", "category", "issue_summary", "urgency")])

    with pytest.raises(Exception):
        G.ingest(spark, read_export_files(spark, landing), store, broken)
    assert store.read(spark).count() == read_feedback(spark, sf001).count()

    flaky = _FailingLedger(store.root)
    with pytest.raises(RuntimeError):
        G.ingest(spark, read_export_files(spark, landing), flaky, labeller)
    G.ingest(spark, read_export_files(spark, landing), flaky, labeller)
    _check_table(spark, store, sf001, appended)
    log = store.read_log(spark)
    assert log.count() == log.select("file_name").distinct().count() == len(ledger)


def test_rejected_files_give_their_good_rows(spark, odd, scratch):
    landing, store, labeller, incoming = _setup(spark, odd, scratch)
    given = read_export_files(spark, landing)
    G.ingest(spark, given, store, labeller, clock=CLOCK)
    rejected = {r["file_name"] for r in store.read_log(spark).where("status = 'rejected'").collect()}
    stored = {r["id"] for r in store.read(spark).select("id").collect()}
    outcomes = brute.first_valid(read_replies(spark, odd).collect())
    expected, aside = {}, []
    rows = {(r["landed_at"], r["file_name"], r["row_no"]): r for r in incoming.collect() if r["file_name"] in rejected}
    for (_, name, row_no), r in sorted(rows.items()):
        i, at = brute.parse_id(r["id"]), brute.parse_created_at(r["created_at"])
        if i is None:
            aside.append((name, row_no, "bad_id"))
        elif i not in stored and i not in expected:
            if at is None:
                aside.append((name, row_no, "bad_created_at"))
            else:
                expected[i] = (name, r["source"] or "", brute.clean_text(r["text"]), at, *(outcomes.get(i, (0, None))[1] or (None,) * 4))
    appended, set_aside = G.recover_rejected_files(spark, given, store, labeller, clock=CLOCK)
    columns = ["file_name", "source", "text", "created_at", "sentiment", "category", "issue_summary", "urgency"]
    assert {r["id"]: tuple(r[c] for c in columns) for r in appended.collect()} == expected
    assert expected
    assert sorted((r["file_name"], r["row_no"], r["reason"]) for r in set_aside.collect()) == sorted(aside)
    assert store.read(spark).count() == len(stored) + len(expected)
    again, _ = G.recover_rejected_files(spark, given, store, labeller, clock=CLOCK)
    assert again.count() == 0


def test_runs_of_few_files_add_up_to_one_run(spark, sf001, scratch):
    landing, store, labeller, incoming = _setup(spark, sf001, scratch)
    appended, ledger = _expected(spark, sf001, incoming)
    runs = G.ingest_in_runs(spark, read_export_files(spark, landing), store, labeller, files_per_run=4).collect()
    order = sorted(ledger, key=lambda name: (ledger[name][0], name))
    expected = []
    for start in range(0, len(order), 4):
        part = [ledger[name] for name in order[start : start + 4]]
        expected.append((start // 4 + 1, len(part), sum(x[1] == "rejected" for x in part), *(sum(x[k] for x in part) for k in (4, 5, 6))))
    assert [tuple(r) for r in runs] == expected
    _check_table(spark, store, sf001, appended)


def test_successive_runs_parse_landed_rows_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    # Made-up exports of one row each.
    rows = [(str(i), "email", f"made-up text {i}", "2025-11-30", f"export-{i}.csv", 1, dt.datetime(2025, 12, 1 + i)) for i in range(4)]
    schema = "id string, source string, text string, created_at string, file_name string, row_no long, landed_at timestamp_ntz"
    incoming = spark.createDataFrame(rows, schema).withColumn("text", counted("text"))
    labeller = lambda new: new.select("id", *[F.lit(None).cast("string").alias(c) for c in LABEL_COLUMNS])
    runs = G.ingest_in_runs(spark, incoming, FeedbackStore(f"{scratch}/store"), labeller, files_per_run=1)
    assert [tuple(r) for r in runs.collect()] == [(i, 1, 0, 0, 1, 0) for i in range(1, 5)]
    assert read.value == 4


def test_copies_of_landed_rows_count_once(spark, scratch):
    # A made-up export that landed twice.
    rows = [(str(i % 2), "email", f"made-up text {i}", "2025-11-30", "export.csv", i, dt.datetime(2025, 12, 1)) for i in (1, 2, 3)] * 2
    schema = "id string, source string, text string, created_at string, file_name string, row_no long, landed_at timestamp_ntz"

    def labeller(new):
        return new.select("id", *[F.lit(None).cast("string").alias(c) for c in LABEL_COLUMNS])

    store = FeedbackStore(f"{scratch}/store")
    result = G.ingest(spark, spark.createDataFrame(rows, schema), store, labeller)
    assert result.files.select("row_count", "failed", "skipped").first() == (3, 2, 1)
    assert sorted((r["id"], r["text"]) for r in store.read(spark).collect()) == [(0, "made-up text 2"), (1, "made-up text 1")]
