"""Reading landed CSV export files by each file's own header."""

import datetime as dt
import os
import time

import pytest

from pyspark.sql import functions as F

from voclens.plans import ingest as G
from voclens.schema import LABEL_COLUMNS
from voclens.sources.landing import read_export_files, write_export_files
from voclens.sources.store import FeedbackStore


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _rows(df):
    return sorted((tuple(r) for r in df.select("file_name", "row_no", "id", "source", "text", "created_at").collect()),
                  key=repr)


def test_columns_match_by_each_files_header(spark, scratch):
    # made-up export files for the test
    _write(scratch, "a.csv", 'id,source,text,created_at\n1,app_store,"hello, world",2025-03-04\n')
    _write(scratch, "b.csv", 'created_at,text,extra,id,source\n2025-03-05T10:00:00Z,"two\nlines",x,2,web\n')
    got = _rows(read_export_files(spark, scratch))
    assert got == [
        ("a.csv", 1, "1", "app_store", "hello, world", "2025-03-04"),
        ("b.csv", 1, "2", "web", "two\nlines", "2025-03-05T10:00:00Z"),
    ]


def test_quotes_newlines_backslashes_and_empty_fields(spark, scratch):
    body = (
        "id,source,text,created_at\n"
        '7,,"He said ""no"", then\r\nleft \\",2025-01-01 00:00\n'
        '8,app,"  padded  ",\n'
        "9,app,,2025-01-02\n"
    )
    _write(scratch, "c.csv", body)
    got = _rows(read_export_files(spark, scratch))
    assert got == [
        ("c.csv", 1, "7", None, 'He said "no", then\r\nleft \\', "2025-01-01 00:00"),
        ("c.csv", 2, "8", "app", "  padded  ", None),
        ("c.csv", 3, "9", "app", None, "2025-01-02"),
    ]


def test_crlf_files_read_the_same_rows(spark, scratch):
    # Spark's parser turns a CRLF inside quotes into LF when the file's own
    # line ends are CRLF; the cleaned text, which is what gets stored, is equal.
    _write(scratch, "d.csv", 'id,source,text,created_at\r\n1,a,"x\r\ny",2025-01-01\r\n2,b,z,2025-01-02\r\n')
    got = _rows(read_export_files(spark, scratch))
    assert got == [("d.csv", 1, "1", "a", "x\ny", "2025-01-01"), ("d.csv", 2, "2", "b", "z", "2025-01-02")]


def test_header_only_file_has_no_rows(spark, scratch):
    _write(scratch, "empty.csv", "id,source,text,created_at\n")
    assert read_export_files(spark, scratch).count() == 0


def test_landing_time_is_the_file_time(spark, scratch):
    path = _write(scratch, "t.csv", "id,source,text,created_at\n1,a,b,2025-01-01\n")
    when = dt.datetime(2025, 6, 1, 12, 0, 0)
    stamp = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))
    assert read_export_files(spark, scratch).first()["landed_at"] == when


def _no_labels(rows):
    return rows.select("id").where("false").selectExpr(
        "id", "cast(null as string) sentiment", "cast(null as string) category",
        "cast(null as string) issue_summary", "cast(null as string) urgency")


def test_ingest_rules_on_small_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    files = [
        ("f1.csv", "id,source,text,created_at\n 7 ,a,first,2025-01-01\n7,a,second,2025-01-02\n8,a,x,2025-01-01\n"),
        ("f2.csv", "id,source,text,created_at\n9,b,y,04/03/2025\n10,b,z,2025-01-01\n"),
        ("f3.csv", "id,source,text,created_at\n7,c,known id with a bad date,2025-3-4\n11,c,w,2025-01-05\n"),
        ("f4.csv", "id,source,text,created_at\n12.0,d,bad id,2025-01-01\n13,d,v,2025-01-01\n"),
    ]
    for i, (name, body) in enumerate(files):
        path = _write(landing, name, body)
        stamp = dt.datetime(2025, 2, 1 + i, tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))
    store = FeedbackStore(os.path.join(scratch, "store"))
    result = G.ingest(spark, read_export_files(spark, landing), store, _no_labels)
    table = {r.id: r for r in store.read(spark).collect()}
    assert sorted(table) == [7, 8, 11]
    assert table[7].text == "first" and table[7].processing_failed == 1
    status = {r.file_name: (r.status, r.reason, r.processed, r.failed, r.skipped, r.bad_rows)
              for r in result.files.collect()}
    assert status == {
        "f1.csv": ("loaded", None, 0, 2, 1, 0),
        "f2.csv": ("rejected", "bad_created_at", 0, 0, 0, 1),
        "f3.csv": ("loaded", None, 0, 1, 1, 0),
        "f4.csv": ("rejected", "bad_id", 0, 0, 0, 1),
    }
    again = G.ingest(spark, read_export_files(spark, landing), store, _no_labels)
    assert (again.processed, again.failed, again.files.count()) == (0, 0, 0)


def test_wide_headers_are_read_whole(spark, scratch):
    extra = [f"x{i}" for i in range(17)]
    _write(scratch, "a.csv", ",".join([*extra, "text", "id", "created_at", "source"]) + "\n" + ",".join(["-"] * 17 + ["hello", "5", "2025-01-01", "s"]) + "\n")
    _write(scratch, "b.csv", "id,source,text,created_at\n6,s,short,2025-01-01\n")
    rows = {r["id"]: r["text"] for r in read_export_files(spark, scratch).collect()}
    assert rows == {"5": "hello", "6": "short"}


def test_file_without_a_column_is_set_aside(spark, scratch):
    _write(f"{scratch}/landing", "a.csv", "id,source,created_at\n5,s,2025-01-01\n6,s,2025-01-01\n")
    _write(f"{scratch}/landing", "b.csv", "id,source,text,created_at\n7,s,t,2025-01-01\n")
    _write(f"{scratch}/landing", "c.csv", "source,text\ns,t\n")
    store = FeedbackStore(f"{scratch}/store")
    result = G.ingest(spark, read_export_files(spark, f"{scratch}/landing"), store, _no_labels)
    assert [r["id"] for r in store.read(spark).collect()] == [7]
    status = {r["file_name"]: (r["status"], r["reason"], r["bad_rows"]) for r in result.files.collect()}
    assert status == {"a.csv": ("rejected", "missing_column", 2), "b.csv": ("loaded", None, 0), "c.csv": ("rejected", "missing_column", 1)}
    told = {r["file_name"]: r["id"] for r in read_export_files(spark, f"{scratch}/landing").collect()}
    assert told["a.csv"] == "file without column text"
    assert told["c.csv"] == "file without column id, created_at"


def test_files_of_one_name_do_not_mix(spark, scratch):
    for folder in "ab":
        _write(f"{scratch}/{folder}", "x.csv", "id,source,text,created_at\n1,s,t,2025-01-01\n")
    with pytest.raises(Exception, match="another landed file has the same name.*x.csv"):
        read_export_files(spark, [f"{scratch}/a", f"{scratch}/b"]).collect()


def test_stop_between_rows_and_ledger(spark, scratch):
    """File r is rejected for a bad date; a later file brings the same id. A stop must not turn r into a good file."""
    asked = []

    def labeller(rows):
        asked.extend(r["id"] for r in rows.select("id").collect())
        return rows.select("id", *[F.lit(None).cast("string").alias(c) for c in LABEL_COLUMNS])

    class Stopping(FeedbackStore):
        def append_log(self, rows):
            raise OSError("stopped")

    for age, (name, text) in zip((2, 1), (("r.csv", "9,s,t,nonsense\n10,s,t,2025-01-01\n"), ("l.csv", "9,s,t,2025-01-01\n")), strict=True):
        path = _write(f"{scratch}/landing", name, "id,source,text,created_at\n" + text)
        os.utime(path, (time.time() - age * 86400,) * 2)
    root = f"{scratch}/store"
    with pytest.raises(OSError):
        G.ingest(spark, read_export_files(spark, f"{scratch}/landing"), Stopping(root), labeller)
    store = FeedbackStore(root)
    G.ingest(spark, read_export_files(spark, f"{scratch}/landing"), store, labeller)
    assert [r["id"] for r in store.read(spark).collect()] == [9] and asked == [9]
    assert {r["file_name"]: r["status"] for r in store.read_log(spark).collect()} == {"r.csv": "rejected", "l.csv": "loaded"}


def test_reading_exports_moves_no_texts(spark, scratch):
    # A made-up export.
    rows = [("1", "email", "made-up text", "2025-11-30", "export.csv", 1, dt.datetime(2025, 12, 1))]
    schema = "id string, source string, text string, created_at string, file_name string, row_no long, landed_at timestamp_ntz"
    write_export_files(spark.createDataFrame(rows, schema), f"{scratch}/landing")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_export_files(spark, f"{scratch}/landing")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
