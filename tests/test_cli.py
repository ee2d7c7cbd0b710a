"""The command line runs reports and the ingest."""

import json
import os

from voclens import cli
from voclens.plans.incoming import distinct_rows
from voclens.sources.landing import write_export_files
from voclens.sources.tables import read_incoming


def test_report_prints_rows(spark, sf001, capsys):
    assert cli.main(["report", "feedback_summary", "--tables", sf001]) == 0
    line = capsys.readouterr().out.strip().splitlines()[-1]
    assert set(json.loads(line)) == {"total_reviews", "positive", "negative", "neutral", "mixed",
                                     "high_urgency_count", "top_category"}


def test_ingest_then_again_adds_nothing(spark, sf001, scratch, capsys):
    landing = os.path.join(scratch, "landing")
    write_export_files(distinct_rows(read_incoming(spark, sf001)), landing)
    args = ["ingest", "--landing", landing, "--store", os.path.join(scratch, "store"), "--replies", sf001]
    assert cli.main(args) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first["processed"] + first["failed"] > 0
    assert cli.main(args) == 0
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (second["processed"], second["failed"]) == (0, 0)


def test_report_options(spark, sf001, capsys):
    assert cli.main(["report", "issues", "--tables", sf001, "--urgency", "high", "--category", "bug"]) == 0
    rows = [json.loads(line) for line in capsys.readouterr().out.strip().splitlines()]
    assert rows and {(r["urgency"], r["category"]) for r in rows} == {("high", "bug")}
    means = []
    for day in ("2026-02-01", "2026-02-11"):
        assert cli.main(["report", "mean_high_urgency_age", "--tables", sf001, "--as-of", day]) == 0
        means.append(json.loads(capsys.readouterr().out.strip().splitlines()[-1]))
    assert means[0] != means[1]


def test_refresh_loads_files_and_writes_reports(spark, scratch, sf001, capsys):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w") as file:
        file.write("id,source,text,created_at\n-5,web,hello,2025-01-01\n")
    args = ["refresh", "--landing", landing, "--store", f"{scratch}/store", "--replies", sf001, "--out", f"{scratch}/out", "--urgency", "high"]
    assert cli.main(args) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts == {"summary": 1, "issues": 0, "failed": 1, "top-category-by-week": 0, "sentiment-trend": 0, "stale-urgent-issues": 0}
    assert spark.read.text(f"{scratch}/out/failed").count() == 1


def test_length_of_the_look_back(spark, sf001, capsys):
    totals = []
    for days in ("1", "3650"):
        assert cli.main(["report", "feedback_summary_lookback", "--tables", sf001, "--as-of", "2026-01-01", "--days", days]) == 0
        totals.append(json.loads(capsys.readouterr().out.strip().splitlines()[-1])["total_reviews"])
    assert totals[0] < totals[1]
