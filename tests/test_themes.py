"""Issue summaries fall into recurring problems."""

import datetime as dt

from voclens.plans.themes import issue_themes, summary_themes
from voclens.schema import FEEDBACK_SCHEMA
from voclens.sources.tables import read_feedback


def feedback(spark, summaries, failed=0):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, "web", "", at + dt.timedelta(days=i), "negative", "bug", s, "high" if i % 2 else "low", at, failed) for i, s in enumerate(summaries)]
    return spark.createDataFrame(rows, FEEDBACK_SCHEMA)


def test_wordings_of_one_problem_meet(spark):
    summaries = [
        "Export fails silently", "export fails silently", "Export fails silently v3.1.2", "Today: export fails silently!", "Export fails silently #881 grey coupon",
        "Login times out", "Login times out.", "login times out on tablet", "Map is great", "", None, "42", "Crash", "crash",
    ]
    found = {r["theme"]: r for r in issue_themes(feedback(spark, summaries)).collect()}
    assert {theme: (r["issues"], r["wordings"]) for theme, r in found.items()} == {
        "export fails silently": (5, 3), "login times out": (3, 2), "map is great": (1, 1), "": (3, 1), "crash": (2, 1),
    }
    export = found["export fails silently"]
    assert (export["high_urgency"], export["first_at"].day, export["last_at"].day) == (2, 1, 5)


def test_the_more_frequent_problem_names_the_theme(spark):
    summaries = ["app is slow"] * 5 + ["app is slow today"] * 3 + ["the app is slow today again"]
    assert {(r["theme"], r["issues"]) for r in issue_themes(feedback(spark, summaries)).collect()} == {("app is slow", 9)}


def test_failed_rows_have_no_theme(spark):
    assert issue_themes(feedback(spark, ["Login times out"], failed=1)).collect() == []


def test_every_labelled_issue_counts_once(spark, odd):
    table = read_feedback(spark, odd)
    themes = issue_themes(table).collect()
    assert sum(r["issues"] for r in themes) == table.where("processing_failed = 0").count()
    assert len({r["theme"] for r in themes}) == len(themes)
    # A theme that names others belongs to itself.
    theme_of = {" ".join(r["words"]): r["theme"] for r in summary_themes(table).collect()}
    assert all(theme_of[t] == t for t in theme_of.values())
