"""Words that gain ground from week to week, worked out by hand."""

import datetime as dt

from voclens.plans.rising_words import rising_issue_words
from voclens.schema import FEEDBACK_SCHEMA


def test_rises_against_the_labelled_week_before(spark):
    day = dt.datetime(2025, 1, 6)  # a Monday
    issues = [
        (0, "Login fails"), (0, "login, LOGIN slow"), (6, None),
        # No issue was labelled in the second week.
        (14, "Map fails"), (15, "map: export ÉTÉ"), (20, "login"), (20, "login"),
        (21, "map"), (22, "map"),
    ]
    rows = [(i, "web", "", day + dt.timedelta(days=d), "negative", "bug", s, "low", day, 0) for i, (d, s) in enumerate(issues)]
    rows.append((99, "web", "", day + dt.timedelta(days=8), None, None, None, None, None, 1))
    table = spark.createDataFrame(rows, FEEDBACK_SCHEMA)
    found = [(r["week"].day, r["rank"], r["word"], r["issues"], r["previous_issues"], round(r["rise"], 6)) for r in rising_issue_words(table).orderBy("week", "rank").collect()]
    # fails falls from 1/3 to 1/4, login from 2/3 to 2/4.
    assert found == [(20, 1, "map", 2, 0, 0.5), (20, 2, "export", 1, 0, 0.25), (20, 3, "été", 1, 0, 0.25), (27, 1, "map", 2, 2, 0.5)]
    assert rising_issue_words(table.limit(0)).collect() == []


def test_only_the_best_words_of_a_week(spark):
    day = dt.datetime(2025, 1, 6)
    rows = [(1, "web", "", day, "mixed", "bug", "x", "low", day, 0), (2, "web", "", day + dt.timedelta(days=7), "mixed", "bug", "e d c b a", "low", day, 0)]
    found = rising_issue_words(spark.createDataFrame(rows, FEEDBACK_SCHEMA), words_per_week=3).collect()
    assert sorted((r["rank"], r["word"]) for r in found) == [(1, "a"), (2, "b"), (3, "c")]
