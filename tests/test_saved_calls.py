"""A labelling run that stops does not pay twice for the replies it has."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from voclens.operators import saved_calls as S

GOOD = '{"sentiment": "mixed", "category": "bug", "issue_summary": "s", "urgency": "low"}'


class Model:
    """Made up for the test: id 10n + k gets its first valid reply at attempt k + 1, and id 10n + 8 none."""

    def __call__(self):
        def complete(prompt, row):
            if row["id"] % 10 == 8:
                raise ConnectionError("made-up outage")
            return GOOD if row["attempt"] > row["id"] % 10 else "no"

        return complete


def test_no_call_is_repeated_after_a_stop(spark, scratch, monkeypatch):
    ids = [tens + k for tens in range(0, 80, 10) for k in (0, 1, 2, 3, 8)]
    rows = spark.createDataFrame([(i, "t") for i in ids], "id long, text string")
    folder = f"{scratch}/calls"
    parts = []
    ask = S.missing_calls

    def stops_after_two(*args):
        if len(parts) == 2:
            raise RuntimeError("made-up stop")
        parts.append(1)
        return ask(*args)

    labeller = S.saving_labeller(Model(), folder, rows_per_save=10, backoff_seconds=0)
    monkeypatch.setattr(S, "missing_calls", stops_after_two)
    with pytest.raises(RuntimeError):
        labeller(rows)
    saved = S.read_calls(spark, folder).count()
    assert saved > 0
    monkeypatch.setattr(S, "missing_calls", ask)
    labels = {r["id"]: r["urgency"] for r in labeller(rows).collect()}
    assert labels == {i: "low" for i in ids if i % 10 < 3}
    calls = Counter((r["feedback_id"], r["attempt"]) for r in S.read_calls(spark, folder).collect())
    needed = {(i, a) for i in ids for a in range(1, min(i % 10 + 1, 3) + 1)}
    assert calls == Counter(needed)
    labeller(rows)
    assert S.read_calls(spark, folder).count() == len(needed)


def test_saved_calls_are_read_once_and_not_for_each_part(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(i, "t") for i in range(0, 400, 10)], "id long, text string")
    reads = []
    read = S.read_calls
    monkeypatch.setattr(S, "read_calls", lambda *args: reads.append(1) or read(*args))
    labels = S.saving_labeller(Model(), f"{scratch}/calls", rows_per_save=10, backoff_seconds=0)(rows)
    assert labels.count() == 40
    assert len(reads) == 2


class StopsLate:
    """Made up for the test: the reply for id 0 comes late and ends its task, since it is no text."""

    def __call__(self):
        def complete(prompt, row):
            if row["id"] == 0:
                time.sleep(3)
                return 0
            return GOOD

        return complete


def test_ended_tasks_keep_their_calls_when_the_job_stops(spark, scratch):
    rows = spark.createDataFrame([(i, "t") for i in range(40)], "id long, text string")
    with pytest.raises(Exception, match="PythonException|strip"):
        S.saving_labeller(StopsLate(), f"{scratch}/calls", rows_per_save=40, backoff_seconds=0)(rows)
    saved = {r["feedback_id"] for r in S.read_calls(spark, f"{scratch}/calls").collect()}
    assert saved and 0 not in saved


def test_saved_attempts_count_even_if_they_failed(spark, scratch):
    rows = spark.createDataFrame([(2, "t"), (18, "t")], "id long, text string")
    at = F.lit("2025-01-01").cast("timestamp_ntz")
    saved = spark.createDataFrame([(5, 2, 1, None), (6, 18, 2, GOOD)], "reply_id long, feedback_id long, attempt int, reply string")
    saved = saved.select("reply_id", "feedback_id", "attempt", at.alias("requested_at"), "reply", F.lit(None).cast("string").alias("error"))
    made = S.missing_calls(rows, saved, Model(), backoff_seconds=0).collect()
    assert sorted((r["feedback_id"], r["attempt"], r["reply"]) for r in made if r["reply"]) == [(2, 2, "no"), (2, 3, GOOD)]
    assert [(r["attempt"], r["error"]) for r in made if r["feedback_id"] == 18] == [(1, "call failed: made-up outage")]
