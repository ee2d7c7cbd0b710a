"""The model-calling operator with a scripted backend."""

import json

from pyspark.sql import functions as F

from voclens.operators.labelling import label_with_model, model_labeller

SENT = ["positive", "negative", "neutral", "mixed"]
CAT = ["bug", "feature_request", "praise", "support_experience", "billing", "other"]
URG = ["low", "medium", "high"]


def _valid(i):
    return json.dumps({"sentiment": SENT[i % 4], "category": CAT[i % 6], "issue_summary": f"summary {i}",
                       "urgency": URG[i % 5 % 3]})


def _script(i, attempt):
    """Made-up model behaviour per id: the reply for each attempt, or an exception."""
    kind = i % 11
    if kind <= 5:
        return _valid(i)
    if kind == 6:
        return "```json\n" + _valid(i) + "\n```"
    if kind == 7:
        return [_valid(i)[:20], _valid(i)][attempt - 1]
    if kind == 8:
        return [RuntimeError("timeout"), _valid(i).replace(SENT[i % 4], "angry"), _valid(i)][attempt - 1]
    if kind == 9:
        return ["Sure! Here it is.", _valid(i).replace(f"summary {i}", "x" * 201),
                json.dumps({"sentiment": "mixed"}), _valid(i)][attempt - 1]
    return RuntimeError("connection reset")


class ScriptedBackend:
    """Answers each prompt by the script, counting calls per id within a task."""

    def __call__(self):
        calls = {}

        def complete(prompt, row):
            n = calls.get(row["id"], 0) + 1
            calls[row["id"]] = n
            answer = _script(row["id"], n)
            if isinstance(answer, Exception):
                raise answer
            return answer

        return complete


def test_attempts_and_outcomes(spark):
    rows = spark.range(1, 111).select(F.col("id"), F.concat(F.lit("made-up feedback "), F.col("id")).alias("text"))
    out = {r.id: r for r in label_with_model(rows, ScriptedBackend(), partitions=3, backoff_seconds=0).collect()}
    assert len(out) == 110
    expected_attempts = {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2, 8: 3, 9: 3, 10: 3}
    for i, r in out.items():
        assert r.attempts == expected_attempts[i % 11], (i, r)
        if i % 11 in (9, 10):
            assert r.sentiment is None and r.last_error
        else:
            assert (r.sentiment, r.category, r.issue_summary, r.urgency) == (
                SENT[i % 4], CAT[i % 6], f"summary {i}", URG[i % 5 % 3])
            assert r.last_error is None


def test_labeller_returns_only_labelled_ids(spark):
    rows = spark.range(1, 23).select("id", F.lit("made-up text").alias("text"))
    labelled = model_labeller(ScriptedBackend(), partitions=2, backoff_seconds=0)(rows)
    ids = sorted(r.id for r in labelled.collect())
    assert ids == [i for i in range(1, 23) if i % 11 not in (9, 10)]
