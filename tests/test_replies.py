"""Reply stripping, strict JSON parsing and validation against plain Python."""

import pytest

from voclens.plans import replies as RP
from voclens.sources.tables import read_replies
from tests import brute

GOOD = '{"sentiment": "negative", "category": "bug", "issue_summary": "Crash on start", "urgency": "high"}'
CASES = [
    GOOD, "  " + GOOD + "\n", "```json\n" + GOOD + "\n```", "```\n" + GOOD + "```", "```json" + GOOD, GOOD + "```",
    "```JSON\n" + GOOD + "\n```", "Here you go: " + GOOD, GOOD + " thanks", GOOD + GOOD, "[" + GOOD + "]",
    GOOD.replace('"', "'"), GOOD[:-1] + ",}", GOOD[:40], "", "   ", None,
    '{"sentiment": "negative", "sentiment": "positive", "category": "bug", "issue_summary": "", "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": "' + "x" * 200 + '", "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": "' + "x" * 201 + '", "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": "' + "\U0001f600" * 200 + '", "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": 42, "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": null, "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": {"t": 1}, "urgency": "low"}',
    '{"Sentiment": "negative", "category": "bug", "issue_summary": "a", "urgency": "low"}',
    '{"sentiment": "Negative", "category": "bug", "issue_summary": "a", "urgency": "low"}',
    '{"sentiment": " negative", "category": "bug", "issue_summary": "a", "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": "a", "urgency": "urgent"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": "a\nb", "urgency": "low"}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": "a", "urgency": "low", "extra": [1, 2]}',
    '{"sentiment": "negative", "category": "bug", "issue_summary": "a", "urgency": "low", "x": NaN}',
    '{"sentiment": "negative", "category": "bug", "urgency": "low"}',
    "42", '"text"', "true", "null", "[]", "{}", "01", "1.5e3",
]


def _replies_df(spark, replies):
    rows = [(i + 1, 100 + i, 1, None, r, None) for i, r in enumerate(replies)]
    return spark.createDataFrame(
        rows, "reply_id bigint, feedback_id bigint, attempt int, requested_at timestamp_ntz, reply string, error string"
    )


def _check(df):
    by_id = {r["reply_id"]: r for r in RP.validate_replies(df).collect()}
    stripped = {r["reply_id"]: r["stripped"] for r in RP.strip_reply_fences(df).collect()}
    parsed = {r["reply_id"]: (r["is_json"], r["json_type"]) for r in RP.parse_reply_json(df).collect()}
    for r in df.collect():
        reply = r["reply"]
        want = brute.labels(reply)
        got = by_id[r["reply_id"]]
        assert got["valid"] == (want is not None), repr(reply)
        if want:
            assert (got["sentiment"], got["category"], got["issue_summary"], got["urgency"]) == want
        if reply is not None:
            s = brute.strip_fences(reply)
            assert stripped[r["reply_id"]] == s, repr(reply)
            ok, v = brute.parse_json(s)
            assert parsed[r["reply_id"]] == (ok, brute.json_kind(v) if ok else None), repr(reply)


def test_edge_cases(spark):
    _check(_replies_df(spark, CASES))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_logged_reply(spark, request, which):
    _check(read_replies(spark, request.getfixturevalue(which)))


def _brute_first_valid(rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r["feedback_id"], {})
        cur = by_id[r["feedback_id"]].get(r["attempt"])
        if cur is None or r["reply_id"] < cur[0]:
            by_id[r["feedback_id"]][r["attempt"]] = (r["reply_id"], r["reply"])
    out = {}
    for fid, attempts in by_id.items():
        out[fid] = (None, None)
        for a in (1, 2, 3):
            if a in attempts:
                lab = brute.labels(attempts[a][1])
                if lab:
                    out[fid] = (a, lab)
                    break
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_first_valid_reply(spark, request, which):
    replies = read_replies(spark, request.getfixturevalue(which))
    want = _brute_first_valid(replies.collect())
    got = {r["feedback_id"]: r for r in RP.first_valid_reply(replies).collect()}
    assert set(got) == set(want)
    for fid, (attempt, lab) in want.items():
        g = got[fid]
        assert g["attempt_used"] == attempt
        assert g["processing_failed"] == (1 if attempt is None else 0)
        if lab:
            assert (g["sentiment"], g["category"], g["issue_summary"], g["urgency"]) == lab
    dist = {r["attempt_used"]: (r["ids"], r["share"]) for r in RP.attempts_distribution(replies).collect()}
    assert sum(v[0] for v in dist.values()) == len(want)
    assert abs(sum(v[1] for v in dist.values()) - 1.0) < 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_failure_reasons_sum_to_calls(spark, request, which):
    replies = read_replies(spark, request.getfixturevalue(which))
    calls = replies.where("attempt between 1 and 3").select("reply_id").distinct().count()
    reasons = RP.reply_failure_reasons(replies).collect()
    assert sum(r["calls"] for r in reasons) == calls


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_calls_by_day(spark, request, which):
    replies = read_replies(spark, request.getfixturevalue(which))
    want = {}
    seen = set()
    for r in replies.collect():
        if r["reply_id"] in seen:
            continue
        seen.add(r["reply_id"])
        day = r["requested_at"].date()
        w = want.setdefault(day, [0, 0, 0, 0, set()])
        w[0] += 1
        if r["reply"] is None:
            w[1] += 1
        elif brute.labels(r["reply"]) is None:
            w[2] += 1
        else:
            w[3] += 1
        w[4].add(r["feedback_id"])
    got = {r["day"]: [r["calls"], r["transport_failures"], r["invalid_replies"], r["valid_replies"], r["feedback_ids"]]
           for r in RP.model_calls_by_day(replies).collect()}
    assert got == {d: w[:4] + [len(w[4])] for d, w in want.items()}


def test_repeated_keys_read_alike_on_both_sides_of_a_self_join(spark):
    repeated = GOOD.replace("{", '{"sentiment": "neutral", ', 1)
    checked = RP.validate_replies(_replies_df(spark, [repeated]))
    left, right = checked.alias("l"), checked.alias("r")
    row = left.join(right, "reply_id").selectExpr("l.valid", "r.valid", "l.sentiment", "r.sentiment").first()
    assert tuple(row) == (True, True, "negative", "negative")
