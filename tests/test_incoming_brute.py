"""Incoming-row queries against row-by-row Python versions of their rules."""

import datetime as dt

import pytest

from voclens.plans import exports as X
from voclens.plans import incoming as I
from voclens.sources.tables import read_feedback, read_incoming, read_replies
from tests import brute

CLOCK = dt.datetime(2026, 2, 1)




def _distinct(rows):
    out = {}
    for r in rows:
        out.setdefault((r["file_name"], r["row_no"]), r)
    return out


def _first_rows(rows):
    firsts, counts = {}, {}
    for key, r in _distinct(rows).items():
        i = brute.parse_id(r["id"])
        if i is None:
            continue
        counts[i] = counts.get(i, 0) + 1
        order = (r["landed_at"], r["file_name"], r["row_no"])
        if i not in firsts or order < firsts[i][0]:
            firsts[i] = (order, r)
    return firsts, counts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_scan_and_quarantine(spark, request, which):
    d = request.getfixturevalue(which)
    incoming = read_incoming(spark, d)
    rows = _distinct(incoming.collect())
    typed = {(r.file_name, r.row_no): r for r in I.csv_typed_scan(incoming).collect()}
    assert set(typed) == set(rows)
    for key, r in rows.items():
        t = typed[key]
        i, c = brute.parse_id(r["id"]), brute.parse_created_at(r["created_at"])
        assert (t.id, t.id_valid, t.created_at, t.created_at_valid) == (i, i is not None, c, c is not None)
        assert t.source == (r["source"] if r["source"] is not None else "")
        assert t.text == brute.clean_text(r["text"])
    quarantined = {(r.file_name, r.row_no): (r.id, r.created_at, r.reason) for r in I.quarantine_bad_rows(incoming).collect()}
    want = {}
    for key, r in rows.items():
        if brute.parse_id(r["id"]) is None:
            want[key] = (r["id"], r["created_at"], "bad_id")
        elif brute.parse_created_at(r["created_at"]) is None:
            want[key] = (r["id"], r["created_at"], "bad_created_at")
    assert quarantined == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_new_rows_prompts_and_records(spark, request, which):
    d = request.getfixturevalue(which)
    incoming, stored = read_incoming(spark, d), read_feedback(spark, d)
    stored_ids = {r.id for r in stored.select("id").collect()}
    firsts, _ = _first_rows(incoming.collect())
    want = {
        i: (r["file_name"], r["row_no"], r["source"] if r["source"] is not None else "", brute.clean_text(r["text"]),
            brute.parse_created_at(r["created_at"]))
        for i, (_, r) in firsts.items() if i not in stored_ids
    }
    got = {r.id: (r.file_name, r.row_no, r.source, r.text, r.created_at) for r in I.new_rows_only(incoming, stored).collect()}
    assert got == want
    prompts = {r.id: r.prompt for r in I.render_prompts(I.new_rows_only(incoming, stored)).collect()}
    assert prompts == {i: I.PROMPT_HEAD + w[3] + I.PROMPT_TAIL for i, w in want.items()}
    outcomes = brute.first_valid(read_replies(spark, d).collect())
    records = {r.id: r for r in X.label_new_feedback(incoming, stored, read_replies(spark, d), CLOCK).collect()}
    assert set(records) == {i for i, w in want.items() if w[4] is not None}
    for i, r in records.items():
        attempt, lab = outcomes.get(i, (None, None))
        assert (r.source, r.text, r.created_at) == want[i][2:]
        if lab:
            assert (r.sentiment, r.category, r.issue_summary, r.urgency, r.processed_at, r.processing_failed) == (
                *lab, CLOCK, 0)
        else:
            assert (r.sentiment, r.processed_at, r.processing_failed) == (None, None, 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_rows(spark, request, which):
    d = request.getfixturevalue(which)
    incoming = read_incoming(spark, d)
    want = {}
    for r in _distinct(incoming.collect()).values():
        c = brute.parse_created_at(r["created_at"])
        if c is None:
            continue
        delay = r["landed_at"] - c
        if delay > dt.timedelta(days=7):
            n, m = want.get(r["file_name"], (0, dt.timedelta(0)))
            want[r["file_name"]] = (n + 1, max(m, delay))
    got = {r.file_name: (r.late_rows, r.max_delay_days) for r in I.late_incoming_rows(incoming).collect()}
    assert set(got) == set(want)
    for f, (n, m) in want.items():
        assert got[f][0] == n and abs(got[f][1] - m / dt.timedelta(days=1)) < 1e-9
