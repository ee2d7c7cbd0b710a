"""Corrections of stored feedback, against row-by-row statements of their rules."""

import datetime as dt
from collections import Counter

import pytest

from tests import brute
from voclens.plans import corrections as C
from voclens.plans import ingest as G
from voclens.sources.store import FeedbackStore
from voclens.sources.tables import read_feedback, read_incoming, read_relabels, read_replies

CLOCK = dt.datetime(2026, 2, 1, 12)
LABELS = ("sentiment", "category", "issue_summary", "urgency")
ALLOWED = {
    "sentiment": {"positive", "negative", "neutral", "mixed"}, "urgency": {"low", "medium", "high"},
    "category": {"bug", "feature_request", "praise", "support_experience", "billing", "other"},
}


@pytest.fixture(params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def store(spark, tables_dir, scratch):
    made = FeedbackStore(f"{scratch}/store")
    made.seed_from(read_feedback(spark, tables_dir))
    return made


def by_id(df):
    rows = df.collect()
    found = {r["id"]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def usable_relabels(rows):
    """The earliest usable row of each id."""
    first = {}
    for r in rows:
        fine = all(r[c] in ALLOWED[c] for c in ALLOWED) and r["issue_summary"] is not None and len(r["issue_summary"]) <= 200
        if fine and (r["id"] not in first or r["resolved_at"] < first[r["id"]]["resolved_at"]):
            first[r["id"]] = r
    return first


def test_retry_gives_failed_rows_their_later_labels(spark, tables_dir, store):
    before = by_id(store.read(spark))
    queue = sorted(i for i, r in before.items() if r["processing_failed"] == 1)
    # Made up for the test: calls for half of the review queue, the first of which fail.
    reply = '{"sentiment": "mixed", "category": "bug", "issue_summary": "s", "urgency": "low"}'
    calls = [(10 * i + a, i, a, CLOCK, reply if a == 4 + i % 4 else "no", None) for i in queue[::2] for a in (3, 4, 5, 6)]
    calls += [(5, next(i for i, r in before.items() if r["processing_failed"] == 0), 4, CLOCK, reply, None)]
    log = spark.createDataFrame(calls, read_replies(spark, tables_dir).schema)
    labeller = G.reply_log_labeller(log, first_attempt=4)
    gained = {i for i in queue[::2] if i % 4 < 3}
    result = C.retry_failed_labelling(spark, store, labeller, clock=CLOCK)
    assert (result.labelled, result.failed) == (len(gained), len(queue) - len(gained))
    labels = {"sentiment": "mixed", "category": "bug", "issue_summary": "s", "urgency": "low", "processed_at": CLOCK, "processing_failed": 0}
    expected = {i: r | labels if i in gained else r for i, r in before.items()}
    assert by_id(store.read(spark)) == expected
    files = store.files(spark)
    assert C.retry_failed_labelling(spark, store, labeller).labelled == 0
    assert store.files(spark) == files


def test_manual_labels_reach_failed_rows_only(spark, tables_dir, store):
    before = by_id(store.read(spark))
    relabels = read_relabels(spark, tables_dir)
    usable = usable_relabels(relabels.collect())
    expected = {}
    for i, r in before.items():
        new = usable.get(i) if r["processing_failed"] == 1 else None
        expected[i] = r | {c: new[c] for c in LABELS} | {"processed_at": new["resolved_at"], "processing_failed": 0} if new else r
    applied = C.apply_manual_relabels(spark, store, relabels)
    assert applied == sum(expected[i] != before[i] for i in before) > 0
    assert by_id(store.read(spark)) == expected
    assert C.apply_manual_relabels(spark, store, relabels) == 0
    aside = C.unusable_relabels(relabels).collect()
    every = {tuple(r) for r in relabels.collect()}
    assert len(aside) + relabels.where(C.is_usable_relabel()).distinct().count() == len(every)


def test_waiting_time_of_resolved_items(spark, tables_dir):
    feedback, relabels = read_feedback(spark, tables_dir), read_relabels(spark, tables_dir)
    usable = usable_relabels(relabels.collect())
    expected = {}
    for i, r in by_id(feedback).items():
        if r["processing_failed"] == 1 and i in usable:
            micros = (usable[i]["resolved_at"] - r["created_at"]) // dt.timedelta(microseconds=1)
            tenths = (abs(micros) * 20 + 86_400_000_000) // (2 * 86_400_000_000)
            expected[i] = (r["source"], usable[i]["resolved_at"], (tenths if micros >= 0 else -tenths) / 10)
    found = {i: (r["source"], r["resolved_at"], r["waited_days"]) for i, r in by_id(C.review_queue_resolution(feedback, relabels)).items()}
    assert found == expected


def test_model_and_reviewer_labels_are_paired(spark, tables_dir):
    feedback, relabels = read_feedback(spark, tables_dir), read_relabels(spark, tables_dir)
    usable = usable_relabels(relabels.collect())
    pairs = Counter((c, r[c], usable[i][c]) for i, r in by_id(feedback).items() if r["processing_failed"] == 0 and i in usable for c in ALLOWED)
    assert {tuple(r)[:3]: r["count"] for r in C.audit_model_labels(feedback, relabels).collect()} == pairs


@pytest.mark.parametrize("few", [True, False])
def test_outdated_texts(spark, tables_dir, few, monkeypatch):
    if not few:
        monkeypatch.setattr(C, "BROADCAST_KEYS", 3)
    stored = by_id(read_feedback(spark, tables_dir))
    incoming = read_incoming(spark, tables_dir)
    newest = {}
    for r in incoming.collect():
        i = brute.parse_id(r["id"])
        if i in stored:
            newest[i] = max(newest.get(i, ((),)), ((r["landed_at"], r["file_name"], r["row_no"]), brute.clean_text(r["text"])))
    expected = {i: (at[1], at[2], at[0], text) for i, (at, text) in newest.items() if text != stored[i]["text"]}
    found = by_id(C.outdated_feedback_texts(incoming, read_feedback(spark, tables_dir)))
    assert {i: (r["file_name"], r["row_no"], r["landed_at"], r["text"]) for i, r in found.items()} == expected
    assert expected


def test_refreshed_rows_take_text_and_labels_of_their_newest_delivery(spark, tables_dir, store):
    incoming, replies = read_incoming(spark, tables_dir), read_replies(spark, tables_dir)
    before = by_id(store.read(spark))
    outdated = by_id(C.outdated_feedback_texts(incoming, store.read(spark)))
    later = [r for r in replies.collect() if r["feedback_id"] in outdated and r["requested_at"] >= outdated[r["feedback_id"]]["landed_at"]]
    result = C.refresh_outdated_feedback(spark, store, incoming, C.later_replies_labeller(replies), clock=CLOCK)
    outcomes = brute.first_valid(later)
    after = by_id(store.read(spark))
    for i, r in before.items():
        if i not in outdated:
            assert after[i] == r
            continue
        labels = outcomes.get(i, (None, None))[1]
        assert tuple(after[i][c] for c in LABELS) == (labels or (None,) * 4)
        assert after[i]["text"] == outdated[i]["text"]
        assert after[i]["processing_failed"] == (0 if labels else 1)
        assert after[i]["processed_at"] == (CLOCK if labels else None)
        assert (after[i]["source"], after[i]["created_at"]) == (r["source"], r["created_at"])
    assert result.labelled + result.failed == len(outdated)
    assert C.outdated_feedback_texts(incoming, store.read(spark)).count() == 0
