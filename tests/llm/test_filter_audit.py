"""The filter audit, against running every order of the filters on every document."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from voclens.llm import filter_audit as A

SORTED_IDS = st.lists(st.integers(0, 60), unique=True).map(sorted)


@given(st.lists(SORTED_IDS, max_size=5))
def test_shared_ids_counts_every_combination(lists):
    every = {i for ids in lists for i in ids}
    assert A.shared_ids(lists) == Counter(sum(1 << k for k, ids in enumerate(lists) if i in ids) for i in every)


def run_every_order(rows, filters):
    """``rows``: part, failed filters, good, toxic."""
    parts = defaultdict(list)
    for part, *row in rows:
        parts[part].append(row)
    found = []
    for part, docs in parts.items():
        steps, over_orders = [], Counter()
        for order in permutations(filters):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                over_orders[f] += len(gone)
                failing = sum(f in d[0] for d in docs)
                steps.append((f, part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(d[0] == f for d in docs),
                              sum(d[1] for d in gone), sum(d[2] for d in gone)))
        found += [(*row, over_orders[f]) for f, *row in steps]
    return sorted(found)


LONG = " ".join(f"word{i}" for i in range(250))
# Made up for the test: id, source, text and the filters that the text fails.
DOCUMENTS = [
    (1, "a", LONG, ""), (2, "a", LONG, "E"), (3, "b", LONG, "E"), (4, "a", None, "A"), (5, "b", "", "AE"), (6, None, "short # text", "AD"),
    (7, "a", "same " * 300, "B"), (8, "a", LONG + " " + "X" * 400, "C"), (9, "b", "AB CD $5", "ACD"), (5000, "b", "same " * 300, "BE"),
    (5001, "b", "no break space " * 110, "AB"), (90000, "a", "same same | " * 70, "BD"),
]


def test_audit_equals_running_every_order(spark):
    docs = spark.createDataFrame([(i, s, t, "x", True) for i, s, t, _ in DOCUMENTS], "doc_id long, source string, text string, digest string, A boolean")
    judged = {r["doc_id"]: "".join(f for f in "ABCDE" if r[f]) for r in A.text_faults(docs).collect()}
    assert judged == {i: faults for i, _, _, faults in DOCUMENTS}
    marks = [(2, True, False), (5, False, True), (9, True, True), (77, True, True), (7, None, None)]
    report = A.audit_filters(A.text_faults(docs), "ABCDE", spark.createDataFrame(marks, "doc_id long, good boolean, toxic boolean"))
    good, toxic = {i for i, g, _ in marks if g}, {i for i, _, t in marks if t}
    expected = run_every_order([(s or "", faults, i in good, i in toxic) for i, s, _, faults in DOCUMENTS], "ABCDE")
    assert sorted(tuple(r) for r in report.collect()) == expected


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(A, "CUT_BYTES", 10)
    text = b"aa bb\tcc  dddddddddddddddddd aa bb " * 9
    assert A._word_counts(text) == (len(text.split()), len(set(re.split(rb"\s+", text.strip()))))


def test_rows_without_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (1, "a", "x"), (1, "a", "x")], "doc_id long, source string, text string")
    marks = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    rows = A.audit_filters(A.text_faults(docs), "ABCDE", marks).collect()
    assert len(rows) == 600
    assert {r["kept"] + r["removed"] for r in rows if r["step"] == 1} == {1}
    assert A.audit_filters(A.text_faults(docs.limit(0)), "ABCDE", marks).collect() == []
