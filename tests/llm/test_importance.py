"""Drawing documents that resemble a target, against a row-by-row statement of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from voclens.llm import importance as I

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(run):
    return zlib.crc32(run.encode()) % I.BUCKETS


def expected_draw(docs, target, percent, seed=42):
    found = {i: runs(t) for i, t in docs}
    s, t = Counter(bucket(r) for _, rs in found.values() for r in rs), Counter(bucket(r) for x in target for r in runs(x)[1])
    S, T = sum(s.values()), sum(t.values())
    rows = {}
    for i, (words, rs) in found.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + I.BUCKETS) / ((s[b] + 1) * (T + I.BUCKETS)))) for b in map(bucket, rs))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [words, i, len(rs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((r for r in rows.values() if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return {tuple(r[1:]) for r in rows.values()}


def test_runs_are_hashed_like_their_text():
    texts = ["One, two THREE four", "", "É-ß " + "w" * 200 + " x" * 3, "42\x7fa\x00b", "日本 語"]
    words, of, buckets = I.run_buckets([t.encode() for t in texts])
    assert words.tolist() == [runs(t)[0] for t in texts]
    found = Counter(zip(of.tolist(), buckets.tolist(), strict=True))
    assert found == Counter((i, bucket(r)) for i, t in enumerate(texts) for r in runs(t)[1])


@pytest.mark.parametrize("sort_at_once", [1, 10_000])
def test_draw_equals_row_by_row_rules(spark, sort_at_once):
    rng = random.Random(5)
    vocabulary = ["ant", "Bee", "cow", "dog", "Élan", "x1", "über"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 60])))) for i in range(300)]
    docs += [(900, None), (901, "word " * 5000), (902, "--- !!!")]
    target = ["ant bee cow dog ant bee", None, "über x1"]
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, rank int, weight int").repartition(7)
    found = I.draw_like_target(table, spark.createDataFrame([(t,) for t in target], "text string"), 20, sort_at_once=sort_at_once)
    assert {tuple(r) for r in found.collect()} == expected_draw(docs, target, 20)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a " * 30)] * 10 + [(None, "a " * 30)], "doc_id long, text string")
    rows = I.draw_like_target(docs, docs.select("text"), 50).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
    assert [r["rank"] for r in rows if r["doc_id"] is None] == [None]
    empty = I.draw_like_target(docs.limit(0), docs.limit(0).select("text"), 50)
    assert empty.collect() == []


def test_cutoff_is_exact_with_uneven_partitions(spark):
    values = np.random.default_rng(3).integers(0, 50, 5000)
    rows = [(int(v), i) for i, v in enumerate(values)]
    keys = spark.createDataFrame(rows, "a long, b long").repartitionByRange(9, "a")
    for wanted in (1, 777, 2500, 5000):
        assert I.cutoff_key(keys, wanted, sort_at_once=1) == sorted(rows)[wanted - 1]
    with pytest.raises(ValueError):
        I.cutoff_key(keys, 5001)
