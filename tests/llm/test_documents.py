"""Corpus operators on small texts made up for the tests, against brute force or known answers."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from voclens.llm import decontamination, fluency, language, near_duplicates, repeated_text, suffixes, toxicity

SCHEMA = "doc_id long, text string, LANG_PRED string, key string, spans int"
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "42 !?"), (905, "x" * 60000)]


@pytest.fixture(scope="module")
def texts():
    """Random words, with exact copies, near copies and a passage that several texts share."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    plain = [rng.choices(words, k=rng.randint(1, 120)) for _ in range(40)]
    passage = rng.choices(words, k=25)
    plain += [t + passage + rng.choices(words, k=9) for t in plain[:6]]
    for t in plain[6:14]:
        for _ in range(3):
            near = list(t)
            near[rng.randrange(len(near))] = "other"
            plain.append(near)
    plain += plain[14:18] * 5
    rng.shuffle(plain)
    return [(i, " ".join(t)) for i, t in enumerate(plain)] + ODD


def frame(spark, rows):
    """Documents with further columns, some with names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, texts, words):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_duplicates.near_duplicates(frame(spark, texts), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_repeated_text_equals_brute_force(spark, texts):
    seen, expected = {}, {}
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        windows = [data[p : p + 50] for p in range(len(data) - 49)]
        for p, w in enumerate(windows):
            if seen.get(w, i) < i:
                gone[p : p + 50] = b"\1" * 50
        for w in windows:
            seen.setdefault(w, i)
        expected[i] = None if text is None else bytes(c for c, g in zip(data, gone, strict=True) if not g).decode("utf-8", "ignore")
    found = repeated_text.remove_repeated_text(frame(spark, texts))
    assert found.columns == frame(spark, []).columns
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert any(len(expected[i] or "") < len(t or "") for i, t in texts)


def test_repeated_text_of_nothing(spark):
    assert repeated_text.remove_repeated_text(frame(spark, [])).count() == 0


def test_repeated_text_in_many_parts(spark, monkeypatch):
    # Made-up notices: each passage is in every third document, with words of its own around it.
    passages = [" ".join(f"notice{p} says{k}" for k in range(12)) for p in range(3)]
    docs = [(i, f"opening{i * 7919} {passages[i % 3]} closing{i * 104729}") for i in range(300)]
    whole = {r.doc_id: r.text for r in repeated_text.remove_repeated_text(frame(spark, docs)).collect()}
    monkeypatch.setattr(repeated_text, "PART_BYTES", 10_000)
    assert {r.doc_id: r.text for r in repeated_text.remove_repeated_text(frame(spark, docs)).collect()} == whole
    assert all(passages[i % 3] in whole[i] if i < 3 else len(whole[i]) < 60 for i in whole)


def test_rows_between_parts_do_not_grow_with_documents():
    # A made-up passage that all documents share.
    batch = pd.DataFrame({"key": range(500), "text": [f"{i} " + "the same passage in each and every document of this made-up table" for i in range(500)]})
    names = pd.concat(repeated_text._names_by_part(50, 1)(iter([batch])))
    shared = repeated_text._shared_names(4)(names)
    assert len(shared) <= 4
    batch["shared"] = pd.concat([repeated_text._by_document(rows) for _, rows in shared.groupby("block")]).sort_values("key")["values"].to_list()
    pieces = pd.concat(repeated_text._pieces_by_part(50, 1)(iter([batch])))
    assert len(repeated_text._earlier_ranges(50, 4)(pieces)) <= 4


def test_suffix_arrays_equal_sorting():
    rng = np.random.default_rng(0)
    for turn in range(100):
        strings = [[*rng.integers(turn % 2, 4, rng.integers(0, 30)).tolist(), 0] for _ in range(rng.integers(1, 5))]
        starts = np.cumsum([0] + [len(s) for s in strings])
        expected = [b + i for s, b in zip(strings, starts, strict=False) for i in sorted(range(len(s)), key=lambda i: [x + 1 for x in s[i:-1]] + [0])]
        assert suffixes.suffix_arrays(np.concatenate(strings), starts).tolist() == expected


def test_leaks_with_other_values(spark):
    # Made-up questions: the second document uses one number inconsistently, so it asks something else.
    item = "Tom has 3 apples and gives 2 apples to Anna who then has 3 apples more than Tom had before."
    docs = [
        (1, "so. Kim has 7 apples and gives 5 apples to Berta who then has 7 apples more than Kim had before. ok"),
        (2, "Kim has 7 apples and gives 5 apples to Berta who then has 9 apples more than Kim had before."),
        (3, f"Words in front. {item} {item}"),
        (4, "Tom has apples and oranges, and that is all there is to say about him and his fruit today."),
    ]
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, item)], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, docs + ODD), items).collect()
    assert {(r.doc_id, r.item_id): r.changed_slots for r in found} == {(1, 1): 4, (3, 1): 0}
    assert decontamination.find_leaks(frame(spark, []), items).count() == 0
    assert decontamination.find_leaks(frame(spark, docs), items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 3, 7, 8, 9, 10])
def test_short_items_at_every_place(spark, size):
    words = "which metal stays liquid when everything around freezes hard".split() + ["overnight"]
    docs = [(i, " ".join([*["filler"] * i, *words[:size], "and more"])) for i in range(6)] + [(50, "which")] * (size > 1)
    items = spark.createDataFrame([(1, " ".join(words[:size])), (2, "12 km"), (3, "?!")], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, [*docs, (60, "it is 15 km away"), (61, "it is 12 km away"), *ODD]), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 1) for i in range(6)} | {(61, 2)}


def test_windows_of_both_templates_without_functions_over_elements(spark, capsys):
    rows = spark.createDataFrame([(1, ["a", "b", "c"], ["a", "x", "c"]), (2, None, None), (3, ["a"], ["b"])], "doc_id long, words array<string>, named array<string>")
    windows = decontamination._windows(rows, "doc_id", [2, 3])
    found = windows.groupBy("doc_id", "at").count().collect()
    assert {(r.doc_id, r.at): r["count"] for r in found} == {(1, 0): 4, (1, 1): 2}
    # Spark interprets such functions for each element, which took most of the time.
    windows.explain()
    assert "lambda" not in capsys.readouterr().out


def test_leaks_with_merged_values_and_opening_names(spark):
    # Made-up questions.
    items = [(1, "Tom buys 3 apples and 2 pears, so how many pieces of fruit has he now?"), (2, "Anna has 5 pens. Anna buys 2 pens. Anna loses 4 pens. How many are left?")]
    docs = [
        (1, "Tom buys 4 apples and 4 pears, so how many pieces of fruit has he now?"),
        (2, "Berta has 6 pens. Berta buys 3 pens. Berta loses 1 pens. How many are left?"),
        (3, "anna has 5 pens. anna buys 2 pens. anna loses 4 pens. how many are left?"),
    ]
    found = decontamination.find_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.share, r.changed_slots) for r in found} == {(1, 1): (1, 2), (2, 2): (1, 4), (3, 2): (1, 0)}


def test_other_german_nouns_are_another_question(spark):
    # Made-up questions; German writes nouns like names.
    items = [
        (1, "Warum hat der Hund im Garten so lange mit dem Ball gespielt und dann die alte Katze geweckt?"),
        (2, "Heute kauft Anna im Laden 12 Äpfel und gibt Peter 5 davon, wie viele Äpfel hat Anna dann noch?"),
    ]
    docs = [
        (1, "Warum hat der Richter im Prozess so lange mit dem Urteil gespielt und dann die neue Zeugin geweckt?"),
        (2, "Heute kauft Lena im Laden 17 Äpfel und gibt Jonas 8 davon, wie viele Äpfel hat Lena dann noch?"),
        (3, items[0][1]),
    ]
    found = decontamination.find_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.changed_slots for r in found} == {(2, 2): 4, (3, 1): 0}


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    stock = {"en": "the of and that with from this have which their", "de": "der und nicht eine auch werden schon über für ist", "fr": "les des dans pour avec être cette mais où sont"}
    text = lambda lang: " ".join(rng.choices(stock[lang].split(), k=12))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 60)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id")
    fresh = [(i, text(lang)) for i, lang in enumerate(["en", "de", "fr"] * 10)]
    found = {r.doc_id: r for r in language.identify_language(frame(spark, fresh + ODD), model).collect()}
    assert all(found[i].lang_pred == ["en", "de", "fr"][i % 3] and not found[i].lang_rejected for i, _ in fresh)
    assert all(found[i].lang_pred == "und" and found[i].lang_rejected and found[i].lang_score == 0 for i in (900, 901, 902, 904))
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    unlabelled = language.train_language_model(frame(spark, []).selectExpr("doc_id", "text", "LANG_PRED lang"), "doc_id")
    assert language.identify_language(frame(spark, fresh), unlabelled).where("lang_pred = 'und'").count() == len(fresh)


def test_language_left_out_of_training():
    """A few labelled texts that say nothing about their language do not switch rejection off."""
    rng = random.Random(6)
    stock = {"en": "the of and that with from this have which their", "de": "der und nicht eine auch werden schon über für ist", "fr": "les des dans pour avec être cette mais où sont", "es": "las una por para como más pero sus había los"}
    rows = [(" ".join(rng.choices(stock[lang].split(), k=12)), lang) for lang in [*stock] * 300] + [("qzx", lang) for lang in [*stock] * 8]
    model = language.fit_language_model(pd.DataFrame([(lang, *language.subword_counts(t)) for t, lang in rows], columns=["lang", "buckets", "counts"]))
    greek = [" ".join(rng.choices("και το να που με για από είναι στην δεν".split(), k=12)) for _ in range(20)]
    assert model.probabilities(greek).max() < model.threshold


def test_toxicity_learns_pairs():
    """Neither word is harmful alone, so no sum of word weights can separate these."""
    rng = random.Random(2)
    filler = [f"w{i}" for i in range(30)]

    def text(kind):
        return " ".join(rng.sample(filler, 4) + [w for w, on in (("rotten", kind & 1), ("people", kind & 2)) if on])

    kinds = [rng.randrange(4) for _ in range(4000)]
    texts = [text(k) for k in kinds]
    terms, sizes = toxicity.term_sets(texts)
    rows = pd.DataFrame({"terms": np.split(terms, np.cumsum(sizes)[:-1]), "toxic": [int(k in (0, 3)) for k in kinds]})
    model = toxicity.fit_toxicity_model(rows[:3000])
    right = (model.score(texts[3000:]) >= 0.5) == (rows["toxic"][3000:] == 1)
    assert right.mean() > 0.9


def test_toxicity_of_odd_texts(spark):
    model = toxicity.train_toxicity_model(frame(spark, []).selectExpr("doc_id", "text", "1 as toxic"), "doc_id")
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(frame(spark, ODD), model).collect())


def test_training_sends_only_changed_weights():
    network = fluency.Network.fresh(np.arange(1, 400))
    old, new = network.flat(), network.flat()
    new[5::7] += 1
    pieces = [network.piece(at, 1000) for at in range(0, len(old), 1000)]
    assert np.concatenate(pieces).tobytes() == old.tobytes()
    which, values = fluency.changes(new, old)
    assert len(values) == 4 * len(new[5::7]) and len(which) <= len(old) // 8 + 1
    assert fluency.changed(old, which, values).tobytes() == new.tobytes()


def test_fluent_text_scores_higher(spark):
    rng = random.Random(3)
    cycle = [f"w{i}" for i in range(12)]
    real = lambda: " ".join(cycle[(s + k) % 12] for s in [rng.randrange(12)] for k in range(60))
    docs = frame(spark, [(i, real()) for i in range(300)] + ODD)
    vocabulary = fluency.count_words(docs, "text", 20)
    network = fluency.train_network(docs, "text", vocabulary, rounds=4, masked=4)
    probes = [(i, real() if i % 2 else " ".join(rng.choices(cycle, k=60))) for i in range(20)]
    found = {r.doc_id: r for r in fluency.score_fluency(frame(spark, probes + ODD), vocabulary, network).collect()}
    assert min(found[i].mean_log_likelihood for i in range(1, 20, 2)) > max(found[i].mean_log_likelihood for i in range(0, 20, 2))
    assert found[900].n_words == 0 and found[900].log_likelihood == 0 and found[900].mean_log_likelihood is None


def test_many_partitions_train_few_networks(spark):
    docs = spark.range(1000).selectExpr("'a b' text").repartition(300)
    few = fluency.for_training(docs)
    assert few.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert few.count() == 1000


def test_ways_turn_off_as_often_as_the_counts_say():
    """A fresh network gives each class its share of the running words, above and below the upper forks."""
    counts = np.arange(1, 400)
    network = fluency.Network.fresh(counts)
    words = np.full(7 * 399 + 3, 399)
    at = np.arange(399) * 7 + 3
    words[at] = np.arange(399)
    assert np.exp(network.predict(words, at)) == pytest.approx(counts / counts.sum(), rel=1e-3)


def test_chances_of_words_add_up(spark):
    """Every word has its own chance, also a rare one, and all chances together are 1."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(rng.choices(words, weights=[1 / (k + 1) for k in range(600)], k=100))) for i in range(60)]
    docs = frame(spark, rows)
    vocabulary = fluency.count_words(docs, "text", 10)
    assert len(vocabulary.frequent) == sum(n >= 10 for n in pd.Series(" ".join(t for _, t in rows).split()).value_counts())
    network = fluency.train_network(docs, "text", vocabulary)
    seen = sorted({w for _, t in rows for w in t.split()})
    # Between edges, only the word itself differs.
    alone = fluency.score_fluency(frame(spark, list(enumerate(seen))), vocabulary, network).toPandas()
    assert np.exp(alone["log_likelihood"]).sum() == pytest.approx(1, abs=0.01)
    chance = dict(zip(alone["doc_id"].map(dict(enumerate(seen))), alone["log_likelihood"], strict=True))
    invented = fluency.score_fluency(frame(spark, [(i, f"zz{i}") for i in range(50)]), vocabulary, network).toPandas()
    assert invented["log_likelihood"].max() < min(chance[w] for w in words[:40])
