"""Each stage of the corpus pipeline, on documents made up for the test."""

import pytest

import corpus_pipeline
from voclens.llm.staging import staged

WORDS = "on a cold bright morning the old ferry crossed the wide river with nobody aboard except one quiet painter who".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, kept int"
SCHEMA_NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "own", 5) for i, t in enumerate(texts)], SCHEMA)


def kept(stage, docs, tables_dir=""):
    found = stage(docs.sparkSession, docs, tables_dir)
    assert found.columns[: len(docs.columns)] == docs.columns
    rows = found.collect()
    assert all((r["lang_pred"], r["kept"]) == ("own", 5) for r in rows)
    return {r["doc_id"]: r for r in rows}


def test_stages_leave_small_files(spark):
    files = staged(documents(spark, ["text"])).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_languages(spark):
    english, german = "the cat and the dog are in the house with her", "der Hund und die Katze sind mit ihr in dem Haus"
    texts = [f"{t} {i}" for i in range(40) for t in (english, german)]
    known = documents(spark, texts[::2], "en").union(documents(spark, texts[1::2], "de").selectExpr("doc_id + 100", *SCHEMA_NAMES[1:]))
    found = kept(corpus_pipeline.keep_known_languages, known.union(documents(spark, [None, "", "12 34"]).selectExpr("doc_id + 900", *SCHEMA_NAMES[1:])))
    assert len(found) >= 78 and not {900, 901, 902} & {*found}


def test_languages_without_labels(spark):
    assert {*kept(corpus_pipeline.keep_known_languages, documents(spark, ["some text", "", None, "12"]))} == {0}


def test_near_duplicates(spark):
    text = " ".join(f"{w}{i}" for i in range(5) for w in WORDS)
    found = kept(corpus_pipeline.drop_near_duplicates, documents(spark, [text, text + " end", "other words", None, None, text]))
    assert {*found} == {0, 2, 3, 4}


def test_repeated_text(spark):
    passage = " ".join(WORDS)
    found = kept(corpus_pipeline.cut_repeated_text, documents(spark, [f"One. {passage}", f"Two! {passage}", None]))
    assert found[0]["text"] == f"One. {passage}" and found[1]["text"] == "Two!"
    assert found[1]["n_chars"] == len(found[1]["text"]) and 2 in found


def test_benchmark_leaks(spark, scratch):
    spark.createDataFrame([(1, " ".join(WORDS))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = kept(corpus_pipeline.drop_benchmark_leaks, documents(spark, ["clean", f"see: {' '.join(WORDS)}", None]), scratch)
    assert {*found} == {0, 2}


@pytest.mark.parametrize("texts", [[], ["a b", "", None]])
def test_tokens(spark, texts):
    found = kept(corpus_pipeline.encode, documents(spark, texts))
    assert [found[i]["token_ids"] is None for i in range(len(texts))] == [t is None for t in texts]
