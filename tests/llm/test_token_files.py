"""Compressed token files: encoding against the tokenizers library, exact reading from any position."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from voclens.llm import token_files as T
from voclens.llm.grammar import compress, expand


@pytest.fixture(scope="module")
def definition():
    return T.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(definition):
    return T.CorpusEncoder(definition)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=400), st.integers(0, 400), st.integers(0, 400))
def test_any_range_of_compressed_ids_reads_back(ids, start, size):
    ids = np.array(ids, dtype=np.uint32)
    packed = compress(ids, 6, frequent=2, least_gain=0)
    assert expand(packed).tolist() == ids.tolist()
    assert expand(packed, start, start + size).tolist() == ids[start : start + size].tolist()


def test_frequent_pairs_become_rules():
    packed = compress(np.tile(np.arange(8, dtype=np.uint32), 500), 8, frequent=4)
    assert len(packed.symbols) < 600
    assert packed.lengths.max() == 8


SPACES = st.text(alphabet="ab' \n\t 　é1#.", max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(SPACES | st.text(max_size=30), max_size=6))
def test_ids_equal_those_of_whole_texts(encoder, texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    expected = [e.ids for e in encoder.core.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected  # now from the words it has met


def test_long_texts_are_cut_between_words(encoder, monkeypatch):
    monkeypatch.setattr(T, "CUT_CHARS", 50)
    monkeypatch.setattr(T, "KEPT_WORDS", 10)
    texts = ["one  two   three\n\n four " * 40, "x" * 500, " lead and trail  "]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [encoder.core.encode(t, add_special_tokens=False).ids for t in texts]


def test_documents_and_ranges_read_back(spark, definition, tmp_path):
    rows = [(7, "the cat sat on the mat " * 30), (3, None), (5, ""), (5, "twice"), (None, "no id"), (1, "Grüße, 世界"), (9, "long " * 3000)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, part string, start int").repartition(3)
    folder = str(tmp_path / "tokens")
    T.write_tokens(docs, definition, folder, piece_ids=256)
    core = Tokenizer.from_str(definition)
    found = sorted(T.read_documents(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 1, 3, 5, 5, 7, 9]
    expected = {(i, *core.encode(t or "", add_special_tokens=False).ids, 0) for i, t in rows}
    assert {(r["doc_id"], *r["token_ids"]) for r in found} == expected
    corpus = [i for r in found for i in r["token_ids"]]
    assert [r["start"] for r in found] == np.cumsum([0, *[len(r["token_ids"]) for r in found]])[:-1].tolist()
    for start, stop in ((0, 10), (150, 2000), (len(corpus) - 5, len(corpus) + 9), (40, 40)):
        parts = sorted(T.read_range(spark, folder, start, stop).collect(), key=lambda r: r["start"])
        assert [i for r in parts for i in r["token_ids"]] == corpus[start:stop]


def test_no_documents(spark, definition, tmp_path):
    folder = str(tmp_path / "tokens")
    T.write_tokens(spark.createDataFrame([], "doc_id long, text string"), definition, folder)
    assert T.read_documents(spark, folder).collect() == []


def test_digest_covers_little_endian_ids():
    assert T.document_digest(np.array([1, 258], dtype=np.uint32)) == (2, zlib.crc32(b"\1\0\0\0\2\1\0\0"))
