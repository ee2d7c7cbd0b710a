"""Operators on pages, vectors, tokens and tool calls, on rows made up for the tests."""

import os
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from voclens.llm import main_text, neighbours, pieces, tool_calls

ODD_TEXTS = ["", "  a   b ", "\n\n x\t", "<s> </s> <0x0A> <unk>", "▁▁ x▁y", " " * 37 + "a" + " " * 5, "日本語 🙂🙃 é̂", "aaaa" * 50, "\x00a", "ſ ﬁ ⁇", "word " * 90000]


def varint(n):
    return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])


def field(number, value):
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model(spells_bytes=False, more=()):
    """A tiny model file, written by hand."""
    rows = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("▁", -3.0, 1), ("a", -3.5, 1), ("b", -3.6, 1), ("ab", -4.0, 1), ("▁ab", -4.2, 1), ("▁a", -5.0, 1), ("ba", -4.9, 1), ("s", -9.0, 1), *more]
    rows += [(f"<0x{i:02X}>", 0.0, 6) for i in range(256 * spells_bytes)]
    body = b"".join(field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in rows)
    return body + field(2, field(3, 1) + field(35, int(spells_bytes))) + field(3, field(1, b"identity") + field(3, 1) + field(4, 1) + field(5, 1))


def test_tokens_equal_sentencepiece():
    path = pieces.default_model_path()
    mine = pieces.PieceTokenizer(pieces.parse_model(pieces.read_model(path)))
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    assert mine.differs_from(reference, ODD_TEXTS) == []
    assert mine.differs_from(reference, ODD_TEXTS) == []


@pytest.mark.parametrize("spells_bytes", [False, True])
def test_unigram_tokens_equal_sentencepiece(spells_bytes):
    model = unigram_model(spells_bytes)
    mine = pieces.PieceTokenizer(pieces.parse_model(model))
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["ab ab", "abab baab", " a  b ", "", "bbaab abba", "<s>", "a<s>b </s>", "<unk> x", "é🙂 aé", "<0x0A> b", "xaby s"]
    assert [x.tolist() for x in mine.encode(texts)] == reference.encode(texts)


def test_models_that_need_more_are_refused():
    with pytest.raises(ValueError, match="defined by their user"):
        pieces.parse_model(unigram_model(more=[("[x]", 0.0, 4)]))


def test_token_columns(spark):
    model = pieces.read_model(pieces.default_model_path())
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*ODD_TEXTS[:4], None, "same", "same"])], "id long, text string, decoded int")
    for r in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect():
        assert r.decoded == r.text and (r.token_ids is None) == (r.text is None)
    assert pieces.encode_pieces(docs.limit(0), model).count() == 0


def test_main_text():
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/x">Home now</a></nav><!-- <p>no</p> -->'
        '<div class="ad">Buy this thing today</div><article><h1>A &amp; B</h1><p>One  two<b> three</b>\nfour.<p>See <a href=x>this link</a>.'
        '<div class="ad">Buy more things</div><ul><li>x &lt; y</ul></article><div class="comments"><p>I like it</p></div><footer>&copy; us</footer></body></html>'
    )
    counts = main_text.content_counts(page)
    kinds = {k for k, _ in counts}
    weights = main_text.PageWeights({k: counts[k, True] / (counts[k, True] + counts[k, False]) for k in kinds if k != "div.ad"} | {"div.ad": 0.0})
    assert main_text.extract_text(page, weights) == "A & B\n\nOne two three four.\n\nSee this link.\n\nx < y"
    assert main_text.extract_text(page.replace("article>", "section>"), weights) == main_text.extract_text(page, weights)
    assert [main_text.extract_text(t, weights) for t in (None, "", "<p>", "just text", "<p class='a")] == ["", "", "", "just text", ""]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a</p><a href='x", "a"),
        ("<p title=it's>one</p><p>two</p><p>it's three</p>", "one\n\ntwo\n\nit's three"),
        ("<img alt='a>b'>1 < 2 <3", "1 < 2 <3"),
        ("x<!-->y<!--->z<!-- <p>no", "xyz"),
        ("a<script>if (a</b) '</scripts>' </SCRIPT\n>b", "ab"),
        ("<p a='x'b=\"y>\">q<br/>r</p x>s", "q r\n\ns"),
    ],
)
def test_main_text_of_broken_markup(page, text):
    assert main_text.extract_text(page, main_text.PageWeights()) == text


@pytest.mark.parametrize("part", ["<a ", "<b>", "<b>x</i>", "<!--", "<a x='", "</", "<main>x</i>"])
def test_main_text_takes_time_in_proportion(part):
    def seconds(size):
        page, started = part * (size // len(part)), time.process_time()
        main_text.content_counts(page)
        main_text.extract_text(page, main_text.PageWeights())
        return time.process_time() - started

    assert seconds(800_000) < 0.2 + 16 * seconds(100_000)


def test_unknown_boxes_go_by_their_classes():
    weights = main_text.PageWeights({"div.ad.big": 0.0, ".ad": 0.0, ".big": 0.9, "div.big": 1.0})
    assert [weights.holds_content(k) for k in ("div.ad.small", "section.big", "div.new", "div.big", "nav")] == [False, True, True, True, False]


def test_main_text_around_a_list_of_links():
    links = "".join(f"<li><a href='#{i}'>Part {i}</a></li>" for i in range(10))
    page = f"<article><h1>Short title</h1><p>Opening words.</p><nav><ul>{links}</ul></nav><p>{'body ' * 60}</p><nav><ul>{links}</ul></nav><p>The end.</p></article>"
    found = main_text.extract_text(page, main_text.PageWeights()).split("\n\n")
    assert found == ["Short title", "Opening words.", " ".join(["body"] * 60), "The end."]


def test_main_text_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<main><p>a b</main>", None), (2, "<main><p>a b</main>", None)], "page_id long, html string, main_text string")
    weights = main_text.learn_page_weights(pages)
    assert sorted(r.main_text for r in main_text.extract_main_text(pages, weights).collect()) == ["", "a b", "a b"]
    assert main_text.learn_page_weights(pages.limit(0)) == main_text.PageWeights()


def test_neighbours_against_all_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    x[300:400] = x[300]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] + [1.0] * 15), (1020, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + [(i, v, 1) for i, v in odd], "vec_id long, embedding array<double>, rank int")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, count=10, part_rows=250).toPandas()
    hits = 0
    for q in range(0, 600, 20):
        score = x @ x[q]
        score[q] = -np.inf
        mine = found[found["query_id"] == q].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine["score"], score[mine["id"]])
        assert all(a > b or a == b and i < j for a, b, i, j in zip(mine["score"], mine["score"][1:], mine["id"], mine["id"][1:], strict=False))
        hits += len({*mine["id"]} & {*np.lexsort((np.arange(600), -np.round(score, 9)))[:10]})
    assert len(found) == 300 and hits >= 0.9 * 300
    assert neighbours.nearest(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


CALLS = "conv_id long, call_id string, turn int, name string, arguments string, after string"


def test_neighbours_beside_a_very_long_vector(spark):
    """Small tables return every other row, and one long vector does not hide the others."""
    rng = np.random.default_rng(8)
    few = [(i, (rng.normal(size=8) * 10.0 ** rng.integers(-3, 3)).tolist()) for i in range(15)]
    found = neighbours.nearest(spark.createDataFrame(few, "vec_id long, embedding array<double>"), F.lit(True)).toPandas()
    assert (found.groupby("query_id").size() == 14).all() and found["query_id"].nunique() == 15
    x = rng.normal(size=(600, 8))
    x[0] *= 1e6
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 1, count=10).toPandas()
    right = 0
    for q, ids in found.groupby("query_id")["id"]:
        score = x @ x[q]
        score[q] = -np.inf
        right += len(set(ids) & set(np.argsort(-score)[:10]))
    assert right / 300 > 0.9


def test_tool_calls(spark):
    # Made-up calls: a, b and c wait for each other; f is logged twice; h repeats an identifier later on.
    rows = [
        (1, "a", 0, "x", "{}", "c"), (1, "b", 1, "x", "{}", "a"), (1, "c", 2, "x", "{}", "b"), (1, "d", 3, "x", "{}", None),
        (1, "e", 4, "x", '{"b": 1, "a": ["é"]}', "d"), (1, "f", 1, "x", None, "e"), (1, "f", 1, "x", None, "e"), (None, "g", 1, "x", None, "z"),
        (2, "h", 0, "y", "{}", "gone"), (2, "h", 5, "x", "{}", None), (2, "i", 1, "x", '{"b": "1"}', None), (2, "j", 2, "x", "{}", None),
    ]
    calls = spark.createDataFrame(rows, CALLS)
    results = calls.where("coalesce(call_id, '') <> 'j'").selectExpr("conv_id", "call_id", "turn", "'r' content")
    tools = spark.createDataFrame([("x", '{"type": "object", "properties": {"b": {"type": "integer"}}}')], "name string, schema string")
    found = {r.call_id: (r.depth, r.problem, r.message) for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert found == {
        **{k: (None, "circular", None) for k in "abc"},
        "d": (0, None, '{"call":{"arguments":{},"id":"d","name":"x"},"result":"r"}'),
        "e": (1, None, '{"call":{"arguments":{"a":["é"],"b":1},"id":"e","name":"x"},"result":"r"}'),
        "f": (2, "arguments: not JSON", None),
        "h": (0, "unknown tool", None),
        "i": (0, "arguments.b: not integer", None),
        "j": (0, "no result", None),
    }
    assert tool_calls.link_tool_calls(calls.limit(0), results, tools).count() == 0


def test_calls_that_cannot_be_checked():
    number = '{"type": "object", "properties": {"n": {"type": "integer"}}}'
    check = lambda arguments, schema=number: tool_calls.check_call("i", "x", arguments, schema, None)
    assert check('{"n": 1}') == (None, '{"call":{"arguments":{"n":1},"id":"i","name":"x"},"result":null}')
    assert check('{"a": "\\ud83d\\ude00"}')[1] == '{"call":{"arguments":{"a":"😀"},"id":"i","name":"x"},"result":null}'
    for arguments in ('{"a": "\\ud83d"}', '{"\\ude00": 1}', "", None, '{"a": NaN}', "[" * 100_000, "{"):
        assert check(arguments) == ("arguments: not JSON", None)
    for schema in ("{", "[]", '"x"', '{"type": "made up"}', '{"type": 3}', '{"properties": {"n": 5}}', '{"required": 1}'):
        assert check('{"n": 1}', schema) == ("tool: broken schema", None)
    assert check("{}", None) == ("unknown tool", None)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pipeline_over_tables(spark, table):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    if not os.path.isdir(folder):
        pytest.skip(f"{table} is not there")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "token_ids"]
    assert 0.5 * docs.count() < found.count() < docs.count()


def test_pieces_are_checked_where_they_are_made(spark):
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*ODD_TEXTS[:8], None])], "doc_id long, text string, round_trip int")
    model = pieces.read_model(pieces.default_model_path())
    apart = pieces.decode_pieces(pieces.encode_pieces(rows, model), model)
    expected = {r["doc_id"]: (r["token_ids"], r["decoded"] == r["text"]) for r in apart.collect()}
    assert {r["doc_id"]: (r["token_ids"], r["round_trip"]) for r in pieces.check_pieces(rows, model).collect()} == expected
