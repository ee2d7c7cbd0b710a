"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of tags and stretches of text. Words count for it being
content, tags against it, and a linear scan finds the contiguous region with
the largest sum. Elements whose words do not count cost little, however many
tags they hold, so a box of links does not cut the text around it in two. In
which elements words do not count comes from pages that mark their content with ``<article>`` or
``<main>``: there, each kind of element (name, classes, role) shows how many of
its words belong to the content. The marks themselves have no weight, so pages
without them are treated alike.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.sampling import sample_about
from voclens.sources.tables import table_path

#: What can begin at a "<": a comment, another declaration, an end tag or a tag. Any other "<" is text.
_START = re.compile(r"<(?:(!--)|([!?]|/(?![a-z]))|(/?)([a-z][^\s/>]*))", re.IGNORECASE)
#: One attribute with its value. A quote counts only where a value begins.
_ATTRIBUTE = re.compile(r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(?!["'])([^\s>]*+)|(["'])))?""")
_GAP = re.compile(r"[\s/]*+")
#: Elements whose inside is no content and may hold anything up to their end tag.
_SKIPPED = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in "iframe noscript script style svg template textarea title".split()}
_KINDS = frozenset(("class", "id", "role"))
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand inside a line of text.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_MARKS = frozenset(("article", "main"))
#: What an element of these names holds is not content, whatever was learned.
_NEVER = frozenset("aside button dialog footer form head menu nav select title".split())


@dataclass(frozen=True)
class PageWeights:
    """``content``: for each kind of element, the share of its words that is content; for each class, role and id (".ad") too."""

    content: dict[str, float] = field(default_factory=dict)

    def holds_content(self, kind: str) -> bool:
        """Elements with an unknown combination of classes go by the one that least often holds content."""
        name, *classes = kind.split(".")
        if name in _NEVER:
            return False
        known = self.content.get(kind)
        return (min((self.content.get(f".{c}", 1.0) for c in classes), default=1.0) if known is None else known) >= 0.5


def _markup(page: str) -> Iterator[tuple[str, str, bool, list[str]]]:
    """Texts and tags in one pass: text, name of the tag, whether it is an end tag, and its classes, role and id.

    A comment, tag or skipped element that the page does not finish reaches to its end.
    """
    at = text_from = 0
    while start := _START.search(page, at):
        if start.start() > text_from:
            yield page[text_from : start.start()], "", False, []
        comment, declaration, slash, name = start.groups()
        if not name:
            # The two dashes that open a comment may also close it.
            end = page.find("-->", start.end() - 2) if comment else page.find(">", start.end())
            if end < 0:
                return
            at = text_from = end + (3 if comment else 1)
            continue
        at, kinds = start.end(), []
        while not page.startswith(">", at) and (attribute := _ATTRIBUTE.match(page, at)):
            key, double, single, bare, unfinished = attribute.groups()
            if unfinished:
                return
            if key.lower() in _KINDS:
                kinds += (double or single or bare or "").lower().split()
            at = attribute.end()
        if not page.startswith(">", at):
            at = _GAP.match(page, at).end()
        if at == len(page):
            return
        at, name = at + 1, name.lower()
        if name in _SKIPPED and not slash:
            end = _SKIPPED[name].search(page, at)
            if not end:
                return
            at = end.start()
        text_from = at
        if name not in _SKIPPED:
            yield "", name, bool(slash), kinds
    if len(page) > text_from:
        yield page[text_from:], "", False, []


def _tokens(page: str) -> Iterator[tuple[str, str, str, list[str]]]:
    """For each text and each tag: text, name of the tag, the kind of element that it opens, and those that it closes."""
    open_: list[tuple[str, str]] = []
    names: Counter = Counter()
    for text, name, ends, kinds in _markup(page):
        opened, closed = "", []
        if ends or (name in ("p", "li") and open_ and open_[-1][0] == name):
            while names[name]:
                last, kind = open_.pop()
                names[last] -= 1
                closed.append(kind)
                if last == name:
                    break
        if name and not ends and name not in _VOID:
            opened = ".".join([name, *sorted(set(kinds))]) if kinds else name
            open_.append((name, opened))
            names[name] += 1
        yield text, name, opened, closed


def content_counts(page: str) -> Counter:
    """Words in each kind of element, in the marked content (True) and elsewhere; nothing for a page without marks."""
    found: Counter = Counter()
    if not re.search(r"<(?:article|main)\b", page, re.IGNORECASE):
        return found
    # Words so far outside and inside the marks, and what they were when the outermost element of each kind opened.
    words, before, depth = [0, 0], {}, Counter()
    never = marks = 0

    def close(kind: str) -> None:
        for inside in (False, True):
            if n := words[inside] - before[kind][inside]:
                found[kind, inside] += n

    for text, _, opened, closed in _tokens(page):
        for kind in closed:
            name = kind.partition(".")[0]
            never, marks = never - (name in _NEVER), marks - (name in _MARKS)
            depth[kind] -= 1
            if not depth[kind]:
                close(kind)
        if opened:
            name = opened.partition(".")[0]
            never, marks = never + (name in _NEVER), marks + (name in _MARKS)
            depth[opened] += 1
            if depth[opened] == 1:
                before[opened] = tuple(words)
        # Menus and the like are never content, and say nothing about the lists and links that they are made of.
        if not never:
            words[marks > 0] += len(text.split())
    for kind in [k for k, n in depth.items() if n]:
        close(kind)
    return Counter({(kind, inside): n for (kind, inside), n in found.items() if kind.partition(".")[0] not in _MARKS | _INLINE})


def extract_text(page: object, weights: PageWeights) -> str:
    """The blocks of the best region, parted by an empty line; nothing for a null or a page without content."""
    if not isinstance(page, str):
        return ""
    holds_content = cache(weights.holds_content)
    best = total = 0.0
    begin, region, rows, charged, excluded = 0, (0, 0), [], False, 0
    for i, (text, name, opened, closed) in enumerate(_tokens(page)):
        if opened and not holds_content(opened):
            excluded += 1
        for kind in closed:
            excluded -= not holds_content(kind)
        counts = not excluded
        rows.append((text if counts else "", name))
        words = len(text.split()) if counts else 0
        total += words - (0.01 if counts else 0.5 * (not charged)) * bool(name)
        # Excluded elements in a row, with no words between them, cost as much as one.
        charged = not words and (charged or not counts)
        if total <= 0:
            begin, total = i + 1, 0.0
        elif total > best:
            best, region = total, (begin, i + 1)
    blocks, line = [], []
    for text, name in [*rows[slice(*region)], ("", "p")]:
        line.append(" " if name == "br" else text)
        if name and name not in _INLINE:
            blocks.append(" ".join(html.unescape("".join(line)).split()))
            line = []
    return "\n\n".join(b for b in blocks if b)


def learn_page_weights(pages: DataFrame, key: str = "page_id", page: str = "html", sample_rows: int = 2000) -> PageWeights:
    """Learn from about ``sample_rows`` pages; only those that mark their content say something."""

    @F.pandas_udf("array<struct<kind: string, inside: boolean, n: long>>")
    def counts(values: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "inside": i, "n": n} for (k, i), n in content_counts(v).items()] for v in values], index=values.index, dtype=object)

    sample = sample_about(pages.select(F.col(key).alias("key"), F.col(page).alias("page")).where("page is not null"), "key", sample_rows)
    found = sample.select(F.explode(counts("page")).alias("c")).groupBy("c.kind").agg(F.sum(F.when(F.col("c.inside"), F.col("c.n")).otherwise(0)).alias("inside"), F.sum("c.n").alias("n"))
    rows = found.collect()
    inside, n = Counter(), Counter()
    for r in rows:
        for key in (r["kind"], *(f".{c}" for c in set(r["kind"].split(".")[1:]))):
            inside[key] += r["inside"]
            n[key] += r["n"]
    return PageWeights({key: inside[key] / n[key] for key in n})


def extract_main_text(pages: DataFrame, weights: PageWeights, page: str = "html") -> DataFrame:
    """Add ``main_text`` to every row; a column of that name is replaced."""

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        return pd.Series([extract_text(v, weights) for v in values], index=values.index, dtype=object)

    return pages.withColumn("main_text", extract(F.col(page)))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    found = extract_main_text(pages, learn_page_weights(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
