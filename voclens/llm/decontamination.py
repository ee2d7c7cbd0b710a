"""Benchmark questions in a corpus, also with other numbers, names and units.

A text becomes a template: numbers, names and units of measure turn into typed
placeholders, case and punctuation go. Windows of a template's words are hashed
and joined with the windows of the benchmark's templates. Where they meet, both
texts are laid side by side, and the slots are checked: every value of the
question must have become the same value throughout, or it is another question
of the same form. Different values may become the same one.

A capital at the start of a sentence may open a name or any other word. Each
text therefore has two templates: in one such words are names, in the other
they are literal. A window may meet in either.

German nouns look like names. Where one has changed, the word counts as another
word, and a window of equal words must remain without it.

Everything here is a DataFrame expression.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.staging import staged
from voclens.sources.tables import table_path

NUMBER, NAME, UNIT = "0num", "0name", "0unit"
#: Units of measure that count as such behind a number.
UNITS = (
    "mg|g|kg|grams?|kilograms?|tons?|pounds?|ounces?|mm|cm|m|km|metres?|meters?|kilometres?|kilometers?|inch|inches|feet|foot|yards?|miles?|"
    "ml|l|litres?|liters?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|cents?|dollars?|euros?|pounds?|percent|degrees?"
)
#: German writes every noun with a capital. Behind one of these words, also with an adjective between, stands a noun, not a name.
BEFORE_NOUNS = (
    "(?:der|die|das|den|dem|des|im|ins|vom|zum|zur|beim|(?:[dkms]?ein|ihr|unser)(?:e[mnrs]?)?|(?:dies|jed|welch)e[mnrs]?)"
)
#: Words in a window. Shorter items are one window of their own length.
WORDS = 8


def _without_loose_signs(text: Column) -> Column:
    """The words with one space between them. Punctuation that stands alone goes with the white space around it."""
    return F.trim(F.regexp_replace(F.concat(F.lit(" "), text), r"\s(?:[\p{P}\p{S}\s]*(?:\s|$))?", " "))


def raw_words(text: Column) -> Column:
    """The words of a text, without punctuation that stands alone."""
    return F.split(_without_loose_signs(text), " ")


def template_words(text: Column, openings: bool = False) -> Column:
    """The words of the template, one for each of ``raw_words``; with ``openings``, capitalised words are names at the start of a sentence too.

    Every pattern starts with a character that few places have, and looks back only from there.
    """
    before = r"(?<![\p{L}\p{Nd}'’-]\p{Lu})" if openings else r"(?<=\p{Ll},? \p{Lu})"
    words = F.regexp_replace(_without_loose_signs(text), rf"\p{{Lu}}{before}[\p{{Ll}}'’-]+", NAME)
    words = F.regexp_replace(words, r"(?=[\p{Sc}(+\-\p{Nd}])(?<![^ ])[\p{Sc}(+-]*(?!0name)\p{Nd}[\p{Nd}.,:/]*", NUMBER)
    words = F.regexp_replace(words, rf"{NUMBER} (?i:{UNITS})(?![^ \p{{P}}])", f"{NUMBER} {UNIT}")
    return F.split(F.regexp_replace(F.lower(words), r"[\p{P}\p{S}]+", ""), " ")


def _templates(text: Column) -> list[Column]:
    return [template_words(text).alias("words"), template_words(text, openings=True).alias("named")]


def _windows(rows: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """Hash and position (from 0) of every window of these lengths of the columns ``words`` and ``named``.

    Each window becomes a row before it is hashed: Spark compiles that, but not functions over the elements of an array.
    """
    kinds = F.array(*(F.struct(F.col(words).alias("words"), F.lit(n).alias("n")) for n in lengths for words in ("words", "named")))
    each = rows.select(key, F.explode(kinds).alias("kind")).select(key, "kind.words", "kind.n")
    last = F.size("words") - F.col("n")
    # A filter on the length would make Spark compute the words twice.
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return each.select(key, "words", "n", F.explode(starts).alias("at")).select(key, "at", F.xxhash64("n", F.slice("words", F.col("at") + 1, F.col("n"))).alias("window"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", least_share: float = 0.5) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item: ``doc_id``, ``item_id``, ``share``, ``changed_slots``.

    ``share`` is the part of the item's template that the document repeats word
    by word, at least ``least_share``. ``changed_slots`` counts the numbers,
    names and units that have another value. Items of fewer than eight words must
    be there as a whole, and those of nothing but numbers, names and units with
    the same values. Null and empty texts match nothing. Keys must not be null; a repeated
    pair is returned once.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).alias("item_id"), F.col(item_text).alias("text")).where("item_id is not null and text is not null")
    items = staged(items.select("item_id", *_templates(F.col("text")), raw_words(F.col("text")).alias("raw"))).where("words[0] != '' or size(words) > 1")
    short = [row[0] for row in items.where(F.size("words") < WORDS).select(F.size("words")).distinct().collect()]
    # Written first, so that Spark knows the size when it chooses how to join.
    theirs = [_windows(items.where(F.size("words") == n), "item_id", [n]) for n in short]
    theirs = staged(reduce(DataFrame.unionAll, theirs, _windows(items, "item_id", [WORDS])).withColumnRenamed("at", "item_at"))
    ours = _windows(docs.select("doc_id", *_templates(F.col("text"))), "doc_id", [WORDS, *sorted(short)])
    meets = staged(ours.join(theirs, "window").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    there = docs.join(meets.select("doc_id").distinct(), "doc_id")
    there = there.select("doc_id", template_words(F.col("text")).alias("doc_words"), template_words(F.col("text"), openings=True).alias("doc_named"), raw_words(F.col("text")).alias("doc_raw"))
    # Only the stretch of the document beside the item is compared.
    part = lambda name: F.slice(name, F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("words") + F.least(F.col("shift"), F.lit(0)))
    own = lambda name: F.slice(name, F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("words"))
    both = F.arrays_zip(
        own("words").alias("a"), part("doc_words").alias("b"), own("named").alias("c"), part("doc_named").alias("d"), own("raw").alias("x"), part("doc_raw").alias("y")
    )
    beside = meets.join(there, "doc_id").join(items, "item_id").select("doc_id", "item_id", F.size("words").alias("n"), both.alias("both"))
    bare = lambda word: F.regexp_replace(F.lower(word), r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", "")
    is_slot = lambda word: word.isin(NUMBER, NAME, UNIT)
    equal = lambda w: (w["a"] == w["b"]) | (w["c"] == w["d"])
    before = lambda i: F.concat_ws(" ", F.get("both", i - 2)["x"], F.get("both", i - 1)["x"])
    other_noun = lambda w, i: (w["c"] == NAME) & (w["d"] == NAME) & (bare(w["x"]) != bare(w["y"])) & before(i).rlike(rf"(?:^| )(?i:{BEFORE_NOUNS})(?: \p{{Ll}}+e[mnrs]?)?$")
    # One letter for each word: equal, another noun, or different.
    marks = F.transform("both", lambda w, i: F.when(~equal(w), "d").when(other_noun(w, i), "n").otherwise("e"))
    beside = beside.withColumn("marks", F.array_join(marks, ""))
    beside = beside.where(~F.contains("marks", F.lit("n")) | F.contains("marks", F.repeat(F.lit("e"), F.least("n", F.lit(WORDS)))))
    same = F.filter("both", lambda w, i: F.substring("marks", i + 1, F.lit(1)) == "e")
    slots = F.transform(
        F.filter("same", lambda w: is_slot(w["c"]) & (w["c"] == w["d"])),
        lambda w: F.struct(w["c"].alias("kind"), bare(w["x"]).alias("x"), bare(w["y"]).alias("y"), (is_slot(w["a"]) & is_slot(w["b"])).alias("sure")),
    )
    literal = F.exists("same", lambda w: ~is_slot(w["c"]))
    found = beside.select("doc_id", "item_id", "n", same.alias("same")).select(
        "doc_id", "item_id", "n", literal.alias("literal"), (F.size("same") / F.col("n")).alias("share"), F.array_distinct(slots).alias("slots")
    )
    # What opens a sentence need not be a name, so it may change in one place only.
    sure = F.filter("slots", lambda s: s["sure"])
    consistent = F.size(F.array_distinct(F.transform(sure, lambda s: F.struct(s["kind"], s["x"])))) == F.size(sure)
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(s["kind"], s["x"], s["y"])))
    changed = F.size(F.filter(pairs, lambda s: s["x"] != s["y"]))
    # A short item of nothing but slots has the form of many texts.
    own_words = (F.col("n") >= WORDS) | F.col("literal") | (changed == 0)
    found = found.where((F.col("share") >= least_share) & consistent & own_words).select("doc_id", "item_id", "share", changed.alias("changed_slots"))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.min("changed_slots").alias("changed_slots"))


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "benchmark")))
