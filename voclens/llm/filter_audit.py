"""Shows what each filter of a cleaning pipeline costs, in every order of the filters.

Each filter keeps sorted lists of the ids that fail it, one for each part of the
corpus and range of ids. A merge of the lists counts the ids that fail exactly
the same filters; what any order of filters removes at any step is a sum of
such counts.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.staging import staged
from voclens.sources.tables import table_path

#: Ids in a range. It bounds the lists that a task merges, however large a part is.
RANGE_IDS = 4096
#: Bytes of a text that are split into words at once.
CUT_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

REPORT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _run_end(ids: Sequence[int], at: int, stop: int) -> int:
    """First place from ``at`` on whose id is not below ``stop``, found by steps that double."""
    step = 1
    while at + step < len(ids) and ids[at + step] < stop:
        step *= 2
    return bisect_left(ids, stop, at + step // 2, min(at + step, len(ids)))


def shared_ids(lists: Sequence[Sequence[int]]) -> Counter:
    """How many ids stand in exactly the same lists: bit i of a key means list i.

    The lists are sorted and have no id twice. Where one list alone has ids
    before the next id of any other, the merge gallops over all of them at once.
    """
    found: Counter = Counter()
    at = {i: 0 for i, ids in enumerate(lists) if len(ids)}
    while at:
        heads = sorted((lists[i][k], i) for i, k in at.items())
        low = heads[0][0]
        holders = [i for head, i in heads if head == low]
        if len(holders) == 1:
            i = holders[0]
            end = _run_end(lists[i], at[i], heads[1][0]) if len(heads) > 1 else len(lists[i])
            found[1 << i] += end - at[i]
            at[i] = end
        else:
            found[sum(1 << i for i in holders)] += 1
            for i in holders:
                at[i] += 1
        for i in holders:
            if at[i] == len(lists[i]):
                del at[i]
    return found


def order_report(part: str, documents: int, sizes: dict[int, int], filters: str) -> list[tuple]:
    """Rows of REPORT_SCHEMA for one part, from the sizes of ``shared_ids`` over all filters, then good and toxic documents."""
    n = len(filters)
    everything = (1 << n) - 1
    counts = [[0] * (1 << n) for _ in range(3)]  # by failed filters: all documents, good ones, toxic ones
    for mask, size in sizes.items():
        for kind, counted in enumerate((True, mask >> n & 1, mask >> n & 2)):
            if counted:
                counts[kind][mask & everything] += size

    def removed(kind: int, step: int, before: int) -> int:
        return sum(counts[kind][m] for m in range(1, 1 << n) if m >> step & 1 and not m & before)

    table = {(k, f, before): removed(k, f, before) for k in range(3) for f in range(n) for before in range(1 << n) if not before >> f & 1}
    orders = list(permutations(range(n)))
    before_in = {(order, f): sum(1 << g for g in order[: order.index(f)]) for order in orders for f in range(n)}
    over_orders = [sum(table[0, f, before_in[order, f]] for order in orders) for f in range(n)]
    rows = []
    for order in orders:
        kept = documents
        for step, f in enumerate(order, 1):
            before = before_in[order, f]
            now = table[0, f, before]
            kept -= now
            rows.append((
                part, "".join(filters[g] for g in order), step, kept, now, table[0, f, 0] - now, counts[0][1 << f],
                table[1, f, before], table[2, f, before], over_orders[f],
            ))
    return rows


def audit_filters(docs: DataFrame, filters: str, marks: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Report every order and step of ``filters`` for each part of ``docs``.

    ``docs`` has ``doc_id``, ``part`` and a boolean column for each letter of
    ``filters``, true where the document fails (null: it passes). ``marks`` has
    ``doc_id``, ``good`` and ``toxic``. Rows without an id are not counted;
    repeated ids count once and fail what any of their rows fails. The columns:

    * ``filter_order``, ``step``: the order of the filters, and the place of this one
    * ``kept``, ``removed``: documents left after this step, and removed by it
    * ``redundant``: documents that fail this filter but were removed before
    * ``unique_fails``: documents that fail no other filter
    * ``good_lost``, ``toxic_lost``: marked documents among the removed ones
    * ``shapley``: what this filter removes, summed over all orders
    """

    def ids_where(condition: F.Column) -> F.Column:
        return F.array_sort(F.collect_set(F.when(condition, F.col("doc_id"))))

    block = F.floor(F.col("doc_id") / F.lit(range_ids)).alias("block")
    failing = docs.where("doc_id is not null").groupBy("part", block).agg(
        F.size(F.collect_set("doc_id")).alias("documents"), *[ids_where(F.col(f)).alias(f"fails_{i}") for i, f in enumerate(filters)]
    )
    marked = marks.groupBy(block).agg(ids_where(F.col("good")).alias("good"), ids_where(F.col("toxic")).alias("toxic"))
    names = [*[f"fails_{i}" for i in range(len(filters))], "good", "toxic"]
    any_filter = (1 << len(filters)) - 1

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, documents, *lists in zip(batch["part"], batch["documents"], *[batch[c] for c in names], strict=True):
                rows.append((part, 0, documents))
                sizes = shared_ids([[] if ids is None else ids.tolist() for ids in lists])
                rows += [(part, mask, size) for mask, size in sizes.items() if mask & any_filter]
            yield pd.DataFrame(rows, columns=["part", "mask", "ids"])

    sizes = failing.join(marked, "block", "left").mapInPandas(merge, "part string, mask int, ids long")
    totals = sizes.groupBy("part", "mask").agg(F.sum("ids").alias("ids"))

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(rows["mask"].tolist(), rows["ids"].tolist(), strict=True))
        return pd.DataFrame(order_report(rows["part"].iloc[0], found.pop(0), found, filters), columns=[c.split()[0] for c in REPORT_SCHEMA.split(", ")])

    # A part has one row for each combination of filters and marks that occurs.
    return totals.groupBy("part").applyInPandas(report, REPORT_SCHEMA)


def _word_counts(data: bytes) -> tuple[int, int]:
    """Words of a text, and different ones among them."""
    total, different, at = 0, set(), 0
    while at < len(data):
        cut = _SPACE.search(data, at + CUT_BYTES)
        end = cut.start() if cut else len(data)
        words = data[at:end].split()  # bytes split at the six white-space characters of ASCII only
        total += len(words)
        different.update(words)
        at = end
    return total, len(different)


def text_faults(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` (null: empty) and the five quality filters over ``text`` (null: empty), true where a document fails.

    * A: fewer than 200 words
    * B: fewer than half of the words are different
    * C: more than one character in fifty is a capital A-Z
    * D: holds one of ``#$%&*|``
    * E: the same text as a document with a smaller id
    """

    @F.pandas_udf("A boolean, B boolean, C boolean, D boolean")
    def faults(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            data = text.encode("utf-8", "surrogatepass")
            words, different = _word_counts(data)
            capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            marks = len(data) - len(data.translate(None, b"#$%&*|"))
            rows.append((words < 200, 100 * different < 50 * words, 100 * capitals > 2 * len(text), marks > 0))
        return pd.DataFrame(rows, columns=["A", "B", "C", "D"])

    text = F.coalesce(F.col("text"), F.lit(""))
    judged = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), faults(text).alias("_faults"), F.sha2(text, 256).alias("digest"))
    # Written once, without the texts: what follows reads it twice.
    judged = staged(judged.select("doc_id", "part", "_faults.*", "digest"))
    copied = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    # Written too, so that Spark can split the join where one text has very many copies.
    firsts = staged(copied.drop("copies"))
    return judged.join(firsts, "digest", "left").withColumn("E", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))).drop("digest", "first_id")


def quality_filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of the five quality filters, for each source of the documents."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(text_faults(docs), "ABCDE", marks)
