"""The stored table moves from one state to the next in one step, and keeps what it holds."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voclens.plans.compaction import compact_feedback_store
from voclens.schema import FEEDBACK_COLUMNS, FEEDBACK_SCHEMA
from voclens.sources.store import FeedbackStore
from voclens.sources.tables import read_feedback

DAY = dt.datetime(2025, 3, 1)


def rows(spark, *ids, text="x"):
    made = [(i, "web", text, DAY, None, None, None, None, None, 1) for i in ids]
    return spark.createDataFrame(made, FEEDBACK_SCHEMA)


def content(df):
    return sorted(tuple(r) for r in df.select(*FEEDBACK_COLUMNS).collect())


class Stopped(FeedbackStore):
    """A store whose job dies after writing data files, before they count."""

    def _publish(self, spark, files):
        raise RuntimeError("made-up stop")


def test_an_interrupted_write_leaves_no_trace(spark, scratch):
    store = FeedbackStore(f"{scratch}/store")
    store.append(rows(spark, 1, 2))
    before = content(store.read(spark))
    stopped = Stopped(store.root)
    changes = rows(spark, 1).select("id", F.lit("new").alias("text"))
    for write in (lambda: stopped.append(rows(spark, 3)), lambda: stopped.replace(rows(spark, 4)), lambda: stopped.update(changes)):
        with pytest.raises(RuntimeError):
            write()
        assert content(store.read(spark)) == before


def test_what_was_read_stays_while_the_table_moves_on(spark, scratch):
    store = FeedbackStore(f"{scratch}/store")
    store.append(rows(spark, 1))
    earlier = store.read(spark)
    store.update(rows(spark, 1).select("id", F.lit("changed").alias("text")))
    store.append(rows(spark, 2))
    assert [r["text"] for r in earlier.collect()] == ["x"]
    assert {r["id"]: r["text"] for r in store.read(spark).collect()} == {1: "changed", 2: "x"}


def test_update_writes_only_files_with_changed_rows(spark, scratch):
    store = FeedbackStore(f"{scratch}/a store")
    for i in range(4):
        store.append(rows(spark, 10 * i, 10 * i + 1).coalesce(1))
    before = store.files(spark)
    changes = spark.createDataFrame([(11, "high", 0), (99, "low", 0)], "id long, urgency string, processing_failed int")
    assert store.update(changes) == 1
    after = store.files(spark)
    assert len(set(before) - set(after)) == 1
    assert len(set(before) & set(after)) == 3
    found = {r["id"]: (r["urgency"], r["processing_failed"], r["text"]) for r in store.read(spark).collect()}
    assert found.pop(11) == ("high", 0, "x")
    assert len(found) == 7
    assert set(found.values()) == {(None, 1, "x")}
    assert store.update(changes.where("id = 99")) == 0
    assert store.files(spark) == after


def test_update_can_clear_values(spark, scratch):
    store = FeedbackStore(f"{scratch}/store")
    store.append(rows(spark, 1))
    store.update(spark.createDataFrame([(1, None)], "id long, text string"))
    assert store.read(spark).first()["text"] is None


def test_a_table_copied_there_as_plain_files_counts(spark, scratch):
    store = FeedbackStore(f"{scratch}/store")
    rows(spark, 1, 2).write.parquet(store.table_path)
    store.ensure(spark)
    store.append(rows(spark, 3))
    assert [r[0] for r in content(store.read(spark))] == [1, 2, 3]
    assert FeedbackStore(f"{scratch}/none").read(spark).collect() == []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_compaction_keeps_every_value(spark, request, which, scratch):
    feedback = read_feedback(spark, request.getfixturevalue(which))
    store = FeedbackStore(f"{scratch}/store")
    store.seed_from(feedback.repartition(30))
    with pytest.raises(RuntimeError):
        compact_feedback_store(spark, Stopped(store.root))
    key = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert key(store.read(spark)) == key(feedback)
    compact_feedback_store(spark, store)
    assert len(store.files(spark)) == 1
    assert store.read(spark).schema == feedback.schema
    assert key(store.read(spark)) == key(feedback)
    store.append(rows(spark, -1))
    assert store.read(spark).count() == feedback.count() + 1


def test_filters_skip_most_of_a_compacted_table(spark, sf001, scratch):
    store = FeedbackStore(f"{scratch}/store")
    store.seed_from(read_feedback(spark, sf001).repartition(20))

    def share_to_read(column, low, high):
        """Share of rows in parts of files whose smallest and largest value leave room for the wanted ones."""
        total = needed = 0
        for name in store.files(spark):
            meta = pq.ParquetFile(os.path.join(store.table_path, name)).metadata
            for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
                at = next(i for i in range(group.num_columns) if group.column(i).path_in_schema == column)
                stats = group.column(at).statistics
                total += group.num_rows
                if stats.has_min_max and stats.min <= high and stats.max >= low:
                    needed += group.num_rows
        return needed / total

    wanted = [("category", "bug", "bug", 0.6), ("category", "praise", "praise", 0.4), ("urgency", "high", "high", 0.6),
              ("created_at", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 3), 0.5)]
    assert min(share_to_read(c, low, high) for c, low, high, _ in wanted) > 0.95
    compact_feedback_store(spark, store, rows_per_file=60)
    for column, low, high, most in wanted:
        assert share_to_read(column, low, high) < most, column
