"""Positions in a table that is sorted over many tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voclens.llm.staging import staged

_ROW_BITS = 33  # Spark numbers the rows of each task from (task number) * 2**33 on


def totals_before(df: DataFrame, part: str, amount: F.Column) -> DataFrame:
    """For each value of ``part``, the sum of ``amount`` over all smaller ones, as ``before``.

    The running sum sees one row for each part, never the rows themselves.
    """
    sums = df.groupBy(part).agg(F.sum(amount).alias("_sum"))
    smaller = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(part, F.coalesce(F.sum("_sum").over(smaller), F.lit(0)).cast("long").alias("before"))


def with_rank(df: DataFrame, name: str, *order: F.Column) -> DataFrame:
    """Add each row's place (from 1) when all rows are sorted by ``order``."""
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = staged(dealt.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_task", F.shiftright("_place", _ROW_BITS))
    before = totals_before(placed, "_task", F.lit(1))
    # One row for each task that sorted: small enough to send everywhere.
    found = placed.join(F.broadcast(before), "_task")
    in_task = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return found.withColumn(name, F.col("before") + in_task + 1).drop("_task", "_place", "before")
