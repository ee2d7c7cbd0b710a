"""Joins of a run's new rows against large, growing tables."""

from pyspark.sql import DataFrame


def without_known_keys(rows: DataFrame, known: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` whose ``key`` is not among the keys of ``known``.

    The stored table is usually far larger than one run's new rows. Its keys
    are first reduced to those that the run has, and only these few take part
    in the anti-join. Spark chooses the join by the size of the run's keys; if
    they are small, the stored keys are filtered where they are read.
    """
    keys = rows.select(key).distinct()
    return rows.join(known.select(key).join(keys, key, "left_semi"), key, "left_anti")
