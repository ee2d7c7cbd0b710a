"""Intermediate results on shared storage."""

import uuid

from pyspark.sql import DataFrame

from voclens.session import work_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so that a
    lost executor does not make Spark repeat the steps before. Zstandard makes
    texts a third smaller than Spark's default.
    """
    path = f"{work_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
