"""Keeping the feedback table in a relational database through JDBC.

Writes append the ten columns; reads split the table into ranges of ``id``
so several tasks fetch it in parallel, and cast the columns back to the
table's types. Timestamps are read as zone-free values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.schema import FEEDBACK_SCHEMA


def write_feedback_jdbc(feedback: DataFrame, url: str, table: str, properties: dict[str, str],
                        mode: str = "append", batch_size: int = 10_000) -> None:
    """Write the ten feedback columns to ``table``."""
    cols = [f.name for f in FEEDBACK_SCHEMA.fields]
    (
        feedback.select(*cols)
        .write.mode(mode)
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


def read_feedback_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                       partitions: int = 8) -> DataFrame:
    """Read ``table`` back with the feedback schema, in ``partitions``
    ranges of id found from the table's smallest and largest id."""
    bounds = (
        spark.read.option("preferTimestampNTZ", "true")
        .jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    reader = spark.read.option("preferTimestampNTZ", "true")
    if bounds is None or bounds["lo"] is None:
        raw = reader.jdbc(url, table, properties=properties)
    else:
        raw = reader.jdbc(url, table, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                          numPartitions=partitions, properties=properties)
    lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in FEEDBACK_SCHEMA.fields])
