"""Header CSV export files as they land in a folder.

Each export file has a header naming its columns (``id``, ``source``,
``text``, ``created_at``; order may differ between files; extra columns are
ignored) and one data row per record. Fields holding commas, quotes, CR or
LF are quoted, with quotes doubled; an empty field means NULL. A file's
landing time is its modification time.

Reading keeps all fields as text and matches columns by each file's own
header, so files with different column orders load correctly. A plain
``spark.read.csv(header=True)`` would take the first file's header for all.
"""

import datetime as dt
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voclens.schema import EXPORT_FIELDS

#: What stands for the id in every row of a file that lacks a column; the names of missing columns follow.
NO_COLUMN = "file without column "

#: Export files that a stream takes together unless told how many.
BYTES_PER_BATCH = 1_000_000_000

_CSV_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _generic_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def _widest_header(spark: SparkSession, paths) -> int:
    """Most columns that any header of the files at ``paths`` may have: one more than the commas in its first line."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    first = lines.where("_block = 0").groupBy("_file").agg(F.min_by("value", "_pos").alias("header"))
    return max(len(EXPORT_FIELDS), first.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 0)


def _utc_ntz(ltz):
    """A session-zone TIMESTAMP as a UTC TIMESTAMP_NTZ, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ltz.cast("timestamp_ntz"))


def parse_export_rows(raw: DataFrame) -> DataFrame:
    """Turn generic positional CSV rows into (file_name, row_no, landed_at,
    id, source, text, created_at), matching columns by the file's header.

    Rows of a file whose header lacks one of the columns get an id that says so
    (see NO_COLUMN) and no id can be, so that the ingest rejects that file and
    loads the others. Two files of one name in different folders fail the job:
    rows and the ledger know a file by its name.

    ``raw`` holds the ``_c*`` columns plus ``_file``, ``_name``, ``_landed``
    and ``_pos`` (read order). A file with quoted newlines is never split,
    so its rows are read in order, one after another, by one task: the
    header is its row with the smallest position and a data row's number is
    its distance from the header. Header and first position come from a
    per-file aggregate (combined within each task before the shuffle, one
    row per file) joined back on the file, so no file's rows are ever
    gathered into one task beyond the read itself.
    """
    cells = F.array(*[F.col(c) for c in raw.columns if c.startswith("_c")])
    rows = raw.select("_file", "_name", "_landed", "_pos", cells.alias("cells"))
    headers = rows.groupBy("_file").agg(
        F.min("_pos").alias("_start"), F.min_by("cells", "_pos").alias("header")
    )
    # One row for each file, so a name's files meet cheaply.
    same_name = F.count("*").over(Window.partitionBy(F.element_at(F.split("_file", "/"), -1)))
    clash = F.raise_error(F.concat(F.lit("another landed file has the same name: "), F.col("_file"))).cast("long")
    headers = headers.withColumn("_start", F.when(same_name == 1, F.col("_start")).otherwise(clash))
    numbered = rows.join(F.broadcast(headers), "_file").select(
        "_file", "_name", "_landed", "cells", "header", (F.col("_pos") - F.col("_start")).alias("row_no")
    )
    data = numbered.where(F.col("row_no") > 0)

    def field(name: str):
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))

    lacking = F.filter(F.array(*[F.lit(name) for name in EXPORT_FIELDS]), lambda name: ~F.coalesce(F.array_contains(F.col("header"), name), F.lit(False)))
    return data.select(
        F.when(F.size(lacking) > 0, F.concat(F.lit(NO_COLUMN), F.array_join(lacking, ", "))).otherwise(field("id")).alias("id"),
        *[field(name).alias(name) for name in EXPORT_FIELDS if name != "id"],
        F.col("_name").alias("file_name"),
        F.col("row_no").cast("long").alias("row_no"),
        _utc_ntz(F.col("_landed")).alias("landed_at"),
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_modification_time").alias("_landed"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def read_export_files(spark: SparkSession, paths) -> DataFrame:
    """Rows of the export files at ``paths`` (files, folders or globs), as text."""
    raw = spark.read.options(**_CSV_OPTIONS).option("header", "false").schema(_generic_schema(_widest_header(spark, paths))).csv(paths)
    return parse_export_rows(_with_file_metadata(raw))


def stream_export_paths(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The paths of export files as a stream, oldest first.

    A micro-batch takes ``files_per_batch`` files at most or, without that, files
    of about BYTES_PER_BATCH together, since each one has fixed costs.
    Files count however old they are when they arrive. Read each micro-batch
    with ``read_export_files`` and ``literal_path``.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    stream = spark.readStream.format("binaryFile").schema(schema)
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return stream.option(*limit).option("maxFileAge", "36500d").load(folder).select("path")


def literal_path(path: str) -> str:
    """A path as Spark's readers take it, without the meaning that brackets and stars have there."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def _hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_export_files(rows: DataFrame, folder: str, column_orders: dict[str, list[str]] | None = None) -> list[str]:
    """Write incoming rows as one header CSV file per ``file_name`` in ``folder``.

    Rows go in ``row_no`` order, each number once, NULL as an empty field, each file named by
    its ``file_name`` and stamped with its ``landed_at`` (taken as UTC) as
    modification time. ``column_orders`` gives some files another header
    order. Spark writes the rows in parallel into a hidden folder of its
    own, one part file per export file; the part files are then renamed
    into place and that folder removed. Returns the written paths.
    """
    spark = rows.sparkSession
    column_orders = column_orders or {}
    staging = f"{folder.rstrip('/')}/_export_write_{uuid.uuid4().hex}"
    default_rows = rows.where(~F.col("file_name").isin(*column_orders)) if column_orders else rows
    groups = [(tuple(EXPORT_FIELDS), default_rows)]
    for order in {tuple(o) for o in column_orders.values()}:
        names = [n for n, o in column_orders.items() if tuple(o) == order]
        groups.append((order, rows.where(F.col("file_name").isin(*names))))
    for order, part in groups:
        (
            part.repartition("file_name")
            .dropDuplicates(["file_name", "row_no"])
            .sortWithinPartitions("file_name", "row_no")
            .select(*order, "file_name")
            .write.mode("append")
            .partitionBy("file_name")
            .options(**_CSV_OPTIONS)
            .option("header", "true")
            .option("nullValue", "")
            .option("emptyValue", '""')
            .csv(staging)
        )
    landed = {
        r["file_name"]: r["landed_at"] for r in rows.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")).collect()
    }
    jvm, fs = _hadoop_fs(spark, folder)
    Path = jvm.org.apache.hadoop.fs.Path
    written = []
    for status in fs.globStatus(Path(f"{staging}/file_name=*/part-*")):
        src = status.getPath()
        name = unquote(src.getParent().getName().split("=", 1)[1])
        dst = Path(f"{folder.rstrip('/')}/{name}")
        if not fs.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")
        when = landed.get(name)
        if when is not None:
            fs.setTimes(dst, int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), -1)
        written.append(dst.toString())
    fs.delete(Path(staging), True)
    return sorted(written)
