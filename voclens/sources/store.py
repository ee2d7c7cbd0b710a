"""The stored feedback table and the ingest's ledger of treated files.

A store is a folder on shared storage:

* ``feedback``   the data files of the ten-column labelled table, in one folder
  for each write
* ``versions``   one small text file for each state of the table, naming its
  data files; the last one counts
* ``ingest_log`` one row per landed file the ingest has treated, with its
  status and counts, so a restarted ingest never treats a file twice

A write adds data files first and then a version, in one step, so readers see
the table before or after it and never a mix, and a write that stops half-way
leaves no trace in the table. Data files never change: what was read once stays
readable while the table moves on. Files that no version needs any more are
left to the deployment to remove.

There is no primary key: uniqueness of ``id`` comes from the ingest's anti-join
against the table, which is safe for one writer at a time.
"""

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from voclens.schema import FEEDBACK_COLUMNS, FEEDBACK_SCHEMA
from voclens.session import work_dir

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("processed", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("bad_rows", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType = FEEDBACK_SCHEMA) -> None:
    """Create an empty table with ``schema`` at ``path`` unless data is there.

    Save mode ``ignore`` leaves an existing table untouched, so this is safe
    to run before every read or append.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The feedback table at ``path``; a missing table reads as zero rows."""
    return read_or_empty(spark, path, FEEDBACK_SCHEMA).select(*FEEDBACK_COLUMNS)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the session's shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class FeedbackStore:
    root: str

    @property
    def table_path(self) -> str:
        return f"{self.root.rstrip('/')}/feedback"

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/ingest_log"

    def staging_path(self, run_id: str, step: str) -> str:
        return f"{self.root.rstrip('/')}/_staging/{run_id}/{step}"

    def _fs(self, spark: SparkSession):
        """A function that makes Hadoop paths, and the file system of this store."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path, path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, spark: SparkSession, folder: str) -> list[str]:
        """Visible files in a folder of the store; none if it is missing."""
        path, fs = self._fs(spark)
        found = path(f"{self.root.rstrip('/')}/{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(found) if s.isFile()] if fs.exists(found) else []
        return sorted(n for n in names if n[0] not in "._")

    def discard_staged(self, spark: SparkSession, run_id: str, *steps: str) -> None:
        """Remove what a running job staged under its own id and no longer needs."""
        path, fs = self._fs(spark)
        for step in steps:
            fs.delete(path(self.staging_path(run_id, step)), True)

    def files(self, spark: SparkSession) -> list[str]:
        """Data files of the table as it stands, relative to ``feedback``.

        A table without versions, such as one copied there as plain Parquet, is
        all files of the folder.
        """
        versions = self._names(spark, "versions")
        if not versions:
            return self._names(spark, "feedback")
        path, fs = self._fs(spark)
        stream = fs.open(path(f"{self.root.rstrip('/')}/versions/{versions[-1]}"))
        try:
            return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
        finally:
            stream.close()

    def _publish(self, spark: SparkSession, files: list[str]) -> None:
        """Make ``files`` the table, in one step."""
        path, fs = self._fs(spark)
        last = self._names(spark, "versions")[-1:]
        number = int(last[0]) + 1 if last else 1
        target = path(f"{self.root.rstrip('/')}/versions/{number:012d}")
        draft = path(f"{self.root.rstrip('/')}/versions/_{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray("\n".join(files), "utf-8"))
        finally:
            stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job has written version {number} of {self.root}")

    def _write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` as new data files, which no version names yet."""
        folder = uuid.uuid4().hex
        rows.select(*FEEDBACK_COLUMNS).write.option("compression", "zstd").parquet(f"{self.table_path}/{folder}")
        return [f"{folder}/{name}" for name in self._names(rows.sparkSession, f"feedback/{folder}")]

    def _read(self, spark: SparkSession, files: list[str]) -> DataFrame:
        if not files:
            return spark.createDataFrame([], FEEDBACK_SCHEMA)
        return spark.read.schema(FEEDBACK_SCHEMA).parquet(*[f"{self.table_path}/{name}" for name in files])

    def ensure(self, spark: SparkSession) -> None:
        """Create the feedback table if absent; the ledger is created by its
        first append, and a missing ledger reads as empty."""
        if not self._names(spark, "versions") and not self._names(spark, "feedback"):
            self._publish(spark, [])

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it stands now; later writes do not change what this reads."""
        return self._read(spark, self.files(spark))

    def read_log(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.log_path, LOG_SCHEMA)

    def append(self, rows: DataFrame) -> None:
        """Add rows: all of them or, if the job stops, none."""
        before = self.files(rows.sparkSession)
        self._publish(rows.sparkSession, before + self._write(rows))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table, or leave it as it is if the job stops."""
        self._publish(rows.sparkSession, self._write(rows))

    def update(self, changes: DataFrame) -> int:
        """Give stored rows new values, and return how many there are.

        ``changes`` has ``id``, each one once, and any other columns of the
        table. It is evaluated once. Ids that are not stored are ignored. Only
        data files that hold a changed row are written anew, and the table moves
        to them in one step. Without such rows it stays as it is.
        """
        spark, run_id = changes.sparkSession, uuid.uuid4().hex
        staged = self.staging_path(run_id, "changes")
        changes.write.parquet(staged)
        changes = spark.read.schema(changes.schema).parquet(staged)
        before = self.files(spark)
        stored = self._read(spark, before).select("id", F.col("_metadata.file_path").alias("file")) if before else None
        hit = stored.join(changes.select("id"), "id", "left_semi").groupBy("file").count().collect() if stored else []
        if hit:
            # One name for each data file, as in every version.
            touched = {unquote(r["file"]).rsplit("/feedback/", 1)[1] for r in hit}
            new = changes.select("id", F.struct(*[c for c in changes.columns if c != "id"]).alias("new"))
            value = lambda c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in changes.columns and c != "id" else F.col(c)
            rows = self._read(spark, sorted(touched)).join(new, "id", "left").select(*[value(c) for c in FEEDBACK_COLUMNS])
            self._publish(spark, [f for f in before if f not in touched] + self._write(rows))
        self.discard_staged(spark, run_id, "changes")
        return sum(r["count"] for r in hit)

    def append_log(self, rows: DataFrame) -> None:
        rows.select(*[f.name for f in LOG_SCHEMA.fields]).write.mode("append").parquet(self.log_path)

    def seed_from(self, feedback: DataFrame) -> None:
        """Start the table from an existing feedback DataFrame (e.g. a copy
        of a production table) when the store has none yet."""
        if not self.files(feedback.sparkSession):
            self.replace(feedback)
