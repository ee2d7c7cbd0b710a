"""Session settings the library relies on.

On a cluster the session comes from the deployment; ``build_session`` is
for local runs and tests. Every job assumes a UTC session time zone, since
offsets in creation times are converted to UTC.
"""

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "voclens") -> SparkSession:
    """A session with the settings the jobs expect. Master and shuffle partitions stay as deployed unless given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staging.

    Jobs that stage data or keep stream progress write below it. It comes
    from ``spark.checkpoint.dir`` and must be on storage every executor
    sees. Only a local-mode session without the setting gets a fresh local
    folder, since there the driver is the only executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder on shared storage")
        found = tempfile.mkdtemp(prefix="voclens-work-")
        sc.setCheckpointDir(found)
    return found.rstrip("/")
