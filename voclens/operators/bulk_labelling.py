"""Labelling through a model's bulk interface, which takes requests as files and replies when all are done.

Bulk calls cost less than single ones. All open texts go out together; those
without a valid reply go out again, three times at most.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.functions.replies import with_reply_labels
from voclens.plans.incoming import PROMPT_HEAD, PROMPT_TAIL
from voclens.schema import LABEL_COLUMNS, MAX_ATTEMPTS

#: Bulk interfaces limit the requests in one file.
REQUESTS_PER_FILE = 50_000
REQUEST_SCHEMA = "id long, prompt string"

#: Sends the request files of a folder (JSON lines of ``id`` and ``prompt``) as the
#: given round, from 1, and returns the replies in any order: ``id`` and ``reply``.
BulkModel = Callable[[str, int], DataFrame]


@dataclass
class BulkLabeller:
    """An ingest labeller; ``folder`` on shared storage keeps the requests and their outcomes.

    A request without a reply, or with a null one, is a failed call. If an id
    gets several replies, the smallest by code point counts.
    """

    model: BulkModel
    folder: str
    requests_per_file: int = REQUESTS_PER_FILE
    counts: list[tuple] = field(default_factory=list)

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark, run = rows.sparkSession, f"{self.folder}/{uuid.uuid4().hex}"
        self.counts = []
        left = rows.select("id", F.concat(F.lit(PROMPT_HEAD), "text", F.lit(PROMPT_TAIL)).alias("prompt"))
        outcomes = []
        for number in range(1, MAX_ATTEMPTS + 1):
            outcome = self._round(left, number, f"{run}/round-{number}")
            left = outcome.where("l is null").select("id", "prompt")
            outcomes.append(f"{run}/round-{number}/outcomes")
            done = outcome.agg(F.count("*"), F.count("l"), F.count_if(F.expr("l is null and replied")), F.count_if(F.expr("not replied"))).first()
            self.counts.append((number, *done))
            if done[0] == done[1]:
                break
        self.counts += [(number, 0, 0, 0, 0) for number in range(len(self.counts) + 1, MAX_ATTEMPTS + 1)]
        return spark.read.parquet(*outcomes).where("l is not null").select("id", *[f"l.{c}" for c in LABEL_COLUMNS])

    def _round(self, left: DataFrame, number: int, folder: str) -> DataFrame:
        """Ask for all rows of ``left``: whether there was a reply (``replied``), the labels of a valid one (``l``), or the prompt to send again."""
        spark = left.sparkSession
        left.write.option("maxRecordsPerFile", self.requests_per_file).json(f"{folder}/requests")
        asked = spark.read.schema(REQUEST_SCHEMA).json(f"{folder}/requests")
        replies = self.model(f"{folder}/requests", number).groupBy("id").agg(F.min("reply").alias("reply"))
        checked = with_reply_labels(asked.join(replies, "id", "left"), "reply", "l")
        checked.select("id", F.when(F.col("l").isNull(), F.col("prompt")).alias("prompt"), F.col("reply").isNotNull().alias("replied"), "l").write.parquet(f"{folder}/outcomes")
        return spark.read.parquet(f"{folder}/outcomes")

    def rounds(self, spark: SparkSession) -> DataFrame:
        """What each round of the last run asked for and got."""
        return spark.createDataFrame(self.counts, "round int, requests long, labelled long, invalid long, no_reply long")
