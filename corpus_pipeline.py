"""Prepares a raw document corpus for training a language model, stage by stage.

Every stage takes what the stage before kept. All but the last return documents
with their columns as they were; the last adds the tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voclens.llm.decontamination import find_leaks
from voclens.llm.language import identify_language, train_language_model
from voclens.llm.near_duplicates import near_duplicates
from voclens.llm.pieces import default_model_path, encode_pieces, read_model
from voclens.llm.repeated_text import remove_repeated_text
from voclens.llm.staging import staged
from voclens.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach.

    If none is labelled, nothing tells languages apart, and only documents without letters go.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = train_language_model(docs, "doc_id")
    # The documents stay apart from the decision, so that no column of theirs is replaced.
    apart = docs.select("text", F.struct(*docs.columns).alias("document"))
    return identify_language(apart, model).where("not lang_rejected").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares four fifths of its five-word shingles."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut text that already stands in an earlier document; the document stays."""
    return remove_repeated_text(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the tokens of each document."""
    return encode_pieces(docs, read_model(default_model_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; what each stage keeps is written to shared storage."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
