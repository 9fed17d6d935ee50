"""Prepare a text corpus for training, stage by stage.

Each stage takes all documents that the one before it kept and returns what it
keeps. Results are written to the shared work folder between stages, so that a
lost executor never sets the run back further than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.byte_pairs import VOCABULARY, encoding_digests
from storeflow.llm.chunks import tokenizer_path
from storeflow.llm.contamination import find_leaks
from storeflow.llm.near_duplicates import near_duplicates
from storeflow.llm.repeated_lines import remove_repeated_lines
from storeflow.llm.toxicity import classify
from storeflow.workspace import run_folder


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among the dropped ones; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, classify(docs, labels).where("rejected"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has shown; every document stays."""
    cleaned = remove_repeated_lines(docs).drop("n_removed_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return encoding_digests(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("byte pairs", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
