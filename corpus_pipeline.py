"""Prepares landed documents for training: filters, removes repetition and encodes what is left.

``STAGES`` lists the steps in order. Each one takes the documents that the step before it
kept, as a stored table, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.decontamination import find_leaks
from wattgrid.llm.lines import drop_repeated_lines
from wattgrid.llm.near_copies import drop_near_copies
from wattgrid.llm.pieces import default_model, encode_documents, load_vocabulary
from wattgrid.llm.texts import stored
from wattgrid.llm.toxicity import keep_clean, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted to all labelled ones doesn't call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return keep_clean(docs, train_toxicity(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat another one."""
    return drop_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no item of the benchmark table."""
    key = F.xxhash64("doc_id", "text")  # identifiers may be missing or repeated
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("doc_id").alias("_leaked")).distinct(), key == F.col("_leaked"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled pieces of every document."""
    return encode_documents(docs, load_vocabulary(default_model()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents; returns the encoded ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
