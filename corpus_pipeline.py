"""Corpus preparation in five stages: quality, near duplicates, benchmark leaks, source mix, shards.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.llm import decontamination, mixing, quality, sharding, simhash_dedup
from bursa.llm.corpus import read_table
from bursa.session import new_job_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules or that the classifier rejects."""
    return quality.keep_good(docs, quality.train_quality_model(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its shard and its place there."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's output is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
