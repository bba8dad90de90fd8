"""Prepare a document table for language-model training, stage by stage.

``run(spark, tables_dir)`` reads ``documents.parquet`` and takes it through ``STAGES``; each stage is written to the
shared folder before the next one reads it, so a lost executor or a restart costs one stage. All stages share
their executors, so each hands out texts in small batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noticekit.llm import bpe, jaccard, leakage, passages, toxicity
from noticekit.session import hand_out_small_batches, new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` in a session that hands out small batches, also when its result is read."""
    @wraps(stage)
    def started(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        hand_out_small_batches(spark)
        return stage(spark, docs, tables_dir)

    return started


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic by a model learned from the labels."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


@in_small_batches
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 0.8 of its five-word shingles."""
    return jaccard.one_per_group(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    cut = passages.remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return leakage.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(docs.columns)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document; ``exact`` tells that they decode to the very text."""
    vocabulary = bpe.read_vocabulary()
    # Stored between the two, so that executors hold the workers of one of them at a time.
    coded, folder = bpe.encode_texts(docs, vocabulary), new_work_dir(spark, "encoded-documents")
    coded.write.parquet(folder)
    coded = bpe.decode_ids(spark.read.schema(coded.schema).parquet(folder), vocabulary)
    return (coded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "exact": F.col("decoded") == F.coalesce("text", F.lit(""))})
            .drop("text", "decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take ``documents`` through all stages and return the encoded documents."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, tables_dir)
        out.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{number}")
    return docs
