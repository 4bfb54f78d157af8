"""Corpus pipeline: from raw documents to token counts, one stage after another.

Every stage takes (spark, docs, data folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's input.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens import config
from taxilens.llm import bpe, decontaminate, jaccard_join, nb_svm, secret_scan

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = nb_svm.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return nb_svm.with_score(docs, model).where(F.col("_score") >= nb_svm.KEEP_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group (5 words, 80 %).

    Ids may be null or repeated, so rows are told apart by a hash of id and text. Rows equal in both are
    copies of one another, of which one stays, also if they are empty. A null id counts as the largest.
    """
    rows = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("_row"))
    groups = jaccard_join.group(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct() \
        .join(rows.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "_row").checkpoint()
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first"))
    others = members.join(first, "component_id").where(F.col("_row") != F.col("first._row")).select("_row")
    repeated = members.where("n > 1").select("_row")
    kept = rows.join(others, "_row", "left_anti")
    copies = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row", "doc_id", "text"])
    return kept.join(repeated, "_row", "left_anti").union(copies).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs.select(*COLUMNS), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts and renews their lengths."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE)
    return bpe.with_tokens(docs, path).select("doc_id", "lang", "source", "_bpe.*")


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    root = f"{config.checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
