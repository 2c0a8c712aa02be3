"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each gets what the one before kept,
written as Parquet and read again, so a lost executor or a failed stage costs
no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import decontaminate, packing, quality, secrets, simhash
from tallyline.session import new_run_root
from tallyline.sources import read_table, write_stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from ``labels``."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    return quality.drop_low_quality(docs, quality.learn_quality(docs, labels))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with an item of ``benchmark``."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords by a mask; every document stays."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give each its place in a training sequence."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    root = new_run_root(spark, "corpus")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_stage(stage(spark, docs, sf_dir), root, name.replace(" ", "-")))
    return docs
