"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns the same
columns; the last one returns the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomcost.llm import decontamination, packing, personal_data, quality, simhash
from bomcost.llm.common import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.score_quality(docs, into="_quality").filter("_quality >= 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs, shingle=4, most=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return (
        decontamination.find_benchmark(docs, benchmark, into="_found")
        .filter(F.size("_found.hits") == 0)
        .select(*docs.columns)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the token ids of all documents into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
