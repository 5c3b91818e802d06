"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomcost.llm import (
    centroids,
    decontamination,
    licenses,
    line_rules,
    packing,
    quality,
    repeats,
    simhash,
    token_files,
    url_filter,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to binary files, read them back, and return each one's place and checksum."""
    docs = _table(spark, data_dir, "documents")
    shards = token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end_id=0)
    read = token_files.read_token_files(shards)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and the items they come from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_copies(_table(spark, data_dir, "documents"), shingle=4, most=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


PAGE_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
LICENSE_PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, by host rules or else by its host's trust over links."""
    return url_filter.judge(_table(spark, data_dir, "pages"), PAGE_RULES)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and statements found in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs, LICENSE_PHRASES).select(
        "doc_id",
        "licenses.n_words",
        F.col("licenses.n_phrases").alias("n_base"),
        "licenses.first_word",
        "licenses.last_word",
        F.array_join("licenses.phrase_labels", ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"),
        "licenses.score",
    )


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    cleaned = line_rules.clean_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return cleaned.select("doc_id", *(f"cleaning.{c}" for c in counts))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs).select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= 0.5).alias("kept"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the passages that occur earlier, and a checksum of it."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    return found.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 16, its distance to the centroid, and how compact the clusters are."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = centroids.whole_numbers(vectors, "embedding", size=64, scale=64).select("vec_id", "vector")
    first = centroids.chosen_by_hash(vectors, "vec_id", seed=1, k=16)
    found, last = centroids.cluster_vectors(vectors, first.reshape(-1, 64), rounds=3)
    sums = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, total, sum(sums.values()), centroids.checksum(last[c])) for c, total in sums.items()]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])
