"""Cleaning a corpus for training: each stage takes the documents that the one before it kept.

Every stage writes its result as Parquet, and the next one reads it. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import jobs, packing, secret_scan, simhash, substring_dedup, toxicity
from monthcast.llm.spans import sanitised
from monthcast.session import new_run_dir
from monthcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below their language's threshold. The classifier learns from the stored labels.

    Without documents there is nothing to learn or to drop.
    """
    if docs.isEmpty():
        return docs
    net = jobs.toxicity_model(spark, sf_dir)
    scored = toxicity.score(docs.select(F.struct(*docs.columns).alias("doc")), net, keep="doc", text="doc.text")
    return scored.where(F.col("score") < toxicity.threshold(net, "doc.lang")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any without an id if none has one.

    A document is its id and its text: of repeated rows one stays, and different texts under one id are
    judged apart.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("place")
    groups = simhash.near_duplicates(docs.select(place, "text"), doc_id="place", shingle=3, radius=3)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("place")).distinct()
    left = docs.select(F.struct(*docs.columns).alias("doc"), place).join(gone, "place", "left_anti")
    return left.dropDuplicates(["place"]).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left are dropped."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = substring_dedup.remove_repeats(docs, window=50, keep=tuple(others))
    cut = cut.where((F.size("removed") == 0) | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
    now = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast("long")} | {c: F.col(f"rest.`{c}`") for c in others}
    return cut.select(*(now[c].alias(c) for c in docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each secret replaced by its kind in brackets."""
    found = secret_scan.scan(docs, new_run_dir(spark, "secret-ledger"), path="doc_id").where(F.size("findings") > 0)
    found = found.select("blob", "findings").dropDuplicates(["blob"])
    marked = docs.select(F.struct(*docs.columns).alias("doc"), secret_scan.blob_address("text").alias("blob")).join(found, "blob", "left")
    text = F.when(F.col("findings").isNull(), F.col("doc.text")).otherwise(sanitised(F.col("doc.text"), F.col("findings")))
    now = {"text": text, "n_chars": F.length(text).cast("long")}
    return marked.select(*(now.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, ready for training."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs, out = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
