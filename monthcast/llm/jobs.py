"""Ready-made runs of the operators over stored tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.llm import html_text, packing, personal_data, secret_scan, simhash, substring_dedup, token_counts, toxicity, vector_search, word_bpe
from monthcast.session import new_run_dir
from monthcast.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as power-of-two training sequences, with a checksum of each piece's token ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the basic findings, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.scan(docs, new_run_dir(spark, "secret-ledger"), path="doc_id")
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("path").alias("doc_id"),
        *map(count, basic),
        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the words that stay."""
    cut = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"), window=50, keep_spacing=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of the decoded text."""
    vocabulary = _tokenizer("word_bpe_49k.json")
    both = word_bpe.decode(word_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.TextCnn:
    """Trained on the labelled documents but those held out: a quarter, by a checksum of the id."""
    return toxicity.fit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~_held_out()))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    if docs.isEmpty():  # nothing to learn from
        return spark.createDataFrame([], T.StructType([docs.schema["doc_id"]]).add("held_out", "boolean").add("score", "double").add("predicted", "int"))
    scored = toxicity.score(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what the patterns found, and all spans."""
    found = personal_data.find(read_table(spark, data_dir, "documents"))
    basic = tuple(personal_data.PATTERNS)
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, basic), F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(*basic))), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return html_text.extract(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it is over 512 tokens.

    ``cache`` is a folder of counts from earlier runs, which this run uses and adds to; by default
    the run starts a new one.
    """
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), cache or new_run_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
