"""Counting tokens through a cache keyed by digests.

A text's count depends on nothing but the text and the tokenizer, so it is stored under the digests
of both. A run joins its texts to the stored counts, encodes each text that has none once, however
many documents hold it, and adds the new counts to the cache.

The cache is a folder of Parquet commits, one for each run. Every row is right on its own, so commits
of runs that died or ran at the same time do no harm. A changed tokenizer file has another digest and
starts with no counts.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from importlib.metadata import version

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.packing import _encoding
from monthcast.llm.skew import join_spread
from monthcast.llm.text import slices

#: Most missing texts whose digests are sent to every executor (32 bytes each).
MOST_BROADCAST = 200_000

#: The library that reads each kind of tokenizer file.
LIBRARIES = {".tiktoken": "tiktoken", ".json": "tokenizers", ".model": "sentencepiece"}

_COUNTS = "tokenizer string, content binary, n_tokens long"


def tokenizer_version(tokenizer_file: str) -> str:
    """A digest of the tokenizer's file, its library and that library's version."""
    library = LIBRARIES[os.path.splitext(tokenizer_file)[1]]
    with open(tokenizer_file, "rb") as f:
        return hashlib.sha256(f"{library} {version(library)} ".encode() + f.read()).hexdigest()


@lru_cache(maxsize=2)
def counter(tokenizer_file: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts, without tokens that a library adds around them."""
    kind = os.path.splitext(tokenizer_file)[1]
    if kind == ".tiktoken":
        encoding = _encoding(tokenizer_file)
        return lambda texts: [len(encoding.encode(t, allowed_special="all")) for t in texts]
    if kind == ".json":
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        library = Tokenizer.from_file(tokenizer_file)
        library.no_truncation()
        library.no_padding()
        return lambda texts: [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=tokenizer_file)
    return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]


def stored(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """content and n_tokens: each text's count under this tokenizer version; empty before the first run."""
    try:
        rows = spark.read.schema(_COUNTS).option("recursiveFileLookup", "true").parquet(cache)
    except AnalysisException:
        rows = spark.createDataFrame([], _COUNTS)
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, doc_id: str = "doc_id", text: str = "text", normalise: Callable[[Column], Column] = lambda t: t) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens, a row for each row of ``docs``.

    ``tokenizer_file`` is a .tiktoken, .json (tokenizers) or .model (sentencepiece) file that every
    executor can open; ``cache`` is a folder on shared storage. ``normalise`` changes texts before
    they are digested and counted, to share counts between texts that are prepared alike later on;
    by default null becomes empty and nothing else changes. Null and repeated ids are kept; other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_version(tokenizer_file)
    plain = F.coalesce(F.col(text), F.lit(""))
    addressed = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(plain).cast("long").alias("n_bytes"), normalise(plain).alias("text"))
    addressed = addressed.withColumn("content", F.unhex(F.sha2("text", 256)))

    commit = f"{cache.rstrip('/')}/{uuid.uuid4().hex}"
    # Readers of the cache pass over names with an underscore.
    addressed.groupBy("content").agg(F.count("*").alias("n")).write.parquet(f"{commit}/_sizes")
    sizes = spark.read.parquet(f"{commit}/_sizes")
    sizes.select("content").join(stored(spark, cache, tokenizer), "content", "left_anti").write.parquet(f"{commit}/_misses")
    missing = spark.read.parquet(f"{commit}/_misses")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = counter(tokenizer_file)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counted(batch.column("text").to_pylist()), pa.int64())], names=["content", "n_tokens"])

    # Copies meet in the map tasks before anything is shuffled. With few misses, the other texts aren't shuffled at all.
    texts = addressed.select("content", "text")
    few = missing.count() <= MOST_BROADCAST
    if few:
        texts = texts.join(F.broadcast(missing), "content", "left_semi")
    texts = texts.groupBy("content").agg(F.first("text").alias("text"))
    if not few:
        texts = texts.join(missing, "content", "left_semi")
    counted = texts.mapInArrow(count, "content binary, n_tokens long")
    counted.select(F.lit(tokenizer).alias("tokenizer"), "content", "n_tokens").write.parquet(f"{commit}/counts")
    known = join_spread(addressed.drop("text"), stored(spark, cache, tokenizer), sizes, ["content"], ["doc_id"])
    return known.select("doc_id", "n_bytes", "n_tokens")
