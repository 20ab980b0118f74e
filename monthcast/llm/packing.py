"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into blocks of the window length and then into one piece for
each binary digit of the rest: 5,000 tokens become 2048 + 2048 + 512 + 256 + 128 + 8. Every
piece is a sequence of its own and every length is a power of two, so a sequence never crosses
documents and needs no padding. Sequences of one length form a bucket; a training batch takes
its sequences from one bucket.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.text import slices

#: How the vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WINDOW = 2048


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def piece_lengths(n: int, window: int = WINDOW) -> list[int]:
    """n as whole windows and then the powers of two of the rest, longest first."""
    rest = n % window
    return [window] * (n // window) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = 1) -> DataFrame:
    """Tokenize ``text`` and cut each document into power-of-two sequences.

    ``rank_file`` is a tiktoken rank file that every executor can open. ``end_id`` closes each
    document, so an empty or null text gives one sequence of one token. Returns a row per piece:
    doc_id, start (the document's tokens before it), length (which is its bucket), tokens (its ids,
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. Rows that repeat are packed
    as often as they occur; other columns are ignored. Needs no shuffle.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("the window must be a power of two")
    key = docs.schema[doc_id]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file)
        for batch in slices(batches):
            rows, starts, lengths, tokens, totals = [], [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                ids = encoding.encode(value, allowed_special="all")
                ids.append(end_id)
                packed = np.array(ids, "<u4").tobytes()
                start = 0
                for length in piece_lengths(len(ids), window):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    tokens.append(packed[4 * start : 4 * (start + length)])
                    totals.append(len(ids))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary()), pa.array(totals, pa.int64())],
                names=["doc_id", "start", "length", "tokens", "doc_tokens"],
            )

    cut = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pieces, f"doc_id {key.dataType.simpleString()}, start long, length long, tokens binary, doc_tokens long"
    )
    return cut.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, ready for batches of equal length."""
    packed.write.partitionBy("length").parquet(path)
