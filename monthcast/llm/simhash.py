"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

A fingerprint has 64 bits; near copies differ in a few. To find all pairs within a radius r, each
bit position gets a non-zero vector of r+1 bits, and each of the 2**(r+1)-1 tables masks the
fingerprint with the positions whose vector has an odd overlap with the table's own number. Any r
differing positions give r equations in r+1 unknowns, so some table masks none of them away from
equality: every pair within the radius meets in at least one table.

Equal fingerprints are one node. Inside a bucket only the links of a spanning tree are kept, so a
large group of near copies yields as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from monthcast.llm.components import connected_components
from monthcast.llm.text import slices
from monthcast.session import checkpointed

BITS = 64
#: Buckets with more fingerprints are divided by a second set of masks over the bits the first leaves free.
LARGE_BUCKET = 4096


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text: a bit is set if over half of the shingles' XXH64 hashes have it.

    A-Z count as a-z. A text of fewer words than a shingle is one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(seed)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a signed long) for every row; null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(x, shingle) for x in batch.column("text").cast(pa.large_binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions, as signed longs, such that any ``radius`` of the positions are all left out by some mask."""
    tables = range(1, 2 ** (radius + 1))
    masks = [sum(1 << p for i, p in enumerate(positions) if (tables[i % len(tables)] & table).bit_count() % 2) for table in tables]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def spanning_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links within the radius that connect whatever all such links would connect.

    Walks outward from one fingerprint at a time and compares it only with those not reached yet.
    """
    left = values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            found, left = left[near], left[~near]
            yield from ((at, x) for x in found)
            reached.extend(found)


def near_links(values: DataFrame, radius: int = 3, large: int = LARGE_BUCKET) -> DataFrame:
    """one, other: links between distinct fingerprints at most ``radius`` bits apart, enough to connect all such pairs.

    ``values`` has one column, fingerprint, without repeats.
    """
    masks = covering_masks(list(range(BITS)), radius)
    free = [[p for p in range(BITS) if not mask >> p & 1] for mask in masks]
    inner = [mask for positions in free for mask in covering_masks(positions, radius)]
    value = F.col("fingerprint")
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("table"), value.bitwiseAND(F.lit(mask)).alias("key")) for i, mask in enumerate(masks))))
    keyed = values.select("fingerprint", tables.alias("t")).select("fingerprint", "t.table", "t.key")

    crowded = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > large)
    finer = F.transform(
        F.sequence(F.lit(0), F.lit(len(masks) - 1)),
        lambda i: F.struct(i.alias("part"), value.bitwiseAND(F.element_at(F.array(*map(F.lit, inner)), F.col("table") * len(masks) + i + 1)).alias("rest")),
    )
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("rest")))
    parts = keyed.join(crowded, ["table", "key"], "left").withColumn("p", F.explode(F.when(F.col("n").isNull(), whole).otherwise(finer)))
    buckets = parts.select("table", "key", "p.part", "p.rest", "fingerprint")
    where = ["table", "key", "part", "rest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by bucket; a bucket may go on in the next batch.
        last = None
        for batch in batches:
            columns = np.column_stack([batch.column(i).cast(pa.int64()).to_numpy(zero_copy_only=False) for i in range(5)])
            columns = columns if last is None else np.concatenate([last, columns])
            edges = np.flatnonzero((columns[1:, :4] != columns[:-1, :4]).any(axis=1)) + 1
            full, last = (columns[: edges[-1]], columns[edges[-1] :]) if len(edges) else (columns[:0], columns)
            yield linked(full, edges)
        if last is not None:
            yield linked(last, np.array([len(last)]))

    def linked(columns: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], edges[:-1]]).astype(int) if len(edges) else edges
        values = columns[:, 4].copy().view(np.uint64)
        found = [x for a, b in zip(starts, edges) if b - a > 1 for x in spanning_links(values[a:b], radius)]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["one", "other"])

    return buckets.repartition(*where).sortWithinPartitions(*where).mapInArrow(run, "one long, other long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; component_id is the
    smallest id that links lead to, its own included. A null id takes part like any other but is
    never a component's smallest unless all its ids are null. Repeated rows stay; other columns are
    ignored.
    """
    marked = checkpointed(fingerprints(docs, doc_id, text, shingle))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(nodes.select("fingerprint"), radius), "one", "other")
    nodes = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = nodes.join(firsts, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
