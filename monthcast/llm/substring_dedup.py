"""Removal of passages that an earlier document already has.

Every run of ``window`` words gets a Rabin-Karp hash (two independent ones, 128 bits). Spark counts
the windows and finds the first document of each; windows that a document with a smaller id has too
merge into maximal intervals, which are cut out.

Most windows occur once, and shuffling them all would cost several times the input. So each window
is first represented by its anchor, the smallest hash among the shorter runs of words inside it.
Equal windows have equal anchors and neighbouring windows mostly share theirs, so there are few, and
only windows whose anchor occurs in more than one document are counted. Documents with the same
words as an earlier one are settled by a hash of the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.llm.skew import join_spread
from monthcast.llm.text import BASE, slices, window_hashes, word_hashes
from monthcast.session import checkpointed

WINDOW = 50
SECOND_BASE = 0xD1342543DE82EF95


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window."""
    part = max(1, window // 3)
    return sliding_min(window_hashes(hashes, part), window - part + 1) if len(hashes) >= window else hashes[:0]


def _ragged(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def _profiles(window: int):
    """Per document: a hash of all its words, their number, and its distinct anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, _, _, first = word_hashes(batch.column("text"))
            every = _anchors(hashes, window)
            own = [np.unique(every[a : max(a, b - window + 1)]) for a, b in zip(first[:-1], first[1:])]
            whole = [b"".join(window_hashes(hashes[a:b], b - a, base).tobytes() for base in (BASE, SECOND_BASE)) if b > a else b"" for a, b in zip(first[:-1], first[1:])]
            anchors = np.concatenate([hashes[:0], *own]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(whole, pa.binary()), pa.array(np.diff(first)), _ragged(anchors, np.array([len(x) for x in own]))],
                names=["doc_id", "row", "words", "n_words", "anchors"],
            )

    return run


def _candidates(window: int):
    """The windows whose anchor is among the document's shared ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, _, _, first = word_hashes(batch.column("text"))
            every = _anchors(hashes, window)
            one, two = (window_hashes(hashes, window, base).view(np.int64) for base in (BASE, SECOND_BASE))
            chosen = [a + np.flatnonzero(np.isin(every[a : max(a, b - window + 1)], np.array(shared, np.int64).view(np.uint64))) for a, b, shared in zip(first[:-1], first[1:], batch.column("shared").to_pylist())]
            at = np.concatenate([first[:0], *chosen])
            rows = np.repeat(np.arange(len(chosen)), [len(x) for x in chosen])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), batch.column("row").take(pa.array(rows)), pa.array(one[at]), pa.array(two[at]), pa.array(every[at].view(np.int64)), pa.array((at - first[rows]).astype(np.int32))],
                names=["doc_id", "row", "one", "two", "anchor", "start"],
            )

    return run


def merged(starts: list[int], window: int) -> list[tuple[int, int]]:
    """Maximal intervals, end exclusive, covered by windows at these starts."""
    at = np.sort(np.array(starts, np.int64))
    breaks = np.flatnonzero(at[1:] > at[:-1] + window)
    return list(zip(at[np.concatenate([[0], breaks + 1])].tolist(), (at[np.append(breaks, -1)] + window).tolist()))


def _cut(window: int, keep_spacing: bool):
    """Each text without its repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        interval = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            kept, totals, intervals = [], [], []
            for text, starts, copy in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("starts").to_pylist(), batch.column("copy").to_pylist()):
                words = text.split()
                gone = [(0, len(words))] if copy else merged(starts, window) if starts else []
                totals.append(len(words))
                intervals.append([{"start": a, "end": b} for a, b in gone])
                if keep_spacing and not gone:
                    kept.append(text)
                elif keep_spacing:
                    kept.append(_without(text, gone))
                else:
                    for a, b in reversed(gone):
                        del words[a:b]
                    kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("rest"), pa.array(kept, pa.large_binary()).cast(pa.large_string()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(intervals, interval)],
                names=["doc_id", "rest", "kept", "n_words", "removed"],
            )

    return run


def _without(text: bytes, gone: list[tuple[int, int]]) -> bytes:
    """The text without these words; what stands between the words that stay is unchanged."""
    _, starts, ends, _ = word_hashes(pa.array([text], pa.large_binary()))
    edges = [0, *(x for a, b in gone for x in (starts[a], starts[b] if b < len(starts) else len(text))), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _earlier(first: Column, doc_id: Column) -> Column:
    return (first < doc_id) | (doc_id.isNull() & first.isNotNull())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, keep_spacing: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut every word covered by a window of words that also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left of it. Returns doc_id, kept (the text that
    stays; without ``keep_spacing`` its words joined by one space), n_words and removed (word
    intervals, end exclusive) for each row. Null texts are empty. A null id counts as larger than
    all others. Rows with one id aren't repeats of each other. The ``keep`` columns come back in a struct,
    rest; others are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.struct(F.lit(0).alias("_"), *keep).alias("rest"))
    kind = source.schema["doc_id"].dataType.simpleString()
    rows = source.withColumn("row", F.xxhash64("doc_id", "text"))

    profiles = checkpointed(rows.drop("rest").mapInArrow(_profiles(window), f"doc_id {kind}, row long, words binary, n_words long, anchors array<long>").where(F.col("n_words") >= window))
    firsts = checkpointed(profiles.groupBy("words").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    known = join_spread(profiles, firsts.drop("n"), firsts, ["words"], ["doc_id", "row"]).withColumn("copy", _earlier(F.col("first"), F.col("doc_id")))

    occurrences = known.where(~F.col("copy")).select("doc_id", "row", F.explode("anchors").alias("anchor"))
    shared = checkpointed(occurrences.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > 1))
    marked = join_spread(occurrences, shared.select("anchor"), shared, ["anchor"], ["doc_id", "row"]).groupBy("row", "doc_id").agg(F.collect_set("anchor").alias("shared"))

    windows = _matched(rows, marked, "inner", "shared").mapInArrow(_candidates(window), f"doc_id {kind}, row long, one long, two long, anchor long, start int")
    # Equal windows have equal anchors, whose numbers tell large groups before any window is counted.
    leaders = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), F.first("anchor").alias("anchor")).where(F.col("n") > 1).drop("n")
    repeated = join_spread(windows, leaders, shared, ["one", "two"], ["doc_id", "row", "start"], sized_by="anchor").where(_earlier(F.col("first"), F.col("doc_id")))
    starts = repeated.groupBy("row", "doc_id").agg(F.collect_list("start").alias("starts"), F.lit(False).alias("copy"))
    copies = known.where("copy").select("row", "doc_id", F.array().cast("array<int>").alias("starts"), "copy").distinct()

    cut = _matched(rows, starts.unionByName(copies), "left", "starts", "copy")
    result = T.StructType([source.schema["doc_id"], source.schema["rest"]]).add("kept", "string").add("n_words", "long").add("removed", T.DataType.fromDDL("array<struct<start:long,end:long>>"))
    done = cut.mapInArrow(_cut(window, keep_spacing), result)
    return done.withColumn("rest", F.col("rest").dropFields("_")) if keep else done.drop("rest")


def _matched(rows: DataFrame, marks: DataFrame, how: str, *columns: str) -> DataFrame:
    """Each row with its marks; rows are told apart by id and a hash of id and text.

    Always selects the same columns of ``rows``, so that Spark shuffles the texts once for all calls.
    """
    marks = marks.withColumnsRenamed({"row": "marked_row", "doc_id": "marked_id"})
    same = (rows["row"] == marks["marked_row"]) & rows["doc_id"].eqNullSafe(marks["marked_id"])
    return rows.join(marks, same, how).select("doc_id", "row", "text", "rest", *columns)
