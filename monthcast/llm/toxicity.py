"""A convolutional text classifier for toxicity, trained in numpy.

A word's embedding is the sum of hashed rows for the word and for its first few letters, so that
inflected forms share what was learned. Filters of several widths run over the words, each keeps its
strongest response in the document, and a logistic layer weighs those. Embeddings start from how much
more often each row occurs in toxic documents, which a small set of labels is enough for.

Scores are probabilities at the labels' true share of toxic documents. The score from which a document
is rejected is calibrated for each language on rows that training did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.llm.text import slices, word_hashes

HEADS = (4, 5, 6)
WIDTHS = (1, 2, 3)
BUCKETS = 1 << 18
SIZE = 8
FILTERS = 8
#: Labelled rows of each class that training reads; more labels than that add nothing measurable.
SAMPLE = 2000
THRESHOLD = 0.3
#: Texts scored at once inside a task: hashing and filters take about 60 bytes for each byte of text.
SLICE_BYTES = 500_000
#: Steps of the score in which labelled rows are counted to set thresholds.
STEPS = 1000
#: Most labels sent to every task, so that only labelled texts are scored; with more, scores are joined to them.
BROADCAST_LABELS = 1_000_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Words:
    """The hashed rows of every distinct word of some documents, and each document's words."""

    rows: np.ndarray
    at: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        hashes, _, _, first = word_hashes(texts, fold_case=True, heads=HEADS)
        _, one, at = np.unique(hashes[0], return_index=True, return_inverse=True)
        return cls((hashes[:, one] % BUCKETS).astype(np.int32).T, at, first)


@dataclass
class TextCnn:
    """The network's weights. Filters of one width are (width, SIZE, FILTERS)."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, leaning: np.ndarray, rng: np.random.Generator) -> TextCnn:
        embedding = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        embedding[:, 0] = leaning
        filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in filters:
            f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
        return cls(embedding, filters, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -2.0)

    def responses(self, words: Words) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every word; a window may end beyond its document."""
        vectors = self.embedding[words.rows].sum(axis=1)
        for filters in self.filters:
            total = (vectors @ filters[0])[words.at]
            for k in range(1, len(filters)):
                ahead = (vectors @ filters[k])[words.at[k:]]
                for back in range(1, k + 1):
                    ends = words.first[1:] - back
                    ahead[ends[(ends >= 0) & (ends < len(ahead))]] = 0
                total[: len(ahead)] += ahead
            yield total

    def pooled(self, words: Words) -> np.ndarray:
        """Each document's strongest responses, at least 0; all 0 for a document without words."""
        out = np.zeros((len(words.first) - 1, len(WIDTHS) * FILTERS), np.float32)
        some = np.flatnonzero(np.diff(words.first))
        if len(some):
            for i, total in enumerate(self.responses(words)):
                out[some, i * FILTERS : (i + 1) * FILTERS] = np.maximum.reduceat(total, words.first[some])
        return np.maximum(out, 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.pooled(Words.of(texts)) @ self.output + self.bias).astype(float)


def _leaning(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How far each hashed row's log odds of a toxic document lie above the average, drawn to 0 where seldom seen."""
    weight = np.clip(toxic.sum() / 4, 3, 20)  # with few toxic documents, a stronger pull would hide everything
    with_it, in_toxic = np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32)
    for rows, label in zip(documents, toxic):
        own = np.unique(rows)
        with_it[own] += 1
        in_toxic[own] += label
    share = toxic.mean()
    p = (in_toxic + weight * share) / (with_it + weight)
    return np.log(p / (1 - p)) - np.log(share / (1 - share))


def train(texts: list[str], toxic: np.ndarray, rounds: int = 8, rate: float = 0.05, batch: int = 64, seed: int = 7) -> TextCnn:
    """Fit the network: embeddings start from one half of the texts, all weights are trained on the other and then on both."""
    rng = np.random.default_rng(seed)
    words = [Words.of(pa.array([t], pa.large_string())) for t in texts]
    half = rng.permutation(len(texts)) % 2 == 0
    if len({*toxic[half]}) < 2:
        half[:] = True
    net = TextCnn.start(_leaning([w.rows for w, h in zip(words, half) if h], toxic[half]), rng)
    arrays = [net.output, *net.filters, net.embedding]
    seen = [np.full_like(a, 1e-3) for a in arrays]

    def step(i: int, gradient: np.ndarray, at=...) -> None:
        seen[i][at] += gradient**2
        arrays[i][at] -= rate * gradient / np.sqrt(seen[i][at])

    fresh = np.flatnonzero(~half) if (~half).any() else np.arange(len(texts))
    for turn in range(rounds):
        order = rng.permutation(fresh if turn < rounds - 2 else len(texts))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            pooled, errors = [], []
            gradients = [np.zeros_like(f) for f in net.filters]
            touched, pulls = [], []
            for d in chosen:
                own = words[d]
                if not len(own.at):
                    continue
                found = [(t.argmax(axis=0), t.max(axis=0)) for t in net.responses(own)]
                top = np.maximum(np.concatenate([m for _, m in found]), 0)
                error = float(sigmoid(top @ net.output + net.bias) - toxic[d])
                pooled.append(top)
                errors.append(error)
                for i, (where, most) in enumerate(found):
                    pull = error * net.output[i * FILTERS : (i + 1) * FILTERS] * (most > 0)
                    for k, weights in enumerate(net.filters[i]):
                        inside = np.flatnonzero((where + k < len(own.at)) & (pull != 0))
                        rows = own.rows[own.at[where[inside] + k]]
                        gradients[i][k][:, inside] += net.embedding[rows].sum(axis=1).T * pull[inside]
                        touched.append(rows)
                        pulls.append(np.repeat((weights[:, inside] * pull[inside]).T[:, None], rows.shape[1], axis=1))
            if not errors:
                continue
            n = len(errors)
            step(0, np.array(errors) @ np.array(pooled) / n + 1e-4 * net.output)
            net.bias -= rate * float(np.mean(errors))
            for i, gradient in enumerate(gradients, 1):
                step(i, gradient / n)
            rows, back = np.unique(np.concatenate([x.ravel() for x in touched]), return_inverse=True)
            total = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(total, back, np.concatenate([x.reshape(-1, SIZE) for x in pulls]) / n)
            step(len(arrays) - 1, total, rows)
    return net


def _calibrate(net: TextCnn, texts: list[str], toxic: np.ndarray, share: float) -> None:
    """Scale the scores to probabilities at the true share of toxic rows."""
    logits = np.concatenate([net.pooled(Words.of(pa.array([t], pa.large_string()))) for t in texts]) @ net.output + net.bias
    weights = np.where(toxic == 1, share / max(toxic.mean(), 1e-9), (1 - share) / max(1 - toxic.mean(), 1e-9))
    inputs, fitted = np.column_stack([logits, np.ones_like(logits)]).astype(float), np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps of a logistic regression drawn towards scale 1 and shift 0
        p = sigmoid(inputs @ fitted)
        slope = inputs.T @ (weights * (p - toxic)) + fitted - [1, 0]
        fitted = fitted - 0.7 * np.linalg.solve((inputs.T * (weights * p * (1 - p))) @ inputs + np.eye(2), slope)
    scale, shift = max(0.1, float(fitted[0])), float(fitted[1])
    net.output *= scale
    net.bias = net.bias * scale + shift


def _set_thresholds(net: TextCnn, langs: np.ndarray, toxic: np.ndarray, scores: np.ndarray, counts: np.ndarray, share: float) -> None:
    """Set each language's threshold from the numbers of labelled rows by language, label and score.

    It is the middle of the scores with the best F1 at the true share of toxic rows; with too few rows of
    a class it stays at the common one.
    """
    mean = (toxic * counts).sum() / max(counts.sum(), 1)
    weights = counts * np.where(toxic == 1, share / max(mean, 1e-9), (1 - share) / max(1 - mean, 1e-9))
    for lang in {*langs}:
        own = langs == lang
        if min((toxic * counts)[own].sum(), ((1 - toxic) * counts)[own].sum()) < 20:
            continue
        levels = np.unique(np.append(scores[own], [0, 1]))
        cuts = (levels[1:] + levels[:-1]) / 2
        hits = np.array([(weights * toxic)[own & (scores >= c)].sum() for c in cuts])
        flagged = np.array([weights[own & (scores >= c)].sum() for c in cuts])
        f1 = 2 * hits / (flagged + (weights * toxic)[own].sum())
        best = cuts[f1 >= f1.max() - 1e-9]
        net.thresholds[lang] = float(np.clip(best[np.abs(best - THRESHOLD).argmin()], 0.1, 0.9))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> TextCnn:
    """Train on a bounded sample of ``docs`` (doc_id, text, lang) with ``labels`` (doc_id, toxic: 0 or 1).

    Takes at most ``sample`` labels of each class, chosen by a hash of doc_id; a quarter of them only
    calibrates. All labelled rows that the network wasn't fitted to set the thresholds. Rows without a label or text are left out. Language serves the thresholds alone.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    first = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    # At most 2 * sample ids: broadcast, so that no text is shuffled.
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text", "lang").join(F.broadcast(first[0].unionByName(first[1])), "doc_id")
    chosen = sorted(texts.collect(), key=lambda r: (r["toxic"], r["doc_id"], r["text"]))
    if len({r["toxic"] for r in chosen}) < 2:
        raise ValueError("training needs labelled texts of both classes")
    toxic = np.array([r["toxic"] for r in chosen], np.float32)
    apart = np.arange(len(chosen)) % 4 == 3
    if len({*toxic[apart]}) < 2 or len({*toxic[~apart]}) < 2:
        apart[:] = True
        learned = np.arange(len(chosen))
    else:
        learned = np.flatnonzero(~apart)
    net = train([chosen[i]["text"] for i in learned], toxic[learned])
    held = np.flatnonzero(apart)
    share = counts[1] / sum(counts.values())
    _calibrate(net, [chosen[i]["text"] for i in held], toxic[held], share)

    if not apart.all():
        fitted = docs.sparkSession.createDataFrame([(i,) for i in sorted({chosen[i]["doc_id"] for i in learned})], docs.select("doc_id").schema)
        labels = labels.join(F.broadcast(fitted), "doc_id", "left_anti")
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    if sum(counts.values()) <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
        known = known.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    scored = score(known.select(F.struct("doc_id", "lang").alias("doc"), "text"), net, keep="doc").select("doc.*", F.floor(F.col("score") * STEPS).alias("step"))
    rows = scored.join(labels, "doc_id").groupBy("lang", "toxic", "step").count().collect()
    if rows:
        langs, labelled, steps, n = map(np.array, zip(*rows))
        _set_thresholds(net, langs, labelled, (steps + 0.5) / STEPS, n, share)
    return net


def score(docs: DataFrame, net: TextCnn, keep: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``keep`` column (a struct to keep several) and score (0 to 1, higher: likelier toxic) of every row.

    Reads the whole text; a null one scores like an empty one. Needs no shuffle. ``text`` may be a field of
    ``keep`` (``doc.text``): each text then reaches the task once, not twice.
    """
    model = docs.sparkSession.sparkContext.broadcast(net)
    inner = text.removeprefix(f"{keep}.") if text.startswith(f"{keep}.") else None
    columns = docs.select(F.col(keep).alias(keep), *([] if inner else [F.col(text).alias("_text")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if inner:
            batches = (pa.RecordBatch.from_arrays([b.column(0), pc.struct_field(b.column(0), inner)], names=[keep, "_text"]) for b in batches)
        for batch in slices(batches, "_text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(batch.column("_text")))], names=[keep, "score"])

    return columns.mapInArrow(run, T.StructType([columns.schema[keep], T.StructField("score", T.DoubleType())]))


def threshold(net: TextCnn, lang: str = "lang") -> Column:
    """The score from which a row of its language is rejected."""
    known = [F.when(F.col(lang) == name, F.lit(value)) for name, value in sorted(net.thresholds.items())]
    return F.coalesce(*known, F.lit(THRESHOLD))
