"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to length 1 and cut in two halves, and each half is quantised with its own codebook.
The pair of codes is a vector's cell, so two codebooks of k centroids make k * k cells. A query walks
through the cells by the summed distance of both halves, nearest first, with a heap over the sorted
distances, until the cells hold the wanted share of the index. All vectors in these cells are then
compared with it exactly.

The work is dealt out by shelf (the first code) in blocks of bounded size, for queries and index alike.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.session import checkpointed

CENTROIDS = 64
#: Vectors that the codebooks are fitted on, at most; every vector is indexed.
SAMPLE = 10_000
#: The share of the index that a query's cells hold at least. Vectors without clusters need much of it.
SHARE = 0.5
#: Most index vectors and queries that meet in one task.
INDEX_BLOCK, QUERY_BLOCK = 20_000, 5_000


@dataclass
class Codebooks:
    """Centroids of the two halves."""

    halves: tuple[np.ndarray, np.ndarray]

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each vector's halves to all centroids."""
        cut = self.halves[0].shape[1]
        parts = vectors[:, :cut], vectors[:, cut:]
        return [((p**2).sum(axis=1)[:, None] + (c**2).sum(axis=1) - 2 * p @ c.T) for p, c in zip(parts, self.halves)]


def fit(sample: np.ndarray, centroids: int = CENTROIDS, rounds: int = 12, seed: int = 5) -> Codebooks:
    """k-means on each half of the sampled vectors."""
    rng = np.random.default_rng(seed)
    cut = sample.shape[1] // 2
    halves = []
    for part in (sample[:, :cut], sample[:, cut:]):
        at = part[rng.permutation(len(part))[:centroids]].copy()
        for _ in range(rounds):
            own = ((at**2).sum(axis=1) - 2 * part @ at.T).argmin(axis=1)
            sums, counts = np.zeros_like(at), np.bincount(own, minlength=len(at))
            np.add.at(sums, own, part)
            at = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], at)
        halves.append(at)
    return Codebooks((halves[0], halves[1]))


def cells_nearest_first(one: np.ndarray, two: np.ndarray):
    """Pairs of centroids by summed distance: a heap holds the next pair of each row and column begun."""
    first, second = one.argsort(), two.argsort()
    heap, pushed = [(one[first[0]] + two[second[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(first[i]), int(second[j])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in pushed:
                pushed.add((a, b))
                heapq.heappush(heap, (one[first[a]] + two[second[b]], a, b))


def _unit(vectors: pd.Series) -> np.ndarray:
    values = np.stack(vectors.to_numpy()).astype(float)
    return values / np.linalg.norm(values, axis=1)[:, None]


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be compared: finite, not null and not zero."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(vec_id).alias("vec_id"), v.alias("embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, itself excluded: query_id, rank, vec_id, score.

    Ties go to the smaller id; scores are cosines of the original vectors in double precision. Vectors
    that are null, zero, or have null or non-finite components take no part, nor do null ids. All
    vectors have one length. Rows that repeat an id and its vector count once.
    """
    spark = vectors.sparkSession
    index, asked = usable(vectors, vec_id, embedding), usable(queries, vec_id, embedding)
    sample = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    books = fit(_unit(sample["embedding"]), min(CENTROIDS, len(sample)))
    width = len(books.halves[1])

    def assign(batches):
        for rows in batches:
            if len(rows):
                one, two = books.distances(_unit(rows["embedding"]))
                yield rows.assign(shelf=one.argmin(axis=1).astype("int32"), code=two.argmin(axis=1).astype("int32"))

    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest k.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    index = index.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    coded = checkpointed(index.mapInPandas(assign, "vec_id long, embedding array<double>, shelf int, code int"))
    counts = np.zeros((len(books.halves[0]), width), np.int64)
    for row in coded.groupBy("shelf", "code").count().collect():  # at most CENTROIDS ** 2 rows
        counts[row["shelf"], row["code"]] = row["count"]
    wanted = share * counts.sum()
    blocks = [max(1, math.ceil(n / INDEX_BLOCK)) for n in counts.sum(axis=1).tolist()]

    def walk(batches):
        for rows in batches:
            if not len(rows):
                continue
            found = []
            for query, vector, one, two in zip(rows["vec_id"], rows["embedding"], *books.distances(_unit(rows["embedding"]))):
                codes, held = {}, 0
                for shelf, code in cells_nearest_first(one, two):
                    if counts[shelf, code]:
                        codes.setdefault(shelf, []).append(code)
                        held += counts[shelf, code]
                    if held >= wanted and held > k:
                        break
                found += [(query, vector, shelf, own, block) for shelf, own in codes.items() for block in range(blocks[shelf])]
            yield pd.DataFrame(found, columns=["query_id", "query", "shelf", "codes", "block"])

    visits = asked.distinct().mapInPandas(walk, "query_id long, query array<double>, shelf int, codes array<int>, block int")
    parts = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    visits = visits.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, blocks)), F.col("shelf") + 1)).cast("int")
    held = coded.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, codes, vectors = right["vec_id"].to_numpy(), right["code"].to_numpy(), _unit(right["embedding"])
        out = []
        for start in range(0, len(left), 256):
            rows = left.iloc[start : start + 256]
            scores = _unit(rows["query"]) @ vectors.T
            for query, own, values in zip(rows["query_id"], rows["codes"], scores):
                visited = np.zeros(width, bool)
                visited[own] = True
                values = np.where(visited[codes] & (ids != query), values, -np.inf)
                # Rounding may differ from the final score's, so a little more than the best k go on.
                least = np.partition(values, -k)[-k] if len(values) > k else -np.inf
                near = np.flatnonzero((values >= least - 1e-12) & (values > -np.inf))
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": values[near]}))
        return pd.concat(out)

    keys = ["shelf", "block", "part"]
    found = visits.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 14)), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
