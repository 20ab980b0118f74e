"""Hard negatives by inner product, found with an STR-packed R-tree.

For an anchor, the rows of its own label that score highest are its positives. Useful negatives are rows of
other labels that score nearly as high as a positive: inside a band of shares of the positive's score.

Rows are packed into boxes by sort-tile-recursive: they are cut into slabs by label, each slab by the
coordinate that varies most, each of these by the next, and so on. The smallest and largest value of every
coordinate in a box bound the inner product of its rows with an anchor. A search takes boxes from a queue,
best bound first, and passes over those whose scores lie outside its band, or strictly below the worst row
still wanted. So it is exact.

The upper boxes (tiles) are cut by a sample and hold all rows; each tile is searched on its own, in blocks
of bounded size, by the anchors that need it. Vectors are scaled to integers, so scores are exact.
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

#: Values held by the sample that the tiles are cut by, and by all tiles' boxes, at most. Every row is indexed.
SAMPLE_VALUES, BOX_VALUES = 2_000_000, 500_000
#: Rows and searches that meet in one task, at most, and the rows of a leaf.
INDEX_BLOCK, QUERY_BLOCK, LEAF = 20_000, 2_000, 256
FAN = 8
LEAST, MOST = -(2**63), 2**63 - 1


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; those shorter than ``width`` go on with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; floating point is used where it is exact, because it is faster."""
    if a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def cut(labels: np.ndarray, vectors: np.ndarray, parts: int):
    """Sort-tile-recursive cuts into about ``parts`` tiles: nested (axis, thresholds, inner cuts); axis -1 is the label."""
    axes = [-1, *np.argsort(-vectors.astype(float).var(axis=0), kind="stable").tolist()] if len(vectors) else []

    def slabs(rows: np.ndarray, parts: int, depth: int):
        if parts < 2 or depth == len(axes) or len(rows) < 2:
            return None
        n = math.ceil(parts ** (1 / (len(axes) - depth)))
        values = labels[rows] if axes[depth] < 0 else vectors[rows, axes[depth]]
        thresholds = np.unique(np.sort(values)[[len(rows) * i // n for i in range(1, n)]])
        place = np.searchsorted(thresholds, values, "right")
        return axes[depth], thresholds, [slabs(rows[place == i], math.ceil(parts / n), depth + 1) for i in range(len(thresholds) + 1)]

    return slabs(np.arange(len(labels)), parts, 0)


def tiles(cuts, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """The tile of each row, and the number of tiles."""
    out = np.zeros(len(labels), np.int64)

    def place(node, rows: np.ndarray, first: int) -> int:
        if node is None:
            out[rows] = first
            return first + 1
        axis, thresholds, inner = node
        slab = np.searchsorted(thresholds, labels[rows] if axis < 0 else vectors[rows, axis], "right")
        for i, one in enumerate(inner):
            first = place(one, rows[slab == i], first)
        return first

    return out, place(cuts, np.arange(len(labels)), 0)


@dataclass
class Boxes:
    """Smallest and largest label and coordinates of each box."""

    labels: tuple[np.ndarray, np.ndarray]
    corners: tuple[np.ndarray, np.ndarray]

    def joined(self, starts: np.ndarray) -> "Boxes":
        both = lambda pair: (np.minimum.reduceat(pair[0], starts), np.maximum.reduceat(pair[1], starts))
        return Boxes(both(self.labels), both(self.corners))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and most that each query's inner product with a row of each box can be."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        low, high = self.corners
        return _products(up, low) + _products(down, high), _products(up, high) + _products(down, low)

    def fits(self, label: int, same: bool) -> np.ndarray:
        """Which boxes can hold rows with this label, or with another one."""
        low, high = self.labels
        return (low <= label) & (label <= high) if same else (low != label) | (high != label)


@dataclass
class Band:
    """The best rows found so far with scores from low to high; none below ``least`` is wanted."""

    low: int
    high: int
    least: int
    wanted: int
    found: list[tuple[int, int]]

    def open(self, least: int, most: int) -> bool:
        return most >= self.least and least <= self.high

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        hits = (scores >= self.least) & (scores <= self.high)
        if hits.any():
            self.found = sorted(self.found + list(zip((-scores[hits]).tolist(), ids[hits].tolist())))[: self.wanted]
            if len(self.found) == self.wanted:
                self.least = max(self.least, -self.found[-1][0])


class Tree:
    """An R-tree over the rows of a block; boxes of all levels are numbered from the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tile, _ = tiles(cut(labels, vectors, math.ceil(len(ids) / LEAF)), labels, vectors)
        order = np.argsort(tile, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.flatnonzero(np.diff(tile[order], prepend=-1))
        level = Boxes((self.labels, self.labels), (self.vectors, self.vectors)).joined(starts)
        ends = np.append(starts[1:], len(ids))
        levels, spans = [level], [list(zip(starts.tolist(), ends.tolist()))]
        while len(spans[0]) > 1:
            below = len(spans[0])
            firsts = np.arange(0, below, FAN)
            levels.insert(0, levels[0].joined(firsts))
            spans.insert(0, [(f, min(f + FAN, below)) for f in firsts.tolist()])
        self.leaves = sum(map(len, spans[:-1]))
        offsets = np.cumsum([len(s) for s in spans]).tolist()
        self.spans = [(a + o, b + o) for s, o in zip(spans[:-1], offsets) for a, b in s] + spans[-1]
        stacked = lambda part, side: np.concatenate([getattr(x, part)[side] for x in levels])
        self.boxes = Boxes((stacked("labels", 0), stacked("labels", 1)), (stacked("corners", 0), stacked("corners", 1)))

    def search(self, query: int, vector: np.ndarray, label: int, same: bool, least: list[int], most: list[int], bands: list[Band]) -> None:
        """Fill the bands, given the bounds of all boxes."""
        fits = self.boxes.fits(label, same)
        queue = [(-most[0], 0)]
        while queue:
            bound, box = heapq.heappop(queue)
            if -bound < min(band.least for band in bands):
                return
            wanting = [band for band in bands if band.open(least[box], most[box])]
            if not wanting or not fits[box]:
                continue
            start, end = self.spans[box]
            if box < self.leaves:
                for inner in range(start, end):
                    heapq.heappush(queue, (-most[inner], inner))
                continue
            own = (self.labels[start:end] == label) == same
            own &= self.ids[start:end] != query
            scores, ids = _products(vector[None], self.vectors[start:end])[0][own], self.ids[start:end][own]
            for band in wanting:
                band.add(scores, ids)


def scaled(vectors: DataFrame, scale: int, vec_id: str, embedding: str, label: str) -> DataFrame:
    """vec_id, label and vector (components times ``scale``, rounded down), a row for each id that takes part."""
    v = F.col(embedding).cast("array<double>")
    most = F.sqrt(F.lit(float(MOST)) / F.greatest(F.size(v), F.lit(1))) - 1
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < most))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.when(usable, F.transform(v, lambda x: F.floor(x * scale).cast("long"))).alias("vector"))
    return rows.dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


@dataclass
class Index:
    """All rows by tile, with what every executor knows of the tiles: their boxes and blocks, and the sample."""

    rows: DataFrame
    width: int
    boxes: Boxes
    blocks: list[int]
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]


def build(points: DataFrame) -> Index | None:
    """Index vec_id, label and vector; None if there are no rows."""
    n, width = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return None
    width = max(width, 1)
    some = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(10_000, SAMPLE_VALUES // width))).toPandas()
    sample = some["vec_id"].to_numpy(), some["label"].to_numpy(), _matrix(some["vector"], width)
    cuts = cut(sample[1], sample[2], max(1, min(math.ceil(n / INDEX_BLOCK), BOX_VALUES // (2 * width))))
    count = tiles(cuts, *sample[1:])[1]

    def deal(batches):
        for rows in batches:
            yield rows.assign(tile=tiles(cuts, rows["label"].to_numpy(), _matrix(rows["vector"], width))[0])

    rows = checkpointed(points.mapInPandas(deal, "vec_id long, label long, vector array<long>, tile long"))

    def boxed(batches):
        """The boxes of a task's rows: one row for each tile and coordinate, which Spark then joins."""
        held = {}
        for part in batches:
            values = np.column_stack([part["label"].to_numpy(), _matrix(part["vector"], width)])
            for tile, at in part.groupby("tile").indices.items():
                low, high, size = values[at].min(axis=0), values[at].max(axis=0), len(at)
                if tile in held:
                    low, high, size = np.minimum(low, held[tile][0]), np.maximum(high, held[tile][1]), size + held[tile][2]
                held[tile] = low, high, size
        for tile, (low, high, size) in held.items():
            yield pd.DataFrame({"tile": tile, "axis": range(width + 1), "low": low, "high": high, "size": size})

    parts = rows.mapInPandas(boxed, "tile long, axis int, low long, high long, size long")
    known = parts.groupBy("tile", "axis").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("size").alias("size")).toPandas()  # at most BOX_VALUES
    low, high = np.zeros((2, count, width + 1), np.int64)
    sizes = np.zeros(count, np.int64)
    low[known["tile"], known["axis"]], high[known["tile"], known["axis"]], sizes[known["tile"]] = known["low"], known["high"], known["size"]
    return Index(rows, width, Boxes((low[:, 0], high[:, 0]), (low[:, 1:], high[:, 1:])), (-(-sizes // INDEX_BLOCK)).tolist(), sample)


def best(index: Index, searches: DataFrame, same: bool, k: int) -> DataFrame:
    """query_id, band, rank, vec_id and score: each band's ``k`` best rows with the query's label, or with others.

    ``searches`` has query_id, label, vector and bands: an array of (band, low, high), the scores allowed.
    """
    width, boxes, (ids, labels, vectors), held = index.width, index.boxes, index.sample, np.array(index.blocks) > 0

    def route(batches):
        """Which tiles each search needs; the sample already shows scores that the last row wanted can't be below."""
        for batch in batches:
            for rows in (batch.iloc[i : i + 256] for i in range(0, len(batch), 256)):
                asked = _matrix(rows["vector"], width)
                least, most = boxes.bounds(asked)
                out = []
                for row, scores, low, high in zip(rows.itertuples(index=False), _products(asked, vectors), least, most):
                    scores = scores[((labels == row.label) == same) & (ids != row.query_id)]
                    bands = []
                    for band in row.bands:
                        inside = scores[(scores >= band["low"]) & (scores <= band["high"])]
                        bands.append({**band, "least": int(np.partition(inside, -k)[-k]) if len(inside) >= k else band["low"]})
                    needed = np.zeros(len(held), bool)
                    for band in bands:
                        needed |= (high >= band["least"]) & (low <= band["high"])
                    out += [(row.query_id, row.label, row.vector, bands, tile) for tile in np.flatnonzero(needed & held & boxes.fits(row.label, same)).tolist()]
                yield pd.DataFrame(out, columns=["query_id", "label", "vector", "bands", "tile"])

    visits = checkpointed(searches.mapInPandas(route, "query_id long, label long, vector array<long>, bands array<struct<band:long,low:long,high:long,least:long>>, tile long"))
    parts = [1] * len(index.blocks)
    for tile, n in visits.groupBy("tile").count().collect():  # a row for each tile
        parts[tile] = math.ceil(n / QUERY_BLOCK)

    def dealt(rows: DataFrame, key: str, own: list[int], own_name: str, others: list[int], other_name: str) -> DataFrame:
        """Each row in one part of its own side, and once for each part of the other side."""
        of = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), F.col("tile").cast("int") + 1)
        return rows.withColumn(own_name, F.pmod(F.xxhash64(key), of(own)).cast("int")).withColumn(other_name, F.explode(F.sequence(F.lit(0), of(others) - 1)))

    left = dealt(visits, "query_id", parts, "part", index.blocks, "block")
    right = dealt(index.rows, "vec_id", index.blocks, "block", parts, "part")

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(rows):
            tree = Tree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width))
            for some in (asked.iloc[i : i + 256] for i in range(0, len(asked), 256)):
                wanted = _matrix(some["vector"], width)
                for row, vector, least, most in zip(some.itertuples(index=False), wanted, *(b.tolist() for b in tree.boxes.bounds(wanted))):
                    bands = [Band(b["low"], b["high"], b["least"], k, []) for b in row.bands]
                    tree.search(row.query_id, vector, row.label, same, least, most, bands)
                    out += [(row.query_id, b["band"], vec_id, -score) for b, band in zip(row.bands, bands) for score, vec_id in band.found]
        return pd.DataFrame(out, columns=["query_id", "band", "vec_id", "score"])

    keys = ["tile", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, band long, vec_id long, score long")
    order = Window.partitionBy("query_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _share(score: str, percent: int, up: bool) -> str:
    """``percent`` of a whole score, rounded up or down, without overflow."""
    rest = f"pmod({score}, 100)"
    return f"{percent} * (({score} - {rest}) div 100) + ({percent} * {rest} + {99 if up else 0}) div 100"


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95), scale: int = 256,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best rows of
    other labels whose score lies within ``band``, in percent of the positive's score.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id, positive_score and
    negative_score. Scores are inner products of the vectors times ``scale``, rounded down; ties go to the
    smaller id. Rows take no part if their id, label, vector or any component is null, a component isn't
    finite, or scores could leave the range of a long. Shorter vectors go on with zeros. Labels are whole
    numbers. Of rows that repeat an id, the one with the least label and vector counts. Without rows, the
    result is empty.
    """
    columns = dict(scale=scale, vec_id=vec_id, embedding=embedding, label=label)
    # Of equal rows only the smallest ids can be among the best.
    same = Window.partitionBy("label", "vector").orderBy("vec_id")
    points = scaled(vectors, **columns).withColumn("n", F.row_number().over(same)).where(F.col("n") <= max(positives, negatives) + 1).drop("n")
    index = build(checkpointed(points))
    if index is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    asked = checkpointed(scaled(anchors, **columns).withColumnRenamed("vec_id", "query_id"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("band"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")))
    near = best(index, asked.withColumn("bands", everything), same=True, k=positives)
    near = checkpointed(near.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    bounds = F.struct(F.col("positive_score").alias("band"), F.expr(_share("positive_score", band[0], up=True)).alias("low"), F.expr(_share("positive_score", band[1], up=False)).alias("high"))
    bands = near.select("anchor_id", bounds.alias("b")).where("b.low <= b.high").groupBy(F.col("anchor_id").alias("query_id")).agg(F.collect_set("b").alias("bands"))
    far = best(index, asked.join(bands, "query_id"), same=False, k=negatives)
    far = far.select(F.col("query_id").alias("anchor_id"), F.col("band").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
