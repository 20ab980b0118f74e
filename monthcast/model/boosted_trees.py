"""Boosted regression trees, trained in a single Spark job where the table is small.

Each tree corrects the ones before it, so a fit that starts jobs for every level of every tree spends minutes
on starting them, whatever the size of the table. Monthly tables have a row for each series and month at most,
so nearly all fit into one task, which grows all trees. Larger ones are trained by Spark's own estimator,
which spreads every level over the cluster. With many series most features are indicators, which are 0 in nearly
every row; these zeros are neither kept nor counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.model.series_trees import SeriesTrees
from monthcast.session import checkpointed

#: Feature values that one task trains on, at most: some 300 MB of its memory.
VALUES_PER_TASK = 4_000_000
#: Tables with more features than this are kept without their zeros.
MOST_DENSE_FEATURES = 64
#: Rows read or predicted at a time, so that a task's memory doesn't depend on its batches.
ROWS_AT_ONCE = 1_000
TREES = "base double, roots array<long>, feature array<long>, number array<double>, left array<long>"


def cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds that part a feature's values into at most ``bins`` ranges: between all values if they are few."""
    known = values[~np.isnan(values)]
    found = np.unique(known)
    if len(found) > bins:
        found = np.unique(np.quantile(known, np.linspace(0, 1, bins), method="nearest"))
    return (found[:-1] + found[1:]) / 2


class Ranges:
    """The range of every feature value. The ranges of all features are numbered one after the other."""

    def __init__(self, x: np.ndarray, bins: int):
        self.number([cuts(values, bins) for values in x.T])
        self.place = np.stack([self.first[c] + np.searchsorted(edges, x[:, c]) for c, edges in enumerate(self.edges)], axis=1)

    def number(self, edges: list[np.ndarray]) -> None:
        self.edges, self.sizes = edges, np.array([len(e) + 1 for e in edges])
        self.first, self.width = np.cumsum(self.sizes) - self.sizes, int(self.sizes.sum())

    def sums(self, rows: np.ndarray, at: np.ndarray, error: np.ndarray, nodes: int) -> np.ndarray:
        """Number and sum of the errors of ``rows`` in each node and range."""
        cells, size = (at[rows, None] * self.width + self.place[rows]).ravel(), nodes * self.width
        found = np.stack([np.bincount(cells, minlength=size), np.bincount(cells, np.repeat(error[rows], len(self.edges)), size)])
        return found.reshape(2, nodes, self.width)

    def of(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The range of one feature of each row."""
        return self.place[rows, columns]


@dataclass
class Nonzero:
    """The values of a table that aren't 0."""

    shape: tuple[int, int]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def joined(cls, parts: list[Nonzero]) -> Nonzero:
        """One table of all parts' rows."""
        start = np.cumsum([0] + [part.shape[0] for part in parts])
        row = np.concatenate([part.row + first for part, first in zip(parts, start)])
        return cls((int(start[-1]), parts[0].shape[1]), row, *(np.concatenate([getattr(part, name) for part in parts]) for name in ("column", "value")))

    @classmethod
    def of(cls, x: np.ndarray) -> Nonzero:
        row, column = np.nonzero(x)
        return cls(x.shape, row, column, x[row, column])


class SparseRanges(Ranges):
    """Ranges of a table without its zeros: what a node's other values don't account for lies in the range of 0."""

    def __init__(self, x: Nonzero, bins: int):
        self.rows, self.row, self.column = x.shape[0], x.row, x.column
        owned = np.split(np.argsort(x.column, kind="stable"), np.cumsum(np.bincount(x.column, minlength=x.shape[1]))[:-1])
        self.number([cuts(np.append(x.value[own], np.zeros(self.rows - len(own))), bins) for own in owned])
        self.place = np.empty(len(x.value), int)
        for first, edges, own in zip(self.first, self.edges, owned):
            self.place[own] = first + np.searchsorted(edges, x.value[own])
        self.zero = self.first + np.array([np.searchsorted(edges, 0.0) for edges in self.edges])

    def sums(self, rows: np.ndarray, at: np.ndarray, error: np.ndarray, nodes: int) -> np.ndarray:
        asked = np.zeros(self.rows, bool)
        asked[rows] = True
        known = asked[self.row]
        row, size = self.row[known], nodes * self.width
        cells = at[row] * self.width + self.place[known]
        found = np.stack([np.bincount(cells, minlength=size), np.bincount(cells, error[row], size)]).reshape(2, nodes, self.width)
        whole = np.stack([np.bincount(at[rows], minlength=nodes), np.bincount(at[rows], error[rows], nodes)])
        found[:, :, self.zero] += whole[:, :, None] - np.add.reduceat(found, self.first, axis=2)
        return found

    def of(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        asked, place = np.full(self.rows, -1), np.zeros(self.rows, int)
        asked[rows], place[rows] = columns, self.zero[columns]
        known = asked[self.row] == self.column
        place[self.row[known]] = self.place[known]
        return place[rows]


def grow(x: np.ndarray | Nonzero, y: np.ndarray, trees: int, depth: int, rate: float, row_share: float, feature_share: float, bins: int, seed: int) -> SeriesTrees:
    """Fit ``trees`` trees to squared error, each on a random share of the rows and columns.

    All open nodes of a level are parted at once, by the sum and number of errors in each range of feature
    values. Values that aren't numbers lie above all others.
    """
    columns = x.shape[1]
    ranges = (SparseRanges if isinstance(x, Nonzero) else Ranges)(x, bins)
    column = np.repeat(np.arange(columns), ranges.sizes)
    threshold = np.concatenate([np.append(e, np.inf) for e in ranges.edges])

    base = float(y.mean())
    fitted = np.full(len(y), base)
    rng = np.random.default_rng(seed)
    roots, feature, number, left = [], [], [], []
    for _ in range(trees):
        error = y - fitted
        used = np.zeros(len(y), bool)
        used[rng.permutation(len(y))[: max(1, round(row_share * len(y)))]] = True
        seen = np.isin(column, rng.permutation(columns)[: max(1, round(feature_share * columns))])
        roots.append(len(feature))
        feature.append(-1), number.append(0.0), left.append(0)
        nodes = np.array([roots[-1]])
        at = np.zeros(len(y), int)  # each row's place among the open nodes; every row passes down, but only used ones shape the tree
        rows = np.arange(len(y))
        for level in range(depth):
            below = np.cumsum(ranges.sums(rows[used[rows]], at, error, len(nodes)), axis=2)
            whole = below[:, :, ranges.sizes[0] - 1]
            below = below - np.concatenate([np.zeros((2, len(nodes), 1)), below], axis=2)[:, :, ranges.first[column]]
            above = whole[:, :, None] - below
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where((below[0] > 0) & (above[0] > 0) & seen, below[1] ** 2 / below[0] + above[1] ** 2 / above[0], 0)
            best, each = np.argmax(gain, axis=1), np.arange(len(nodes))
            split = gain[each, best] > whole[1] ** 2 / whole[0] * (1 + 1e-9)
            value = rate * whole[1] / whole[0]
            for node, cut, parted, v in zip(nodes, best, split, value):
                if parted:
                    feature[node], number[node], left[node] = int(column[cut]), float(threshold[cut]), len(feature)
                    feature += [-1, -1]
                    number += [0.0, 0.0]
                    left += [0, 0]
                else:
                    number[node] = float(v)
            done = ~split[at[rows]]
            fitted[rows[done]] += value[at[rows[done]]]
            rows = rows[~done]
            here = at[rows]
            at[rows] = 2 * (np.cumsum(split) - 1)[here] + (ranges.of(rows, column[best[here]]) > best[here])
            if not split.any():
                break
            children = np.array([left[node] for node in nodes[split]])
            nodes = np.stack([children, children + 1], axis=1).ravel()
            # The last nodes are not parted again: their means follow from their parents' histograms.
            sides = np.stack([below[:, each, best], above[:, each, best]], axis=2)[:, split].reshape(2, -1)
        else:
            value = rate * sides[1] / sides[0]
            for node, v in zip(nodes, value):
                number[node] = float(v)
            fitted[rows] += value[at[rows]]
    return SeriesTrees(base, np.array(roots), np.array(feature), np.array(number), np.array(left))


class BoostedTreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees as a stage of a pipeline."""

    trees = Param(Params._dummy(), "trees", "the trees' nodes, as JSON", TypeConverters.toString)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = json.loads(self.getOrDefault(self.trees))
        trees = SeriesTrees(known.pop("base"), **{name: np.array(values) for name, values in known.items()})

        @F.pandas_udf("double")
        def predicted(features: pd.Series) -> pd.Series:
            parts = [trees.predict(np.stack(features[i : i + ROWS_AT_ONCE])) for i in range(0, len(features), ROWS_AT_ONCE)]
            return pd.Series(np.concatenate([np.empty(0), *parts]))

        return dataset.withColumn(self.getPredictionCol(), predicted(vector_to_array(self.getFeaturesCol())))


class BoostedTrees(Estimator):
    """Boosted regression trees on ``features`` and ``label``, with the settings' names of Spark's own."""

    @keyword_only
    def __init__(self, *, maxIter: int, stepSize: float, maxDepth: int, subsamplingRate: float, featureSubsetStrategy: str, maxBins: int, seed: int):
        super().__init__()
        self.spark_settings = self._input_kwargs
        self.settings = dict(trees=maxIter, depth=maxDepth, rate=stepSize, row_share=subsamplingRate, feature_share=float(featureSubsetStrategy), bins=maxBins, seed=seed)

    def _fit(self, dataset: DataFrame) -> Model:
        rows = checkpointed(dataset.select(vector_to_array("features").alias("features"), F.col("label").cast("double").alias("label")))
        size = F.size("features")
        kept = F.when(size > MOST_DENSE_FEATURES, F.size(F.filter("features", lambda value: value != 0))).otherwise(size)
        if rows.agg(F.sum(kept)).first()[0] > VALUES_PER_TASK:
            return GBTRegressor(featuresCol="features", labelCol="label", **self.spark_settings).fit(dataset)
        settings = self.settings

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts, labels = [], []
            for b in batches:
                for i in range(0, len(b), ROWS_AT_ONCE):
                    part = np.stack(b["features"].iloc[i : i + ROWS_AT_ONCE])
                    parts.append(Nonzero.of(part) if part.shape[1] > MOST_DENSE_FEATURES else part)
                labels.append(b["label"].to_numpy())
            x = Nonzero.joined(parts) if isinstance(parts[0], Nonzero) else np.concatenate(parts)
            yield pd.DataFrame([vars(grow(x, np.concatenate(labels), **settings))])

        # Sorted, so that the same rows give the same trees, however they arrive.
        found = rows.coalesce(1).sortWithinPartitions("label", F.reverse("features")).mapInPandas(train, TREES).collect()[0]
        return BoostedTreesModel()._set(trees=json.dumps(found.asDict()))
