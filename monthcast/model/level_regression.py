"""One regression model for any number of series, told apart by an indicator each.

The boosted-tree forecaster has a dense column for each category, which fits tens of levels. Here the
levels stay a table. Given the weights of the numeric features, a level's own weight follows from the sums of
its rows, so the common weights solve a system of a few equations, whatever the number of levels. That takes
two passes over the rows, where a search for all weights at once takes a hundred, each with a vector of all levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.model.forecaster import ModelLoadError
from monthcast.operators.split import require_rows
from monthcast.session import checkpointed

#: A light penalty on the weights, on Spark's scale: it makes the solution unique.
PENALTY = 0.1
SPEC = "n long, key string, numeric array<string>, weights array<double>, intercept double"


def ridge() -> LinearRegression:
    """The same regression as an estimator of Spark's, for features that hold the indicators."""
    return LinearRegression(featuresCol="features", labelCol="label", solver="l-bfgs", regParam=PENALTY, maxIter=100)


@dataclass
class LevelRegressor:
    """A fitted model: a weight for each numeric feature, and ``levels`` with each ``level`` and its ``effect``.

    ``n`` counts the levels, with the first, which has no indicator.
    """

    levels: DataFrame
    n: int
    key: str
    numeric: list[str]
    weights: list[float]
    intercept: float

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """``rows`` with a prediction; NULL where a numeric feature is NULL. Unknown levels have no indicator."""
        joined = rows.join(self.levels.withColumnRenamed("level", self.key), self.key, "left")
        value = F.lit(self.intercept) + F.coalesce("effect", F.lit(0.0))
        for c, weight in zip(self.numeric, self.weights):
            value = value + F.col(c).cast("double") * F.lit(weight)
        return joined.select(*rows.columns, value.alias(name))

    def save(self, path: str) -> str:
        """Write the model's weights, its levels and what it was trained on under ``path``, which must not exist yet."""
        self.levels.write.parquet(f"{path}/levels")
        spec = self.levels.sparkSession.createDataFrame([(self.n, self.key, self.numeric, self.weights, self.intercept)], SPEC)
        spec.coalesce(1).write.json(f"{path}/spec")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LevelRegressor":
        try:
            return cls(spark.read.parquet(f"{path}/levels"), *spark.read.schema(SPEC).json(f"{path}/spec").first())
        except Exception as e:  # missing folder, corrupt files, wrong format
            raise ModelLoadError(f"cannot load the model saved at {path}: {e}") from e


def _products(rows: DataFrame) -> np.ndarray:
    """The sums of the products of every two columns."""
    size = len(rows.columns)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((size, size))
        for batch in batches:
            values = batch.to_numpy(float)
            found += values.T @ values
        yield pd.DataFrame({"found": [found.ravel()]})

    return np.sum([r["found"] for r in rows.mapInPandas(multiply, "found array<double>").collect()], axis=0).reshape(size, size)


def fit(rows: DataFrame, numeric: list[str], key: str, label: str = "sales", known: DataFrame | None = None) -> LevelRegressor:
    """Train on ``rows``; those with a NULL feature or label are left out.

    Levels are those of ``known`` (default: ``rows``); the first in code-point order has no indicator.
    """
    names = (rows if known is None else known).select(F.col(key).alias("level")).where("level is not null").distinct()
    counted = names.agg(F.count("*").alias("n"), F.min("level").alias("first")).first()
    train = rows.dropna(subset=[label, *numeric])
    require_rows(train, "train_rows")

    columns = [*numeric, label]
    about = train.agg(F.count("*"), *(f(F.col(c).cast("double")) for f in (F.avg, F.stddev) for c in columns)).first()
    n, means, spreads = about[0], np.array(about[1 : len(columns) + 1]), np.nan_to_num(np.array(about[len(columns) + 1 :], float))
    scales = np.where(spreads > 0, spreads, 1.0)
    penalty = PENALTY / scales[-1]

    # Sums of the scaled values for each level, with a 1 in front for the intercept.
    values, sums = [f"v{i}" for i in range(len(columns) + 1)], [f"s{i}" for i in range(len(columns) + 1)]
    scaled = [((F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))).alias(v) for c, m, s, v in zip(columns, means, scales, values[1:])]
    scaled = train.select(F.col(key).alias("level"), F.lit(1.0).alias("v0"), *scaled)
    by_level = checkpointed(scaled.groupBy("level").agg(*(F.sum(v).alias(s) for v, s in zip(values, sums))))
    # An indicator's penalty goes by its variance, as that of any feature.
    shrunk = F.col("s0") * (1 + F.lit(float(penalty)) * (n - F.col("s0")) / max(1, n - 1))
    own = F.when(F.col("level") > F.lit(counted["first"]), 1 / shrunk).otherwise(0.0)
    system = _products(scaled.select(*values)) - _products(by_level.select(*((F.col(s) * F.sqrt(own)).alias(s) for s in sums)))
    penalties = np.diag([0.0, *(n * penalty * (spreads[:-1] > 0))])
    found = np.linalg.lstsq(system[:-1, :-1] + penalties, system[:-1, -1], rcond=None)[0]

    rest = F.col(sums[-1]) - sum((F.col(s) * F.lit(float(w)) for s, w in zip(sums, found)), F.lit(0.0))
    effects = by_level.select("level", (rest * own * F.lit(float(scales[-1]))).alias("effect"))
    levels = checkpointed(names.where(F.col("level") > F.lit(counted["first"])).join(effects, "level", "left").fillna(0.0, ["effect"]))
    weights = found[1:] * scales[-1] / scales[:-1]
    intercept = means[-1] + found[0] * scales[-1] - weights @ means[:-1]
    return LevelRegressor(levels, counted["n"], key, list(numeric), weights.tolist(), float(intercept))
