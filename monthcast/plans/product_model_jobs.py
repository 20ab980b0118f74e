"""A forecaster of its own for every product, beside the one that all products share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.model import series_trees
from monthcast.model.forecaster import GBT_PARAMS
from monthcast.operators.evaluate import rmse
from monthcast.plans.forecast_jobs import predictions_schema, train_by_product
from monthcast.session import new_run_dir
from monthcast.sources.csvio import read_csv, write_csv

MODELS = "product_id string, base double, roots array<int>, feature array<int>, number array<double>, left array<int>"
OWN = "product_id string, period date, own double"
COMPARED = "product_id string, period date, y_true double, own double, shared double"
# Products whose models one task trains, side by side.
PRODUCTS_PER_TASK = 50


def train_each(matrix: DataFrame, path: str, params: dict | None = None) -> DataFrame:
    """One model for every product with training rows, saved as a table with a row for each product.

    A product's model depends on its own rows only. Series are dealt out in fixed numbers, as a few
    kilobytes of rows mean minutes of training.
    """
    p = params or GBT_PARAMS

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), PRODUCTS_PER_TASK):
                part = batch[i : i + PRODUCTS_PER_TASK]
                series = [(np.reshape(x, (len(y), -1)), np.asarray(y)) for x, y in zip(part["features"], part["labels"])]
                models = series_trees.fit_each(series, p["maxIter"], p["maxDepth"], p["stepSize"], p["subsamplingRate"], float(p["featureSubsetStrategy"]), p["seed"])
                yield pd.DataFrame([{"product_id": product_id, **vars(model)} for product_id, model in zip(part["product_id"], models)])

    past = matrix.where(F.col("split") == "train").select("product_id", "period", "label", "features")
    tasks = -(-past.select("product_id").distinct().count() // PRODUCTS_PER_TASK)
    months = F.sort_array(F.collect_list(F.struct("period", "label", "features"))).alias("months")
    series = past.repartition(max(1, tasks), "product_id").groupBy("product_id").agg(months)
    series = series.select("product_id", F.col("months.label").alias("labels"), F.flatten("months.features").alias("features"))
    series.mapInPandas(train, MODELS).write.parquet(path)
    return read_models(matrix.sparkSession, path)


def read_models(spark: SparkSession, path: str, product_id: str | None = None) -> DataFrame:
    """The saved models, or one product's."""
    models = spark.read.schema(MODELS).parquet(path)
    return models if product_id is None else models.where(F.col("product_id") == product_id)


def predict_each(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``own`` for every row (product_id, period, features) whose product has a model."""
    asked = rows.groupBy("product_id").agg(F.collect_list(F.struct("period", "features")).alias("asked"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                model = series_trees.SeriesTrees(r.base, r.roots, r.feature, r.number, r.left)
                found = model.predict(np.stack([a["features"] for a in r.asked]))
                yield pd.DataFrame({"product_id": r.product_id, "period": [a["period"] for a in r.asked], "own": found})

    return models.join(asked, "product_id").mapInPandas(predict, OWN)


def train_model_per_product(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """Holdout error of every product's own forecaster and of the shared one, and whether its own is better.

    Writes both models' holdout ``predictions``, the ``shared`` forecaster, and the products' own ``models``.
    A product without training rows has no model of its own.
    """
    out_dir = out_dir or new_run_dir(spark, "train_model_per_product")
    run = train_by_product(spark, data_dir, f"{out_dir}/shared", params)
    models = train_each(run.matrix, f"{out_dir}/models", params)
    own = predict_each(run.matrix.where(F.col("split") == "test"), models)
    shared = read_csv(spark, run.predictions_path, predictions_schema("product_id")).withColumnRenamed("y_pred", "shared")
    both = shared.join(own, ["product_id", "period"], "left").select("product_id", "period", "y_true", "own", "shared")
    written = read_csv(spark, write_csv(both, f"{out_dir}/predictions"), spark.createDataFrame([], COMPARED).schema)

    errors = written.groupBy("product_id").agg(F.count("*").alias("test_rows"), rmse("y_true", "own").alias("own_rmse"), rmse("y_true", "shared").alias("shared_rmse"))
    trained = run.matrix.where(F.col("split") == "train").groupBy("product_id").agg(F.count("*").alias("train_rows"))
    better = F.coalesce(F.col("own_rmse") < F.col("shared_rmse"), F.lit(False))
    return errors.join(trained, "product_id", "left").select(
        "product_id", F.coalesce("train_rows", F.lit(0).cast("bigint")).alias("train_rows"), "test_rows", "own_rmse", "shared_rmse", better.alias("own_better")
    )
