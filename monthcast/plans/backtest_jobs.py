"""Backtests: the forecaster trained again at earlier cut-off dates and tested on the months that followed."""

from __future__ import annotations

from datetime import date
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.model.forecaster import GBT_PARAMS, fit_regressor, training_frame
from monthcast.operators import split as S
from monthcast.operators.features import FeatureSpec
from monthcast.plans.common import category_features
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.csvio import read_csv, write_csv

FOLDS = 3
PREDICTIONS = "fold int, category string, period date, y_true double, y_pred double"


def fold_spans(table: DataFrame, folds: int = FOLDS) -> list[tuple[date, date]]:
    """First and last test month of each fold, latest fold first; folds without an earlier month are left out."""
    latest, _ = S.holdout_periods(table)
    n = len(latest)
    months = [r["period"] for r in S.distinct_periods(table).orderBy(F.desc("period")).limit(folds * n + 1).collect()]
    return [(months[(fold + 1) * n - 1], months[fold * n]) for fold in range(folds) if len(months) > (fold + 1) * n]


def backtest(spark: SparkSession, table: DataFrame, features: FeatureSpec, out_dir: str, folds: int = FOLDS, params: dict | None = None, estimator=None) -> DataFrame:
    """Train and test one model for each cut-off; returns the predictions written under ``out_dir``.

    A fold's data end with its last test month, so neither its model nor its features, levels and
    dropped columns know anything later. The models are trained side by side: each has many small jobs,
    which alone would leave most of a cluster idle.
    """
    spans = fold_spans(table, folds)
    if not spans:
        raise S.EmptyInput("train_rows", "no cut-off has both test months and an earlier month")

    def run(fold: int) -> str:
        first, last = spans[fold - 1]
        rows = table.where(F.col("period") <= F.lit(last)).withColumn("split", S.split_label(first))
        matrix = checkpointed(S.model_matrix(rows, features.numeric_features, S.category_levels(rows))[0])
        model = fit_regressor(training_frame(matrix), params or GBT_PARAMS, estimator)
        test = matrix.where(F.col("split") == "test").withColumn("features", array_to_vector("features"))
        found = model.transform(test).select(F.lit(fold).alias("fold"), "category", "period", F.col("label").alias("y_true"), F.col("prediction").alias("y_pred"))
        return write_csv(found, f"{out_dir}/predictions/fold-{fold}")

    with ThreadPool(len(spans)) as pool:
        paths = pool.map(inheritable_thread_target(spark)(run), range(1, len(spans) + 1))
    return read_csv(spark, paths, spark.createDataFrame([], PREDICTIONS).schema)


def rolling_origin_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """Error of the forecaster, and of last month's sales as forecast, at three successive cut-off dates."""
    table, features = category_features(spark, data_dir)
    written = backtest(spark, table, features, out_dir or new_run_dir(spark, "rolling_origin_backtest"), params=params)
    rmse = lambda error: F.sqrt(F.avg(F.pow(error, 2)))
    errors = written.groupBy("fold").agg(rmse(F.col("y_true") - F.col("y_pred")).alias("rmse"))

    spans = spark.createDataFrame([(i, *span) for i, span in enumerate(fold_spans(table), 1)], "fold int, first_period date, last_period date")
    tested = F.col("period") >= F.col("first_period")
    rows = table.join(F.broadcast(spans), F.col("period") <= F.col("last_period")).groupBy("fold", "first_period", "last_period")
    counts = rows.agg(F.count_if(~tested).alias("train_rows"), F.count_if(tested).alias("test_rows"), rmse(F.when(tested, F.col("sales") - F.col("lag_1"))).alias("rmse_lag_1"))
    return counts.join(errors, "fold").select("fold", "first_period", "last_period", "train_rows", "test_rows", "rmse", "rmse_lag_1")
