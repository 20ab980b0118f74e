"""Stock planning from the store ledger: units that each store will move next month, with an upper level."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.model.forecaster import GBT_PARAMS, Forecaster, ForecasterSpec, fit_regressor, model_names, predict, training_frame
from monthcast.operators import split as S
from monthcast.operators.features import LAGS, feature_table
from monthcast.operators.history import lag_features, recent_values
from monthcast.operators.ordering import with_row_index
from monthcast.operators.panel import monthly_panel
from monthcast.plans.common import ledger_records
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.csvio import read_csv, write_csv

PREDICTIONS = "store_code string, category string, period date, units double, prediction double"
# Percentage of the tested months whose units the upper level must cover.
COVERED = 90


def at_least_one(prediction: Column) -> Column:
    """A forecast of under one unit as one; NULL stays NULL."""
    return F.when(prediction < 1, 1.0).otherwise(prediction)


def upper_factor(tested: DataFrame, covered: int = COVERED) -> float:
    """The smallest factor, at least 1, with ``units`` at most factor x ``prediction`` in ``covered`` % of the rows."""
    ranked = with_row_index(tested.select("units", "prediction", (F.col("units") / F.col("prediction")).alias("ratio")), "ratio", "rank")
    needed = -(-covered * ranked.count() // 100)
    factor = max(1.0, ranked.where(F.col("rank") == needed - 1).first()["ratio"])
    # A ratio may be rounded down, and then its own row would just miss.
    reached = tested.where(F.col("units") <= F.lit(factor) * F.col("prediction")).count()
    return factor if reached >= needed else math.nextafter(factor, math.inf)


def store_demand_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """Next month's units for every store and category, and a level that covers nine cases in ten.

    One forecaster learns from all series. How far it falls short in the tested months sets the upper level.
    Series too short for a lag or mean have no forecast. Writes the test ``predictions`` and the ``model``.
    """
    out_dir = out_dir or new_run_dir(spark, "store_demand_plan")
    records = ledger_records(spark, data_dir, keep=("StoreCode",))
    series = F.struct(F.col("StoreCode").alias("store_code"), "category")
    panel = checkpointed(monthly_panel(records.withColumn("series", series), "series", "units"))
    table, features = feature_table(panel, "series", "units")
    labelled = S.label_split(checkpointed(table))[0].withColumn("category", F.col("series.category"))
    levels = S.category_levels(labelled)
    matrix, names = S.model_matrix(labelled, features.numeric_features, levels, key="series", label="units", levels_of="category")
    matrix = checkpointed(matrix)
    test = matrix.where(F.col("split") == "test")
    S.require_rows(matrix.where(F.col("split") == "train"), "train_rows")
    S.require_rows(test, "test_rows")

    params = dict(params or GBT_PARAMS)
    model = fit_regressor(training_frame(matrix, "series"), params)
    found = model.transform(test.withColumn("features", array_to_vector("features")))
    found = found.select("series.*", "period", F.col("label").alias("units"), at_least_one(F.col("prediction")).alias("prediction"))
    tested = read_csv(spark, write_csv(found, f"{out_dir}/predictions"), spark.createDataFrame([], PREDICTIONS).schema)
    factor = upper_factor(tested)
    forecaster = Forecaster(ForecasterSpec(model_names(names), list(features.windows), levels, params=params, upper_factor=factor), model)
    forecaster.save(f"{out_dir}/model", spark)

    following = panel.agg(F.add_months(F.max("period"), 1)).first()[0]
    latest = recent_values(panel, max(*LAGS, *features.windows), "series", "units").groupBy("series").agg(
        F.max("period").alias("last_period"), F.max_by("units", "period").alias("last_units"), F.max_by("recent", "period").alias("recent")
    )
    asked = latest.select("series.*", "last_period", "last_units", F.lit(following).alias("period"), F.lit(following.year).alias("year"), F.lit(following.month).alias("month"), *lag_features("recent", features.windows))
    forecast = at_least_one(F.col("prediction"))
    return predict(asked, forecaster).select("store_code", "category", "last_period", "last_units", "period", forecast.alias("forecast"), (F.lit(factor) * forecast).alias("upper"))
