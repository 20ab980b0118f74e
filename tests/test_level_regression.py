import random
from datetime import date

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from monthcast.model import level_regression
from monthcast.model.forecaster import ModelLoadError
from monthcast.operators import split as S
from monthcast.plans import account_jobs
from monthcast.sources.csvio import read_csv


def test_sparse_and_dense_indicators_predict_the_same(spark, tmp_path):
    rng = random.Random(1)
    base = {k: rng.uniform(0, 90) for k in ["b", "a", "é", "Z", "a "]}
    rows = [(k, date(2015, 1 + i % 12, 1), rng.uniform(0, 50), i) for k in base for i in range(20)]
    df = spark.createDataFrame([(k, p, x, 3 * x + base[k] + i % 3, "train") for k, p, x, i in rows], "account string, period date, x double, sales double, split string")
    sparse = level_regression.fit(df, ["x"], "account")
    dense, _ = S.model_matrix(df, ["x"], S.category_levels(df, "account"), key="account")
    dense = dense.withColumn("features", array_to_vector("features"))
    want = {(r["account"], r["label"]): r["prediction"] for r in level_regression.ridge().fit(dense).transform(dense).collect()}
    asked = df.unionByName(spark.createDataFrame([("new", None, 1.0, 0.0, ""), ("a", None, None, 1.0, "")], df.schema))
    sparse.save(str(tmp_path / "model"))
    for model in (sparse, level_regression.LevelRegressor.load(spark, str(tmp_path / "model"))):
        got = {(r["account"], r["sales"]): r["prediction"] for r in model.predict(asked).collect()}
        assert got.pop(("a", 1.0)) is None and got.pop(("new", 0.0)) is not None
        assert got == pytest.approx(want, rel=1e-6)
    with pytest.raises(ModelLoadError):
        level_regression.LevelRegressor.load(spark, str(tmp_path / "none"))


def test_fifty_thousand_levels(spark, monkeypatch):
    monkeypatch.setattr(S, "category_levels", None)  # levels are never collected
    df = spark.range(100_000).select(F.concat(F.lit("account "), F.col("id") % 50_000).alias("account"), (F.col("id") % 7).cast("double").alias("x"))
    df = df.withColumn("sales", 2 * F.col("x") + F.when(F.col("account") == "account 77", 5000.0).otherwise(1.0))
    model = level_regression.fit(df, ["x"], "account")
    assert model.n == 50_000
    found = {r["account"]: r["prediction"] for r in model.predict(df.where("x = 0 and account in ('account 77', 'account 7')")).collect()}
    assert found["account 77"] > found["account 7"] + 1000


def test_forecasts_by_account(spark, sf_mid, tmp_path):
    rows = {r["customer_id"]: r for r in account_jobs.forecast_by_account(spark, sf_mid, str(tmp_path)).collect()}
    panel = {}
    for r in read_csv(spark, str(tmp_path / "predictions")).collect():
        panel.setdefault(r["customer_id"], []).append(r)
    assert rows and {*panel} <= {*rows} and len({r["period"] for r in rows.values()}) == 1
    assert all(r["last_period"] < r["period"] for r in rows.values())
    assert all((r["forecast"] is None) == (r["months"] < 3) for r in rows.values())
    errors = read_csv(spark, str(tmp_path / "errors")).first()
    assert float(errors["rmse"]) < float(errors["rmse_lag_1"])


def test_all_levels_are_fitted_in_a_few_jobs(spark):
    df = spark.range(3_000).select((F.col("id") % 300).cast("string").alias("account"), F.rand(1).alias("x"), F.rand(2).alias("sales"))
    spark.sparkContext.setJobGroup("levels", "levels")
    level_regression.fit(df, ["x"], "account")
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("levels")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(started) < 20
