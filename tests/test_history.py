import math
import os
import warnings
from datetime import date

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from monthcast.operators.split import EmptyInput
from monthcast.plans import backtest_jobs
from monthcast.plans.common import category_features
from monthcast.sources.csvio import read_csv

from conftest import FEW_TREES


def months(n, start=0):
    return [date(2015 + (start + i) // 12, (start + i) % 12 + 1, 1) for i in range(n)]


def expected(series, period, windows):
    """Lags, means and actual from a {period: value} series."""
    before = [series[p] for p in sorted(series) if p < period][::-1]
    lags = [before[k] if len(before) > k else None for k in range(3)]
    means = [sum(before[:w]) / w if w in windows and len(before) >= w else None for w in (2, 3, 6)]
    return (*lags, *means, series.get(period))


def close(a, b):
    return len(a) == len(b) and all(x == y or (None not in (x, y) and math.isclose(x, y)) for x, y in zip(a, b))


def test_backtest_reports_match_the_written_predictions(spark, sf_small, tmp_path):
    rows = sorted(backtest_jobs.rolling_origin_backtest(spark, sf_small, str(tmp_path), FEW_TREES).collect())
    table = category_features(spark, sf_small)[0].collect()
    periods = sorted({r["period"] for r in table})
    assert [r["fold"] for r in rows] == [1, 2, 3] and rows[0]["last_period"] == periods[-1]
    for newer, older in zip(rows, rows[1:]):
        assert periods.index(older["last_period"]) + 1 == periods.index(newer["first_period"])
    for r in rows:
        test = {(t["category"], t["period"]): t for t in table if r["first_period"] <= t["period"] <= r["last_period"]}
        written = read_csv(spark, f"{tmp_path}/predictions/fold-{r['fold']}", spark.createDataFrame([], backtest_jobs.PREDICTIONS).schema).collect()
        assert {(w["category"], w["period"]): w["y_true"] for w in written} == {k: t["sales"] for k, t in test.items()}
        assert r["test_rows"] == len(test) and r["train_rows"] == sum(t["period"] < r["first_period"] for t in table)
        assert r["rmse"] == pytest.approx(math.sqrt(sum((w["y_true"] - w["y_pred"]) ** 2 for w in written) / len(written)))
        assert r["rmse_lag_1"] == pytest.approx(math.sqrt(sum((t["sales"] - t["lag_1"]) ** 2 for t in test.values()) / len(test)))


def test_no_fold_sees_later_rows(spark, sf_small, tmp_path):
    table, features = category_features(spark, sf_small)
    _, last = backtest_jobs.fold_spans(table)[1]
    changed = table.withColumn("sales", F.when(F.col("period") > F.lit(last), -1e9).otherwise(F.col("sales")))
    changed = changed.withColumn("category", F.when(F.col("period") > F.lit(last), F.concat(F.lit("new "), "category")).otherwise(F.col("category")))
    found = []
    for name, rows in (("as is", table), ("changed", changed)):
        written = backtest_jobs.backtest(spark, rows, features, str(tmp_path / name), estimator=LinearRegression(regParam=0.1))
        found.append(sorted(map(tuple, written.where("fold > 1").collect())))
    assert found[0] and found[0] == found[1]


def test_backtest_needs_an_earlier_month(spark, tmp_path):
    table = spark.createDataFrame([("a", date(2015, 1, 1), 1.0)], "category string, period date, sales double")
    with pytest.raises(EmptyInput):
        backtest_jobs.backtest(spark, table, None, str(tmp_path))
