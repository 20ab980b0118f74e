import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from monthcast.model import boosted_trees
from monthcast.model.forecaster import GBT_PARAMS, fit_regressor


def table(spark, n=900):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 3))
    y = np.where(x[:, 1] > 0, 5.0, -2.0) + x[:, 2]
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    return rows.withColumn("features", array_to_vector("features"))


def error(model, rows):
    return np.sqrt(np.mean([(r["prediction"] - r["label"]) ** 2 for r in model.transform(rows).collect()]))


def test_more_trees_start_no_more_jobs(spark):
    rows, started = table(spark), []
    for trees in (2, 12):
        group = f"fit {trees} trees"
        spark.sparkContext.setJobGroup(group, group)
        fit_regressor(rows, GBT_PARAMS | {"maxIter": trees})
        started.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert started[0] == started[1] > 0


def test_a_large_table_is_trained_by_many_tasks(spark, monkeypatch, tmp_path):
    rows, settings = table(spark), GBT_PARAMS | {"maxIter": 10, "stepSize": 0.3}
    small = fit_regressor(rows, settings)
    monkeypatch.setattr(boosted_trees, "VALUES_PER_TASK", 2_699)
    large = fit_regressor(rows, settings)
    assert [type(model.stages[0]).__name__ for model in (small, large)] == ["BoostedTreesModel", "GBTRegressionModel"]
    assert error(small, rows) < 0.4 and error(large, rows) < 0.4


def test_trees_of_odd_rows():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, size=(200, 3)).astype(float)
    y = x[:, 0] * x[:, 1] + x[:, 2]
    settings = dict(trees=60, depth=4, rate=0.3, row_share=0.8, feature_share=1.0, bins=16, seed=1)
    model = boosted_trees.grow(x, y, **settings)
    assert np.sqrt(np.mean((model.predict(x) - y) ** 2)) < 0.05 * y.std()
    assert model.predict(x)[:7].tolist() == model.predict(x[:7]).tolist() == [model.predict(row[None])[0] for row in x[:7]]
    x[:5, 0] = np.nan
    assert np.isfinite(boosted_trees.grow(x, y, **settings).predict(x)).all()
    assert np.allclose(boosted_trees.grow(x, np.ones(200), **settings).predict(x), 1)
    assert boosted_trees.grow(x[:1], y[:1], **settings).predict(x[:3]).tolist() == [y[0]] * 3


def with_indicators(n=3_000, series=100):
    rng = np.random.default_rng(2)
    own = rng.integers(0, series, n)
    x = np.column_stack([rng.normal(size=(n, 2)), rng.integers(-1, 2, n), own[:, None] == np.arange(1, series)]).astype(float)
    return x, np.where(own % 10 == 3, 40.0, 0.0) + own % 2 + 3 * x[:, 0] * x[:, 2]


@pytest.mark.parametrize("seed", range(5))
def test_zeros_left_out_change_no_tree(seed):
    x, y = with_indicators(4_096)
    x[:9, 1] = np.nan
    y = np.round(y)  # whole numbers, and their mean over 2^12 rows, add up exactly in any order
    settings = dict(trees=1, depth=6, rate=0.3, row_share=0.8, feature_share=0.9, bins=32, seed=seed)
    whole, sparse = (boosted_trees.grow(table, y, **settings) for table in (x, boosted_trees.Nonzero.of(x)))
    assert {name: np.array(v).tolist() for name, v in vars(whole).items()} == {name: np.array(v).tolist() for name, v in vars(sparse).items()}


def test_many_indicators_still_train_in_one_task(spark, monkeypatch):
    x, y = with_indicators()
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double")
    rows = rows.withColumn("features", array_to_vector("features"))
    monkeypatch.setattr(boosted_trees, "VALUES_PER_TASK", 4 * len(x))  # of more than 100 a row
    model = fit_regressor(rows, GBT_PARAMS | {"maxIter": 30, "stepSize": 0.3})
    assert type(model.stages[0]).__name__ == "BoostedTreesModel"
    assert error(model, rows) < 0.5 * y.std()
