import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.model import series_trees
from monthcast.model.forecaster import Forecaster
from monthcast.model.in_use import SavedModel, model_in_use, promote
from monthcast.operators import split as S
from monthcast.plans import model_choice_jobs as M
from monthcast.plans import product_model_jobs, stock_jobs
from monthcast.plans.common import category_features, category_panel, ledger_records
from monthcast.sources.csvio import read_csv

from conftest import FEW_TREES

FEW = [(2, 2, 0.1), (2, 3, 0.1), (4, 2, 0.1)]


def error(rows, guess="y_pred", actual="y_true"):
    return math.sqrt(sum((r[actual] - r[guess]) ** 2 for r in rows) / len(rows))


def read(spark, path, columns):
    return read_csv(spark, path, spark.createDataFrame([], columns).schema).collect()


def test_tuning_reports_the_written_errors(spark, sf_small, tmp_path):
    rows = M.tune_forecaster(spark, sf_small, str(tmp_path), FEW).collect()
    assert [tuple(r)[:3] for r in rows] == FEW
    labelled, held_out = S.label_split(category_features(spark, sf_small)[0])
    months = sorted({r["period"] for r in labelled.where("split = 'train'").collect()})
    for r in rows:
        written = read(spark, f"{tmp_path}/validation/{r['trees']}-{r['max_depth']}-{r['learning_rate']}", M.VALIDATED)
        assert {w["period"] for w in written} == set(months[-len(held_out):])
        assert r["validation_rmse"] == pytest.approx(error(written))
    best = min(rows, key=lambda r: (r["validation_rmse"], *tuple(r)[:3]))
    assert [r for r in rows if r["chosen"]] == [best] and all((r["holdout_rmse"] is None) != r["chosen"] for r in rows)
    final = read(spark, f"{tmp_path}/holdout", M.HOLDOUT)
    assert {w["period"] for w in final} == set(held_out) and best["holdout_rmse"] == pytest.approx(error(final))
    assert Forecaster.load(spark, f"{tmp_path}/model").spec.params["maxIter"] == best["trees"]


def test_all_settings_are_tried_in_few_jobs(spark, sf_small, tmp_path):
    before = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    rows = M.tune_forecaster(spark, sf_small, str(tmp_path)).collect()
    assert [tuple(r)[:3] for r in rows] == M.CANDIDATES and sum(r["chosen"] for r in rows) == 1
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before < 400  # 2,500 trees


def test_the_holdout_has_no_part_in_tuning(spark, sf_small, tmp_path):
    table, features = category_features(spark, sf_small)
    late = F.col("period") >= F.lit(S.holdout_periods(table)[0][-1])
    changed = table.withColumn("sales", F.when(late, -1e9).otherwise(F.col("sales"))).withColumn("category", F.when(late, F.lit(" new")).otherwise(F.col("category")))
    found = [M.tune(spark, t, features, str(tmp_path / name), FEW[:2]).drop("holdout_rmse").collect() for name, t in (("as is", table), ("changed", changed))]
    assert found[0] == found[1]
    months = S.holdout_periods(table)[0]
    with pytest.raises(S.EmptyInput):  # two months: one held out, one to validate on, none to learn from
        M.tune(spark, table.where(F.col("period") >= F.lit(months[1])), features, str(tmp_path / "short"), FEW[:1])


def test_a_retrained_model_is_promoted_only_if_better(spark, sf_small, tmp_path):
    rows = {r["model"]: r for r in M.retrain_and_promote(spark, sf_small, out_dir=str(tmp_path), params=FEW_TREES).collect()}
    assert set(rows) == {"stored", "new"}
    table = category_features(spark, sf_small)[0]
    first = S.holdout_periods(table)[0][-1]
    assert rows["new"]["train_rows"] == table.where(F.col("period") < F.lit(first)).count()
    for name, r in rows.items():
        written = read(spark, f"{tmp_path}/predictions/{name}", M.COMPARED)
        assert r["last_train_period"] < first <= min(w["period"] for w in written)
        assert r["test_rows"] == len(written) and r["rmse"] == pytest.approx(error(written))
    better = rows["new"]["rmse"] < rows["stored"]["rmse"]
    assert (rows["new"]["in_use"], rows["stored"]["in_use"]) == (better, not better)
    used = model_in_use(spark, f"{tmp_path}/models")
    assert used.train_rows == rows["new" if better else "stored"]["train_rows"]
    # The same data again: a model that is no better changes nothing.
    again = {r["model"]: r["in_use"] for r in M.retrain(spark, category_panel(spark, sf_small), f"{tmp_path}/models", f"{tmp_path}/again", FEW_TREES | {"maxIter": 1, "maxDepth": 1}).collect()}
    assert again["new"] == (model_in_use(spark, f"{tmp_path}/models") != used)


def test_without_earlier_lines_the_new_model_is_in_use(spark, sf_small, tmp_path):
    rows = M.retrain_and_promote(spark, sf_small, datetime(1990, 1, 1), str(tmp_path), FEW_TREES).collect()
    assert [(r["model"], r["in_use"]) for r in rows] == [("new", True)]


def test_an_unfinished_promotion_changes_nothing(spark, tmp_path):
    assert model_in_use(spark, str(tmp_path)) is None
    first = SavedModel("a", 3, date(2015, 1, 1))
    promote(spark, str(tmp_path), first)
    (tmp_path / "in_use" / "commit=1").mkdir()  # left by a run that failed
    assert model_in_use(spark, str(tmp_path)) == first
    promote(spark, str(tmp_path), SavedModel("b", 4, date(2015, 2, 1)))
    assert model_in_use(spark, str(tmp_path)).path == "b"


def test_stock_plan_covers_every_series(spark, sf_mid, tmp_path):
    rows = {(r["store_code"], r["category"]): r for r in stock_jobs.store_demand_plan(spark, sf_mid, str(tmp_path), FEW_TREES).collect()}
    series = {}
    for r in ledger_records(spark, sf_mid, keep=("StoreCode",), exact=False).collect():
        months = series.setdefault((r["StoreCode"], r["category"]), {})
        months[r["period"]] = months.get(r["period"], 0) + r["units"]
    assert set(rows) == set(series)
    last = max(max(months) for months in series.values())
    spec = Forecaster.load(spark, f"{tmp_path}/model").spec
    for key, r in rows.items():
        months = series[key]
        assert r["last_period"] == max(months) and r["last_units"] == pytest.approx(months[max(months)])
        assert r["period"].year * 12 + r["period"].month == last.year * 12 + last.month + 1
        assert (r["forecast"] is None) == (len(months) < max(3, *spec.windows))
        assert r["forecast"] is None or (r["forecast"] >= 1 and r["upper"] == spec.upper_factor * r["forecast"])
    tested = read(spark, f"{tmp_path}/predictions", stock_jobs.PREDICTIONS)
    covered = lambda factor: sum(t["units"] <= factor * t["prediction"] for t in tested) / len(tested)
    assert covered(spec.upper_factor) >= 0.9 and (spec.upper_factor == 1 or covered(spec.upper_factor * (1 - 1e-9)) < 0.9)


@pytest.mark.parametrize("units, factor", [([1.0] * 10, 1.0), ([float(i) for i in range(1, 11)], 9.0), ([5.0], 5.0), ([-3.0, 0.0], 1.0)])
def test_upper_factor(spark, units, factor):
    assert stock_jobs.upper_factor(spark.createDataFrame([(u, 1.0) for u in units], "units double, prediction double")) == factor


def test_every_product_has_its_own_model(spark, sf_mid, tmp_path):
    rows = product_model_jobs.train_model_per_product(spark, sf_mid, str(tmp_path), FEW_TREES).collect()
    written = {}
    for w in read(spark, f"{tmp_path}/predictions", product_model_jobs.COMPARED):
        written.setdefault(w["product_id"], []).append(w)
    assert len(rows) == len(written) and any(r["own_better"] for r in rows)
    for r in rows:
        mine = written[r["product_id"]]
        assert r["test_rows"] == len(mine) and r["shared_rmse"] == pytest.approx(error(mine, "shared"))
        assert (r["own_rmse"] is None) == (r["train_rows"] == 0)
        assert r["own_better"] == (r["own_rmse"] is not None and r["own_rmse"] < r["shared_rmse"])
        assert r["own_rmse"] is None or r["own_rmse"] == pytest.approx(error(mine, "own"))
    known = next(r["product_id"] for r in rows if r["train_rows"])
    assert product_model_jobs.read_models(spark, f"{tmp_path}/models", known).count() == 1


def test_other_products_change_no_own_prediction(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(k, date(2015 + m // 12, m % 12 + 1, 1), "train" if m < 20 else "test", float(rng.normal()), rng.normal(size=3).tolist()) for k in "abc" for m in range(24)]
    matrix = spark.createDataFrame(rows, "product_id string, period date, split string, label double, features array<double>")
    changed = matrix.where("product_id <> 'c'").withColumn("label", F.when(F.col("product_id") == "b", 1e6).otherwise(F.col("label")))
    found = []
    for name, m in (("as is", matrix), ("changed", changed)):
        models = product_model_jobs.train_each(m, str(tmp_path / name), FEW_TREES)
        found.append(sorted(product_model_jobs.predict_each(m.where("split = 'test'"), models).where("product_id = 'a'").collect()))
    assert len(found[0]) == 4 and found[0] == found[1]


def test_series_trees():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 4))
    y = np.where(x[:, 1] > 0, 5.0, -2.0) + x[:, 2]
    model = series_trees.fit(x, y, 200, 3, 0.1, 0.8, 0.9, 42)
    assert np.sqrt(np.mean((model.predict(x) - y) ** 2)) < 0.1 * y.std()
    for column in range(4):  # the best cut, against trying every one
        cuts = [(y[x[:, column] <= t].var() * (x[:, column] <= t).sum() + y[x[:, column] > t].var() * (x[:, column] > t).sum(), t) for t in np.sort(x[:, column])[:-1]]
        assert series_trees.best_split(x[:, [column]], y) == (0, min(cuts)[1])
    assert series_trees.fit(x[:1], y[:1], 5, 3, 0.1, 0.8, 0.9, 42).predict(x[:3]).tolist() == [y[0]] * 3
    assert np.allclose(series_trees.fit(x, np.ones(60), 5, 3, 0.1, 0.8, 0.9, 42).predict(x), 1)


def test_series_side_by_side_are_trained_as_each_alone():
    rng = np.random.default_rng(1)
    series = [(rng.normal(size=(n, 4)), rng.normal(size=n)) for n in (30, 1, 12, 30)]
    settings = (20, 4, 0.1, 0.8, 0.9, 42)
    for (x, y), model in zip(series, series_trees.fit_each(series, *settings)):
        assert model.predict(x).tolist() == series_trees.fit(x, y, *settings).predict(x).tolist()
