import math
import os
import tempfile
import warnings
from datetime import date

import pytest
from pyspark.sql import functions as F

from monthcast.model import Forecaster, ForecasterSpec, ModelLoadError, fit_classifier, fit_regressor, predict, training_frame
from monthcast.model.forecaster import GBT_PARAMS, model_names
from monthcast.operators import split as S
from monthcast.operators.features import feature_table
from monthcast.plans.forecast_jobs import score_requests
from monthcast.sources.tables import SCORING_REQUESTS_SCHEMA

from golden import panel_rows

# Few trees keep the suite fast; the library default (400) is checked separately.
SMALL = dict(GBT_PARAMS, maxIter=8)


@pytest.fixture(scope="module")
def trained(spark):
    panel = spark.createDataFrame(panel_rows(), "category string, period date, sales double")
    table, fspec = feature_table(panel)
    labelled, _ = S.label_split(table)
    levels = S.category_levels(table)
    matrix, kept = S.model_matrix(labelled, fspec.numeric_features, levels)
    model = fit_regressor(training_frame(matrix), SMALL)
    spec = ForecasterSpec(features=model_names(kept), windows=list(fspec.windows), levels=levels)
    return Forecaster(spec, model), table, matrix


def test_default_parameters_are_the_documented_ones():
    assert GBT_PARAMS["maxIter"] == 400 and GBT_PARAMS["maxDepth"] == 6 and GBT_PARAMS["stepSize"] == 0.05
    assert GBT_PARAMS["subsamplingRate"] == 0.8 and GBT_PARAMS["featureSubsetStrategy"] == "0.9" and GBT_PARAMS["seed"] == 42


def test_feature_order(trained):
    forecaster, _, _ = trained
    assert forecaster.spec.features == [
        "Year", "Month", "lag_1", "lag_2", "lag_3", "roll_3", "roll_6", "Category_Office Supplies", "Category_Technology"
    ]


def test_round_trip_predicts_identically(spark, trained):
    forecaster, table, _ = trained
    path = os.path.join(tempfile.mkdtemp(prefix="monthcast-test-"), "model")
    forecaster.save(path)
    loaded = Forecaster.load(spark, path)
    assert loaded.spec == forecaster.spec
    holdout = table.where(F.col("period") >= date(2018, 7, 1))
    a = predict(holdout, forecaster, warn=False).withColumnRenamed("prediction", "p1")
    both = predict(a, loaded, warn=False).collect()
    assert len(both) == 18
    assert all(r["p1"] == r["prediction"] and math.isfinite(r["p1"]) for r in both)


def test_missing_or_unreadable_model_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="monthcast-test-")
    with pytest.raises(ModelLoadError):
        Forecaster.load(spark, os.path.join(folder, "absent"))
    with open(os.path.join(folder, "junk"), "w") as f:
        f.write("not a model")
    with pytest.raises(ModelLoadError):
        Forecaster.load(spark, folder)


def test_alignment_zero_fills_keeps_extras_and_nulls(spark, trained):
    forecaster, _, _ = trained
    # scoring requests made up for the test
    rows = [
        (1, "Technology", 2019, 1, 1.0, 2.0, 3.0, 4.0, "x"),
        (2, "Furniture", 2019, 2, None, 2.0, 3.0, 4.0, "y"),
        (3, "Drones", 2019, 3, 1.0, 2.0, 3.0, 4.0, "z"),
    ]
    df = spark.createDataFrame(rows, "id long, Category string, Year int, Month int, lag_1 double, lag_2 double, roll_3 double, roll_6 double, extra string")
    shuffled = df.select("extra", "roll_6", "Month", "id", "lag_2", "Category", "Year", "roll_3", "lag_1")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = predict(shuffled, forecaster)
    assert any("lag_3" in str(w.message) for w in caught)
    assert out.columns == shuffled.columns + ["prediction"]
    got = {r["id"]: r["prediction"] for r in out.collect()}
    assert got[2] is None and got[1] is not None and got[3] is not None


def test_unknown_category_scores_as_the_baseline_level(spark, trained):
    forecaster, _, _ = trained
    base = (2019, 1, 1.0, 2.0, 3.0, 4.0, 5.0)
    df = spark.createDataFrame([("Furniture",) + base, ("Gift Cards",) + base],
                               "Category string, Year int, Month int, lag_1 double, lag_2 double, lag_3 double, roll_3 double, roll_6 double")
    preds = [r["prediction"] for r in predict(df, forecaster, warn=False).collect()]
    assert preds[0] == preds[1]


def test_class_probabilities(spark, trained):
    forecaster, _, matrix = trained
    labelled = matrix.withColumn("label", (F.col("label") > 20000).cast("double"))
    clf = Forecaster(forecaster.spec, fit_classifier(training_frame(labelled.withColumn("split", F.lit("train")))))
    df = spark.createDataFrame([("Technology", 2019, 1, 1e4, 2e4, 3e4, 2e4, 2e4)],
                               "Category string, Year int, Month int, lag_1 double, lag_2 double, lag_3 double, roll_3 double, roll_6 double")
    r = predict(df, clf, warn=False, probabilities=True).first()
    assert r["prob_0"] + r["prob_1"] == pytest.approx(1.0)
    assert r["prediction"] in (0.0, 1.0)


def test_scoring_empty_input_is_refused(spark, trained):
    forecaster, _, _ = trained
    folder = tempfile.mkdtemp(prefix="monthcast-test-")
    forecaster.save(f"{folder}/model")
    empty = spark.createDataFrame([], SCORING_REQUESTS_SCHEMA)
    with pytest.raises(S.EmptyInput, match="scoring_rows"):
        score_requests(spark, empty, f"{folder}/model", f"{folder}/out")


def test_scored_export_has_a_leading_row_index(spark, trained):
    forecaster, _, _ = trained
    folder = tempfile.mkdtemp(prefix="monthcast-test-")
    forecaster.save(f"{folder}/model")
    rows = [(int(10 - i), "Technology", "2019-01-01", 2019, 1, 1.0, 2.0, 3.0, None if i == 3 else 4.0, "api", None) for i in range(6)]
    req = spark.createDataFrame(rows, SCORING_REQUESTS_SCHEMA)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        out = score_requests(spark, req, f"{folder}/model", f"{folder}/out")
    assert out.columns[0] == "row_index"
    got = {r["RequestID"]: (r["row_index"], r["prediction"]) for r in out.collect()}
    assert [got[k][0] for k in sorted(got)] == list(range(6))
    assert got[7][1] is None and all(v[1] is not None for k, v in got.items() if k != 7)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        direct = {r["RequestID"]: r["prediction"] for r in predict(req, Forecaster.load(spark, f"{folder}/model")).collect()}
    assert direct == {k: v[1] for k, v in got.items()}
