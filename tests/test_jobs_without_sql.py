"""Job-level checks of the queries that have no SQL statement to compare with."""

import math
import os
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from monthcast.model.forecaster import GBT_PARAMS
from monthcast.plans import cleaning_jobs, forecast_jobs, seasonal_jobs
from monthcast.sources.tables import scoring_requests


def test_column_role_resolution_on_the_raw_tables(spark, sf_small):
    got = {(r["table_name"], r["role"]): (r["column_name"], r["method"]) for r in cleaning_jobs.column_role_resolution(spark, sf_small).collect()}
    assert got == {
        ("order_lines", "category"): ("Category", "name"),
        ("order_lines", "sales"): ("Sales", "name"),
        ("order_lines", "date"): ("YearMonth", "name"),
        ("store_ledger", "category"): ("Cat", "name"),
        ("store_ledger", "sales"): ("Units", "name"),
        ("store_ledger", "date"): ("PostedOn", "content"),
        ("scoring_requests", "category"): ("Category", "name"),
        ("scoring_requests", "sales"): (None, "missing"),
        ("scoring_requests", "date"): ("Period", "content"),
    }


def test_class_probabilities_cover_every_request(spark, sf_small):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        out = forecast_jobs.class_probabilities(spark, sf_small).collect()
    assert len(out) == scoring_requests(spark, sf_small).count()
    for r in out:
        if r["prediction"] is not None:
            assert r["prob_0"] + r["prob_1"] == pytest.approx(1.0)
            assert r["prediction"] == (1.0 if r["prob_1"] > r["prob_0"] else 0.0)


def test_train_by_product_reports_every_test_product(spark, sf_small):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="monthcast-test-"), "run")
    rmse = forecast_jobs.train_and_evaluate_by_product(spark, sf_small, out_dir=out_dir, params=dict(GBT_PARAMS, maxIter=5)).collect()
    preds = spark.read.option("header", True).csv(f"{out_dir}/predictions").select(
        "product_id", F.col("y_true").cast("double"), F.col("y_pred").cast("double")
    ).collect()
    overall = [r for r in rmse if r["product_id"] is None]
    assert len(overall) == 1 and overall[0]["n_rows"] == len(preds)
    assert {r["product_id"] for r in rmse if r["product_id"] is not None} == {p["product_id"] for p in preds}
    brute = math.sqrt(sum((p["y_true"] - p["y_pred"]) ** 2 for p in preds) / len(preds))
    assert overall[0]["rmse"] == pytest.approx(brute, rel=1e-9)
    assert os.path.isdir(f"{out_dir}/model/model")


def test_seasonal_report_writes_four_views(spark, sf_small):
    out_dir = os.path.join(tempfile.mkdtemp(prefix="monthcast-test-"), "report")
    index = {r["view"]: r["rows"] for r in seasonal_jobs.seasonal_report(spark, sf_small, out_dir=out_dir).collect()}
    assert set(index) == {"totals_by_year", "totals_by_category", "distribution_by_month", "distribution_by_month_category"}
    assert index["distribution_by_month"] == 12 and all(n > 0 for n in index.values())


def test_jobs_refuse_to_replace_existing_output(spark, sf_small):
    out_dir = tempfile.mkdtemp(prefix="monthcast-test-")
    cleaning_jobs.clean_order_lines(spark, sf_small, out_dir=out_dir)
    with pytest.raises(Exception):
        cleaning_jobs.clean_order_lines(spark, sf_small, out_dir=out_dir)
