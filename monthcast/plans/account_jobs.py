"""Forecasts for every customer account, with one model that tells all accounts apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.model import level_regression
from monthcast.operators import split as S
from monthcast.operators.features import LAGS, feature_table
from monthcast.operators.history import lag_features, recent_values
from monthcast.operators.panel import monthly_panel
from monthcast.plans.common import order_line_records
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.csvio import write_csv


def forecast_by_account(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account's months on record, latest sales, and forecast for the month after the data end.

    Writes the model with its accounts, the holdout predictions, and their error beside that of last
    month's sales as forecast.
    """
    out_dir = out_dir or new_run_dir(spark, "forecast_by_account")
    records = order_line_records(spark, data_dir, keep=("CustomerID",), exact=True).withColumnRenamed("CustomerID", "customer_id")
    panel = checkpointed(monthly_panel(records, "customer_id", "sales"))
    table, spec = feature_table(panel, "customer_id")
    labelled = checkpointed(S.label_split(checkpointed(table))[0])
    train, test = (labelled.where(F.col("split") == part) for part in ("train", "test"))
    S.require_rows(train, "train_rows")
    S.require_rows(test, "test_rows")

    model = level_regression.fit(train, spec.numeric_features, "customer_id", known=labelled)
    model.save(f"{out_dir}/model")
    tested = checkpointed(model.predict(test, "y_pred"))
    write_csv(tested.select("customer_id", "period", F.col("sales").alias("y_true"), "y_pred"), f"{out_dir}/predictions")
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col("sales") - F.col(guess), 2)))
    write_csv(tested.agg(F.count("*").alias("n_rows"), rmse("y_pred").alias("rmse"), rmse("lag_1").alias("rmse_lag_1")), f"{out_dir}/errors")

    following = panel.agg(F.add_months(F.max("period"), 1)).first()[0]
    depth = max(*LAGS, *spec.windows)
    latest = recent_values(panel, depth, "customer_id").groupBy("customer_id").agg(
        F.count("*").alias("months"), F.max("period").alias("last_period"), F.max_by("sales", "period").alias("last_sales"), F.max_by("recent", "period").alias("recent")
    )
    asked = latest.select("customer_id", "months", "last_period", "last_sales", F.lit(following).alias("period"), F.lit(following.year).alias("year"), F.lit(following.month).alias("month"), *lag_features("recent", spec.windows))
    return model.predict(asked, "forecast").select("customer_id", "months", "last_period", "last_sales", "period", "forecast")
