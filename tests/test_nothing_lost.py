"""Amounts of any size reach the totals, and text survives the exchange files."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from monthcast.operators import panel_store
from monthcast.plans import seasonal_jobs
from monthcast.plans.incremental_jobs import merge_loaded_rows
from monthcast.plans.panel_jobs import monthly_sales_by_category
from monthcast.sources.csvio import read_csv, write_csv
from monthcast.sources.tables import ORDER_LINES_SCHEMA
from monthcast.streaming.panel_stream import monthly_sales_stream


def order_lines(spark, *rows):
    """Order lines from (Category, Sales, YearMonth, LoadedAt); other columns are null."""
    given = spark.createDataFrame(rows, "Category string, Sales string, YearMonth string, LoadedAt timestamp_ntz")
    return given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ORDER_LINES_SCHEMA))


def at(minute):
    return datetime(2019, 1, 1, 0, minute)


@pytest.fixture(scope="module")
def extreme(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extreme")
    rows = [("a", "1e30", "2016-03", at(1)), ("b", "0.00000000004", "2016-3", at(2)), ("b", "0.00000000004", "2016-03", at(3)), ("c", "1.5", "2016-03", at(4)), ("c", "2\n", "2016-03", at(5))]
    order_lines(spark, *rows).write.parquet(f"{folder}/order_lines.parquet")
    return str(folder)


WANT = {"a": (1e30, 1), "b": (8e-11, 2), "c": (1.5, 1)}


def test_extreme_amounts_are_in_the_panel(spark, extreme):
    assert {r["category"]: r["sales"] for r in monthly_sales_by_category(spark, extreme).collect()} == {k: v for k, (v, _) in WANT.items()}


def test_extreme_amounts_survive_a_stream(spark, extreme):
    assert {r["category"]: (r["sales"], r["n_rows"]) for r in monthly_sales_stream(spark, extreme).collect()} == WANT


def test_extreme_amounts_survive_merges(spark, extreme, tmp_path):
    raw = spark.read.parquet(f"{extreme}/order_lines.parquet")
    path = str(tmp_path / "panel")
    assert [merge_loaded_rows(spark, raw, path, until=at(3)), merge_loaded_rows(spark, raw, path), merge_loaded_rows(spark, raw, path)] == [2, 3, 0]
    assert {r["category"]: (r["sales"], r["n_rows"]) for r in panel_store.read_panel(spark, path).collect()} == WANT


def test_a_load_without_readable_rows_still_moves_the_position(spark, tmp_path):
    path = str(tmp_path / "panel")
    first = order_lines(spark, ("a", "1", "2016-03", at(1)), ("a", "2", "2016-03", at(2)))
    bad = order_lines(spark, ("a", "N/A", "2016-03", at(5)))
    assert merge_loaded_rows(spark, first, path, until=at(2)) == 1
    assert merge_loaded_rows(spark, first, path) == 1
    assert merge_loaded_rows(spark, first.unionByName(bad), path) == 1
    assert merge_loaded_rows(spark, first.unionByName(bad), path) == 0
    assert [(r["sales"], r["n_rows"]) for r in panel_store.read_panel(spark, path).collect()] == [(3.0, 2)]


@pytest.mark.parametrize("category", ["a", None])
def test_a_malformed_month_fails_seasonal_views_whatever_the_category(spark, tmp_path, category):
    order_lines(spark, (category, "1", "2016-03\n", at(1))).write.parquet(f"{tmp_path}/order_lines.parquet")
    with pytest.raises(PySparkException, match="malformed"):
        seasonal_jobs.seasonal_totals_by_category(spark, str(tmp_path)).collect()


def test_csv_keeps_empty_text_and_line_breaks(spark, tmp_path):
    rows = [("", 1.5), (None, None), ('a "b"\nc, d', -0.1), (" x ", 1e-300)]
    df = spark.createDataFrame(rows, "t string, v double")
    write_csv(df, str(tmp_path / "csv"))
    got = [tuple(r) for r in read_csv(spark, str(tmp_path / "csv"), df.schema).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)
