import os
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.operators import feature_store, panel_store, quantile_store
from monthcast.operators.features import feature_table
from monthcast.plans import incremental_jobs as I
from monthcast.plans.common import order_line_records

from conftest import data_root, duck_for
from helpers import assert_same_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


def folder(name):
    path = f"{data_root()}/{name}"
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


@pytest.mark.parametrize("name", FOLDERS)
def test_refreshed_features_equal_a_full_rebuild(spark, name, tmp_path):
    path = folder(name)
    got = I.feature_table_refresh(spark, path, out_dir=str(tmp_path))
    want = duck_for(path).execute(I.FEATURE_TABLE_REFRESH_SQL).fetchall()
    assert want
    assert_same_rows(spark_rows(got), want)
    assert I.refresh_features(spark, I.order_lines(spark, path), str(tmp_path)) is None


def made_up_lines(spark):
    """Order lines made up for the test, with late rows, a month opened later and a category that begins late."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        category = "new" if i > 330 and i % 3 else rng.choice("ab")
        month = date(2018 + (m := rng.randint(0, 17)) // 12, m % 12 + 1, 1)
        rows.append((i, category, f"{rng.randint(-9, 99)}.5" if i % 20 else "junk", month.strftime("%Y-%m"), datetime(2019, 1, 1) + timedelta(hours=i)))
    return spark.createDataFrame(rows, "RowID long, Category string, Sales string, YearMonth string, LoadedAt timestamp_ntz")


def test_many_deliveries_keep_the_features_right(spark, tmp_path):
    raw, path = made_up_lines(spark), str(tmp_path)
    for hours in (100, 101, 200, 335, 360, None):
        until = hours and datetime(2019, 1, 1) + timedelta(hours=hours)
        I.refresh_features(spark, raw, path, until)
        want, _ = feature_table(panel_store.read_panel(spark, f"{path}/panel").select("category", "period", "sales"))
        assert_same_rows(spark_rows(feature_store.read_features(spark, path).select(*want.columns)), spark_rows(want))
    panel = panel_store.read_panel(spark, f"{path}/panel")
    assert panel.agg(F.sum("n_rows")).first()[0] == 380


def test_a_refresh_that_died_after_the_panel_is_made_good(spark, tmp_path):
    raw, path = made_up_lines(spark), str(tmp_path)
    I.refresh_features(spark, raw, path, datetime(2019, 1, 9))
    I.merge_loaded_rows(spark, raw, f"{path}/panel")
    assert I.refresh_features(spark, raw, path) is not None
    want, _ = feature_table(panel_store.read_panel(spark, f"{path}/panel").select("category", "period", "sales"))
    assert_same_rows(spark_rows(feature_store.read_features(spark, path).select(*want.columns)), spark_rows(want))


@pytest.mark.parametrize("name", FOLDERS)
def test_stored_quartiles_stay_within_their_bound(spark, name, tmp_path):
    path, store = folder(name), str(tmp_path)
    raw = I.order_lines(spark, path)
    for until in (datetime(2015, 3, 1), datetime(2019, 7, 1), None):
        I.summarise_loaded_rows(spark, raw, store, until)
    assert I.summarise_loaded_rows(spark, raw, store) == 0
    groups = {}
    for r in order_line_records(spark, path).collect():
        for key in (("month", r["period"]), ("year", r["period"].replace(month=1)), ("all", None)):
            groups.setdefault(key, []).append(r["sales"])
    rows = quantile_store.quartiles(spark, store).collect()
    assert {(r["level"], r["period"]): r["n"] for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        values = np.array(groups[r["level"], r["period"]])
        for p, q in zip((0.25, 0.5, 0.75), (r["q1"], r["median"], r["q3"])):
            assert q in values and (values < q).mean() - 0.01 <= p <= (values <= q).mean() + 0.01
