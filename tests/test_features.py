import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from monthcast.operators import split as S
from monthcast.operators.features import choose_windows, feature_table, with_lags, with_trailing_means
from monthcast.operators.panel import series_gaps, series_lengths, top_series

from golden import FIRST_FEATURE_ROW, panel_rows

PANEL_SCHEMA = "category string, period date, sales double"


@pytest.fixture(scope="module")
def golden_panel(spark):
    return spark.createDataFrame(panel_rows(), PANEL_SCHEMA)


def test_golden_feature_table(golden_panel):
    table, spec = feature_table(golden_panel)
    assert spec.windows == (3, 6)
    assert table.count() == 126
    assert table.select("period").distinct().count() == 42
    first = table.where((F.col("category") == "Furniture") & (F.col("period") == date(2015, 7, 1))).first()
    for k, v in FIRST_FEATURE_ROW.items():
        assert math.isclose(first[k], v, rel_tol=1e-9), k
    assert first["roll_2"] is None


def test_golden_split_and_levels(golden_panel):
    table, _ = feature_table(golden_panel)
    labelled, holdout = S.label_split(table)
    counts = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert counts == {"train": 108, "test": 18}
    assert sorted(holdout) == [date(2018, m, 1) for m in range(7, 13)]
    assert S.category_levels(table) == ["Furniture", "Office Supplies", "Technology"]


def test_lags_skip_gaps(spark):
    panel = spark.createDataFrame(
        [("a", date(2020, 1, 1), 10.0), ("a", date(2020, 2, 1), 20.0), ("a", date(2020, 5, 1), 30.0)], PANEL_SCHEMA
    )
    may = with_lags(panel).where(F.col("period") == date(2020, 5, 1)).first()
    assert (may["lag_1"], may["lag_2"], may["lag_3"]) == (20.0, 10.0, None)


def test_trailing_mean_needs_a_full_frame(spark):
    panel = spark.createDataFrame([("a", date(2020, m, 1), float(10 * m)) for m in range(1, 5)], PANEL_SCHEMA)
    got = [r["roll_3"] for r in with_trailing_means(panel, windows=(3,)).orderBy("period").collect()]
    assert got == [None, None, None, 20.0]


@pytest.mark.parametrize("shortest,windows", [(7, [3, 6]), (6, [3]), (4, [3]), (3, [2]), (1, [2]), (None, [2])])
def test_window_choice(shortest, windows):
    assert choose_windows(shortest) == windows


def test_short_series_shrinks_windows_for_all(spark):
    rows = [("long", date(2020, 1, 1) .replace(month=m), float(m)) for m in range(1, 13)]
    rows += [("short", date(2020, m, 1), float(m)) for m in range(1, 6)]
    table, spec = feature_table(spark.createDataFrame(rows, PANEL_SCHEMA))
    assert spec.windows == (3,)
    assert table.where(F.col("roll_6").isNotNull()).count() == 0
    assert table.where(F.col("category") == "short").count() == 2


def test_features_ignore_row_order_and_partitioning(spark, golden_panel):
    base = sorted(map(tuple, feature_table(golden_panel)[0].collect()))
    rows = panel_rows()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, PANEL_SCHEMA).repartition(5)
    assert sorted(map(tuple, feature_table(shuffled)[0].collect())) == base


def test_features_do_not_look_ahead(spark, golden_panel):
    """Changing one month's sales changes no feature at or before that month."""
    target = date(2017, 5, 1)
    changed = golden_panel.withColumn(
        "sales",
        F.when((F.col("category") == "Technology") & (F.col("period") == target), F.col("sales") + 1e5).otherwise(F.col("sales")),
    )
    cols = ["category", "period", "lag_1", "lag_2", "lag_3", "roll_3", "roll_6"]
    a = feature_table(golden_panel)[0].where(F.col("period") <= target).select(cols)
    b = feature_table(changed)[0].where(F.col("period") <= target).select(cols)
    assert a.exceptAll(b).count() == 0


def test_series_reports(spark):
    panel = spark.createDataFrame(
        [("a", date(2020, m, 1), 1.0) for m in (1, 2, 5, 6, 9)] + [("b", date(2020, m, 1), 1.0) for m in (3, 4)], PANEL_SCHEMA
    )
    gaps = {(r["category"], r["missing_period"]): r["gap_months"] for r in series_gaps(panel).collect()}
    assert gaps == {("a", date(2020, 3, 1)): 2, ("a", date(2020, 4, 1)): 2, ("a", date(2020, 7, 1)): 2, ("a", date(2020, 8, 1)): 2}
    lengths = {r["category"]: r["months_observed"] for r in series_lengths(panel).collect()}
    assert lengths == {"a": 5, "b": 2}
    ranks = {r["category"]: r["rank"] for r in top_series(panel, k=1).collect()}
    assert ranks == {"a": 1}
