from datetime import date

import pytest
from pyspark.sql import functions as F

from monthcast.operators import split as S
from monthcast.operators.features import feature_table
from monthcast.operators.records import sales_records
from monthcast.sources.roles import RoleNotFound, resolve_roles

PANEL_SCHEMA = "category string, period date, sales double"


@pytest.mark.parametrize("months,n_test", [(2, 1), (8, 2), (13, 3), (42, 6), (10, 2), (1, 1), (100, 6)])
def test_holdout_size(months, n_test):
    assert S.holdout_size(months) == n_test


def test_holdout_size_rounds_halves_to_even():
    assert S.holdout_size(10, fraction=0.25) == 2  # 2.5 -> 2
    assert S.holdout_size(14, fraction=0.25) == 4  # 3.5 -> 4


def test_holdout_cap_below_one_is_rejected():
    with pytest.raises(ValueError):
        S.holdout_size(10, cap=0)


def _series(spark, months, cats=("a",)):
    rows = [(c, date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 1), float(m * (i + 1))) for i, c in enumerate(cats) for m in range(1, months + 1)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_one_month_after_warm_up_leaves_train_empty(spark):
    table, _ = feature_table(_series(spark, 7), windows=[3, 6])
    labelled, _ = S.label_split(table)
    with pytest.raises(S.EmptyInput, match="train_rows"):
        S.require_rows(labelled.where(F.col("split") == "train"), "train_rows")


def test_empty_feature_table_is_refused(spark):
    table, _ = feature_table(_series(spark, 3), windows=[3])
    with pytest.raises(S.EmptyInput, match="feature_months"):
        S.label_split(table)


def test_single_category_has_no_indicators(spark):
    table, spec = feature_table(_series(spark, 20))
    labelled, _ = S.label_split(table)
    levels = S.category_levels(table)
    matrix, names = S.model_matrix(labelled, spec.numeric_features, levels)
    assert levels == ["a"] and not any(n.startswith("Category_") for n in names)
    assert S.levels_table(matrix).orderBy("level_index").collect()[0]["indicator_column"] is None


def test_levels_sort_by_code_point_and_keep_spaces(spark):
    table = spark.createDataFrame([("b",), ("Office Supplies ",), ("Office Supplies",), ("technology",), ("Technology",)], "category string")
    assert S.category_levels(table) == ["Office Supplies", "Office Supplies ", "Technology", "b", "technology"]


def test_all_null_train_feature_dropped_then_incomplete_rows(spark):
    rows = [
        ("a", date(2020, 1, 1), "train", 1.0, None, 5.0),
        ("a", date(2020, 2, 1), "train", 2.0, None, None),
        ("a", date(2020, 3, 1), "test", 3.0, 7.0, 6.0),
    ]
    df = spark.createDataFrame(rows, "category string, period date, split string, sales double, f1 double, f2 double")
    matrix, names = S.model_matrix(df, ["f1", "f2"], ["a"])
    assert names == ["f2"]
    got = sorted((r["period"], r["features"]) for r in matrix.collect())
    assert got == [(date(2020, 1, 1), [5.0]), (date(2020, 3, 1), [6.0])]


def test_split_laws(spark):
    table, _ = feature_table(_series(spark, 40, ("a", "b")))
    labelled, holdout = S.label_split(table)
    train = labelled.where(F.col("split") == "train").agg(F.max("period")).first()[0]
    test = labelled.where(F.col("split") == "test").agg(F.min("period")).first()[0]
    assert train < test and labelled.count() == table.count()


def test_alias_priority_and_explicit_names(spark):
    df = spark.createDataFrame([("x", "y", "1", "2", "2020-01")], "Segment string, Cat string, Units string, Qty string, YearMonth string")
    roles = resolve_roles(df)
    assert (roles.category, roles.sales, roles.date) == ("Cat", "Qty", "YearMonth")
    assert resolve_roles(df, sales="Units").sales == "Units"


@pytest.mark.parametrize("cols,role", [
    ("Sales string, YearMonth string", "category"),
    ("Category string, YearMonth string", "sales"),
    ("Category string, Sales string, Note string", "date"),
])
def test_missing_role_is_named(spark, cols, role):
    df = spark.createDataFrame([tuple("x" for _ in cols.split(","))], cols)
    with pytest.raises(RoleNotFound, match=role):
        resolve_roles(df)


def test_date_found_by_content_over_threshold(spark):
    def table(n_dates):
        rows = [("c", "1", "2015-01-02" if i < n_dates else "none") for i in range(10)]
        return spark.createDataFrame(rows, "Category string, Sales string, Stamp string")

    with pytest.raises(RoleNotFound, match="date"):
        resolve_roles(table(3))
    assert resolve_roles(table(4)).date == "Stamp"


def test_dirty_sales_and_null_category(spark):
    # dirty amounts made up for the test
    rows = [(None, v, "2015-01") for v in ["12.5", "-3", "1e3", "1,200", "$5", "NaN", "1d", ""]]
    df = spark.createDataFrame(rows, "Category string, Sales string, YearMonth string")
    got = sorted((r["category"], r["sales"]) for r in sales_records(df, resolve_roles(df)).collect())
    assert got == [("nan", -3.0), ("nan", 12.5), ("nan", 1000.0)]


def test_bad_date_dropped_when_lenient(spark):
    df = spark.createDataFrame([("c", "1", "2015-13"), ("c", "2", "2015-12")], "Category string, Sales string, YearMonth string")
    got = [r["sales"] for r in sales_records(df, resolve_roles(df)).collect()]
    assert got == [2.0]


def test_keep_model_columns_reports_drops(spark):
    df = spark.createDataFrame([("a", date(2020, 1, 1), 1.0, "x", True)], "category string, period date, sales double, note string, flag boolean")
    kept, dropped = S.keep_model_columns(df)
    assert kept.columns == ["category", "period", "sales", "flag"] and dropped == ["note"]


def test_raw_csv_input_gives_the_same_panel(spark, sf_small, tmp_path):
    from monthcast.operators.panel import monthly_panel
    from monthcast.sources.tables import order_lines, read_table

    raw = order_lines(spark, sf_small)
    folder = str(tmp_path)
    raw.write.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False) \
        .option("ignoreLeadingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{folder}/order_lines.csv")
    from_csv = read_table(spark, folder, "order_lines", fmt="csv")
    a = monthly_panel(sales_records(from_csv, resolve_roles(from_csv), layout="year_month"))
    b = monthly_panel(sales_records(raw, resolve_roles(raw), layout="year_month"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_tokens_become_null(spark):
    from monthcast.sources.csvio import missing_tokens_to_null

    df = spark.createDataFrame([("NA", 1), ("N/A", 2), ("Technology", 3), ("null", 4)], "Category string, n int")
    assert [r["Category"] for r in missing_tokens_to_null(df).orderBy("n").collect()] == [None, None, "Technology", None]


def test_any_number_of_levels_is_numbered(spark):
    table = spark.range(40000).selectExpr("concat('c', lpad(id % 20000, 5, '0')) as category")
    rows = S.levels_table(table)
    assert rows.count() == 20000
    last = rows.orderBy("level_index").tail(1)[0]
    assert (last["level_index"], last["dropped"], last["indicator_column"]) == (19999, False, "Category_c19999")
