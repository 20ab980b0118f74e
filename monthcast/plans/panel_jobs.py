"""Jobs over the category-month panel of the order lines and its feature table.

Each public job takes (spark, data_dir) and returns a DataFrame. The constants
ending in ``_SQL`` state the same results in DuckDB SQL over the raw tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import evaluate, panel as P, split as S
from monthcast.operators.features import feature_table, with_lags, with_trailing_means
from monthcast.operators.records import sales_records
from monthcast.plans import sql_parts as Q
from monthcast.plans.common import category_features, category_panel, order_line_records
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.csvio import write_csv
from monthcast.sources.roles import resolve_roles
from monthcast.sources.tables import order_lines

_BASE = Q.with_ctes(Q.order_line_records_cte(), Q.PANEL_CTE)
_FEAT = Q.with_ctes(Q.order_line_records_cte(), Q.PANEL_CTE, Q.features_cte())
_SPLIT = Q.with_ctes(Q.order_line_records_cte(), Q.PANEL_CTE, Q.features_cte(), Q.SPLIT_CTE)


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel: cleaned order-line sales summed per category and month."""
    return category_panel(spark, data_dir)


MONTHLY_SALES_BY_CATEGORY_SQL = _BASE + "SELECT category, period, sales FROM panel"


def overall_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cleaned sales per month over all categories ('nan' included)."""
    return P.monthly_panel(order_line_records(spark, data_dir, exact=True), None, "sales")


OVERALL_MONTHLY_SALES_SQL = _BASE + "SELECT period, CAST(sum(sales_dec) AS DOUBLE) AS sales FROM records GROUP BY period"


def series_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months observed per category series, with its first and last month."""
    return P.series_lengths(category_panel(spark, data_dir))


SERIES_LENGTHS_SQL = _BASE + (
    "SELECT category, count(*) AS months_observed, min(period) AS first_period, max(period) AS last_period "
    "FROM panel GROUP BY category"
)


def rolling_window_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing-mean windows every series supports, from the shortest series."""
    panel = category_panel(spark, data_dir)
    lengths = panel.groupBy("category").count().agg(F.min("count").alias("shortest_series"))
    # The rule is evaluated on the executors: windows 3 and 6 kept when at most max(2, n - 1).
    limit = F.greatest(F.lit(2), F.col("shortest_series") - 1)
    chosen = F.filter(F.array(F.lit(3), F.lit(6)), lambda w: w <= limit)
    return lengths.where(F.col("shortest_series").isNotNull()).select(
        F.col("shortest_series").cast("bigint"),
        F.when(F.size(chosen) > 0, chosen).otherwise(F.array(F.lit(2))).alias("windows"),
    )


ROLLING_WINDOW_CHOICE_SQL = _BASE + """, lens AS (SELECT min(c) AS n FROM (SELECT category, count(*) AS c FROM panel GROUP BY category))
SELECT n AS shortest_series,
       CASE WHEN 6 <= greatest(2, n - 1) THEN [3, 6] WHEN 3 <= greatest(2, n - 1) THEN [3] ELSE [2] END AS windows
FROM lens"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with the sales of the 1, 2 and 3 observed months before it."""
    return with_lags(category_panel(spark, data_dir), "category")


LAG_FEATURES_SQL = _BASE + """SELECT category, period, sales,
  lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2, lag(sales, 3) OVER w AS lag_3
FROM panel WINDOW w AS (PARTITION BY category ORDER BY period)"""


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with the mean of the 3 and 6 observed months before it (NULL unless all exist)."""
    return with_trailing_means(category_panel(spark, data_dir), "category", (3, 6))


TRAILING_MEANS_SQL = _BASE + f"""SELECT category, period, sales, {Q.trailing_mean_sql(3)} AS roll_3, {Q.trailing_mean_sql(6)} AS roll_6
FROM panel WINDOW w AS (PARTITION BY category ORDER BY period)"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing inside each category's series, with the length of their gap."""
    return P.series_gaps(category_panel(spark, data_dir))


SERIES_GAPS_SQL = _BASE + """, spans AS (SELECT category, min(period) AS f, max(period) AS l FROM panel GROUP BY category),
cal AS (SELECT category, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS period FROM spans),
miss AS (SELECT c.category, c.period FROM cal c ANTI JOIN panel p ON c.category = p.category AND c.period = p.period),
runs AS (SELECT category, period,
         year(period) * 12 + month(period) - row_number() OVER (PARTITION BY category ORDER BY period) AS run FROM miss)
SELECT category, period AS missing_period, CAST(count(*) OVER (PARTITION BY category, run) AS INTEGER) AS gap_months FROM runs"""


def top_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the six categories observed in the most months, with their rank."""
    return P.top_series(checkpointed(category_panel(spark, data_dir)), "category", 6)


TOP_CATEGORY_SERIES_SQL = _BASE + """, ranked AS (
  SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank FROM panel GROUP BY category)
SELECT r.rank, p.category, p.period, p.sales FROM panel p JOIN ranked r USING (category) WHERE r.rank <= 6"""


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five panel rows by category, then period."""
    return P.preview(category_panel(spark, data_dir), "category", 5)


PANEL_PREVIEW_SQL = _BASE + "SELECT category, period, sales FROM panel ORDER BY category, period LIMIT 5"


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per customer segment: the category role falls back to Segment
    once the Category column is left out."""
    df = order_lines(spark, data_dir).drop("Category")
    roles = resolve_roles(df)
    records = sales_records(df, roles, layout="year_month", category_name="segment", exact=True)
    return P.monthly_panel(records, "segment", "sales")


SEGMENT_MONTHLY_SALES_SQL = f"""SELECT coalesce(Segment, 'nan') AS segment, {Q.year_month('YearMonth')} AS period, CAST(sum({Q.number_dec('Sales')}) AS DOUBLE) AS sales
FROM order_lines WHERE {Q.number('Sales')} IS NOT NULL AND {Q.year_month('YearMonth')} IS NOT NULL
GROUP BY ALL"""


def monthly_sales_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category sales with the month taken from the free-form OrderDate text."""
    records = order_line_records(spark, data_dir, layout="lenient", exact=True, date="OrderDate")
    return P.monthly_panel(records, "category", "sales")


MONTHLY_SALES_BY_ORDER_DATE_SQL = f"""SELECT category, period, CAST(sum(sales) AS DOUBLE) AS sales FROM (
  SELECT coalesce(Category, 'nan') AS category, CAST(date_trunc('month', {Q.lenient_date('OrderDate')}) AS DATE) AS period, {Q.number_dec('Sales')} AS sales
  FROM order_lines) r
WHERE sales IS NOT NULL AND period IS NOT NULL GROUP BY category, period"""


def monthly_quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per category, with Quantity named explicitly as the amount column."""
    df = order_lines(spark, data_dir)
    roles = resolve_roles(df, sales="Quantity")
    records = sales_records(df, roles, layout="year_month", amount_name="quantity")
    return P.monthly_panel(records, "category", "quantity").select(
        "category", "period", F.col("quantity").cast("bigint").alias("quantity")
    )


MONTHLY_QUANTITY_BY_CATEGORY_SQL = f"""SELECT coalesce(Category, 'nan') AS category, {Q.year_month('YearMonth')} AS period, CAST(sum(Quantity) AS BIGINT) AS quantity
FROM order_lines WHERE Quantity IS NOT NULL AND {Q.year_month('YearMonth')} IS NOT NULL GROUP BY ALL"""


def feature_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The category-month feature table: calendar fields, three lags, trailing means.

    The table is also written as CSV with a header under ``out_dir`` (a new folder
    under the work folder by default), with one boolean indicator column per
    category level except the first, as the training job consumes it.
    """
    out_dir = out_dir or new_run_dir(spark, "feature_table")
    table, _ = category_features(spark, data_dir)
    write_csv(S.with_indicator_columns(table, S.category_levels(table)).orderBy("category", "period"), f"{out_dir}/features")
    return table


FEATURE_TABLE_SQL = _FEAT + "SELECT * FROM feat"


def product_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same features per product: many short, gappy series and one very large one."""
    records = order_line_records(spark, data_dir, keep=("ProductID",), exact=True)
    panel = checkpointed(P.monthly_panel(records.withColumnRenamed("ProductID", "product_id"), "product_id", "sales"))
    table, _ = feature_table(panel, "product_id")
    return table


PRODUCT_FEATURE_TABLE_SQL = Q.with_ctes(
    Q.order_line_records_cte(", ProductID AS product_id"),
    "ppanel AS (SELECT product_id, period, CAST(sum(sales_dec) AS DOUBLE) AS sales FROM records GROUP BY product_id, period)",
    Q.features_cte("ppanel", "product_id"),
) + "SELECT * FROM feat"


def holdout_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent months of the feature table, held out for testing."""
    table, _ = category_features(spark, data_dir)
    return S.holdout_months_table(table)


HOLDOUT_MONTHS_SQL = _SPLIT + "SELECT period, CAST(pos AS INTEGER) AS position_from_end, m AS months_total FROM holdout"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row labelled 'train' or 'test' by time; fails on an empty train set."""
    table, _ = category_features(spark, data_dir)
    labelled, _ = S.label_split(table)
    S.require_rows(labelled.where(F.col("split") == "train"), "train_rows")
    return labelled.select("category", "period", "sales", "split")


TRAIN_TEST_SPLIT_SQL = _SPLIT + "SELECT category, period, sales, split FROM labelled"


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, categories, months and date range of the train and test sets."""
    table, _ = category_features(spark, data_dir)
    labelled, _ = S.label_split(table)
    return S.split_summary(labelled)


SPLIT_SUMMARY_SQL = _SPLIT + """SELECT split, count(*) AS rows, count(DISTINCT category) AS categories,
  count(DISTINCT period) AS months, min(period) AS first_period, max(period) AS last_period
FROM labelled GROUP BY split"""


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category encoding: sorted levels, the first dropped, one indicator per other level."""
    table, _ = category_features(spark, data_dir)
    return S.levels_table(table)


ONE_HOT_CATEGORIES_SQL = _FEAT + """SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS level_index,
  row_number() OVER (ORDER BY category) = 1 AS dropped,
  CASE WHEN row_number() OVER (ORDER BY category) = 1 THEN NULL ELSE 'Category_' || category END AS indicator_column
FROM (SELECT DISTINCT category FROM feat)"""


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled numeric rows for training and testing, features in a fixed order."""
    table, spec = category_features(spark, data_dir)
    labelled, _ = S.label_split(table)
    matrix, _ = S.model_matrix(labelled, spec.numeric_features, S.category_levels(table))
    return matrix


def naive_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the no-model forecasts: last month and the built trailing means."""
    table, spec = category_features(spark, data_dir)
    labelled, _ = S.label_split(table)
    forecasters = ["lag_1"] + [f"roll_{w}" for w in (3, 6) if w in spec.windows]
    return evaluate.naive_baselines(labelled.where(F.col("split") == "test"), forecasters)


NAIVE_BASELINE_RMSE_SQL = _SPLIT + """, longf AS (
  SELECT 'lag_1' AS forecaster, category, sales, lag_1 AS f FROM labelled WHERE split = 'test'
  UNION ALL SELECT 'roll_3', category, sales, roll_3 FROM labelled, win WHERE split = 'test' AND use3
  UNION ALL SELECT 'roll_6', category, sales, roll_6 FROM labelled, win WHERE split = 'test' AND use6)
SELECT forecaster, category, count(*) AS n_rows, sqrt(avg((sales - f) * (sales - f))) AS rmse
FROM longf WHERE f IS NOT NULL GROUP BY GROUPING SETS ((forecaster, category), (forecaster))"""


HOLDOUT_SET_EXPORT_SQL = _SPLIT + "SELECT category, period, sales, year, month, lag_1, lag_2, lag_3, roll_2, roll_3, roll_6 FROM labelled WHERE split = 'test'"


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of sales: rows, rows loaded after the month closed, and how late the last came."""
    from monthcast.operators.quality import late_arrivals

    return late_arrivals(order_line_records(spark, data_dir, keep=("LoadedAt",)))


LATE_ARRIVALS_BY_MONTH_SQL = Q.with_ctes(Q.order_line_records_cte()) + """SELECT period, count(*) AS rows,
  count(*) FILTER (WHERE LoadedAt >= CAST(period + INTERVAL 1 MONTH AS TIMESTAMP)) AS late_rows,
  CAST(CASE WHEN count(*) FILTER (WHERE LoadedAt >= CAST(period + INTERVAL 1 MONTH AS TIMESTAMP)) > 0
       THEN greatest(0, date_diff('day', CAST(period + INTERVAL 1 MONTH AS DATE), CAST(max(LoadedAt) AS DATE))) ELSE 0 END AS INTEGER) AS max_delay_days,
  max(LoadedAt) AS last_loaded_at
FROM records GROUP BY period"""



_LEVELS_CTE = "levels AS (SELECT list(category ORDER BY category) AS lv FROM (SELECT DISTINCT category FROM feat))"

MODEL_MATRIX_SQL = _SPLIT + ", " + _LEVELS_CTE + """
SELECT category, period, split, sales AS label,
  list_concat([CAST(year AS DOUBLE), CAST(month AS DOUBLE), lag_1, lag_2, lag_3],
              CASE WHEN use2 THEN [roll_2] ELSE CAST([] AS DOUBLE[]) END,
              CASE WHEN use3 THEN [roll_3] ELSE CAST([] AS DOUBLE[]) END,
              CASE WHEN use6 THEN [roll_6] ELSE CAST([] AS DOUBLE[]) END,
              list_transform(lv[2:], lambda x: CASE WHEN category = x THEN 1.0 ELSE 0.0 END)) AS features
FROM labelled, win, levels"""
