"""Seasonal views and distribution summaries of the order lines.

These views read YearMonth strictly: a non-null value that is not 'yyyy-MM' or
'yyyy-M' fails the job, naming the value, because a silently dropped month
would distort a seasonal comparison. Distribution summaries use individual
order-line amounts, not monthly totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import distribution as D
from monthcast.operators import seasonal
from monthcast.operators.records import keep_complete, sales_records
from monthcast.plans import sql_parts as Q
from monthcast.session import new_run_dir
from monthcast.sources.csvio import write_csv
from monthcast.sources.roles import resolve_roles
from monthcast.sources.tables import order_lines


def strict_records(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("RowID",), drop_null_category: bool = False, exact: bool = False
) -> DataFrame:
    """Order lines with readable sales and a strictly parsed YearMonth, plus the month number.

    With ``exact`` the sales are decimals, for totals."""
    df = order_lines(spark, data_dir)
    extra = ("Category",) if drop_null_category else ()
    records = sales_records(df, resolve_roles(df), layout="strict_year_month", keep=keep + extra, exact=exact, category_name="_category")
    if drop_null_category:  # only after YearMonth has been checked in every row
        records = keep_complete(records, ["Category"]).drop("Category")
    records = records.withColumnRenamed("_category", "category")
    return records.withColumn("month", F.month("period"))


_STRICT_RECORDS_SQL = f"""WITH checked AS (
  SELECT *, CASE WHEN YearMonth IS NULL THEN NULL
                 WHEN regexp_full_match(YearMonth, '{Q.YEAR_MONTH_RE}') THEN {Q.year_month('YearMonth')}
                 ELSE error('malformed YearMonth value: ' || YearMonth) END AS period
  FROM order_lines),
vals AS (
  SELECT RowID, Category AS category, period, CAST(month(period) AS INTEGER) AS month,
         CAST(year(period) AS INTEGER) AS year, {Q.number('Sales')} AS sales, {Q.number_dec('Sales')} AS sales_dec
  FROM checked WHERE period IS NOT NULL AND {Q.number('Sales')} IS NOT NULL)
"""

_MONTH_NAME_SQL = "strftime(period, '%b')"


def seasonal_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per year and calendar month, ordered by year then month number."""
    return seasonal.totals_by_year(strict_records(spark, data_dir, keep=(), exact=True))


SEASONAL_TOTALS_BY_YEAR_SQL = _STRICT_RECORDS_SQL + f"""SELECT year, month, {_MONTH_NAME_SQL} AS month_name, CAST(sum(sales_dec) AS DOUBLE) AS sales
FROM vals GROUP BY year, month, month_name ORDER BY year, month"""


def seasonal_totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per category and calendar month, all years together (NULL categories left out)."""
    return seasonal.totals_by_key(strict_records(spark, data_dir, keep=(), drop_null_category=True, exact=True), "category")


SEASONAL_TOTALS_BY_CATEGORY_SQL = _STRICT_RECORDS_SQL + f"""SELECT category, month, {_MONTH_NAME_SQL} AS month_name, CAST(sum(sales_dec) AS DOUBLE) AS sales
FROM vals WHERE category IS NOT NULL GROUP BY category, month, month_name ORDER BY category, month"""


def monthly_sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of order-line sales per calendar month, all years together."""
    return D.box_stats(strict_records(spark, data_dir, keep=()), ["month"])


def _quartile_sql(p: float, i: int) -> str:
    """Linear interpolation between the order statistics at floor and ceil of (n - 1) * p."""
    h = f"((n - 1) * CAST({p} AS DOUBLE))"
    return (
        f"max(sales) FILTER (WHERE r = floor({h})) + ({h} - floor({h})) * "
        f"(max(sales) FILTER (WHERE r = ceil({h})) - max(sales) FILTER (WHERE r = floor({h})))"
    )


_BOX_SQL = """, ranked AS (
  SELECT {keys}, sales, row_number() OVER (PARTITION BY {keys} ORDER BY sales) - 1 AS r,
         count(*) OVER (PARTITION BY {keys}) AS n FROM vals {where}),
q AS (
  SELECT {keys}, n, """ + ", ".join(
    f"{_quartile_sql(p, i)} AS {name}" for i, (p, name) in enumerate(((0.25, "q1"), (0.5, "median"), (0.75, "q3")))
) + """ FROM ranked GROUP BY {keys}, n),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (
  SELECT {fkeys}, least(any_value(f.q1), min(v.sales) FILTER (WHERE v.sales >= f.lf)) AS whisker_low,
         greatest(any_value(f.q3), max(v.sales) FILTER (WHERE v.sales <= f.hf)) AS whisker_high,
         count(*) FILTER (WHERE v.sales < f.lf OR v.sales > f.hf) AS n_outliers
  FROM vals v JOIN f USING ({keys}) GROUP BY {fkeys})
"""

MONTHLY_SALES_DISTRIBUTION_SQL = _STRICT_RECORDS_SQL + _BOX_SQL.format(keys="month", fkeys="month", where="") + (
    "SELECT month, n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM f JOIN w USING (month)"
)


def monthly_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per calendar month and category (NULL categories left out)."""
    return D.box_stats(strict_records(spark, data_dir, keep=(), drop_null_category=True), ["month", "category"])


MONTHLY_CATEGORY_DISTRIBUTION_SQL = _STRICT_RECORDS_SQL.replace(
    "FROM checked WHERE", "FROM checked WHERE Category IS NOT NULL AND"
) + _BOX_SQL.format(keys="month, category", fkeys="month, category", where="") + (
    "SELECT month, category, n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM f JOIN w USING (month, category)"
)


def distribution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose sales fall beyond the box-plot whiskers of their calendar month."""
    values = strict_records(spark, data_dir, keep=("RowID",))
    stats = D.box_stats(values, ["month"])
    # One statistics row per calendar month: at most 12 rows, safe to broadcast.
    return D.outliers(values, stats, ["month"], small_stats=True).select("RowID", "month", "sales", "side")


DISTRIBUTION_OUTLIERS_SQL = _STRICT_RECORDS_SQL + _BOX_SQL.format(keys="month", fkeys="month", where="") + (
    """SELECT v.RowID, v.month, v.sales, CASE WHEN v.sales < w.whisker_low THEN 'low' ELSE 'high' END AS side
FROM vals v JOIN w USING (month) WHERE v.sales < w.whisker_low OR v.sales > w.whisker_high"""
)


def approx_monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per calendar month from mergeable sketches (exact counts)."""
    return D.approx_quartiles(strict_records(spark, data_dir, keep=()), ["month"])


def seasonal_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four seasonal views and return an index of what was written.

    Views: totals by year and month, totals by category and month, the sales
    distribution per month and per month and category. Each is written as CSV
    under ``out_dir`` (a new folder under the work folder by default).
    """
    out_dir = out_dir or new_run_dir(spark, "seasonal_report")
    views = {
        "totals_by_year": seasonal_totals_by_year(spark, data_dir),
        "totals_by_category": seasonal_totals_by_category(spark, data_dir),
        "distribution_by_month": monthly_sales_distribution(spark, data_dir),
        "distribution_by_month_category": monthly_category_distribution(spark, data_dir),
    }
    index = []
    for name, df in views.items():
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        written = spark.read.option("header", True).csv(path)
        index.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), F.lit(path).alias("path"), "rows"))
    out = index[0]
    for more in index[1:]:
        out = out.unionByName(more)
    return out
