"""Cleaning jobs and data-quality reports over the raw sales tables.

The order export and the store ledger describe the same business with different
column names and date habits. Both are brought to (category, period, amount)
records by the same role resolution and parsers, so one forecaster design can
use either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.parsing import is_number_text, month_name, strict_year_month_period, with_lenient_date, year_month_period
from monthcast.operators import quality
from monthcast.operators.features import feature_table
from monthcast.operators.panel import monthly_panel
from monthcast.operators.records import amount_value, category_value, keep_complete, sales_records
from monthcast.plans import sql_parts as Q
from monthcast.plans.common import ledger_records
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.roles import resolve_roles, role_report
from monthcast.sources.tables import order_lines, scoring_requests, store_ledger

# Record table names used in reports.
ORDER_LINES = "order_lines"
STORE_LEDGER = "store_ledger"
SCORING_REQUESTS = "scoring_requests"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned order-line records (RowID, category, period, sales) and return them.

    Rows dropped per reason are written next to them as ``drop_reasons``.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_order_lines")
    df = order_lines(spark, data_dir)
    roles = resolve_roles(df)
    records = sales_records(df, roles, layout="year_month", keep=("RowID",))
    reasons = drop_reasons(df, roles.sales, year_month_period(F.col(roles.date)))
    reasons.write.mode("errorifexists").parquet(f"{out_dir}/drop_reasons")
    return _write_and_read(records, f"{out_dir}/records")


CLEAN_ORDER_LINES_SQL = Q.with_ctes(Q.order_line_records_cte()) + "SELECT RowID, category, period, sales FROM records"


def drop_reasons(df: DataFrame, sales: str, period) -> DataFrame:
    """Rows dropped per reason: unreadable sales; readable sales but unreadable date."""
    s = F.coalesce(is_number_text(F.col(sales)), F.lit(False))
    return df.agg(
        F.count_if(~s).alias("unreadable_sales"),
        F.count_if(s & period.isNull()).alias("unreadable_date"),
    ).select(F.inline(F.array(
        F.struct(F.lit("unreadable_sales").alias("reason"), F.col("unreadable_sales").alias("rows")),
        F.struct(F.lit("unreadable_date").alias("reason"), F.col("unreadable_date").alias("rows")),
    )))


def clean_store_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None, day_first: bool = False) -> DataFrame:
    """Write the cleaned ledger (EntryID, category, posted, units) and return it.

    Category and amount are found by alias (Cat, Units), the date by content
    (PostedOn); mixed date layouts are read month first unless ``day_first``.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_store_ledger")
    df = store_ledger(spark, data_dir)
    roles = resolve_roles(df)
    dated = with_lenient_date(df, roles.date, "__posted", day_first=day_first, allow_time=False)
    records = keep_complete(
        dated.select(
            "EntryID",
            category_value(df, roles.category).alias("category"),
            F.col("__posted").alias("posted"),
            amount_value(df, roles.sales).alias("units"),
        ),
        ["posted", "units"],
    )
    return _write_and_read(records, f"{out_dir}/ledger")


_LEDGER_RECORDS_CTE = f"""records AS (
  SELECT * FROM (
    SELECT EntryID, coalesce(Cat, 'nan') AS category, {Q.lenient_date('PostedOn', allow_time=False)} AS posted, {Q.number('Units')} AS units,
           {Q.number_dec('Units')} AS units_dec
    FROM store_ledger) r
  WHERE posted IS NOT NULL AND units IS NOT NULL)"""

CLEAN_STORE_LEDGER_SQL = Q.with_ctes(_LEDGER_RECORDS_CTE) + "SELECT EntryID, category, posted, units FROM records"


def ledger_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-ledger units per category and month, with the number of ledger rows."""
    return monthly_panel(ledger_records(spark, data_dir), "category", "units", "n_rows")


_LEDGER_PANEL_CTE = """lpanel AS (
  SELECT category, CAST(date_trunc('month', posted) AS DATE) AS period, CAST(sum(units_dec) AS DOUBLE) AS units, count(*) AS n_rows
  FROM records GROUP BY ALL)"""

LEDGER_MONTHLY_UNITS_SQL = Q.with_ctes(_LEDGER_RECORDS_CTE, _LEDGER_PANEL_CTE) + "SELECT category, period, units, n_rows FROM lpanel"


def ledger_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag and trailing-mean features of the ledger's monthly units (units in the sales role)."""
    panel = checkpointed(
        monthly_panel(ledger_records(spark, data_dir), "category", "units").withColumnRenamed("units", "sales")
    )
    table, _ = feature_table(panel, "category")
    return table


LEDGER_FEATURE_TABLE_SQL = Q.with_ctes(
    _LEDGER_RECORDS_CTE, _LEDGER_PANEL_CTE, Q.features_cte("lpanel", "category", "units")
) + "SELECT * FROM feat"


def sales_text_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line's sales text, its value when it is a plain number, and whether it is kept."""
    return quality.sales_text_coercion(order_lines(spark, data_dir), "Sales", "RowID")


SALES_TEXT_COERCION_SQL = f"""SELECT RowID, Sales AS sales_text, {Q.number('Sales')} AS sales, {Q.number('Sales')} IS NOT NULL AS accepted
FROM order_lines"""


def lenient_date_parse(spark: SparkSession, data_dir: str, day_first: bool = False) -> DataFrame:
    """Order lines whose free-form OrderDate reads as a date: RowID, text, date and month."""
    df = with_lenient_date(order_lines(spark, data_dir), "OrderDate", "order_date", day_first=day_first)
    parsed = keep_complete(df.select("RowID", F.col("OrderDate").alias("order_date_text"), "order_date"), ["order_date"])
    return parsed.withColumn("period", F.trunc("order_date", "month"))


LENIENT_DATE_PARSE_SQL = f"""SELECT RowID, order_date_text, order_date, CAST(date_trunc('month', order_date) AS DATE) AS period FROM (
  SELECT RowID, OrderDate AS order_date_text, {Q.lenient_date('OrderDate')} AS order_date FROM order_lines) x
WHERE order_date IS NOT NULL"""


def year_month_strict_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed YearMonth with year, month and month name; a malformed value fails the job."""
    df = order_lines(spark, data_dir).where(F.col("YearMonth").isNotNull())
    p = strict_year_month_period(F.col("YearMonth"))
    return df.select("RowID", F.col("YearMonth").alias("year_month"), p.alias("period")).select(
        "RowID",
        "year_month",
        "period",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        month_name("period").alias("month_name"),
    )


YEAR_MONTH_STRICT_PARSE_SQL = f"""SELECT RowID, YearMonth AS year_month, period, CAST(year(period) AS INTEGER) AS year,
  CAST(month(period) AS INTEGER) AS month, strftime(period, '%b') AS month_name FROM (
  SELECT RowID, YearMonth, CASE WHEN regexp_full_match(YearMonth, '{Q.YEAR_MONTH_RE}') THEN {Q.year_month('YearMonth')}
    ELSE error('malformed YearMonth value: ' || YearMonth) END AS period
  FROM order_lines WHERE YearMonth IS NOT NULL) x"""


def cleaning_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and dropped by each cleaning stage, for the order lines and the store ledger."""
    ol = order_lines(spark, data_dir)
    sl = store_ledger(spark, data_dir)
    a = quality.cleaning_losses(ol, ORDER_LINES, is_number_text(F.col("Sales")), year_month_period(F.col("YearMonth")).isNotNull())
    sl = with_lenient_date(sl, "PostedOn", "__posted", allow_time=False)
    b = quality.cleaning_losses(sl, STORE_LEDGER, is_number_text(F.col("Units")), F.col("__posted").isNotNull())
    return a.unionByName(b)


CLEANING_LOSS_SUMMARY_SQL = f"""WITH c AS (
  SELECT 'order_lines' AS table_name, count(*) AS i, count(*) FILTER (WHERE {Q.number_ok('Sales')}) AS s,
         count(*) FILTER (WHERE {Q.number_ok('Sales')} AND {Q.year_month('YearMonth')} IS NOT NULL) AS d FROM order_lines
  UNION ALL
  SELECT 'store_ledger', count(*), count(*) FILTER (WHERE {Q.number_ok('Units')}),
         count(*) FILTER (WHERE {Q.number_ok('Units')} AND ({Q.lenient_date('PostedOn', allow_time=False)}) IS NOT NULL) FROM store_ledger)
SELECT table_name, 'input' AS stage, i AS rows_left, CAST(0 AS BIGINT) AS rows_dropped FROM c
UNION ALL SELECT table_name, 'sales_readable', s, i - s FROM c
UNION ALL SELECT table_name, 'date_readable', d, s - d FROM c"""


def column_role_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column of each raw table plays the category, sales and date roles, and how it was found."""
    rows = []
    for name, df in (
        (ORDER_LINES, order_lines(spark, data_dir)),
        (STORE_LEDGER, store_ledger(spark, data_dir)),
        (SCORING_REQUESTS, scoring_requests(spark, data_dir)),
    ):
        rows += role_report(df, name)
    return spark.createDataFrame(rows, "table_name string, role string, column_name string, method string")


def date_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-likeness of every text column of the raw sales tables, and the column chosen as the date."""
    a = quality.date_column_report(order_lines(spark, data_dir), ORDER_LINES, "Sales")
    b = quality.date_column_report(store_ledger(spark, data_dir), STORE_LEDGER, "Units")
    return a.unionByName(b)


def _share_sql(table: str, sales: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS pos, "
        f"avg(CASE WHEN coalesce(regexp_matches(\"{c}\", '{Q.DATE_LIKE_RE}'), false) THEN 1.0 ELSE 0.0 END) AS match_share "
        f"FROM {table} WHERE {Q.number_ok(sales)}"
        for i, c in enumerate(cols)
    ]
    return " UNION ALL ".join(parts)


_OL_TEXT = ["OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID", "Segment", "Region", "State", "City",
            "ProductID", "Category", "SubCategory", "ProductName", "Sales", "YearMonth"]
_SL_TEXT = ["StoreCode", "DocRef", "PostedOn", "Cat", "Units", "Memo"]
_DATE_NAMES_SQL = "('Year-Month', 'YearMonth', 'Year_Month', 'Date', 'Order Date', 'OrderDate')"

DATE_COLUMN_DETECTION_SQL = f"""WITH s AS ({_share_sql('order_lines', 'Sales', _OL_TEXT)} UNION ALL {_share_sql('store_ledger', 'Units', _SL_TEXT)}),
n AS (SELECT *, column_name IN {_DATE_NAMES_SQL} AS by_name,
             list_position(['Year-Month', 'YearMonth', 'Year_Month', 'Date', 'Order Date', 'OrderDate'], column_name) AS name_rank FROM s),
pick AS (SELECT table_name, coalesce(
           (array_agg(column_name ORDER BY name_rank) FILTER (WHERE by_name))[1],
           (array_agg(column_name ORDER BY pos) FILTER (WHERE match_share > 0.3))[1]) AS chosen_col
         FROM n GROUP BY table_name)
SELECT n.table_name, n.column_name, n.match_share, n.by_name, coalesce(n.column_name = p.chosen_col, false) AS chosen
FROM n JOIN pick p USING (table_name)"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RowIDs delivered more than once: how many copies, and how many distinct versions."""
    return quality.duplicate_deliveries(order_lines(spark, data_dir), "RowID")


DUPLICATE_DELIVERY_REPORT_SQL = """SELECT RowID, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS c FROM order_lines GROUP BY ALL) v
GROUP BY RowID HAVING sum(c) > 1"""


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category labels that become one label when case and surrounding spaces are ignored.

    Categories are kept exactly as written, so 'Technology', 'technology' and
    'Office Supplies ' form series of their own. This report lists, per raw table,
    every exact label of such a group with its row count, so that the split can be
    seen before training.
    """
    parts = []
    for name, df, col in ((ORDER_LINES, order_lines(spark, data_dir), "Category"), (STORE_LEDGER, store_ledger(spark, data_dir), "Cat")):
        labels = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
        labels = labels.withColumn("normalized", F.lower(F.trim(F.col("label"))))
        variants = labels.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(
            labels.join(variants, "normalized", "left_semi").select(F.lit(name).alias("table_name"), "normalized", "label", "rows")
        )
    return parts[0].unionByName(parts[1])


CATEGORY_LABEL_VARIANTS_SQL = """WITH l AS (
  SELECT 'order_lines' AS table_name, Category AS label, count(*) AS rows FROM order_lines WHERE Category IS NOT NULL GROUP BY Category
  UNION ALL
  SELECT 'store_ledger', Cat, count(*) FROM store_ledger WHERE Cat IS NOT NULL GROUP BY Cat),
n AS (SELECT *, lower(trim(label)) AS normalized FROM l)
SELECT table_name, normalized, label, rows FROM n
WHERE (table_name, normalized) IN (SELECT table_name, normalized FROM n GROUP BY ALL HAVING count(*) > 1)"""


def ledger_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per category from both sources side by side, with their difference.

    Each source is cleaned by its own rules (ledger: Units by alias, PostedOn by
    content; order lines: Quantity named explicitly). A month present in one
    source only shows NULL for the other.
    """
    ledger = monthly_panel(ledger_records(spark, data_dir), "category", "units").withColumnRenamed("units", "ledger_units")
    ol = order_lines(spark, data_dir)
    orders = monthly_panel(
        sales_records(ol, resolve_roles(ol, sales="Quantity"), layout="year_month", amount_name="order_units"),
        "category",
        "order_units",
    )
    both = ledger.join(orders, ["category", "period"], "full_outer")
    return both.select(
        "category",
        "period",
        "ledger_units",
        F.col("order_units").cast("double").alias("order_units"),
        (F.col("ledger_units") - F.col("order_units")).alias("difference"),
    )


LEDGER_ORDER_RECONCILIATION_SQL = Q.with_ctes(
    _LEDGER_RECORDS_CTE,
    _LEDGER_PANEL_CTE,
    f"""opanel AS (SELECT coalesce(Category, 'nan') AS category, {Q.year_month('YearMonth')} AS period, sum(Quantity) AS order_units
  FROM order_lines WHERE Quantity IS NOT NULL AND {Q.year_month('YearMonth')} IS NOT NULL GROUP BY ALL)""",
) + """SELECT coalesce(l.category, o.category) AS category, coalesce(l.period, o.period) AS period, l.units AS ledger_units,
  CAST(o.order_units AS DOUBLE) AS order_units, l.units - o.order_units AS difference
FROM lpanel l FULL OUTER JOIN opanel o ON l.category = o.category AND l.period = o.period"""
