"""Incremental maintenance of the category-month panel from newly loaded order lines.

Every commit of the stored panel records how far the order lines have been
merged (the first LoadedAt not merged yet). A run merges only rows loaded from that
position on, adds their sums and counts to the months they touch, and writes the
result and the new position in one commit; running it again finds nothing new
and changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.parsing import timestamp_ntz_literal
from monthcast.operators import feature_store, panel_store, quantile_store
from monthcast.operators.panel import monthly_panel
from monthcast.operators.records import sales_records
from monthcast.plans import sql_parts as Q
from monthcast.session import checkpointed, new_run_dir
from monthcast.sources.roles import resolve_roles
from monthcast.sources.tables import order_lines

# Load time separating the stored panel from the rows merged into it.
DEFAULT_CUTOFF = datetime(2019, 7, 1, 0, 0, 0)


def _increment(raw: DataFrame) -> DataFrame:
    records = sales_records(raw, resolve_roles(raw), layout="year_month", exact=True)
    return monthly_panel(records, "category", "sales", "n_rows", as_double=False)


def loaded_between(raw: DataFrame, position, until=None) -> tuple[DataFrame, int, datetime | None]:
    """Rows of ``raw`` loaded from ``position`` on and before ``until``, their number, and the position after them."""
    if position is not None:
        raw = raw.where(F.col("LoadedAt") >= timestamp_ntz_literal(position))
    if until is not None:
        raw = raw.where(F.col("LoadedAt") < timestamp_ntz_literal(until))
    stats = raw.agg(F.count(F.lit(1)).alias("n"), F.max("LoadedAt").alias("last")).first()
    return raw, int(stats["n"]), until or (stats["last"] and stats["last"] + timedelta(microseconds=1))


def merge_loaded_rows(spark: SparkSession, raw: DataFrame, panel_path: str, until=None) -> int:
    """Merge rows of ``raw`` loaded from the stored position on and before ``until``.

    The position is the first load time not merged yet. Without ``until`` everything loaded so far is
    merged, which takes the latest load time for complete; a run beside a load that is still going on
    passes a time before it. Returns the number of raw rows merged (0 when there is nothing new).
    """
    new, n, position = loaded_between(raw, panel_store.merged_through(spark, panel_path), until)
    if n:
        panel_store.merge(spark, _increment(new), panel_path, mode="add", position=position)
    return n


def monthly_panel_upsert(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Build the stored panel from rows loaded before ``cutoff``, merge the later rows, and return the panel.

    The merge is then run a second time to confirm that a rerun adds nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "monthly_panel_upsert")
    panel_path = f"{out_dir}/panel"
    raw = order_lines(spark, data_dir)
    merge_loaded_rows(spark, raw, panel_path, until=cutoff)
    merge_loaded_rows(spark, raw, panel_path)
    again = merge_loaded_rows(spark, raw, panel_path)
    if again:
        raise RuntimeError(f"a repeated merge added {again} rows")
    return panel_store.read_panel(spark, panel_path)


def refresh_features(spark: SparkSession, raw: DataFrame, path: str, until=None) -> DataFrame | None:
    """Merge newly loaded rows into the stored panel and feature table at ``path``.

    Returns category and period of the feature rows that the delivery affects, or None if there was nothing new.
    """
    merge_loaded_rows(spark, raw, f"{path}/panel", until)
    reached = panel_store.merged_through(spark, f"{path}/panel")
    position, _ = feature_store.state(spark, path)
    if reached is None or position == reached:
        return None
    delivered, _, _ = loaded_between(raw, position, reached)
    records = sales_records(delivered, resolve_roles(delivered), layout="year_month")
    return feature_store.refresh(spark, path, checkpointed(records.select("category", "period").distinct()), reached)


def feature_table_refresh(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """The feature table stored before ``cutoff`` and brought up to date with the rows loaded since.

    ``touched`` marks the rows that the later delivery affects.
    """
    path = out_dir or new_run_dir(spark, "feature_table_refresh")
    raw = order_lines(spark, data_dir)
    refresh_features(spark, raw, path, until=cutoff)
    touched = refresh_features(spark, raw, path)
    table = feature_store.read_features(spark, path)
    if touched is None:
        return table.withColumn("touched", F.lit(False))
    return table.join(touched.withColumn("touched", F.lit(True)), ["category", "period"], "left").withColumn("touched", F.coalesce("touched", F.lit(False)))


def summarise_loaded_rows(spark: SparkSession, raw: DataFrame, path: str, until=None) -> int:
    """Add the amounts loaded since the stored sketches' position to them; returns the number of raw rows read."""
    new, n, position = loaded_between(raw, quantile_store.merged_through(spark, path), until)
    if n:
        quantile_store.add(sales_records(new, resolve_roles(new), layout="strict_year_month"), path, position)
    return n


def sales_quartiles_upkeep(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Approximate sales quartiles per month, per year and overall, from sketches kept up to date by delivery."""
    path = out_dir or new_run_dir(spark, "sales_quartiles")
    raw = order_lines(spark, data_dir)
    summarise_loaded_rows(spark, raw, path, until=cutoff)
    summarise_loaded_rows(spark, raw, path)
    return quantile_store.quartiles(spark, path)


MONTHLY_PANEL_UPSERT_SQL = Q.with_ctes(Q.order_line_records_cte(), Q.PANEL_CTE) + "SELECT category, period, sales, n_rows FROM panel"

FEATURE_TABLE_REFRESH_SQL = Q.with_ctes(
    Q.order_line_records_cte(),
    Q.PANEL_CTE,
    Q.features_cte(),
    """late AS (SELECT DISTINCT category, period, 1 AS new FROM records WHERE LoadedAt >= TIMESTAMP '2019-07-01 00:00:00'),
numbered AS (SELECT category, period, new, row_number() OVER (PARTITION BY category ORDER BY period) AS n FROM panel LEFT JOIN late USING (category, period)),
hits AS (
  SELECT a.category, a.period, max(b.new) IS NOT NULL AS touched FROM numbered a, win
  JOIN numbered b ON b.category = a.category AND b.n BETWEEN a.n - CASE WHEN use6 THEN 6 ELSE 3 END AND a.n GROUP BY ALL)""",
) + "SELECT feat.*, touched FROM feat JOIN hits USING (category, period)"
