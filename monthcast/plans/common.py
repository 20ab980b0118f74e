"""Shared steps of the jobs: cleaned records, panels and feature tables per source.

Every job reads its tables from a folder given as an argument and returns a
DataFrame. Small intermediate tables that several jobs' actions read (panels,
feature tables) are checkpointed, so the raw scan runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.operators.features import FeatureSpec, feature_table
from monthcast.operators.panel import monthly_panel
from monthcast.operators.records import sales_records
from monthcast.session import checkpointed
from monthcast.sources.roles import resolve_roles
from monthcast.sources.tables import order_lines, store_ledger


def order_line_records(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), layout: str = "year_month", exact: bool = False, **explicit
) -> DataFrame:
    """Cleaned order lines: keep..., category, period, sales (a decimal with ``exact``, for sums)."""
    df = order_lines(spark, data_dir)
    roles = resolve_roles(df, **explicit)
    return sales_records(df, roles, layout=layout, keep=keep, exact=exact)


def category_panel(spark: SparkSession, data_dir: str, count_name: str | None = None) -> DataFrame:
    """category, period, sales (and a row count) from the order lines."""
    return monthly_panel(order_line_records(spark, data_dir, exact=True), "category", "sales", count_name)


def category_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FeatureSpec]:
    """The checkpointed category-month feature table of the order lines and its spec."""
    panel = checkpointed(category_panel(spark, data_dir))
    table, spec = feature_table(panel, "category")
    return checkpointed(table), spec


def ledger_records(spark: SparkSession, data_dir: str, day_first: bool = False, keep: tuple[str, ...] = (), exact: bool = True) -> DataFrame:
    """Cleaned store ledger: keep..., category, period (month of the posting), units.

    Roles are resolved as for any raw table: category and amount by alias, the
    date by content.
    """
    df = store_ledger(spark, data_dir)
    roles = resolve_roles(df)
    return sales_records(df, roles, layout="lenient", day_first=day_first, allow_time=False, keep=keep, amount_name="units", exact=exact)
