"""Seasonal views: totals per calendar month across years and categories.

The views carry the month number next to its name and are ordered by the
number, so months never sort alphabetically or by first appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.parsing import month_name
from monthcast.operators.records import total


def with_calendar(records: DataFrame) -> DataFrame:
    """Add year, month (1 to 12) and month_name ('Jan' to 'Dec') from ``period``."""
    base = [c for c in records.columns if c not in ("year", "month", "month_name")]
    return records.select(
        *base,
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        month_name("period").alias("month_name"),
    )


def totals_by_year(records: DataFrame, value: str = "sales") -> DataFrame:
    """Sum per (year, month), ordered by year then month number."""
    return (
        with_calendar(records)
        .groupBy("year", "month", "month_name")
        .agg(total(records, value).alias(value))
        .orderBy("year", "month")
    )


def totals_by_key(records: DataFrame, key: str = "category", value: str = "sales") -> DataFrame:
    """Sum per (key, calendar month), all years together, ordered by key then month."""
    return (
        with_calendar(records)
        .groupBy(key, "month", "month_name")
        .agg(total(records, value).alias(value))
        .orderBy(key, "month")
    )
