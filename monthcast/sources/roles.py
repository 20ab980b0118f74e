"""Find which column of a raw table plays the category, sales and date roles.

Names are matched exactly, case included, in a fixed priority order. When no
date column is named as expected, the date column is found by content: the
first text column, in schema order, where more than 30% of the counted rows
contain a date-like run. All shares are measured in one aggregation job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.functions.parsing import date_like, is_number_text

# Accepted names per role, in priority order.
CATEGORY_NAMES = ("Category", "Cat", "Product Category", "ItemCategory", "Segment")
SALES_NAMES = ("Sales", "Qty", "Quantity", "Units", "Sales_Units", "sales")
DATE_NAMES = ("Year-Month", "YearMonth", "Year_Month", "Date", "Order Date", "OrderDate")

# Share of counted rows above which a text column is taken as the date column.
DATE_SHARE_THRESHOLD = 0.3

ROLES = ("category", "sales", "date")


class RoleNotFound(ValueError):
    """No column of the table can play a required role."""

    def __init__(self, role: str, columns: list[str]):
        super().__init__(f"no {role} column found among {columns}")
        self.role = role


@dataclass(frozen=True)
class Resolution:
    role: str
    column: str | None
    method: str  # 'explicit', 'name', 'content' or 'missing'


def first_present(columns: list[str], names: tuple[str, ...]) -> str | None:
    present = set(columns)
    for name in names:
        if name in present:
            return name
    return None


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def date_match_shares(df: DataFrame, sales_column: str | None) -> dict[str, float | None]:
    """Share of counted rows whose value looks like a date, for every text column.

    Counted rows are those whose sales text is a plain number when the table has a
    sales column, else all rows. NULL counts as a miss. One aggregation job.
    """
    cols = text_columns(df)
    if not cols:
        return {}
    counted = df.where(is_number_text(sales_column)) if sales_column else df
    aggs = [F.avg(F.when(date_like(F.col(c)), 1.0).otherwise(0.0)).alias(f"s{i}") for i, c in enumerate(cols)]
    row = counted.agg(*aggs).first()
    return {c: row[f"s{i}"] for i, c in enumerate(cols)}


def resolve_category(df: DataFrame, explicit: str | None = None) -> Resolution:
    if explicit is not None:
        if explicit not in df.columns:
            raise RoleNotFound("category", df.columns)
        return Resolution("category", explicit, "explicit")
    name = first_present(df.columns, CATEGORY_NAMES)
    return Resolution("category", name, "name" if name else "missing")


def resolve_sales(df: DataFrame, explicit: str | None = None) -> Resolution:
    if explicit is not None:
        if explicit not in df.columns:
            raise RoleNotFound("sales", df.columns)
        return Resolution("sales", explicit, "explicit")
    name = first_present(df.columns, SALES_NAMES)
    return Resolution("sales", name, "name" if name else "missing")


def resolve_date(df: DataFrame, sales_column: str | None, explicit: str | None = None) -> Resolution:
    if explicit is not None:
        if explicit not in df.columns:
            raise RoleNotFound("date", df.columns)
        return Resolution("date", explicit, "explicit")
    name = first_present(df.columns, DATE_NAMES)
    if name:
        return Resolution("date", name, "name")
    typed = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))]
    shares = date_match_shares(df, sales_column)
    for c in text_columns(df):
        share = shares.get(c)
        if share is not None and share > DATE_SHARE_THRESHOLD:
            return Resolution("date", c, "content")
    if typed:
        return Resolution("date", typed[0], "type")
    return Resolution("date", None, "missing")


@dataclass(frozen=True)
class Roles:
    category: str
    sales: str
    date: str


def resolve_roles(
    df: DataFrame,
    category: str | None = None,
    sales: str | None = None,
    date: str | None = None,
) -> Roles:
    """Resolve all three roles; raise RoleNotFound naming the first role that has no column.

    Explicit names are honoured even when a higher-priority name exists.
    """
    cat = resolve_category(df, category)
    if cat.column is None:
        raise RoleNotFound("category", df.columns)
    amt = resolve_sales(df, sales)
    if amt.column is None:
        raise RoleNotFound("sales", df.columns)
    when = resolve_date(df, amt.column, date)
    if when.column is None:
        raise RoleNotFound("date", df.columns)
    return Roles(cat.column, amt.column, when.column)


def role_report(df: DataFrame, table_name: str) -> list[tuple[str, str, str | None, str]]:
    """(table_name, role, column_name, method) for every role, without failing on a missing one."""
    cat = resolve_category(df)
    amt = resolve_sales(df)
    when = resolve_date(df, amt.column)
    if when.method == "type":  # a load time, say: good enough to fall back on, but not named or filled as a date
        when = Resolution("date", None, "missing")
    return [(table_name, r.role, r.column, r.method) for r in (cat, amt, when)]
