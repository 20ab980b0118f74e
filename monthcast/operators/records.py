"""Clean raw sales rows into (category, period, sales) records.

This is the first, narrow stage of every job: one projection and one filter,
no shuffle. The category keeps its exact text (case and spaces matter) and a
missing one becomes its own series, 'nan'. The amount must be a plain number
and the date must be readable; rows failing either are dropped, not repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.functions.parsing import (
    date_from_parts,
    date_parts,
    lenient_date,
    month_period,
    parse_number,
    strict_year_month_period,
    year_month_period,
)
from monthcast.sources.roles import Roles

# Label given to rows whose category is missing; they form a series of their own.
MISSING_CATEGORY = "nan"

# How the date column is read.
DATE_LAYOUTS = ("auto", "year_month", "strict_year_month", "lenient")
# Amounts that are summed: sums of decimals do not depend on the order rows are added
# in, so totals are the same for any partitioning and an incremental merge equals a full
# recomputation. What a decimal can't hold exactly (very large or very fine values) is
# added up as a double beside it, so no amount is lost.
EXACT_DECIMAL = "decimal(38,10)"
EXACT_AMOUNT = T.StructType([T.StructField("exact", T.DecimalType(38, 10)), T.StructField("rest", T.DoubleType())])
# Larger amounts go to the double, so that sums of billions of decimals can't overflow.
EXACT_LIMIT = 1e18


def exact_amount(value: Column, number: Column) -> Column:
    """An EXACT_AMOUNT from a value and the same value as a double; NULL where the double is."""
    exact = value.try_cast(EXACT_DECIMAL)
    fits = (F.abs(number) < EXACT_LIMIT) & exact.isNotNull() & (exact.cast("double") == number)
    return F.when(number.isNotNull(), F.struct(F.when(fits, exact).alias("exact"), F.when(~fits, number).alias("rest")))


def exact_sum(column: str) -> Column:
    """Sums an EXACT_AMOUNT column into one EXACT_AMOUNT."""
    return F.struct(F.sum(f"{column}.exact").alias("exact"), F.sum(f"{column}.rest").alias("rest"))


def as_double(amount: Column) -> Column:
    """An EXACT_AMOUNT as a double."""
    return F.coalesce(amount["exact"].cast("double"), F.lit(0.0)) + F.coalesce(amount["rest"], F.lit(0.0))


def total(df: DataFrame, column: str) -> Column:
    """The sum of an amount column as a number, exact where the column is."""
    if isinstance(df.schema[column].dataType, T.StructType):
        return as_double(exact_sum(column))
    return F.sum(column)


def category_value(df: DataFrame, column: str, missing: str = MISSING_CATEGORY) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(missing))


def amount_value(df: DataFrame, column: str, exact: bool = False) -> Column:
    """A number from the amount column: text must be a plain number; NaN counts as missing.

    With ``exact``, text and fractional numbers are read as EXACT_AMOUNT.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        v = parse_number(c)
        return exact_amount(c, v) if exact else v
    if exact and isinstance(dtype, (T.FloatType, T.DoubleType)):
        return exact_amount(c, F.when(~F.isnan(c), c.cast("double")))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c), c)
    if isinstance(dtype, T.NumericType):
        return c
    return parse_number(c.cast("string"))


def period_value(
    df: DataFrame,
    column: str,
    layout: str = "auto",
    day_first: bool = False,
    allow_time: bool = True,
    parts: str | None = None,
) -> Column:
    """First day of the month of the date column, read according to ``layout``.

    * ``year_month``: 'yyyy-MM' or 'yyyy-M' text; anything else is NULL.
    * ``strict_year_month``: the same, but a malformed non-null value fails the job.
    * ``lenient``: free-form dates (see ``lenient_date``).
    * ``auto``: year-month text first, then free-form dates; typed dates as they are.

    ``parts`` names a column already holding ``date_parts`` of the date column,
    so the free-form reading does not run its patterns again.
    """
    if layout not in DATE_LAYOUTS:
        raise ValueError(f"unknown date layout {layout!r}; expected one of {DATE_LAYOUTS}")
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return month_period(c.cast("date"))
    if layout == "year_month":
        return year_month_period(c)
    if layout == "strict_year_month":
        return strict_year_month_period(c, column)
    free = date_from_parts(F.col(parts), day_first) if parts else lenient_date(c, day_first=day_first, allow_time=allow_time)
    if layout == "lenient":
        return month_period(free)
    return F.coalesce(year_month_period(c), month_period(free))


def keep_complete(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``required`` columns are all non-null, columns unchanged.

    Written as a generator over a zero- or one-element array rather than a
    filter: the optimizer pushes a filter below the projection that parses the
    values and substitutes the parsing expressions into it, which would parse
    every value twice. The generator keeps one evaluation per row.
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(ok, F.array(row))))


def sales_records(
    df: DataFrame,
    roles: Roles,
    *,
    layout: str = "auto",
    day_first: bool = False,
    allow_time: bool = True,
    missing_category: str = MISSING_CATEGORY,
    keep: tuple[str, ...] = (),
    amount_name: str = "sales",
    category_name: str = "category",
    exact: bool = False,
) -> DataFrame:
    """(keep..., category, period, amount) for every row with a readable amount and date.

    Free-form dates are read in two projections: the first splits each value
    once into its parts, the second builds the date from them. With ``exact`` the
    amount is exact, for sums (see EXACT_AMOUNT).
    """
    parts = None
    if layout in ("lenient", "auto") and isinstance(df.schema[roles.date].dataType, T.StringType):
        parts = "__date_parts"
        df = df.withColumn(parts, date_parts(F.col(roles.date), allow_time))
    out = df.select(
        *[F.col(k) for k in keep],
        category_value(df, roles.category, missing_category).alias(category_name),
        period_value(df, roles.date, layout, day_first, allow_time, parts).alias("period"),
        amount_value(df, roles.sales, exact).alias(amount_name),
    )
    return keep_complete(out, [amount_name, "period"])
