"""Column expressions that read the loosely typed text of sales exports.

Every function returns a Column built from Spark's built-in expressions, so the
work stays in whole-stage generated code. Casts are ``try_cast`` and dates are
assembled from validated parts, so dirty input never raises under ANSI mode:
unreadable text becomes NULL. Only the strict parsers fail on purpose, through
``raise_error``, naming the offending value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, of which the
# point alone may stand (or a '.' followed by digits), and an optional exponent, with nothing around it. Patterns end
# with \z because $ would also allow a line break after the value.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A year and month: four digits, '-', then month 1 to 12 with an optional leading zero.
YEAR_MONTH_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"

# What makes a value look like a date when a date column is sought by content:
# two to four digits, '-' or '/', then one or two digits, anywhere in the text.
DATE_LIKE_PATTERN = r"[0-9]{2,4}[-/][0-9]{1,2}"

# Accepted free-form date layouts. The separators of a date must agree (\1).
ISO_PATTERN = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"
ISO_DATE_ONLY_PATTERN = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}\z"
COMPACT_PATTERN = r"^[0-9]{8}\z"
YEAR_LAST_PATTERN = r"^[0-9]{1,2}([/.])[0-9]{1,2}\1[0-9]{4}\z"
# Layout codes in the parts struct.
ISO, COMPACT, YEAR_LAST = 1, 2, 3

# Month abbreviations, January first, as shown in the seasonal views.
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see NUMBER_PATTERN); NULL stays NULL."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The value of a plain decimal number text as double, else NULL.

    Text such as '1,200.50', '$5.00', 'NaN', 'N/A', '12d' or '' yields NULL, even
    though Spark's own cast would accept some of them.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def _int_group(c: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(c, pattern, group).try_cast("int")


def _checked_date(y: Column, m: Column, d: Column) -> tuple[Column, Column]:
    """(is_valid, date) for integer parts; the date expression never raises."""
    safe_y = F.greatest(F.least(y, F.lit(9999)), F.lit(1))
    safe_m = F.greatest(F.least(m, F.lit(12)), F.lit(1))
    first = F.make_date(safe_y, safe_m, F.lit(1))
    valid = (
        y.between(1, 9999)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= F.dayofmonth(F.last_day(first)))
    )
    date = F.date_add(first, F.greatest(F.least(d, F.lit(31)), F.lit(1)) - 1)
    return F.coalesce(valid, F.lit(False)), date


def year_month_period(c: Column | str) -> Column:
    """First day of the month named by 'yyyy-MM' or 'yyyy-M' text; NULL otherwise."""
    c = _col(c)
    y = _int_group(c, r"^([0-9]{4})-", 1)
    m = _int_group(c, r"-([0-9]{1,2})\z", 1)
    return F.when(c.rlike(YEAR_MONTH_PATTERN), F.make_date(y, m, F.lit(1)))


def strict_year_month_period(c: Column | str, label: str = "YearMonth") -> Column:
    """Like year_month_period, but a malformed non-null value fails the job, naming it."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(c.rlike(YEAR_MONTH_PATTERN), year_month_period(c))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {label} value: '"), c, F.lit("'"))).cast("date"))
    )


def date_parts(c: Column | str, allow_time: bool = True) -> Column:
    """Layout code and the first three numbers of free-form date text, as a struct.

    ``kind`` is 1 for ``yyyy-M-d`` / ``yyyy/M/d`` (with an optional time when
    ``allow_time``), 2 for ``yyyyMMdd``, 3 for ``a/b/yyyy`` / ``a.b.yyyy``, NULL
    otherwise. Built from at most three pattern tests and one split, so that
    ``date_from_parts`` can read the fields without running a pattern again.
    """
    c = _col(c)
    iso = ISO_PATTERN if allow_time else ISO_DATE_ONLY_PATTERN
    kind = F.when(c.rlike(iso), F.lit(ISO)).when(c.rlike(COMPACT_PATTERN), F.lit(COMPACT)).when(c.rlike(YEAR_LAST_PATTERN), F.lit(YEAR_LAST))
    parts = F.split(c, "[-/. :]")
    return F.struct(kind.alias("kind"), *[F.get(parts, i).try_cast("int").alias(f"p{i}") for i in range(3)])


def date_from_parts(parts: Column | str, day_first: bool = False) -> Column:
    """The date described by a ``date_parts`` struct; NULL when no accepted reading is a real date.

    ``a/b/yyyy`` and ``a.b.yyyy`` read month ``a``, day ``b`` (day ``a``, month ``b``
    when ``day_first``), or the other way round when only that reading is valid.
    """
    parts = _col(parts)
    k, p0, p1, p2 = parts["kind"], parts["p0"], parts["p1"], parts["p2"]
    a, b = (p1, p0) if day_first else (p0, p1)
    y = F.when(k == ISO, p0).when(k == COMPACT, F.floor(p0 / 10000).cast("int")).when(k == YEAR_LAST, p2)
    m = F.when(k == ISO, p1).when(k == COMPACT, (F.floor(p0 / 100) % 100).cast("int")).when(k == YEAR_LAST, a)
    d = F.when(k == ISO, p2).when(k == COMPACT, (p0 % 100).cast("int")).when(k == YEAR_LAST, b)
    first_valid, first_date = _checked_date(y, m, d)
    second_valid, second_date = _checked_date(y, d, m)
    return F.when(first_valid, first_date).when((k == YEAR_LAST) & second_valid, second_date)


def lenient_date(c: Column | str, day_first: bool = False, allow_time: bool = True) -> Column:
    """Read free-form date text as a date; NULL when no accepted reading is a real date.

    Accepted layouts:

    * ``yyyy-M-d`` or ``yyyy/M/d``, optionally followed (when ``allow_time``) by a
      space and ``H:mm`` or ``H:mm:ss``; the time is ignored;
    * ``yyyyMMdd``;
    * ``a/b/yyyy`` or ``a.b.yyyy`` with one- or two-digit ``a`` and ``b``: month
      ``a`` and day ``b`` (day ``a`` and month ``b`` when ``day_first``), or the
      other reading when only that one is a valid date.

    Impossible dates (``2016-13-45``, ``0000-00-00``, ``31/31/2017``), words and
    empty text give NULL. For large tables prefer ``with_lenient_date``, which reads
    each value's parts once.
    """
    return date_from_parts(date_parts(c, allow_time), day_first)


def with_lenient_date(df, column: str, name: str, day_first: bool = False, allow_time: bool = True):
    """``df`` plus ``name``, the lenient date of ``column``, reading each value's parts once."""
    tmp = f"__{name}_parts"
    staged = df.withColumn(tmp, date_parts(F.col(column), allow_time))
    return staged.withColumn(name, date_from_parts(F.col(tmp), day_first)).drop(tmp)


def timestamp_ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, built from its text.

    ``F.lit(datetime)`` goes through the Python process's time zone; reading the
    text keeps wall-clock values such as load times unchanged in any zone.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_period(date_col: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "month")


def month_name(period_col: Column | str) -> Column:
    """'Jan' to 'Dec' for a date, independent of any locale."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(period_col)))


def date_like(c: Column | str) -> Column:
    """True when the text contains a date-like run (see DATE_LIKE_PATTERN); NULL counts as False."""
    return F.coalesce(_col(c).rlike(DATE_LIKE_PATTERN), F.lit(False))
