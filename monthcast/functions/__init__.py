"""Column expressions for reading dirty sales text."""

from monthcast.functions.parsing import (
    DATE_LIKE_PATTERN,
    MONTH_NAMES,
    NUMBER_PATTERN,
    YEAR_MONTH_PATTERN,
    date_like,
    is_number_text,
    lenient_date,
    month_name,
    month_period,
    parse_number,
    strict_year_month_period,
    timestamp_ntz_literal,
    year_month_period,
)

__all__ = [
    "DATE_LIKE_PATTERN",
    "MONTH_NAMES",
    "NUMBER_PATTERN",
    "YEAR_MONTH_PATTERN",
    "date_like",
    "is_number_text",
    "lenient_date",
    "month_name",
    "month_period",
    "parse_number",
    "strict_year_month_period",
    "timestamp_ntz_literal",
    "year_month_period",
]
