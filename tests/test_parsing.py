from datetime import date

import pytest
from pyspark.sql import functions as F

from monthcast.functions import lenient_date, parse_number, strict_year_month_period, year_month_period


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_number_accepts_plain_numbers_only(spark):
    # dirty amount texts made up for the test
    values = ["12.5", "-3", "1e3", "123450e-2", "+4", ".5", "0", "-0.0", "12.", "12.e3", ".",
              "1,200.50", "$5.00", "NaN", "N/A", "12d", "", None, " 12", "12 ", "1e", "e3", "--1", "Infinity"]
    got = _one_col(spark, values, parse_number)
    assert got[:10] == [12.5, -3.0, 1000.0, 1234.5, 4.0, 0.5, 0.0, -0.0, 12.0, 12000.0]
    assert got[10:] == [None] * 14


def test_year_month_reads_both_widths_and_rejects_others(spark):
    values = ["2016-03", "2016-3", "2016-12", "2016-13", "2016-00", "16-03", "2016-03-01", "2016/03", None]
    got = _one_col(spark, values, year_month_period)
    assert got == [date(2016, 3, 1), date(2016, 3, 1), date(2016, 12, 1), None, None, None, None, None, None]


def test_strict_year_month_fails_naming_the_value(spark):
    ok = _one_col(spark, ["2015-7", None], strict_year_month_period)
    assert ok == [date(2015, 7, 1), None]
    with pytest.raises(Exception, match="2015-13"):
        _one_col(spark, ["2015-07", "2015-13"], strict_year_month_period)


def test_lenient_date_layouts(spark):
    # date texts, valid and corrupted, made up for the test
    values = {
        "2016-03-14": date(2016, 3, 14),
        "2016-3-4": date(2016, 3, 4),
        "2016/3/14": date(2016, 3, 14),
        "2016-03-14 09:12:55": date(2016, 3, 14),
        "2016-03-14 9:12": date(2016, 3, 14),
        "03/14/2016": date(2016, 3, 14),
        "3/4/2016": date(2016, 3, 4),  # month first by default
        "14/03/2016": date(2016, 3, 14),  # only the day-first reading is valid
        "14.03.2016": date(2016, 3, 14),
        "20160314": date(2016, 3, 14),
        "2016-02-29": date(2016, 2, 29),
        "2017-02-29": None,
        "2016-13-45": None,
        "0000-00-00": None,
        "31/31/2017": None,
        "TBD": None,
        "": None,
        "2016-03-14T09:12": None,
        "2016-03/14": None,
    }
    got = _one_col(spark, list(values), lenient_date)
    assert dict(zip(values, got)) == values


def test_lenient_date_day_first(spark):
    got = _one_col(spark, ["03/04/2015", "13/04/2015", "04/13/2015"], lambda c: lenient_date(c, day_first=True))
    assert got == [date(2015, 4, 3), date(2015, 4, 13), date(2015, 4, 13)]


def test_lenient_date_without_time(spark):
    got = _one_col(spark, ["2016-03-14 09:12", "2016-03-14"], lambda c: lenient_date(c, allow_time=False))
    assert got == [None, date(2016, 3, 14)]


def test_parsers_never_raise_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    # corrupted texts made up for the test
    junk = ["99999999", "9999-99-99", "00/00/0000", "1" * 40, "2016-1-1 99:99", "1e400"]
    assert len(_one_col(spark, junk, lenient_date)) == len(junk)
    assert len(_one_col(spark, junk, parse_number)) == len(junk)
