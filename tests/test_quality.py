from datetime import date, datetime

from monthcast.operators.quality import cleaning_losses, duplicate_deliveries, late_arrivals
from pyspark.sql import functions as F


def test_versions_tell_null_positions_apart(spark):
    # re-sent rows made up for the test
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "x", "y"), (3, "z", None), (3, "z", None)]
    df = spark.createDataFrame(rows, "RowID long, p string, q string")
    got = sorted(tuple(r) for r in duplicate_deliveries(df).collect())
    assert got == [(1, 3, 2), (3, 2, 1)]


def test_late_arrivals(spark):
    rows = [
        (date(2020, 1, 1), datetime(2020, 1, 20)),
        (date(2020, 1, 1), datetime(2020, 2, 1, 0, 0, 0)),
        (date(2020, 1, 1), datetime(2020, 3, 5, 8, 0, 0)),
        (date(2020, 2, 1), datetime(2020, 2, 2)),
    ]
    df = spark.createDataFrame(rows, "period date, LoadedAt timestamp_ntz")
    got = {r["period"]: (r["rows"], r["late_rows"], r["max_delay_days"]) for r in late_arrivals(df).collect()}
    assert got == {date(2020, 1, 1): (3, 2, 33), date(2020, 2, 1): (1, 0, 0)}


def test_cleaning_losses_count_each_stage(spark):
    df = spark.createDataFrame([("1", "2020-01"), ("x", "2020-01"), ("2", None), ("3", "2020-02")], "s string, d string")
    out = cleaning_losses(df, "t", F.col("s").rlike("^[0-9]+$"), F.col("d").isNotNull())
    got = {r["stage"]: (r["rows_left"], r["rows_dropped"]) for r in out.collect()}
    assert got == {"input": (4, 0), "sales_readable": (3, 1), "date_readable": (2, 1)}
