"""Data-quality reports on raw sales tables.

Each report is one or two aggregations over the raw table, so it scales with
the table and can run before every training job to track losses over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.parsing import date_like, is_number_text, parse_number
from monthcast.sources.roles import DATE_NAMES, DATE_SHARE_THRESHOLD, text_columns


def sales_text_coercion(df: DataFrame, sales: str = "Sales", key: str = "RowID") -> DataFrame:
    """Per row: key, sales_text, sales (parsed or NULL), accepted."""
    v = parse_number(F.col(sales))
    return df.select(
        key,
        F.col(sales).alias("sales_text"),
        v.alias("sales"),
        v.isNotNull().alias("accepted"),
    )


def _stage(name: str, left: Column, dropped: Column) -> Column:
    return F.struct(F.lit(name).alias("stage"), left.alias("rows_left"), dropped.alias("rows_dropped"))


def cleaning_losses(df: DataFrame, table_name: str, sales_ok: Column, date_ok: Column) -> DataFrame:
    """Rows left and dropped by each cleaning stage, from one aggregation.

    Stages in order: 'input', 'sales_readable', 'date_readable' (of the rows with
    readable sales).
    """
    s = F.coalesce(sales_ok, F.lit(False))
    d = F.coalesce(date_ok, F.lit(False))
    counts = df.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(s).alias("sales_readable"),
        F.count_if(s & d).alias("date_readable"),
    )
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.inline(
            F.array(
                _stage("input", F.col("input"), F.lit(0).cast("bigint")),
                _stage("sales_readable", F.col("sales_readable"), F.col("input") - F.col("sales_readable")),
                _stage("date_readable", F.col("date_readable"), F.col("sales_readable") - F.col("date_readable")),
            )
        ),
    )


def row_fingerprint(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A 128-bit fingerprint of all columns but ``exclude``, as struct<h1 bigint, h2 bigint, nulls string>.

    Spark's hashes skip NULL inputs, so a mask of which columns are NULL is
    added: rows differing only in where their NULLs are never share a print.
    """
    cols = [F.col(c) for c in df.columns if c not in exclude]
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(
        F.xxhash64(*cols).alias("h1"),
        F.xxhash64(F.lit("second-seed"), *cols).alias("h2"),
        nulls.alias("nulls"),
    )


def duplicate_deliveries(df: DataFrame, key: str = "RowID") -> DataFrame:
    """Keys delivered more than once: key, copies (rows), versions (distinct rows).

    Rows are compared through a 128-bit fingerprint of all their columns (NULLs
    equal to NULLs), so the shuffle carries a key, two hashes and a null mask per
    distinct row instead of whole rows; identical copies collapse map-side first.
    """
    per_version = df.groupBy(F.col(key), row_fingerprint(df, (key,)).alias("_print")).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_version.groupBy(key)
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
        .select(key, F.col("copies").cast("bigint"), F.col("versions").cast("bigint"))
    )


def late_arrivals(records: DataFrame, loaded_at: str = "LoadedAt") -> DataFrame:
    """Per period: rows, late_rows (loaded on or after the next month began),
    max_delay_days (days from that start to the latest load date, 0 if none late),
    last_loaded_at."""
    next_month = F.add_months(F.col("period"), 1)
    stats = records.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(loaded_at) >= next_month.cast("timestamp_ntz")).alias("late_rows"),
        F.max(loaded_at).alias("last_loaded_at"),
    )
    delay = F.datediff(F.to_date("last_loaded_at"), F.add_months(F.col("period"), 1))
    return stats.select(
        "period",
        "rows",
        "late_rows",
        F.when(F.col("late_rows") > 0, F.greatest(delay, F.lit(0))).otherwise(0).cast("int").alias("max_delay_days"),
        "last_loaded_at",
    )


def date_column_report(df: DataFrame, table_name: str, sales: str | None) -> DataFrame:
    """Per text column: match_share over rows with readable sales, by_name, chosen.

    The chosen column is the named one earliest in the accepted-name list, else
    the first column in schema order whose share exceeds the threshold.
    """
    cols = text_columns(df)
    counted = df.where(is_number_text(sales)) if sales else df
    shares = counted.agg(
        *[F.avg(F.when(date_like(F.col(c)), 1.0).otherwise(0.0)).alias(f"s{i}") for i, c in enumerate(cols)]
    )
    named = [n for n in DATE_NAMES if n in cols]
    if named:
        chosen_pos = F.lit(cols.index(named[0]))
    else:
        chosen_pos = F.coalesce(
            *[F.when(F.col(f"s{i}") > DATE_SHARE_THRESHOLD, F.lit(i)) for i in range(len(cols))], F.lit(-1)
        )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"s{i}").alias("match_share"),
                F.lit(c in DATE_NAMES).alias("by_name"),
                (chosen_pos == F.lit(i)).alias("chosen"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return shares.select(F.lit(table_name).alias("table_name"), F.inline(rows))
