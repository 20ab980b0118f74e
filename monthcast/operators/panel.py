"""The monthly panel: one time series per key (category, product, segment...).

A panel row is (key, period, amount) for a month with at least one record;
months without records are absent, not zero. Building it is one aggregation
with map-side partial sums, so a hot key (one product holding a tenth of all
rows) is summed inside each input task before anything is shuffled, and the
shuffle carries at most one row per key, month and input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.records import exact_sum, total


def monthly_panel(
    records: DataFrame,
    key: str | None = "category",
    value: str = "sales",
    count_name: str | None = None,
    as_double: bool = True,
) -> DataFrame:
    """Sum ``value`` per (key, period); optionally count the records as ``count_name``.

    Exact amounts are summed exactly and, with ``as_double``, the total is
    returned as a double. ``key=None`` sums over all keys per period.
    """
    aggs = [(total(records, value) if as_double else exact_sum(value)).alias(value)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    keys = ["period"] if key is None else [key, "period"]
    return records.groupBy(*keys).agg(*aggs)


def series_lengths(panel: DataFrame, key: str = "category") -> DataFrame:
    """Observed months per series, with its first and last month."""
    return panel.groupBy(key).agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def shortest_series(panel: DataFrame, key: str = "category") -> int | None:
    """Length of the shortest series (one small aggregation collected to the driver)."""
    row = panel.groupBy(key).count().agg(F.min("count").alias("n")).first()
    return None if row is None or row["n"] is None else int(row["n"])


def top_series(panel: DataFrame, key: str = "category", k: int = 6) -> DataFrame:
    """Rows of the ``k`` series observed in the most months (ties by key), with their rank.

    Ranking uses months observed, never amounts. Only the ``k`` winning keys reach
    the driver; the panel rows are then selected by a filter on them.
    """
    counts = panel.groupBy(key).agg(F.count(F.lit(1)).alias("months"))
    winners = [r[key] for r in counts.orderBy(F.desc("months"), F.asc(key)).limit(k).collect()]
    if not winners:
        return panel.select(F.lit(None).cast("int").alias("rank"), "*").limit(0)
    ranks = F.create_map(*[x for i, w in enumerate(winners) for x in (F.lit(w), F.lit(i + 1))])
    return panel.where(F.col(key).isin(winners)).select(
        ranks[F.col(key)].cast("int").alias("rank"), *panel.columns
    )


def preview(panel: DataFrame, key: str = "category", n: int = 5) -> DataFrame:
    """The first ``n`` panel rows by key, then period (a distributed top-n)."""
    return panel.orderBy(F.asc(key), F.asc("period")).limit(n)


def series_gaps(panel: DataFrame, key: str = "category") -> DataFrame:
    """Calendar months missing strictly inside each series, with the length of their gap.

    The calendar of each series is generated from its own first and last month,
    so the work is bounded by series x months, never by raw rows.
    """
    spans = panel.groupBy(key).agg(F.min("period").alias("first"), F.max("period").alias("last"))
    calendar = spans.select(
        key, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("period")
    )
    missing = calendar.join(panel.select(key, "period"), [key, "period"], "left_anti")
    month_no = F.year("period") * 12 + F.month("period")
    w = Window.partitionBy(key).orderBy("period")
    runs = missing.select(
        key,
        F.col("period").alias("missing_period"),
        (month_no - F.row_number().over(w)).alias("_run"),
    )
    return runs.select(
        key,
        "missing_period",
        F.count(F.lit(1)).over(Window.partitionBy(key, "_run")).cast("int").alias("gap_months"),
    )
