"""Lag and trailing-mean features over the monthly panel.

A series is one key's panel rows ordered by period. Lags and trailing means
count *rows*, not calendar months: after a gap, lag_1 is the last observed
month. All features are window functions over the same partitioning and
ordering, so they share one shuffle and one sort. After aggregation a series
holds at most one row per month, so the window partitions cannot skew.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators.panel import shortest_series

# Lags built for every series.
LAGS = (1, 2, 3)
# Trailing-mean windows wanted, before shrinking to what the shortest series supports.
CANDIDATE_WINDOWS = (3, 6)
# Window used when no candidate fits.
FALLBACK_WINDOW = 2
# Trailing-mean columns every feature table carries (unchosen ones are NULL).
ROLL_COLUMNS = (2, 3, 6)


def choose_windows(shortest: int | None, candidates=CANDIDATE_WINDOWS, fallback=FALLBACK_WINDOW) -> list[int]:
    """Windows each at most max(2, n - 1) for the shortest series length n; else [fallback]."""
    if shortest is None:
        return [fallback]
    limit = max(2, shortest - 1)
    chosen = sorted(w for w in candidates if w <= limit)
    return chosen or [fallback]


def series_window(key: str) -> Window:
    return Window.partitionBy(key).orderBy("period")


def lag_columns(key: str, value: str = "sales", lags=LAGS):
    w = series_window(key)
    return [F.lag(value, k).over(w).alias(f"lag_{k}") for k in lags]


def trailing_mean(key: str, window: int, value: str = "sales"):
    """Mean of the ``window`` previous rows of the series; NULL unless all exist.

    Written as (lag 1 + ... + lag w) / w: every value is added in the same fixed
    order, so the mean is the same bit for bit on any engine or partitioning,
    and a missing row makes the sum NULL.
    """
    w = series_window(key)
    total = F.lag(value, 1).over(w)
    for k in range(2, window + 1):
        total = total + F.lag(value, k).over(w)
    return total / F.lit(float(window))


def with_lags(panel: DataFrame, key: str = "category", value: str = "sales", lags=LAGS) -> DataFrame:
    return panel.select(*panel.columns, *lag_columns(key, value, lags))


def with_trailing_means(panel: DataFrame, key: str = "category", windows=CANDIDATE_WINDOWS, value: str = "sales") -> DataFrame:
    return panel.select(*panel.columns, *[trailing_mean(key, w, value).alias(f"roll_{w}") for w in windows])


@dataclass(frozen=True)
class FeatureSpec:
    """What a feature table was built with; saved with any model trained on it."""

    key: str
    lags: tuple[int, ...] = LAGS
    windows: tuple[int, ...] = CANDIDATE_WINDOWS
    shortest_series: int | None = None
    roll_columns: tuple[int, ...] = field(default=ROLL_COLUMNS)

    @property
    def numeric_features(self) -> list[str]:
        """year, month, lags, then chosen windows ascending."""
        return ["year", "month"] + [f"lag_{k}" for k in self.lags] + [f"roll_{w}" for w in self.windows]


def feature_table(
    panel: DataFrame,
    key: str = "category",
    value: str = "sales",
    lags=LAGS,
    windows: list[int] | None = None,
    roll_columns=ROLL_COLUMNS,
) -> tuple[DataFrame, FeatureSpec]:
    """Calendar fields, lags and trailing means per series, warm-up rows removed.

    Windows default to those the shortest series supports (one small aggregate
    collected to the driver). Output: key, period, value, year, month, lag_k...,
    roll_w for every w in ``roll_columns`` (NULL when w was not chosen).
    """
    shortest = None
    if windows is None:
        shortest = shortest_series(panel, key)
        windows = choose_windows(shortest)
    windows = sorted(windows)
    rolls = sorted(set(roll_columns) | set(windows))
    w = series_window(key)
    cols = [
        F.col(key),
        F.col("period"),
        F.col(value),
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in lags],
        *[
            (trailing_mean(key, r, value) if r in windows else F.lit(None).cast("double")).alias(f"roll_{r}")
            for r in rolls
        ],
    ]
    required = [f"lag_{k}" for k in lags] + [f"roll_{r}" for r in windows]
    table = panel.select(*cols).dropna(subset=required)
    spec = FeatureSpec(key=key, lags=tuple(lags), windows=tuple(windows), shortest_series=shortest, roll_columns=tuple(rolls))
    return table, spec
