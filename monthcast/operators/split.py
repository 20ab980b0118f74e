"""Time-aware train/test split, category encoding and the model matrix.

The holdout is the latest months of the feature table, the same calendar for
every series, so no test month leaks into training. Only metadata reaches the
driver: the number of distinct months, the few holdout months and the sorted
category levels (bounded by the category domain, checked below).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.operators.ordering import with_row_index

# Share of months held out, and the most months ever held out.
TEST_FRACTION = 0.2
MAX_TEST_MONTHS = 6
# Levels beyond this count are refused: one indicator column per level would no
# longer be a sensible dense encoding.
MAX_LEVELS = 10_000


class EmptyInput(ValueError):
    """A required input of a training or scoring job has no rows."""

    def __init__(self, check: str, detail: str = ""):
        super().__init__(f"empty input: {check}" + (f" ({detail})" if detail else ""))
        self.check = check


def holdout_size(months: int, fraction: float = TEST_FRACTION, cap: int = MAX_TEST_MONTHS) -> int:
    """min(cap, max(1, round(months x fraction))), halves rounded to even."""
    if cap < 1:
        raise ValueError("the holdout cap must be at least 1 month")
    return min(cap, max(1, round(months * fraction)))


def distinct_periods(features: DataFrame) -> DataFrame:
    return features.select("period").distinct()


def holdout_periods(features: DataFrame, fraction: float = TEST_FRACTION, cap: int = MAX_TEST_MONTHS) -> tuple[list[date], int]:
    """(the latest n_test periods, newest first; the number of distinct periods).

    Raises EmptyInput('feature_months') when the table has no months.
    """
    periods = distinct_periods(features)
    m = periods.count()
    if m == 0:
        raise EmptyInput("feature_months", "no months left after feature engineering")
    n_test = holdout_size(m, fraction, cap)
    latest = [r["period"] for r in periods.orderBy(F.desc("period")).limit(n_test).collect()]
    return latest, m


def holdout_months_table(features: DataFrame, fraction: float = TEST_FRACTION, cap: int = MAX_TEST_MONTHS) -> DataFrame:
    """One row per holdout month: period, position_from_end (1 = latest), months_total."""
    latest, m = holdout_periods(features, fraction, cap)
    order = F.array(*[F.lit(p) for p in latest])
    return (
        distinct_periods(features)
        .where(F.col("period") >= F.lit(latest[-1]))
        .select(
            "period",
            F.array_position(order, F.col("period")).cast("int").alias("position_from_end"),
            F.lit(m).cast("bigint").alias("months_total"),
        )
    )


def split_label(test_start: date) -> Column:
    return F.when(F.col("period") >= F.lit(test_start), F.lit("test")).otherwise(F.lit("train"))


def label_split(features: DataFrame, fraction: float = TEST_FRACTION, cap: int = MAX_TEST_MONTHS) -> tuple[DataFrame, list[date]]:
    """Add ``split`` ('train' or 'test') to every feature row; returns the holdout months too."""
    latest, _ = holdout_periods(features, fraction, cap)
    return features.withColumn("split", split_label(latest[-1])), latest


def require_rows(df: DataFrame, check: str) -> None:
    """Raise EmptyInput(check) unless ``df`` has a row (a one-row probe, not a count)."""
    if df.isEmpty():
        raise EmptyInput(check)


def split_summary(labelled: DataFrame, key: str = "category") -> DataFrame:
    """Rows, distinct keys, distinct months and date range per split."""
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("categories"),
        F.countDistinct("period").alias("months"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def category_levels(features: DataFrame, key: str = "category") -> list[str]:
    """Distinct levels sorted by code point (case and spaces matter)."""
    levels = [r[0] for r in features.select(key).distinct().limit(MAX_LEVELS + 1).collect()]
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} levels of {key}; use a sparse encoding")
    return sorted(levels)


def indicator_name(level: str, prefix: str = "Category_") -> str:
    return f"{prefix}{level}"


def levels_table(features: DataFrame, key: str = "category", prefix: str = "Category_") -> DataFrame:
    """category, level_index, dropped (first level), indicator_column (NULL when dropped), for any number of levels.

    The distinct level names are numbered in code-point order, in ranges side by side.
    """
    numbered = with_row_index(features.select(F.col(key).alias("category")).distinct(), "category", "level_index")
    first = F.col("level_index") == 0
    return numbered.select("category", F.col("level_index").cast("int").alias("level_index"), first.alias("dropped"), F.when(~first, F.concat(F.lit(prefix), "category")).alias("indicator_column"))


def with_indicator_columns(table: DataFrame, levels: list[str], key: str = "category") -> DataFrame:
    """``table`` plus one boolean column 'Category_<level>' per level except the first."""
    return table.select("*", *[(F.col(key) == F.lit(lv)).alias(indicator_name(lv)) for lv in levels[1:]])


def indicator_values(category: Column, levels: list[str]) -> list[Column]:
    """One 0/1 double per level except the first: 1.0 iff the category equals it exactly."""
    return [F.when(category == F.lit(lv), 1.0).otherwise(0.0) for lv in levels[1:]]


def keep_model_columns(table: DataFrame, keys: tuple[str, ...] = ("category", "period")) -> tuple[DataFrame, list[str]]:
    """(the keys plus numeric and boolean columns of ``table``, names of the columns dropped)."""
    from pyspark.sql import types as T

    kept, dropped = [], []
    for f in table.schema.fields:
        if f.name in keys or isinstance(f.dataType, (T.NumericType, T.BooleanType)):
            kept.append(f.name)
        else:
            dropped.append(f.name)
    return table.select(*kept), dropped


def model_matrix(
    labelled: DataFrame,
    numeric_features: list[str],
    levels: list[str],
    key: str = "category",
    label: str = "sales",
    levels_of: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """(key, period, split, label, features array<double>) and the kept feature names.

    Features are the numeric columns in the given order, then one indicator per
    level except the first; the levels are those of ``levels_of``, the key unless named. A feature NULL in every train row is removed from
    both splits (decided on train only); rows with any remaining NULL are removed.
    """
    names = list(numeric_features) + [indicator_name(lv) for lv in levels[1:]]
    values = [F.col(c).try_cast("double") for c in numeric_features] + indicator_values(F.col(levels_of or key), levels)
    probe = labelled.where(F.col("split") == "train").agg(
        *[F.count(v).alias(f"n{i}") for i, v in enumerate(values[: len(numeric_features)])]
    ).first()
    keep = [i for i in range(len(values)) if i >= len(numeric_features) or (probe and probe[f"n{i}"] > 0)]
    kept_values = [values[i] for i in keep]
    kept_names = [names[i] for i in keep]
    complete = F.lit(True)
    for v in kept_values:
        complete = complete & v.isNotNull()
    matrix = labelled.where(complete).select(
        key,
        "period",
        "split",
        F.col(label).cast("double").alias("label"),
        F.array(*kept_values).alias("features"),
    )
    return matrix, kept_names
