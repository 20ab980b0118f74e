"""Box-plot statistics of individual amounts per group (calendar month, category...).

Exact quartiles use linear interpolation between order statistics, which are found by
selection: almost no value is shuffled, and no group meets in one task, so a month holding
a third of all rows costs no more than any other:

1. a quantile sketch of each group gives two values around each quartile, so close that
   about one value in two thousand lies between them;
2. an ordinary aggregation counts the values below and up to these, which proves that the
   quartile lies between them (if not, as in small groups, all values count as between);
3. only the values between are ranked: counted by value, cut into ranges of bounded size,
   and numbered inside each range from the range's starting rank;
4. one more aggregation finds the whisker ends.

For a cheaper answer with bounded rank error, ``approx_quartiles`` uses
mergeable sketches in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.session import written

# Whisker reach, in interquartile ranges beyond the box.
WHISKER_REACH = 1.5
# Quartile probabilities.
QUARTILES = (0.25, 0.5, 0.75)
# Sketch accuracy for approximate quartiles: rank error at most 1/accuracy of n.
APPROX_ACCURACY = 10_000
# How far, in shares of a group, the values around a quartile stand off it: more than the sketch's error.
BRACKET = 2.5 / APPROX_ACCURACY
# Distinct values that one task ranks at most. Every group is cut into value ranges, few ones
# into LEAST_RANGES, so that data of any size take the same way.
RANGE_ROWS = 1_000_000
LEAST_RANGES = 4


def _ranked_values(values: DataFrame, keys: list[str], value: str, ranges: int | None) -> DataFrame:
    """Distinct (keys, value) with _cnt, and _start/_end: the 0-based rank interval of its copies; plus n.

    ``ranges`` (value ranges per group) defaults to what the widest group needs so
    that no range holds more than RANGE_ROWS distinct values.
    """
    counts = written(values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt")), "distribution")
    if ranges is None:
        widest = counts.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        ranges = max(LEAST_RANGES, -(-widest // RANGE_ROWS))
    ranges, v = max(2, ranges), F.col(value)
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(value, probs, 10_000).alias("_b"))
    bucketed = counts.join(bounds, keys).select(*keys, value, "_cnt", F.size(F.filter(F.col("_b"), lambda b: b <= v)).alias("_r"))
    totals = bucketed.groupBy(*keys, "_r").agg(F.sum("_cnt").alias("_rt"))
    before = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_r",
        F.coalesce(F.sum("_rt").over(before), F.lit(0)).alias("_off"),
        F.sum("_rt").over(Window.partitionBy(*keys)).alias("n"),
    )
    running = Window.partitionBy(*keys, "_r").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        bucketed.join(offsets, [*keys, "_r"])
        .withColumn("_end", F.col("_off") + F.sum("_cnt").over(running))
        .withColumn("_start", F.col("_end") - F.col("_cnt"))
    )


def box_stats(values: DataFrame, keys: list[str], value: str = "sales", reach: float = WHISKER_REACH, ranges: int | None = None) -> DataFrame:
    """keys..., n, q1, median, q3, whisker_low, whisker_high, n_outliers per group.

    whisker_low is the smallest value at least q1 - reach x iqr, but not above q1;
    whisker_high is the largest value at most q3 + reach x iqr, but not below q3;
    n_outliers counts the values beyond the whiskers.
    """
    # Read several times below, so amounts are parsed once.
    values, v = written(values.select(*keys, value), "distribution"), F.col(value)
    margins = [max(0.0, min(1.0, p + side * BRACKET)) for p in QUARTILES for side in (-1, 1)]
    sketch = values.groupBy(*keys).agg(F.percentile_approx(value, margins, APPROX_ACCURACY).alias("_b"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(QUARTILES)):
        aggs += [F.count_if(v < F.col("_b")[2 * i]).alias(f"_below{i}"), F.count_if(v <= F.col("_b")[2 * i + 1]).alias(f"_upto{i}")]
    counted = values.join(sketch, keys).groupBy(*keys, "_b").agg(*aggs)

    # Of each quartile: the ranks it lies between, and the bracket that holds them, with the number of values below it.
    spots = []
    for i, p in enumerate(QUARTILES):
        h = (F.col("n") - 1) * F.lit(p)
        proven = (F.col(f"_below{i}") <= F.floor(h)) & (F.col(f"_upto{i}") > F.ceil(h))
        within = lambda x: F.when(proven, x)
        spots.append(F.struct(F.lit(i).alias("i"), F.floor(h).alias("first"), F.ceil(h).alias("last"), within(F.col("_b")[2 * i]).alias("low"), within(F.col("_b")[2 * i + 1]).alias("high"), F.coalesce(within(F.col(f"_below{i}")), F.lit(0)).alias("below")))
    brackets = written(counted.select(*keys, "n", F.array(*spots).alias("_s")), "distribution")
    held = F.filter("_s", lambda s: s["low"].isNull() | ((v >= s["low"]) & (v <= s["high"])))
    inside = values.join(brackets, keys).select(*keys, value, F.explode(held).alias("_s")).select(*keys, value, F.col("_s.i").alias("_i"))
    ranked = _ranked_values(inside, [*keys, "_i"], value, ranges).drop("n")

    wanted = brackets.select(*keys, "n", F.explode("_s").alias("_s")).withColumn("_i", F.col("_s.i"))
    start, end = F.col("_s.below") + F.col("_start"), F.col("_s.below") + F.col("_end")
    at_rank = lambda i, r: F.max(F.when((F.col("_i") == i) & (start <= F.col(f"_s.{r}")) & (F.col(f"_s.{r}") < end), v))
    picks = [at_rank(i, r).alias(f"_{r}{i}") for i in range(len(QUARTILES)) for r in ("first", "last")]
    picked = ranked.join(wanted, [*keys, "_i"]).groupBy(*keys).agg(F.max("n").alias("n"), *picks)
    quart = []
    for i, (name, p) in enumerate(zip(("q1", "median", "q3"), QUARTILES)):
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.col(f"_first{i}"), F.col(f"_last{i}")
        quart.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    stats = written(picked.select(*keys, "n", *quart), "distribution")

    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - F.lit(reach) * iqr
    high_fence = F.col("q3") + F.lit(reach) * iqr
    ends = values.select(*keys, value).join(stats, keys).groupBy(*keys).agg(
        F.min(F.when(v >= low_fence, v)).alias("_wl"),
        F.max(F.when(v <= high_fence, v)).alias("_wh"),
        F.count_if((v < low_fence) | (v > high_fence)).alias("n_outliers"),
    )
    return stats.join(ends, keys).select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_wl")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_wh")).alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def outliers(
    values: DataFrame,
    stats: DataFrame,
    keys: list[str],
    value: str = "sales",
    small_stats: bool = False,
) -> DataFrame:
    """Rows of ``values`` beyond their group's whiskers, with side 'low' or 'high'.

    ``small_stats`` marks a statistics table of provably few rows (one per
    calendar month, say), which is then broadcast instead of shuffled.
    """
    fences = stats.select(*keys, "whisker_low", "whisker_high")
    if small_stats:
        fences = F.broadcast(fences)
    v = F.col(value)
    side = F.when(v < F.col("whisker_low"), "low").when(v > F.col("whisker_high"), "high")
    return values.join(fences, keys, "inner").withColumn("side", side).where(F.col("side").isNotNull())


def approx_quartiles(values: DataFrame, keys: list[str], value: str = "sales", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """keys..., n (exact), q1, median, q3 from mergeable quantile sketches.

    Each quartile is a value of the group whose rank is within n/accuracy of the
    exact rank. One aggregation with map-side partial sketches.
    """
    q = F.percentile_approx(value, list(QUARTILES), accuracy)
    return values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *keys,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
