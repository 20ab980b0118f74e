"""Stored quantile sketches: one for each month and delivery, merged when they are read.

A delivery adds a commit (``<path>/commit=<n>/``) with a KLL sketch and an exact count for each month it
touches, and the load position it reached. Earlier values are never read again. Years and the total come
from merging the months' sketches, so any number of deliveries in any order keeps the same error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.parsing import timestamp_ntz_literal
from monthcast.operators.panel_store import commit_numbers

#: Sketch size: with it a quartile's rank is off by less than 0.2 % of the values, 1 % being allowed.
SKETCH_SIZE = 2000
SCHEMA = "period date, n long, sketch binary, merged_through timestamp_ntz"


def add(values: DataFrame, path: str, position, value: str = "sales") -> None:
    """Summarise ``values`` (period and ``value``) as a new commit that reaches ``position``."""
    sketches = values.groupBy("period").agg(F.count("*").alias("n"), F.kll_sketch_agg_double(F.col(value).cast("double"), SKETCH_SIZE).alias("sketch"))
    # A row without a month holds the position even if no value was readable.
    mark = values.sparkSession.range(1).select(F.lit(None).cast("date").alias("period"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("binary").alias("sketch"))
    _, highest, _ = commit_numbers(values.sparkSession, path)
    sketches.unionByName(mark).withColumn("merged_through", timestamp_ntz_literal(position)).write.parquet(f"{path}/commit={highest + 1}")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    complete, _, _ = commit_numbers(spark, path)
    if not complete:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(*(f"{path}/commit={n}" for n in complete))


def merged_through(spark: SparkSession, path: str):
    """The first load time that isn't summarised yet, or None."""
    return _stored(spark, path).agg(F.max("merged_through")).first()[0]


def quartiles(spark: SparkSession, path: str) -> DataFrame:
    """level ('month', 'year' or 'all'), period, n, q1, median and q3 of everything stored."""
    stored = _stored(spark, path).where("sketch is not null")
    levels = [("month", F.col("period")), ("year", F.trunc("period", "year")), ("all", F.lit(None).cast("date"))]
    spread = stored.select("n", "sketch", F.explode(F.array(*(F.struct(F.lit(name).alias("level"), start.alias("period")) for name, start in levels))).alias("at"))
    merged = spread.groupBy("at.level", "at.period").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("level", "period", "n", *(F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))))
