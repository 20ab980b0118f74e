import pytest
from pyspark.sql import functions as F

from monthcast.llm.skew import PARTS, join_spread


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_spread_join_equals_a_plain_one(spark, how):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500).alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("n"))
    facts = spark.range(400).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
    got = join_spread(rows, facts, sizes, ["key"], ["id"], how)
    assert sizes.where(F.col("n") > PARTS).count() == 1
    assert sorted(map(str, got.select("id", "key", "twice").collect())) == sorted(map(str, rows.join(facts, "key", how).select("id", "key", "twice").collect()))
