"""Joins in which a few keys may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is dealt to PARTS tasks; at most 1 / SHARE keys are.
SHARE, PARTS = 1 / 2000, 64


def join_spread(rows: DataFrame, facts: DataFrame, sizes: DataFrame, keys: list[str], spread_by: list[str], how: str = "inner", sized_by: str | None = None) -> DataFrame:
    """Join ``rows`` to ``facts``, which have one row for each key.

    ``sizes`` has n, the number of rows, for each value of ``sized_by`` (default: the only key), a column that
    both sides have and that equal keys share; it is read several times. The rows of a large one are dealt
    out by ``spread_by``, and its facts are copied to each part.
    """
    sized_by = sized_by or keys[0]
    total = sizes.agg(F.sum("n")).first()[0] or 0
    hot = sizes.where(F.col("n") > max(PARTS, total * SHARE)).select(sized_by, F.lit(PARTS).alias("_parts"))
    if not hot.isEmpty():
        parts, hot = F.coalesce("_parts", F.lit(1)), F.broadcast(hot)
        rows = rows.join(hot, sized_by, "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts).cast("int")).drop("_parts")
        facts = facts.join(hot, sized_by, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
        keys = [*keys, "_part"]
    return rows.join(facts.drop(*{sized_by} - {*keys}), keys, how).drop("_part")
