"""A contiguous 0-based row index in a global sort order, computed in parallel.

``row_number()`` over an unpartitioned window would pull every row into one task. Here
rows are range-partitioned on the sort keys and sorted inside each partition, which
numbers them there; a partition's offset is the number of rows in those before it. Only
these counts (one per partition) reach the driver. Rows with equal keys are spread over
partitions too, so a key that holds much of the table does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.session import checkpointed

# monotonically_increasing_id() holds the partition above these bits, and the row's place in it below.
PLACE_BITS = 33


def with_row_index(df: DataFrame, order_by: str | Column | list[str | Column], name: str = "row_index", ranges: int | None = None) -> DataFrame:
    """``df`` plus ``name``: position 0..n-1 in the order of the given keys, which may be of any sortable type.

    Nulls come first unless a key says otherwise (``F.col("x").desc()``, ``asc_nulls_last()``). ``ranges``
    is the number of partitions to number side by side.
    """
    keys = order_by if isinstance(order_by, list) else [order_by]
    keys = [F.col(k).asc() if isinstance(k, str) else k for k in keys]
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [*keys, F.col("_tie")]
    ranged = df.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # Written once: range bounds come from a sample, and another run might cut elsewhere.
    placed = checkpointed(ranged.drop("_tie").withColumn("_id", F.monotonically_increasing_id()))
    partition = F.shiftright("_id", PLACE_BITS).cast("int")
    counts = {r["p"]: r["count"] for r in placed.groupBy(partition.alias("p")).count().collect()}
    offsets, before = [], 0
    for i in range(max(counts, default=-1) + 1):
        offsets.append(F.lit(before).cast("bigint"))
        before += counts.get(i, 0)
    if not offsets:
        return placed.withColumnRenamed("_id", name)
    return placed.withColumn(name, F.get(F.array(*offsets), partition) + F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))).drop("_id")
