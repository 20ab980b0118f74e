"""Keep the category-month panel current while order-line files arrive.

The stream reads new files of a landing folder with the declared order-line
schema, cleans them with the same rules as the batch jobs, and keeps running
sums and counts per (category, period) in Spark's state store. No watermark is
set: a row loaded months late still updates its month, and the state holds one
entry per category and month, a size fixed by the calendar, not by the rows.

Each micro-batch's changed totals replace the stored values of their keys in a
panel partitioned by month, rewriting only the months that changed. Progress
and state live in the checkpoint folder, so a stopped stream resumes where it
left off; a replayed batch writes the same totals again, so nothing is counted
twice.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthcast.operators import panel_store
from monthcast.operators.records import exact_sum, sales_records
from monthcast.plans import sql_parts as Q
from monthcast.session import new_run_dir
from monthcast.sources.roles import resolve_roles
from monthcast.sources.tables import ORDER_LINES_SCHEMA, order_lines

# Input of one micro-batch; at least one file is always read.
BATCH_BYTES = 64 * 2**30
# Deliveries that a replayed table is cut into.
DELIVERIES = 4


def panel_updates(stream: DataFrame) -> DataFrame:
    """Running (category, period, sales, n_rows) totals of a stream of raw order lines (exact sums)."""
    records = sales_records(stream, resolve_roles(stream), layout="year_month", exact=True)
    return records.groupBy("category", "period").agg(
        exact_sum("sales").alias("sales"), F.count(F.lit(1)).alias("n_rows")
    )


def start_panel_stream(
    spark: SparkSession,
    landing_dir: str,
    panel_path: str,
    checkpoint_dir: str,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the stored panel at ``panel_path``.

    With ``available_now`` the stream processes every file present at start, in
    batches of about ``batch_bytes``, and stops; otherwise it keeps running.
    """
    source = (
        spark.readStream.schema(ORDER_LINES_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing_dir)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        panel_store.merge(batch.sparkSession, batch, panel_path, mode="replace")

    writer = (
        panel_updates(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, panel_path: str, checkpoint_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Process everything now in the landing folder, then stop (resumable later)."""
    query = start_panel_stream(spark, landing_dir, panel_path, checkpoint_dir, batch_bytes, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay(spark: SparkSession, lines: DataFrame, landing_dir: str, deliveries: int = DELIVERIES) -> Iterator[int]:
    """Deliver a table of order lines again, in the order in which they were loaded.

    The table is cut at quantiles of LoadedAt, in one pass. Each step of the iterator moves the next
    delivery, as a folder of its own, into ``landing_dir`` and returns its number; every row in it was
    loaded no earlier than those delivered before.
    """
    loaded = F.unix_micros(F.col("LoadedAt").cast("timestamp"))
    bounds = lines.agg(F.percentile_approx(loaded, [i / deliveries for i in range(1, deliveries)], 1000)).first()[0] or []
    later = sum((F.coalesce((loaded >= b).cast("int"), F.lit(0)) for b in sorted({*bounds})), F.lit(0))
    staged = f"{landing_dir}-staged"
    lines.withColumn("delivery", later).write.partitionBy("delivery").parquet(staged)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(landing_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(landing_dir))
    for number in range(len({*bounds}) + 1):
        if fs.exists(path(f"{staged}/delivery={number}")):
            fs.rename(path(f"{staged}/delivery={number}"), path(f"{landing_dir}/{number}"))
            yield number


def monthly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines, in the order they were loaded, into a new stored panel and return the panel.

    The stream stops after each delivery and starts again from its checkpoint for the next; what it has
    read before isn't counted again.
    """
    run = new_run_dir(spark, "monthly_sales_stream")
    for _ in replay(spark, order_lines(spark, data_dir), f"{run}/landing"):
        run_until_caught_up(spark, f"{run}/landing/*", f"{run}/panel", f"{run}/checkpoint")
    return panel_store.read_panel(spark, f"{run}/panel")


MONTHLY_SALES_STREAM_SQL = Q.with_ctes(Q.order_line_records_cte(), Q.PANEL_CTE) + "SELECT category, period, sales, n_rows FROM panel"
