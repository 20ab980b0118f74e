"""A stored category-month panel that is updated one month at a time, append-only.

Layout: ``<path>/commit=<n>/part-*.parquet``. Each merge writes the complete
new rows of the months it touches, and only those, as commit ``n + 1``; it
never removes or rewrites earlier files. A panel holds one row per category and
month, so a commit is a few small files, not one folder per month. A commit counts once Spark has written its
``_SUCCESS`` marker, so a merge interrupted halfway leaves nothing a reader
sees. A reader takes every month from the latest commit that contains it.

Two merge modes:

* ``add``: incoming rows are increments (new raw rows summed per key); stored
  values and increments are added. Sales are stored as exact sums, so
  any sequence of merges gives the same totals as one pass over all rows.
* ``replace``: incoming rows are running totals (a streaming aggregation's
  update output); they replace the stored values of their keys, so replaying a
  batch after a failure writes the same result again.

Each commit may carry ``merged_through``, the load position of the rows it
merged, so that recording progress and writing data are one atomic step.

Every SNAPSHOT_EVERY commits a merge writes the whole current panel instead of
only the touched months and marks the commit as a full snapshot; readers start
from the latest snapshot, so reading stays cheap however long a stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.functions.parsing import timestamp_ntz_literal
from monthcast.operators.records import EXACT_AMOUNT, as_double, exact_amount, exact_sum
from monthcast.session import checkpointed

STORED_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("sales", EXACT_AMOUNT),
        T.StructField("n_rows", T.LongType()),
        T.StructField("merged_through", T.TimestampNTZType()),
        T.StructField("commit", T.LongType()),
    ]
)
PANEL_COLUMNS = ["category", "period", "sales", "n_rows"]
# Commits between full snapshots, and the marker file of a snapshot commit.
SNAPSHOT_EVERY = 50
SNAPSHOT_MARKER = "_FULL_SNAPSHOT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def commit_numbers(spark: SparkSession, path: str) -> tuple[list[int], int, int]:
    """(complete commits from the latest full snapshot on, highest commit number in any state,
    complete commits written since that snapshot)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return [], -1, 0
    complete, full, highest = [], [], -1
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("commit=")):
            continue
        try:
            n = int(name.split("=", 1)[1])
        except ValueError:
            continue
        highest = max(highest, n)
        if fs.exists(status.getPath().suffix("/_SUCCESS")):
            complete.append(n)
            if fs.exists(status.getPath().suffix("/" + SNAPSHOT_MARKER)):
                full.append(n)
    complete.sort()
    start = max(full) if full else -1
    live = [n for n in complete if n >= start]
    return live, highest, len([n for n in live if n > start])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the complete commits from the latest full snapshot on, with its ``commit`` number."""
    complete, _, _ = commit_numbers(spark, path)
    if not complete:
        return spark.createDataFrame([], STORED_SCHEMA)
    paths = [f"{path}/commit={n}" for n in complete]
    return spark.read.schema(STORED_SCHEMA).option("basePath", path).parquet(*paths)


def _current(spark: SparkSession, path: str) -> DataFrame:
    """The current panel with exact sales, each month from its latest commit."""
    stored = read_store(spark, path)
    # One row per calendar month: bounded by the calendar, safe to broadcast.
    latest = F.broadcast(stored.groupBy("period").agg(F.max("commit").alias("_latest")))
    return stored.join(latest, "period").where(F.col("commit") == F.col("_latest")).select(*PANEL_COLUMNS)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The current panel: (category, period, sales, n_rows), each month from its latest commit.

    Sales are kept as exact sums in the store and returned as doubles.
    """
    return _current(spark, path).withColumn("sales", as_double(F.col("sales")))


def merged_through(spark: SparkSession, path: str):
    """The latest load position recorded by any complete commit, or None."""
    row = read_store(spark, path).agg(F.max("merged_through").alias("m")).first()
    return row["m"] if row else None


def merge(spark: SparkSession, incoming: DataFrame, path: str, mode: str = "add", position=None) -> int:
    """Merge (category, period, sales, n_rows) rows into the panel at ``path`` as a new commit.

    Returns the number of months touched; only rows of those months are written.
    ``position`` (a load time) is stored with the commit, also when no month changed.
    """
    if mode not in ("add", "replace"):
        raise ValueError("mode must be 'add' or 'replace'")
    sales = F.col("sales")
    if incoming.schema["sales"].dataType != EXACT_AMOUNT:
        sales = exact_amount(sales, sales.cast("double"))
    # The incoming rows are aggregates (one per key and month): materialise them
    # once, so the raw rows behind them are not read a second time for the write.
    incoming = checkpointed(
        incoming.select(
            "category", "period", sales.alias("sales"), F.col("n_rows").cast("bigint").alias("n_rows")
        )
    )
    touched = [r["period"] for r in incoming.select("period").distinct().collect()]
    if not touched and position is None:
        return 0
    if not touched:  # nothing readable was loaded: a row without a month records the position
        incoming = spark.range(1).select(*(F.lit(None).cast(STORED_SCHEMA[c].dataType).alias(c) for c in PANEL_COLUMNS))
    complete, highest, since_snapshot = commit_numbers(spark, path)
    snapshot = bool(complete) and since_snapshot + 1 >= SNAPSHOT_EVERY
    if not complete or not touched:
        merged, snapshot = incoming, False
    else:
        current = _current(spark, path)
        stored = current.where(F.col("period").isin(touched))
        if mode == "add":
            merged = (
                stored.unionByName(incoming)
                .groupBy("category", "period")
                .agg(exact_sum("sales").alias("sales"), F.sum("n_rows").alias("n_rows"))
            )
        else:
            kept = stored.join(incoming.select("category", "period"), ["category", "period"], "left_anti")
            merged = kept.unionByName(incoming)
        if snapshot:
            merged = current.where(~F.col("period").isin(touched)).unionByName(merged)
    target = f"{path}/commit={highest + 1}"
    (
        merged.select(*PANEL_COLUMNS, timestamp_ntz_literal(position).alias("merged_through"))
        .write.mode("errorifexists")
        .parquet(target)
    )
    if snapshot:
        fs, hpath = _fs(spark, f"{target}/{SNAPSHOT_MARKER}")
        fs.create(hpath, False).close()
    return len(touched)
