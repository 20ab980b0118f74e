"""A stored feature table that is brought up to date row by row.

``<path>/panel`` is the stored panel, ``<path>/features/commit=<n>/`` the feature rows that changed. A new
amount changes its own month's row and those whose lags or means reach back to it; only these are computed
and written again. If a delivery changes the windows that every series supports, a commit holds the whole
table and readers start from it.

Each feature commit records the load position it reached. The rows to compute again are those delivered
since, so a run that died after updating the panel is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.parsing import timestamp_ntz_literal
from monthcast.operators.features import LAGS, choose_windows, feature_table, series_window
from monthcast.operators.panel import shortest_series
from monthcast.operators.panel_store import commit_numbers, read_panel
from monthcast.session import checkpointed

COLUMNS = ["category", "period", "sales", "year", "month", *(f"lag_{k}" for k in LAGS), "roll_2", "roll_3", "roll_6"]
SCHEMA = (
    "category string, period date, sales double, year int, month int, lag_1 double, lag_2 double, lag_3 double, "
    "roll_2 double, roll_3 double, roll_6 double, windows array<int>, complete boolean, merged_through timestamp_ntz, commit long"
)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    complete, _, _ = commit_numbers(spark, f"{path}/features")
    if not complete:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("basePath", f"{path}/features").parquet(*(f"{path}/features/commit={n}" for n in complete))


def state(spark: SparkSession, path: str) -> tuple[object, list[int] | None]:
    """The load position that the features have reached, and their windows; (None, None) before the first commit."""
    row = _stored(spark, path).agg(F.max("merged_through").alias("position"), F.max_by("windows", "commit").alias("windows")).first()
    return row["position"], row["windows"]


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The current feature table: each row from its latest commit, since the last whole table."""
    stored = _stored(spark, path)
    start = stored.where("complete").agg(F.max("commit")).first()[0]
    rows = stored.where((F.col("commit") >= (start or 0)) & F.col("category").isNotNull())
    newest = rows.groupBy("category", "period").agg(F.max_by(F.struct(*COLUMNS[2:]), "commit").alias("row"))
    return newest.select("category", "period", "row.*")


def touched_rows(panel: DataFrame, changed: DataFrame, windows: list[int]) -> DataFrame:
    """category and period of the panel rows whose month, or one that their features reach back to, is in ``changed``."""
    own = panel.join(changed.select("category").distinct(), "category", "left_semi").select("category", "period")
    marked = own.join(changed.select("category", "period", F.lit(1).alias("new")), ["category", "period"], "left")
    reach = series_window("category").rowsBetween(-max(*LAGS, *windows), 0)
    return marked.withColumn("hit", F.max("new").over(reach)).where("hit = 1").select("category", "period")


def refresh(spark: SparkSession, path: str, changed: DataFrame, position) -> DataFrame:
    """Update the features after the panel was, and return the rows touched (category, period).

    ``changed`` holds the distinct category and period of the amounts delivered since the last refresh,
    and ``position`` is the load time that they reach.
    """
    panel = checkpointed(read_panel(spark, f"{path}/panel").select("category", "period", "sales"))
    windows = choose_windows(shortest_series(panel))
    touched = checkpointed(touched_rows(panel, changed, windows))
    _, before = state(spark, path)
    whole = before != windows
    affected = panel if whole else panel.join(touched.select("category").distinct(), "category", "left_semi")
    rows, _ = feature_table(affected, windows=windows)
    if not whole:
        rows = rows.join(touched, ["category", "period"], "left_semi")
    mark = spark.range(1).select(F.lit(None).cast("string").alias("category"))  # holds the position even if no row changed
    _, highest, _ = commit_numbers(spark, f"{path}/features")
    out = rows.select(*COLUMNS).unionByName(mark, allowMissingColumns=True)
    out = out.select("*", F.array(*map(F.lit, windows)).alias("windows"), F.lit(whole).alias("complete"), timestamp_ntz_literal(position).alias("merged_through"))
    out.write.parquet(f"{path}/features/commit={highest + 1}")
    return touched
