import os
import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from monthcast.functions import timestamp_ntz_literal
from monthcast.operators import panel_store
from monthcast.plans.common import category_panel
from monthcast.plans.incremental_jobs import merge_loaded_rows, monthly_panel_upsert
from monthcast.sources.tables import ORDER_LINES_SCHEMA, order_lines
from monthcast.streaming import run_until_caught_up
from monthcast.streaming.panel_stream import replay

from helpers import assert_same_rows, spark_rows


def _whole_panel(spark, folder):
    return category_panel(spark, folder, count_name="n_rows").select("category", "period", "sales", "n_rows")


def test_upsert_equals_whole_table_and_rerun_changes_nothing(spark, sf_small):
    out = tempfile.mkdtemp(prefix="monthcast-test-")
    got = monthly_panel_upsert(spark, sf_small, out_dir=out)
    # sums are exact, so the merged panel equals one pass over the table bit for bit
    assert sorted(spark_rows(got)) == sorted(spark_rows(_whole_panel(spark, sf_small)))
    before = spark_rows(got)
    assert merge_loaded_rows(spark, order_lines(spark, sf_small), f"{out}/panel") == 0
    assert_same_rows(spark_rows(panel_store.read_panel(spark, f"{out}/panel")), before)


def test_upsert_rewrites_only_touched_months(spark):
    folder = tempfile.mkdtemp(prefix="monthcast-test-")
    base = [("a", date(2020, 1, 1), 1.0, 1), ("a", date(2020, 2, 1), 2.0, 1), ("b", date(2020, 2, 1), 3.0, 1)]
    panel_store.merge(spark, spark.createDataFrame(base, "category string, period date, sales double, n_rows long"), f"{folder}/p")
    delta = spark.createDataFrame([("a", date(2020, 2, 1), 5.0, 2), ("c", date(2020, 3, 1), 1.0, 1)],
                                  "category string, period date, sales double, n_rows long")
    assert panel_store.merge(spark, delta, f"{folder}/p") == 2
    # the first commit is kept as written; the second holds only the two touched months
    assert sorted(r["period"] for r in panel_store.read_store(spark, f"{folder}/p").where("commit = 1").select("period").distinct().collect()) == [date(2020, 2, 1), date(2020, 3, 1)]
    got = sorted(spark_rows(panel_store.read_panel(spark, f"{folder}/p")))
    assert got == [("a", date(2020, 1, 1), 1.0, 1), ("a", date(2020, 2, 1), 7.0, 3), ("b", date(2020, 2, 1), 3.0, 1),
                   ("c", date(2020, 3, 1), 1.0, 1)]


def test_incomplete_commit_is_ignored(spark):
    folder = tempfile.mkdtemp(prefix="monthcast-test-")
    rows = spark.createDataFrame([("a", date(2020, 1, 1), 1.0, 1)], "category string, period date, sales double, n_rows long")
    panel_store.merge(spark, rows, f"{folder}/p")
    # a commit folder without its success marker, as a crashed writer would leave it
    rows.write.parquet(f"{folder}/p/commit=1")
    os.remove(f"{folder}/p/commit=1/_SUCCESS")
    assert spark_rows(panel_store.read_panel(spark, f"{folder}/p")) == [("a", date(2020, 1, 1), 1.0, 1)]
    panel_store.merge(spark, rows, f"{folder}/p")
    assert spark_rows(panel_store.read_panel(spark, f"{folder}/p")) == [("a", date(2020, 1, 1), 2.0, 2)]


def test_stream_survives_a_restart(spark, sf_small):
    run = tempfile.mkdtemp(prefix="monthcast-test-")
    landing, panel, ckpt = f"{run}/landing", f"{run}/panel", f"{run}/checkpoint"
    raw = order_lines(spark, sf_small)
    split = timestamp_ntz_literal(datetime(2017, 1, 1))
    raw.where(F.col("LoadedAt") < split).repartitionByRange(3, "LoadedAt").write.parquet(landing)
    run_until_caught_up(spark, landing, panel, ckpt)
    first = panel_store.read_panel(spark, panel).count()
    assert first > 0
    raw.where(F.col("LoadedAt") >= split).repartitionByRange(3, "LoadedAt").write.mode("append").parquet(landing)
    run_until_caught_up(spark, landing, panel, ckpt)
    # a third start finds no new file and must change nothing
    run_until_caught_up(spark, landing, panel, ckpt)
    assert sorted(spark_rows(panel_store.read_panel(spark, panel))) == sorted(spark_rows(_whole_panel(spark, sf_small)))


def test_ntz_literal_ignores_time_zones(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime(2019, 7, 1, 0, 0, 0),)], "t timestamp_ntz")
        assert df.where(F.col("t") == timestamp_ntz_literal(datetime(2019, 7, 1))).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_declared_schema_matches_the_table(spark, sf_small):
    assert order_lines(spark, sf_small).schema == ORDER_LINES_SCHEMA


def test_snapshots_bound_what_readers_read(spark, monkeypatch):
    monkeypatch.setattr(panel_store, "SNAPSHOT_EVERY", 3)
    folder = tempfile.mkdtemp(prefix="monthcast-test-")
    schema = "category string, period date, sales double, n_rows long"
    expected = {}
    for i in range(7):
        rows = [("a", date(2020, 1 + i % 4, 1), 1.0 + i, 1), ("b", date(2020, 1, 1), 2.0, 2)]
        for c, p, v, n in rows:
            s, k = expected.get((c, p), (0.0, 0))
            expected[(c, p)] = (s + v, k + n)
        panel_store.merge(spark, spark.createDataFrame(rows, schema), f"{folder}/p")
    got = {(r["category"], r["period"]): (r["sales"], r["n_rows"]) for r in panel_store.read_panel(spark, f"{folder}/p").collect()}
    assert got == expected
    commits = sorted({r["commit"] for r in panel_store.read_store(spark, f"{folder}/p").select("commit").collect()})
    assert commits[0] > 0 and len(commits) <= 3


def test_replayed_deliveries_come_in_load_order(spark, sf_small, tmp_path):
    lines, landing = order_lines(spark, sf_small), str(tmp_path / "landing")
    last, seen = None, 0
    for number in replay(spark, lines, landing, deliveries=3):
        rows = spark.read.schema(lines.schema).parquet(f"{landing}/{number}")
        first, newest, n = rows.agg(F.min("LoadedAt"), F.max("LoadedAt"), F.count("*")).first()
        assert last is None or first >= last
        last, seen = newest, seen + n
    assert number == 2 and seen == lines.count()
