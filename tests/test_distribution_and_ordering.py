import random

import numpy as np
from pyspark.sql import functions as F
import pytest

from monthcast.operators.distribution import approx_quartiles, box_stats, outliers
from monthcast.operators.ordering import with_row_index


def _brute_box(values):
    v = np.sort(np.array(values, dtype=float))
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    lo = min(q1, v[v >= q1 - 1.5 * iqr].min())
    hi = max(q3, v[v <= q3 + 1.5 * iqr].max())
    return dict(n=len(v), q1=q1, median=med, q3=q3, whisker_low=lo, whisker_high=hi,
                n_outliers=int(((v < q1 - 1.5 * iqr) | (v > q3 + 1.5 * iqr)).sum()))


def test_box_plot_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 5, 100]], "g int, sales double")
    r = box_stats(df, ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 5.0, 1)
    out = outliers(df, box_stats(df, ["g"]), ["g"]).collect()
    assert [(o["sales"], o["side"]) for o in out] == [(100.0, "high")]


def test_whisker_never_inside_the_box(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [0, 100, 101, 102]], "g int, sales double")
    r = box_stats(df, ["g"]).first()
    assert r["q1"] == 75.0 and r["whisker_low"] == 75.0


def test_box_stats_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in range(5):
        n = rng.randint(1, 300)
        # repeated values and heavy tails, as in real amounts
        rows += [(g, float(round(rng.lognormvariate(3, 1.5), 1) * rng.choice([1, 1, 1, -1]))) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, sales double").repartition(7)
    for ranges in (None, 1, 9):
        got = {r["g"]: r.asDict() for r in box_stats(df, ["g"], ranges=ranges).collect()}
        for g in range(5):
            exp = _brute_box([v for k, v in rows if k == g])
            for k, v in exp.items():
                assert got[g][k] == pytest.approx(v, rel=1e-9, abs=1e-9), (ranges, g, k)


def test_approx_quartiles_rank_bound(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(-500, 5000))) for g in range(3) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g int, sales double")
    for r in approx_quartiles(df, ["g"]).collect():
        vals = np.array([v for k, v in rows if k == r["g"]])
        n = len(vals)
        assert r["n"] == n
        for p, q in zip((0.25, 0.5, 0.75), (r["q1"], r["median"], r["q3"])):
            below, at_or_below = (vals < q).sum(), (vals <= q).sum()
            assert below - 0.01 * n <= p * n <= at_or_below + 0.01 * n


def test_row_index_matches_a_sort(spark):
    rng = random.Random(11)
    ids = rng.sample(range(10**12, 10**12 + 10**6), 3000)
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string").repartition(6)
    got = {r["id"]: r["row_index"] for r in with_row_index(df, "id", ranges=16).collect()}
    assert got == {i: k for k, i in enumerate(sorted(ids))}


def test_row_index_with_one_range_and_empty_input(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "id long")
    assert [r["row_index"] for r in with_row_index(df, "id", ranges=1).orderBy("id").collect()] == [0, 1, 2]
    empty = spark.createDataFrame([], "id long")
    assert with_row_index(empty, "id", ranges=4).count() == 0


def test_row_index_with_repeated_and_null_keys(spark):
    rows = [(k,) for k in [5, 5, 5, 1, None, 3, 3, None, 9]]
    df = spark.createDataFrame(rows, "id long").repartition(3)
    got = with_row_index(df, "id", ranges=4).collect()
    assert sorted(r["row_index"] for r in got) == list(range(len(rows)))
    by_key = sorted((r["row_index"], r["id"]) for r in got)
    keys = [k for _, k in by_key]
    assert keys == [None, None, 1, 3, 3, 5, 5, 5, 9]


def test_row_index_by_text_and_compound_keys(spark):
    rng = random.Random(12)
    rows = [(rng.choice(["é", "e", "Z", "", "zz", None]) if i % 3 else "hot", rng.randint(0, 9), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, n int, id int").repartition(5)
    order = lambda r: (r[0] is not None, (r[0] or "").encode(), -r[1])
    got = sorted(with_row_index(df, ["name", F.col("n").desc()], "place", ranges=7).collect(), key=lambda r: r["place"])
    assert [r["place"] for r in got] == list(range(3000)) and len({r["id"] for r in got}) == 3000
    assert [order(r) for r in got] == sorted(map(order, rows))
