import numpy as np
import pytest

from monthcast.llm import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=3):
    vectors = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows}
    out = []
    for a in anchors:
        own, own_label = vectors[a]
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (v, _) in vectors.items() if i != a}
        first = sorted((i for i in score if vectors[i][1] == own_label), key=lambda i: (-score[i], i))[:positives]
        for p in first:
            near = [i for i in score if vectors[i][1] != own_label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(sorted(near, key=lambda i: (-score[i], i))[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 300_000])
def test_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "INDEX_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(1)
    vectors = scale * (rng.normal(size=(500, 6)) + 2 * rng.normal(size=(5, 6))[rng.integers(0, 5, 500)]).round(1)
    vectors[100:160] = vectors[100]
    labels = np.where(rng.random(500) < 0.4, 0, rng.integers(-2, 5, 500))
    labels[100:140] = 1
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    # Made-up rows that take no part, and one that is repeated.
    odd = [(600, None, 1), (650, [1.0] * 6, None), (700, [None] + [1.0] * 5, 1), (750, [float("nan")] * 6, 1), (800, [float("inf")] * 6, 1), (None, [9.0] * 6, 1), rows[3]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives.mine(df, df.where("vec_id % 10 = 0"))
    want = brute_force(rows, range(0, 500, 10))
    assert len(want) > 100 and sorted(map(tuple, got.collect())) == want


def test_few_rows_and_none(spark):
    schema = "vec_id long, embedding array<float>, label int"
    df = spark.createDataFrame([(1, [1.0, 1.0], 1), (2, [1.0], 1), (3, [0.75], 2), (4, [1e30], 2)], schema)
    assert [tuple(r) for r in hard_negatives.mine(df, df.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65536, 49152)]
    assert hard_negatives.mine(df, df.limit(0)).collect() == []
    assert hard_negatives.mine(df.limit(0), df.limit(0)).collect() == []


def test_shares_of_scores_are_exact(spark):
    scores = [-(2**62), -101, -1, 0, 1, 99, 101, 2**62 + 1]
    df = spark.createDataFrame([(s,) for s in scores], "s long").selectExpr("s", f"{hard_negatives._share('s', 50, True)} up", f"{hard_negatives._share('s', 95, False)} down")
    assert [(r["up"], r["down"]) for r in df.collect()] == [(-(-50 * s // 100), 95 * s // 100) for s in scores]
