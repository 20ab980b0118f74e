import random

import numpy as np
import pytest

from monthcast.llm import simhash
from monthcast.llm.components import connected_components
from monthcast.llm.substring_dedup import merged, remove_repeats, sliding_min

SCHEMA = "doc_id long, text string, row string, kept string"


def words(rng, n):
    return [rng.choice("a b c d e f g h i j k l m n o p q r s t".split()) + str(rng.randrange(9)) for _ in range(n)]


def cut_by_hand(docs, window):
    first = {}
    for doc_id, text in docs:
        own = (text or "").split()
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    kept = []
    for doc_id, text in docs:
        own = (text or "").split()
        gone = set()
        for i in range(len(own) - window + 1):
            earliest = first.get(tuple(own[i : i + window]))
            if earliest is not None and (doc_id is None or earliest < doc_id):
                gone.update(range(i, i + window))
        kept.append((doc_id, " ".join(w for i, w in enumerate(own) if i not in gone), len(own)))
    return kept


def test_repeats_are_cut_as_by_hand(spark):
    rng = random.Random(3)
    shared = words(rng, 30)
    docs = [(i, " ".join(words(rng, rng.randrange(40)) + shared[rng.randrange(10) :] * (i % 3 == 0) + words(rng, 5))) for i in range(40)]
    docs += [(50, docs[3][1]), (51, docs[3][1]), (51, docs[3][1]), (None, docs[3][1]), (None, None), (60, ""), (61, None), (62, "one"), (63, "x " * 4000), (64, "x " * 50)]
    df = spark.createDataFrame([(i, t, "r", "k") for i, t in docs], SCHEMA)
    got = [(r["doc_id"], r["kept"], r["n_words"]) for r in remove_repeats(df, window=8, keep_spacing=False).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted(cut_by_hand(docs, 8), key=order)


def test_spacing_and_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "a b c\n\nd  e", "first", "k"), (2, "x\ty a b c d\nz", "second", "k")], SCHEMA)
    got = {r["doc_id"]: r for r in remove_repeats(df, window=3, keep=("row", "kept")).collect()}
    assert got[1]["kept"] == "a b c\n\nd  e" and got[1]["removed"] == []
    assert got[2]["kept"] == "x\ty z" and [tuple(x) for x in got[2]["removed"]] == [(2, 6)]
    assert (got[2]["rest"]["row"], got[2]["rest"]["kept"]) == ("second", "k")


def test_empty_table_of_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).collect() == []
    assert simhash.near_duplicates(empty).collect() == []


def test_windows_merge_into_maximal_intervals():
    assert merged([9, 0, 2, 4], 3) == [(0, 7), (9, 12)]
    assert sliding_min(np.array([3, 1, 4, 1, 5, 9, 2]), 3).tolist() == [1, 1, 1, 1, 2]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_covers_any_few_differing_bits(radius):
    masks = simhash.covering_masks(list(range(64)), radius)
    rng = random.Random(radius)
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(mask & differing == 0 for mask in masks)


def grouped_by_hand(values, radius):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius:
                one, other = sorted((find(a), find(b)))
                root[other] = one
    return {v: find(v) for v in values}


@pytest.mark.parametrize("large", [4096, 20])
def test_near_links_connect_what_all_pairs_would(spark, large):
    rng = random.Random(5)
    values = {rng.getrandbits(63) for _ in range(60)}
    middle = rng.getrandbits(63)
    values |= {middle ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(5))) for _ in range(150)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, large)
    assert links.where("one = other").count() == 0
    roots = {r["node"]: r["root"] for r in connected_components(links, "one", "other").collect()}
    want = grouped_by_hand(sorted(values), 3)
    together = lambda of: {frozenset(v for v in values if of(v) == of(x)) for x in values}
    assert together(lambda v: roots.get(v, v)) == together(want.get)


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(words(random.Random(1), 300))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (9, text + " end"), (None, text), (7, None), (8, ""), (6, " \n"), (10, "Only two"), (11, "only\ttwo")]
    df = spark.createDataFrame([(i, t, "r", "k") for i, t in rows], SCHEMA)
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (9, 3), (9, 3), (None, 3), (7, 6), (8, 6), (6, 6), (10, 10), (11, 10)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (300, 300), (None, 4)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 201: 200} or got == {i: 0 for i in range(1, 101)} | {201: 200}
