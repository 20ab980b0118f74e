import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, doc string"


def long_text(word, n=80):
    return " ".join(f"{word}{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents, and odd ones: copies, repeated rows, nulls, empty texts, a made-up credential."""
    where = tmp_path_factory.mktemp("corpus")
    rows = [(i, f"{long_text('w', 20)} number{i} " + ("nitwit " * 2 if i % 4 == 0 else "friend ") + long_text(f"t{i}x"), "en") for i in range(200)]
    rows += [(1000, long_text("a"), "en"), (1001, long_text("a"), "de"), (1002, long_text("b") + " " + long_text("a"), None), (1003, "password: abcdefgh12 " + long_text("c"), "en")]
    rows += [(1003, "password: abcdefgh12 " + long_text("c"), "en"), (1004, None, None), (1005, "", "en"), (None, long_text("d"), "en"), (None, long_text("e"), "en"), (1006, "z" * 50000, "en")]
    spark.createDataFrame([(i, t, lang, "s", None, 1.0, "x") for i, t, lang in rows], SCHEMA).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return str(where)


def test_stages_take_effect_on_odd_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    ids = {name: [r["doc_id"] for r in rows] for name, rows in kept.items()}
    toxic = {i for i in range(0, 200, 4)}
    assert len(toxic & {*ids["toxicity"]}) <= 5 and len({*range(200)} - toxic - {*ids["toxicity"]}) <= 5
    assert {1000, 1002, 1003} <= {*ids["near_duplicates"]} and 1001 not in ids["near_duplicates"]
    assert ids["near_duplicates"].count(1003) == 1 and ids["near_duplicates"].count(None) == 2
    texts = {r["doc_id"]: r["text"] for r in kept["secrets"]}
    assert texts[1002].split() == long_text("b").split()
    assert texts[1003].startswith("[assign] c0 ")
    assert {*ids["packing"]} == {*ids["secrets"]}


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_different_texts_under_one_id_are_judged_apart(spark):
    rows = [(1, long_text("a")), (2, long_text("a")), (2, long_text("b")), (3, long_text("c")), (3, long_text("c")), (None, long_text("a")), (None, long_text("d"))]
    docs = spark.createDataFrame([(i, t, "en", "s", None, 1.0, "x") for i, t in rows], SCHEMA)
    kept = pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r["doc_id"]), r["text"][0]) for r in kept) == [("1", "a"), ("2", "b"), ("3", "c"), ("None", "d")]
