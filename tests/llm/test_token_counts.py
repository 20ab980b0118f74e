import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from monthcast.llm import jobs, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["Hello  WORLD's naïve 1234", "<|endoftext|> a <|endof", "漢字 👍🏽\r\n\r\n x", "x" * 5000, " " * 100_000, "", None]
ROWS = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (9, TEXTS[0], "y"), (None, None, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, n_tokens string")


def expected(count):
    return sorted(((i, len((t or "").encode()), count(t or "")) for i, t, _ in ROWS), key=str)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("most", [0, 1000])
def test_counts_equal_the_library(spark, docs, tmp_path, monkeypatch, name, most):
    monkeypatch.setattr(token_counts, "MOST_BROADCAST", most)
    if name.endswith(".model"):
        library = SentencePieceProcessor(model_file=f"{FOLDER}/{name}").encode
    else:
        tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
        library = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    rows = token_counts.count_tokens(docs, f"{FOLDER}/{name}", str(tmp_path / "cache")).collect()
    assert sorted((tuple(r) for r in rows), key=str) == expected(lambda t: len(library(t)))


def test_only_texts_without_a_count_are_encoded(spark, docs, tmp_path):
    cache, path = str(tmp_path / "cache"), f"{FOLDER}/byte_bpe_50k.tiktoken"
    commits = lambda: sorted(spark.read.parquet(str(c / "counts")).count() for c in (tmp_path / "cache").iterdir())
    first = token_counts.count_tokens(docs, path, cache).collect()
    assert commits() == [len(TEXTS) - 1]  # null and empty are one text
    more = docs.unionByName(spark.createDataFrame([(20, "new", "x"), (21, "new", "x")], docs.schema))
    again = token_counts.count_tokens(more, path, cache).collect()
    assert commits() == [1, len(TEXTS) - 1]
    assert sorted(map(str, again)) == sorted([*map(str, first), *("Row(doc_id=%d, n_bytes=3, n_tokens=1)" % i for i in (20, 21))])
    token_counts.count_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", cache).collect()
    assert commits() == [1, len(TEXTS) - 1, len(TEXTS) - 1]


def test_normalised_texts_share_a_count(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b"), (2, "a  b")], "doc_id long, text string")
    squeezed = lambda t: F.regexp_replace(t, " +", " ")
    rows = token_counts.count_tokens(df, f"{FOLDER}/byte_bpe_50k.tiktoken", str(tmp_path / "cache"), normalise=squeezed).collect()
    assert sorted(map(tuple, rows)) == [(1, 3, 2), (2, 4, 2)]
    assert spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "cache")).where("n_tokens is not null").count() == 1


def test_the_job_over_a_table(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in jobs.document_token_counts(spark, str(tmp_path)).collect()}
    assert rows[3]["over_limit"] and not rows[0]["over_limit"] and rows[5]["n_tokens"] == 0
    docs.limit(0).select("doc_id", "text").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert jobs.document_token_counts(spark, str(tmp_path / "none")).collect() == []
