import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from monthcast.llm import packing, word_bpe

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["Hello  WORLD's naïve ﬁ 1234", "<|endoftext|>a <|startoftext|> <|endof", "ΑΣ Σ éèç—… 漢字 👍🏽 İ", "x" * 5000, "", " \n\t", "a\x00b\x7f", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, None, "x")], "doc_id long, text string, ids string")


def test_encoding_equals_the_library(spark, docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.no_truncation()
    rows = word_bpe.decode(word_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] if row["doc_id"] is not None else "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["text"] == library.decode(ids, skip_special_tokens=False)


def test_words_are_cut_where_no_token_joins_their_bytes():
    known = word_bpe.vocabulary(f"{FOLDER}/word_bpe_49k.json")
    assert known.fragments("hello") == ["hello"]
    parts = known.fragments("a\x00b")
    assert len(parts) > 1 and "".join(parts) == "".join(known.letters[b] for b in b"a\x00b")


def test_packed_pieces_make_up_each_document(spark, docs):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), f"{FOLDER}/byte_bpe_50k.tiktoken", window=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(p["tokens"] for p in pieces), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids + [1]
        assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 64 and p["doc_tokens"] == len(ids) for p in pieces)
        assert [p["start"] for p in pieces] == [sum(q["length"] for q in pieces[:k]) for k in range(len(pieces))]


def test_piece_lengths():
    assert packing.piece_lengths(5000) == [2048, 2048, 512, 256, 128, 8]
    assert packing.piece_lengths(1) == [1]
    with pytest.raises(ValueError):
        packing.pack(None, "", window=100)
