"""Encoding and decoding with a word-level BPE vocabulary, by forced boundaries.

A merge can only ever join bytes that stand together inside some token. Where two neighbouring
bytes of a word do so in no token of the vocabulary, every segmentation has a cut. Words are cut at
these places, the fragments are encoded on their own, and their ids are concatenated; the result is
the same as encoding the word whole.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.text import slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words whose ids a task remembers; beyond that it starts afresh, so its memory stays bounded.
REMEMBERED = 400_000


def byte_letters() -> str:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


class Vocabulary(dict):
    """Maps a word to its ids (packed 32-bit), encoding it when it is first asked for."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        with open(tokenizer_file, encoding="utf-8") as f:
            saved = json.load(f)
        model = saved["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix = model["end_of_word_suffix"]
        self.closing = BPE(model["vocab"], merges, end_of_word_suffix=self.suffix)
        self.inner = BPE(model["vocab"], merges)
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in saved["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)))
        ids = model["vocab"] | {t["content"]: t["id"] for t in saved["added_tokens"]}
        names = {i: token for token, i in ids.items()}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        self.letters = dict(enumerate(byte_letters()))
        self.joined = {pair for token in model["vocab"] for own in [token.removesuffix(self.suffix)] for pair in map(str.__add__, own, own[1:])}
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.no_truncation()
        self.library.no_padding()

    def fragments(self, word: str) -> list[str]:
        """The word in byte letters, cut between all neighbours that no token has side by side."""
        spelled = word.encode().decode("latin-1").translate(self.letters)
        if self.joined.issuperset(map(str.__add__, spelled, spelled[1:])):
            return [spelled]
        cuts = [0, *(i for i in range(1, len(spelled)) if spelled[i - 1 : i + 1] not in self.joined), len(spelled)]
        return [spelled[a:b] for a, b in zip(cuts, cuts[1:])]

    def __missing__(self, word: str) -> bytes:
        *before, last = self.fragments(word)
        ids = [t.id for part in before for t in self.inner.tokenize(part)] + [t.id for t in self.closing.tokenize(last)]
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[word] = array("i", ids).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not text.isascii() and not _newer_letters().isdisjoint(text):  # how these split depends on the library's own Unicode tables
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int32)
        parts, at = [], 0
        for m in self.specials.finditer(text):
            parts += [self._plain(text[at : m.start()]), self.special[m[0]]]
            at = m.end()
        parts.append(self._plain(text[at:] if at else text))
        return np.frombuffer(b"".join(parts), np.int32)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.__getitem__, WORDS.findall(text.lower())))


@lru_cache(maxsize=1)
def _newer_letters() -> frozenset[str]:
    """Letters and digits that regex knows and Python's older Unicode tables don't."""
    unassigned = "".join(c for c in map(chr, range(0x80, 0x40000)) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}\p{M}]", unassigned))


@lru_cache(maxsize=1)
def vocabulary(tokenizer_file: str) -> Vocabulary:
    return Vocabulary(tokenizer_file)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def encode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and ids (an array, empty for a null or empty text) for every row, without a shuffle.

    ``tokenizer_file`` is a tokenizers JSON file that every executor can open. Special tokens are
    recognised where a text spells them, and none are added. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer_file)
        for batch in slices(batches):
            ids = _lists([known.encode(x) for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """doc_id, ids and text: the ids' tokens joined by spaces, special ones included.

    Null ids count as none; ids outside the vocabulary are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(tokenizer_file).tokens
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                parts = [np.asarray(x.values if x.is_valid else [], np.int64) for x in rows.column("ids")]
                known = [x[(x >= 0) & (x < len(tokens))].astype(np.int32) for x in parts]
                lists = _lists(known)
                spelled = pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), pc.binary_join(spelled, " ")], names=["doc_id", "ids", "text"])

    kind = encoded.schema[doc_id].dataType.simpleString()
    return encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).alias("ids")).mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
