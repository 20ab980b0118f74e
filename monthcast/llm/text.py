"""Shared steps for texts inside Arrow tasks: bounded slices, and hashes of all words at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled at once inside a task, so that its memory doesn't follow the batch size.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]

BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def inverse_powers(base: int, n: int) -> np.ndarray:
    return powers(pow(base, -1, 2**64), n)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``most`` bytes of text, or one row; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(text)
        column = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, text, column)
        ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(texts: pa.Array, fold_case: bool = False, heads: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, in order.

    A word is a run of bytes other than space and 09-0D. Returns the 64-bit hashes, each word's
    first byte and end within its text, and where each text's words begin (one more entry than texts).
    A word's hash is a polynomial in its bytes, taken from running sums over the whole slice.
    ``fold_case`` treats A-Z as a-z. With ``heads``, the hashes have a further row for each of these
    lengths, of the words' first so many bytes.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros((1 + len(heads), 0) if heads else 0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data] * powers(BASE, len(data)), out=sums[1:])
    back = inverse_powers(BASE, len(data))[starts]
    hashes = mixed((sums[ends] - sums[starts]) * back)
    if heads:
        hashes = np.stack([hashes, *(mixed((sums[np.minimum(starts + n, ends)] - sums[starts]) * back + np.uint64(n)) for n in heads)])
    first = np.searchsorted(starts, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return hashes, starts - shift, ends - shift, first


def window_hashes(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``width`` values."""
    n = len(values) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return mixed((sums[width:] - sums[:n]) * inverse_powers(base, n))
