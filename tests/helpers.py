"""Comparison helpers shared by the tests."""

import math
from datetime import date


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _close(x, y, rel=0.0) -> bool:
    """Equality, exact by default: sums are exact decimals and most floats are computed the same way."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if rel and isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel)
    return x == y


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, rel=0.0):
    """Multiset equality of rows; doubles may differ by ``rel`` of their size."""
    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, SQL {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ: {x} vs {y}"


def spark_rows(df):
    cols = df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def d(y, m, day=1):
    return date(y, m, day)
