"""Property checks of the parsers against small pure-Python versions of the same rules."""

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.functions import lenient_date, parse_number

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _mk(y, m, d):
    try:
        return date(y, m, d)
    except ValueError:
        return None


def python_date(s, day_first=False, allow_time=True):
    if s is None:
        return None
    time = r"( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?" if allow_time else ""
    m = re.fullmatch(r"([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})" + time, s)
    if m:
        return _mk(int(m.group(1)), int(m.group(3)), int(m.group(4)))
    if re.fullmatch(r"[0-9]{8}", s):
        return _mk(int(s[:4]), int(s[4:6]), int(s[6:]))
    m = re.fullmatch(r"([0-9]{1,2})([/.])([0-9]{1,2})\2([0-9]{4})", s)
    if m:
        a, b, y = int(m.group(1)), int(m.group(3)), int(m.group(4))
        first = (b, a) if day_first else (a, b)
        return _mk(y, *first) or _mk(y, first[1], first[0])
    return None


def python_number(s):
    return float(s) if s is not None and NUMBER.fullmatch(s) else None


num = st.integers(min_value=0, max_value=40).map(str) | st.integers(min_value=0, max_value=9).map(lambda i: f"0{i}")
year = st.sampled_from(["0000", "0001", "1999", "2016", "2017", "2020", "9999", "201", "20160"])
sep = st.sampled_from(["-", "/", ".", " "])
time = st.sampled_from(["", " 9:12", " 09:12:55", " 25:99", "T09:12", " 9"])
# date-like texts, valid and corrupted, made up for the test
date_text = st.one_of(
    st.builds(lambda y, s1, a, s2, b, t: f"{y}{s1}{a}{s2}{b}{t}", year, sep, num, sep, num, time),
    st.builds(lambda a, s1, b, s2, y: f"{a}{s1}{b}{s2}{y}", num, sep, num, sep, year),
    st.builds(lambda y, a, b: f"{y}{a:0>2}{b:0>2}", year, num, num),
    st.text(alphabet="0123456789-/. :aT", max_size=12),
    st.none(),
)
# amount texts, valid and corrupted, made up for the test
number_text = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.text(alphabet="0123456789.,$eE+- dNa", max_size=10),
    st.none(),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(date_text, min_size=150, max_size=150), st.booleans(), st.booleans())
def test_lenient_date_matches_python_rules(spark, texts, day_first, allow_time):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r["i"]: r["d"] for r in df.select("i", lenient_date("v", day_first, allow_time).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_date(t, day_first, allow_time), t


@settings(max_examples=4, deadline=None)
@given(st.lists(number_text, min_size=150, max_size=150))
def test_parse_number_matches_python_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r["i"]: r["n"] for r in df.select("i", parse_number("v").alias("n")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_number(t), t
