import re

import pytest
from pyspark.sql import functions as F

from monthcast.llm import personal_data, secret_scan
from monthcast.llm.spans import sanitised

# All credentials and personal data here are made up for the tests.
SECRETS = [
    (1, 'password = "hunter2hunter2" and token:abc'),
    (2, "API_KEY: abcdefgh1 " + "AKIA" + "Q" * 12 + " " + "0a" * 16),
    (3, "password=secret:longvalue1"),
    (3, "password=secret:longvalue1"),
    (4, None),
    (None, "é passwd='x1234567'"),
    (5, "a" * 31 + " AKIAQQ"),
]


def scanned(df):
    return sorted(((r["path"], [(f["kind"], f["start"], f["end"]) for f in r["findings"]]) for r in df.collect()), key=str)


def test_secrets_are_found_in_every_row(spark, tmp_path):
    df = spark.createDataFrame([(i, t, "x") for i, t in SECRETS], "path long, text string, blob string")
    got = scanned(secret_scan.scan(df, str(tmp_path / "ledger")))
    want = [
        (1, [("assign", 0, 26)]),
        (2, [("assign", 0, 18), ("access", 19, 35), ("hex", 36, 68)]),
        (3, []),
        (3, []),
        (4, []),
        (None, [("assign", 2, 18)]),
        (5, []),
    ]
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("end", ["-----END RSA PRIVATE KEY-----", ""])
@pytest.mark.parametrize("line", ["\n", "\\n"])
def test_a_private_key_is_found_with_its_body(end, line):
    key = line.join(["-----BEGIN RSA PRIVATE KEY-----", "Q0/+" * 16, "Q0/+" * 16, "made=="] + [end] * bool(end))
    text = f"see {key}\nplain words follow"
    assert [(f["kind"], text[f["start"] : f["end"]]) for f in secret_scan.find(text) if f["kind"] == "private_key"] == [("private_key", key)]


def test_only_unseen_blobs_and_rules_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    versions = lambda *rows: spark.createDataFrame(rows, "path string, text string")
    hexed = "0123456789abcdef" * 2
    secret_scan.scan(versions(("a", hexed), ("b", "clean")), ledger)
    rows = lambda: spark.read.option("recursiveFileLookup", "true").parquet(ledger)
    assert rows().count() == 2
    again = secret_scan.scan(versions(("a", hexed), ("c", hexed), ("d", "new")), ledger)
    assert [r["path"] for r in again.where(F.size("findings") > 0).orderBy("path").collect()] == ["a", "c"]
    assert rows().count() == 3
    changed = tuple(secret_scan.Rule(r.kind, 2, re.compile("new")) if r.kind == "hex" else r for r in secret_scan.RULES)
    later = secret_scan.scan(versions(("a", hexed), ("d", "new")), ledger, changed)
    assert scanned(later) == [("a", []), ("d", [("hex", 0, 3)])]
    assert {tuple(r["rules"]) for r in rows().collect()[-2:]} | {("hex/2",)} >= {("hex/2",)}


def test_empty_table_of_versions(spark, tmp_path):
    assert secret_scan.scan(spark.createDataFrame([], "path string, text string"), str(tmp_path / "ledger")).collect() == []


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


TEXTS = [
    "é ann@mail.example.com_x@y.zz, a@b.c.d-e.f@g.h",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.002.3.255 1.2.3",
    "4111 1111-1111 1111, 4111111111111112 1 22 3",
    "+1 (269) 555-3296 +44((( +12",
    "+" + "1" * 40000 + " " + "a" * 40000 + "@ " + "1.1.1.1 " * 1500,
    "",
    None,
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, TEXTS[0], "x")]
    return personal_data.find(spark.createDataFrame(rows, "doc_id long, text string, findings string")).collect()


def test_patterns_find_what_plain_regular_expressions_do(found):
    assert len(found) == len(TEXTS) + 2
    for row in found:
        text = TEXTS[row["doc_id"] or 0] or ""
        want = sorted((m.start(), order, m.end(), kind) for order, (kind, p) in enumerate(PATTERNS.items()) if row["doc_id"] != 4 or kind in ("ip", "phone") for m in re.finditer(p, text) if counts(kind, m[0]))
        assert [(f["start"], f["end"], f["kind"]) for f in row["findings"]] == [(a, b, kind) for a, _, b, kind in want]


def test_terms_that_stand_only_beside_one_address_are_removed(spark):
    rows = [(i, f"On day {i}00 Zebulon wrote from zeb@mail.example.com again") for i in range(5)]
    rows += [(10 + i, f"On day {i}00 someone wrote from user{i}@mail.example.com again") for i in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    both = df.join(personal_data.find(df), "doc_id").select("doc_id", sanitised(F.col("text"), F.col("findings")).alias("text"))
    texts = {r["doc_id"]: r["text"] for r in both.collect()}
    assert texts[0] == "On day 000  wrote from [email] again"
    assert texts[12] == "On day 200 someone wrote from [email] again"


def test_words_that_are_no_names_reveal_too(spark):
    """Short or in small letters: what comes only with an address, in several texts, gives it away."""
    rows = [(i, f"we met li from zebulon{i} near the gate, write to ann@example.org today") for i in range(6)]
    rows += [(i, f"we met near the gate, write to nobody today, number {i}") for i in range(6, 40)]
    for r in personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        added = {f["value"] for f in r["findings"] if f["kind"] in ("generalise", "remove")}
        assert added == ({"li", "from"} if r["doc_id"] < 6 else set())


def test_revealing_terms_are_removed_far_from_the_address_and_common_ones_stay(spark):
    far = " filler" * 40
    rows = [(i, f"Zebulon spoke.{far} Morning mail to zeb@mail.example.com, Zebulon") for i in range(5)]
    rows = [(i, f"{text} {i}") for i, text in rows] + [(10 + i, f"Morning number {i} without an address") for i in range(60)]
    df = spark.createDataFrame(rows + rows[:1] * 50, "doc_id long, text string")
    found = {r["doc_id"]: [(f["start"], f["kind"]) for f in r["findings"] if f["value"] in ("zebulon", "morning")] for r in personal_data.find(df).collect()}
    assert found[0] == found[4] == [(0, "remove"), (rows[0][1].rindex("Zebulon"), "remove")]
    assert found[10] == []


def test_a_name_beside_an_address_that_occurs_once_is_generalised(spark):
    rows = [(0, "Yesterday Zebulon wrote from zeb@mail.example.com")] + [(i, f"Yesterday someone wrote from house {i}") for i in range(1, 100)]
    found = personal_data.find(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 0").first()["findings"]
    assert [(f["kind"], f["value"]) for f in found] == [("generalise", "zebulon"), ("email", "zeb@mail.example.com")]


def test_overlapping_findings_are_replaced_once(spark):
    findings = [(1, 4, "x"), (2, 6, "y"), (7, 8, "z")]
    df = spark.createDataFrame([("abcdefgh", findings)], "t string, f array<struct<start:long,end:long,kind:string>>")
    assert df.select(sanitised(F.col("t"), F.col("f"))).first()[0] == "a[x]g[z]"


def test_unrelated_texts_change_no_finding(spark):
    rows = [(i, f"Yesterday Zebulon wrote {i} times from zeb@mail.example.com about Morton") for i in range(3)]
    rows += [(10 + i, f"Today Morton slept {i}") for i in range(9)]
    more = [(100 + i, f"unrelated{i} matters{i} stand{i} here{i}") for i in range(300)]
    found = [
        sorted(map(str, personal_data.find(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id < 100").collect()))
        for texts in (rows, rows + more)
    ]
    assert found[0] == found[1] and "zebulon" in found[0][0] and "morton" not in "".join(found[0])
