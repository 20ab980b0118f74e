import hashlib
import itertools
import random
import re

import pytest

from monthcast.llm import conversation_repair

COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def plain_report(turns):
    """The report of one conversation, by trying every list of edits."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).digest()))
    faults, seen = [], set()
    for _, role, text in turns:
        last = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    numbers = [n for n, _, _ in turns if n is not None]

    def tries(i, inserts):
        if inserts:
            for role in ("user", "assistant"):
                for cost, audit, out in tries(i, inserts - 1):
                    yield cost + 3, "I" + audit, [(role, "")] + out
        if i == len(turns):
            yield 0, "", []
            return
        _, role, text = turns[i]
        for cost, audit, out in tries(i + 1, inserts):
            yield cost + 4, "D" + audit, out
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                yield cost + extra, "K" + audit, [(role, text)] + out
                for other in ("user", "assistant"):
                    yield cost + 3 + extra, "R" + audit, [(other, text)] + out

    good = ((c, a, o) for c, a, o in tries(0, 2) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in o)))
    cost, audit, out = min(good, key=lambda x: x[:2])
    initials = [role[:1] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len({*numbers}) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest(),
    )


def made_up_conversations():
    """Broken conversations, made up for the test."""
    rng = random.Random(3)
    for conv in range(300):
        for _ in range(rng.randint(1, 5)):
            text = rng.choice(["Hi.", "Hi.", "é?", "cut off", "", " \n", "Ends here! \n", "no…"])
            yield conv, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), text


@pytest.mark.parametrize("piece", [1024, 2])
def test_reports_equal_a_search_through_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rows = list(made_up_conversations())
    got = conversation_repair.report(spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)).collect()
    want = {conv: plain_report([r[1:] for r in own]) for conv, own in itertools.groupby(rows, lambda r: r[0])}
    assert len(got) == len(want)
    for row in got:
        assert tuple(row)[1:] == want[row["conv_id"]], [r for r in rows if r[0] == row["conv_id"]]


def test_every_way_to_split_a_span_gives_the_same_cell():
    cells = {}
    for codes in map("".join, itertools.product("sAx", repeat=4)):
        splits = [conversation_repair.combined(*(cells.get(part) or _cell(part) for part in (codes[:i], codes[i:]))) for i in range(1, 4)]
        assert splits[0] == splits[1] == splits[2]


def _cell(codes):
    cell = conversation_repair.TURNS[codes[0]]
    for code in codes[1:]:
        cell = conversation_repair.combined(cell, conversation_repair.TURNS[code])
    return cell


def test_a_long_conversation_and_missing_values(spark):
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(5001)]
    odd = [(None, None, None, None, None), (2, None, None, "Hello.", None), (2, 1, "assistant", None, None)]
    df = spark.createDataFrame(long + odd, COLUMNS)
    rows = {r["conv_id"]: r for r in conversation_repair.report(df).collect()}
    assert rows[1]["cost"] == 3 and rows[1]["audit"] == "K" * 5001 + "I" and rows[1]["illegal"] == 0
    assert (rows[None]["blank"], rows[None]["audit"], rows[None]["repaired_sha256"]) == (1, "D", hashlib.sha256(b"").hexdigest())
    assert (rows[2]["blank"], rows[2]["cost"], rows[2]["audit"]) == (1, 8, "DD")
    fixed = conversation_repair.repaired(df, conversation_repair.diagnose(df)).where("conv_id = 1").orderBy("piece").collect()
    assert len(fixed) == 5 and sum(len(r["turns"]) for r in fixed) == 5002
    assert conversation_repair.report(df.limit(0)).collect() == []
