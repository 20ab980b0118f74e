"""Repairing the structure of conversations by weighted interval parsing.

A good conversation is empty, or a system turn if there is one and then pairs of a user and an assistant
turn. Turns may be kept, given another role, deleted or inserted, each at a cost; the cheapest edits win,
and of these the ones whose letters come first in ASCII order (D, I, K, R).

The repair grammar is in Chomsky normal form. Its symbols name what stands before and after a span: the
symbol (p, q) covers the spans that lead from state p to state q, by the rules (p, q) -> (p, r) (r, q). A
span's cell holds the least (cost, edits) of each symbol. Inserted turns are closed over before each turn
and at the end. Cells are combined bottom-up, by doubling span lengths: as a symbol names both its ends,
every way to split a span gives the same cell, so one split of each span is enough.

Long conversations are handled in pieces. One letter a turn is all that meets in one task, which is what
the list of edits takes as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.session import checkpointed

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

#: What the turns so far end with: nothing, a system turn, a user turn or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (EMPTY, ASSISTANT)

#: Turn numbers that make up a piece.
PIECE = 1024
_NO_TURN = -(2**62)
_WHITE = " \t\n\x0b\f\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


def _insertions() -> Cell:
    """The insertion closure: the fewest inserted turns that lead from one state to another."""
    closed = {(p, p): (0, "") for p in range(4)}
    for p in range(4):
        state, cost, edits = p, 0, ""
        for _ in range(3):
            state, cost, edits = FOLLOWS[state, _next_role(state)], cost + INSERT, edits + "I"
            closed.setdefault((p, state), (cost, edits))
    return closed


INSERTED = _insertions()


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            more = right.get((r, q))
            if more and ((p, q) not in out or (cost + more[0], edits + more[1]) < out[p, q]):
                out[p, q] = cost + more[0], edits + more[1]
    return out


def _turn(code: str) -> Cell:
    """The cell of one turn: its role's initial (o for others; a capital if truncated), or x if it has to go."""
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if code != "x":
        extra = TRUNCATED * code.isupper()
        for (p, role), q in FOLLOWS.items():
            if role == code.lower():
                edits[p, q] = extra, "K"
            elif role in ROLES:
                edits[p, q] = REROLE + extra, "R"
    return combined(INSERTED, edits)


TURNS = {code: _turn(code) for code in "suaoSUAOx"}
_short: dict[str, Cell] = {}


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and letters of the best edits for a conversation with these turn codes."""
    spans = [(code, TURNS[code]) for code in codes] or [("", INSERTED)]
    while len(spans) > 1:
        longer = []
        for i in range(0, len(spans) - 1, 2):
            (one, left), (two, right) = spans[i : i + 2]
            cell = _short.get(one + two)
            if cell is None:
                cell = combined(left, right)
                if len(one + two) <= 8 and len(_short) < 100_000:
                    _short[one + two] = cell
            longer.append((one + two, cell))
        spans = longer + spans[len(spans) & ~1 :]
    closed = combined(spans[0][1], INSERTED)
    return min(closed[EMPTY, q] for q in COMPLETE if (EMPTY, q) in closed)


def rebuilt(state: int, edits: str, turns: Iterator[tuple[str, str]]) -> tuple[int, list[tuple[str, str]]]:
    """Apply edits to turns (role, text) that follow ``state``; returns the state after them and the new turns."""
    kept = []
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[_next_role(state)]
        state = FOLLOWS[state, role[:1]]
        kept.append((role, text))
    return state, kept


def _runs(batches: Iterator[pa.RecordBatch], keys: int):
    """Rows of sorted batches, together while their first ``keys`` columns are equal."""
    return groupby((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), lambda row: row[:keys])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), schema)], schema=schema)


def _batched(rows: Iterator[tuple], schema: pa.Schema, most: int) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= most:
            yield _table(held, schema)
            held = []
    if held:
        yield _table(held, schema)


def _prepared(turns: DataFrame) -> DataFrame:
    """conv_id, piece, turn, role, text and text_id: the order of turns is by turn, then role and text_id."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_NO_TURN))
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.floor(turn / PIECE).alias("piece"), turn.alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("text_id"))


def _sorted(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", "turn", "role", "text_id")


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``turns`` has conv_id, turn (its number), role and text; other columns are ignored. Turns are taken by
    number, nulls first, and those of one number by role and text. Each turn counts for its first fault:
    blank (only white space, or null), duplicate (role and text seen earlier) or truncated (its last
    character is none of ``.!?``). Blank and duplicate turns have to be deleted; truncated ones cost more
    to keep. Returns conv_id, gaps (missing turn numbers), blank, duplicate, truncated, illegal
    (neighbours whose roles can't follow each other), cost, audit (a letter for each edit) and pieces. An
    empty table gives an empty result; rows without a conv_id make up one conversation.
    """
    last = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    end = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    facts = _prepared(turns).select("conv_id", "piece", "turn", "role", "text_id", end.alias("fault"))
    first = facts.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("text_id").alias("t")).agg(F.min("turn").alias("first"))
    same = facts["conv_id"].eqNullSafe(first["c"]) & (facts["role"] == first["r"]) & (facts["text_id"] == first["t"])
    facts = _sorted(facts.join(first, same).select("conv_id", "piece", "turn", "role", "text_id", "fault", (F.col("turn") > F.col("first")).alias("earlier")))

    key = pa.field("conv_id", _arrow_type(turns.schema["conv_id"].dataType))
    counts = ["blank", "duplicate", "truncated", "illegal"]
    longs = lambda *names: [pa.field(name, pa.int64()) for name in names]
    texts = lambda *names: [pa.field(name, pa.string()) for name in names]
    piece_schema = pa.schema([key, *longs("piece"), *texts("codes", "first", "last"), *longs("low", "high", "numbers", *counts)])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for (conv, piece), members in _runs(batches, 2):
                codes, initials, numbers, seen = [], [], set(), set()
                found = dict.fromkeys(counts, 0)
                for _, _, turn, role, text_id, fault, earlier in members:
                    if fault != "blank" and (earlier or (role, text_id) in seen):
                        fault = "duplicate"
                    seen.add((role, text_id))
                    if fault:
                        found[fault] += 1
                    initial = role[:1]
                    if initials and initials[-1] + initial not in ("su", "ua", "au"):
                        found["illegal"] += 1
                    initials = [*initials[:1], initial]
                    code = initial if initial in ("s", "u", "a") else "o"
                    codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
                    if turn != _NO_TURN:
                        numbers.add(turn)
                yield (conv, piece, "".join(codes), initials[0], initials[-1], min(numbers, default=None), max(numbers, default=None), len(numbers), *found.values())

        yield from _batched(rows(), piece_schema, 5000)

    parts = facts.mapInArrow(summed, _ddl(turns, "piece long, codes string, first string, last string, low long, high long, numbers long, " + ", ".join(f"{c} long" for c in counts)))

    cut = pa.list_(pa.struct([("piece", pa.int64()), ("state", pa.int64()), ("edits", pa.string())]))
    report_schema = pa.schema([key, *longs("gaps", *counts, "cost"), *texts("audit"), pa.field("pieces", cut)])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for (conv,), members in _runs(batches, 1):
                members = list(members)
                _, numbers, codes, firsts, lasts, lows, highs, distinct, *found = zip(*members)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(lasts, firsts[1:]))
                lows, highs = [x for x in lows if x is not None], [x for x in highs if x is not None]
                gaps = max(highs) - min(lows) + 1 - sum(distinct) if lows else 0
                cost, audit = cheapest("".join(codes))
                yield (conv, gaps, *(sum(f) for f in found[:-1]), sum(found[-1]) + illegal, cost, audit, _pieces(audit, numbers, codes))

        yield from _batched(rows(), report_schema, 5000)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return ordered.mapInArrow(parsed, _ddl(turns, "gaps long, " + ", ".join(f"{c} long" for c in counts) + ", cost long, audit string, pieces array<struct<piece:long,state:long,edits:string>>"))


def _pieces(audit: str, numbers: tuple[int, ...], codes: tuple[str, ...]) -> list[dict]:
    """The edits of each piece of a conversation, and the state that they start from."""
    if len(codes) == 1:
        return [{"piece": numbers[0], "state": EMPTY, "edits": audit}]
    out, at, state = [], 0, EMPTY
    for number, own in zip(numbers, codes):
        end, left = at, len(own)
        while left:
            left -= audit[end] != "I"
            end += 1
        if number == numbers[-1]:
            end = len(audit)
        out.append({"piece": number, "state": state, "edits": audit[at:end]})
        state, _ = rebuilt(state, audit[at:end], iter([(c.lower(), "") for c in own]))
        at = end
    return out


def repaired(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, piece and turns, an array of role and text in order.

    ``diagnosed`` is what ``diagnose`` returned for the same turns. Most conversations are one piece;
    those whose turn numbers span more than one block of ``PIECE`` come in several, by piece.
    """
    edits = diagnosed.select(F.col("conv_id").alias("c"), F.explode("pieces").alias("p")).select("c", F.col("p.piece").alias("p"), "p.state", "p.edits")
    rows = _prepared(turns)
    rows = rows.join(edits, rows["conv_id"].eqNullSafe(edits["c"]) & (rows["piece"] == edits["p"]))
    rows = _sorted(rows.select("conv_id", "piece", "state", "edits", "role", "text", "turn", "text_id"))
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([pa.field("conv_id", _arrow_type(turns.schema["conv_id"].dataType)), pa.field("piece", pa.int64()), pa.field("turns", turn)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made():
            for (conv, piece, state, edits), members in _runs(batches, 4):
                _, kept = rebuilt(state, edits, ((row[4], row[5]) for row in members))
                yield conv, piece, [{"role": role, "text": text} for role, text in kept]

        yield from _batched(made(), schema, 500)

    return rows.mapInArrow(apply, _ddl(turns, "piece long, turns array<struct<role:string,text:string>>"))


def report(turns: DataFrame) -> DataFrame:
    """What ``diagnose`` finds, with repaired_sha256: a digest of the repaired turns as lines of role:text."""
    diagnosed = checkpointed(diagnose(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    pieces = repaired(turns, diagnosed).where(F.size("turns") > 0).select(F.col("conv_id").alias("c"), F.struct("piece", lines.alias("lines")).alias("piece"))
    whole = pieces.groupBy("c").agg(F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list("piece")), lambda p: p["lines"]), "\n"), 256).alias("digest"))
    both = diagnosed.join(whole, diagnosed["conv_id"].eqNullSafe(whole["c"]), "left")
    return both.select(*(c for c in diagnosed.columns if c != "pieces"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def _ddl(turns: DataFrame, rest: str) -> str:
    return f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {rest}"
