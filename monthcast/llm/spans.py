"""Positions of pattern matches in texts, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items folded into one array before blocks are joined: appending copies an array, so blocks keep long ones cheap.
BLOCK = 512


def running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """An output for every item, where each step also gets and passes on a running position.

    ``step(at, item)`` returns the next position (a long, from 0) and the item's output, of SQL type ``kind``.
    """

    def fold(values: Column, at: Column) -> Column:
        def one(state: Column, item: Column) -> Column:
            after, output = step(state["at"], item)
            return F.struct(after.cast("long").alias("at"), F.concat(state["out"], F.array(output.cast(kind))).alias("out"))

        return F.aggregate(values, F.struct(at.alias("at"), F.array().cast(f"array<{kind}>").alias("out")), one)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))
    nested = F.aggregate(
        blocks,
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out")),
        lambda state, values: F.transform(
            F.array(fold(values, state["at"])), lambda done: F.struct(done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out"))
        )[0],
    )
    return F.when(F.size(items) > 0, F.flatten(nested["out"])).otherwise(F.array().cast(f"array<{kind}>"))


SPAN = "struct<start:long,end:long,value:string>"


def located(text: Column, pattern: str, matches: Column) -> Column:
    """start, end (exclusive, in code points) and value of every match; ``matches`` are all the pattern's matches in ``text``."""
    pairs = F.when(F.size(matches) > 0, F.zip_with(matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))).otherwise(
        F.array().cast("array<struct<value:string,gap:int>>")
    )
    step = lambda at, x: (at + x["gap"] + F.length(x["value"]), F.struct((at + x["gap"]).alias("start"), (at + x["gap"] + F.length(x["value"])).alias("end"), x["value"].alias("value")))
    return F.transform(F.array(pairs), lambda once: running(once, step, SPAN))[0]  # or every block would split the text again


def sanitised(text: Column, findings: Column) -> Column:
    """The text with each finding replaced by its kind in brackets, or nothing where its kind is remove.

    Of findings that overlap, the first stands for all.
    """
    pieces = running(
        findings,
        lambda at, f: (F.greatest(at, f["end"]), F.when(f["start"] >= at, F.concat(F.substring(text, (at + 1).cast("int"), (f["start"] - at).cast("int")), F.when(f["kind"] == "remove", "").otherwise(F.concat(F.lit("["), f["kind"], F.lit("]"))))).otherwise("")),
        "string",
    )
    rest = F.greatest(F.lit(0).cast("long"), F.coalesce(F.array_max(F.transform(findings, lambda f: f["end"])), F.lit(0).cast("long")))
    return F.concat(F.array_join(pieces, ""), F.substring(text, (rest + 1).cast("int"), F.length(text)))
