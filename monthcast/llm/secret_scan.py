"""Scanning for secrets with an incremental ledger of content-addressed blobs.

Every version of every file is addressed by the SHA-256 of its text. The ledger remembers which
rules, at which version, have been run on which blob, and what they found. A scan runs only the
pairs of blob and rule version that the ledger lacks, each blob once however many paths hold it,
and joins the findings back to all paths.

The ledger is a folder of Parquet commits, one for each scan, with a row per scanned blob. A commit
counts once Spark has marked it complete, so a scan that dies leaves nothing half done.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.text import slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and which matches count. A new pattern needs a new version."""

    kind: str
    version: int
    pattern: re.Pattern
    holds: Callable[[re.Match], bool] = bool

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


#: To the matching END line; without one, to the end of the headers and base64 lines. Line breaks may be escaped.
_PRIVATE_KEY = re.compile(
    r"""-----BEGIN\x20((?:[A-Z]+\x20)?)PRIVATE\x20KEY-----
    (?: (?:(?!-----)[\s\S])*+ -----END\x20\1PRIVATE\x20KEY-----
      | (?: (?:\s|\\[rn])*+ (?:Proc-Type|DEK-Info): [^\r\n\\]*+ )*+
        (?: (?:\s|\\[rn])++ [A-Za-z0-9+/=]{16,}+ | [\t\x20]*+ (?:\r?\n|(?:\\r)?\\n) [\t\x20]*+ [A-Za-z0-9+/=]++ (?=[\t\x20]*+(?:[\r\n]|\\[rn]|\Z)) )*+
    )""",
    re.X,
)

#: In the order in which findings with the same start are listed.
RULES = (
    Rule(
        "assign",
        1,
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        lambda m: len(m[2]) >= 8,
    ),
    Rule("access", 1, re.compile(r"AKIA[A-Z0-9]{12,}")),
    Rule("hex", 1, re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")),
    Rule("private_key", 2, _PRIVATE_KEY),
)

_FOUND = "array<struct<rule:string,kind:string,start:long,end:long>>"


def find(text: str, rules: tuple[Rule, ...] = RULES) -> list[dict]:
    """Matches of the rules, by start and then in the rules' order; offsets count code points."""
    found = [(m.start(), order, m.end(), rule) for order, rule in enumerate(rules) for m in rule.pattern.finditer(text) if rule.holds(m)]
    return [{"rule": rule.key, "kind": rule.kind, "start": start, "end": end} for start, _, end, rule in sorted(found, key=lambda x: x[:2])]


def blob_address(text: str) -> Column:
    """The SHA-256 of a text's UTF-8 bytes; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """blob, rules run on it, findings: a row per blob and scan; empty before the first scan."""
    schema = f"blob string, rules array<string>, findings {_FOUND}"
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path: str = "path", text: str = "text") -> DataFrame:
    """Scan what the ledger lacks, record it, and return the findings of every version.

    ``versions`` has a row per version of a path; ``ledger`` is a folder on shared storage. Returns
    path, blob and findings (an array, empty if clean), a row for each row of ``versions``. Null
    texts count as empty; null and repeated paths are kept; other columns are ignored.
    """
    spark = versions.sparkSession
    keys = [rule.key for rule in rules]
    wanted = F.array(*map(F.lit, keys))
    addressed = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("blob", blob_address("text"))

    done = _ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).where(F.col("rule").isin(keys))
    done = done.groupBy("blob").agg(F.collect_set("rule").alias("done"))
    holders = addressed.groupBy("blob").agg(F.min("path").alias("holder"))
    unseen = (
        holders.join(done, "blob", "left")
        .select(F.col("blob").alias("unseen"), "holder", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_key = {rule.key: rule for rule in rules}
        kind = pa.list_(pa.struct([("rule", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            found = [find(value, tuple(by_key[k] for k in due)) for value, due in zip(batch.column("text").to_pylist(), batch.column("rules").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(found, kind)], names=["blob", "rules", "findings"])

    due = addressed.join(unseen, addressed["path"].eqNullSafe(unseen["holder"]) & (addressed["blob"] == unseen["unseen"]))
    scanned = due.select("blob", "rules", "text").mapInArrow(run, f"blob string, rules array<string>, findings {_FOUND}")
    scanned.write.parquet(f"{ledger.rstrip('/')}/{uuid.uuid4().hex}")

    order = F.array(*map(F.lit, [rule.kind for rule in rules]))
    finding = F.explode("findings").alias("f")
    known = _ledger(spark, ledger).select("blob", finding).where(F.col("f.rule").isin(keys)).distinct()
    known = known.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(F.col("f.start"), F.array_position(order, F.col("f.kind")).alias("order"), F.col("f.end"), F.col("f.kind")))).alias("found"))
    findings = F.transform("found", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return addressed.select("path", "blob").join(known, "blob", "left").select("path", "blob", F.coalesce(findings, F.array().cast("array<struct<kind:string,start:long,end:long>>")).alias("findings"))
