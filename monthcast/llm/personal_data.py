"""Finding and removing personal data, by what discloses it.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Other words of the same text
can give the same person away: a name that occurs only in texts with one address is as good as the address.
Who knows a term still lacks some information to tell the entity: minus the logarithm of how likely a text
with the term holds the entity, estimated from all texts of the corpus, copies counted once. Terms that
leave at most one bit are generalised and those that leave next to nothing are removed, wherever they stand
in a text that holds the entity. The estimate doesn't depend on how many other texts there are.

Every word is judged, however short and however written. One text is enough to tell only for a word written
like a name in it: with a capital inside a sentence. Any other has to come with the entity in several texts, so
what is merely rare stays.

Runs on SQL functions only. The patterns use possessive quantifiers and start only where a run of
characters does, so that a long run costs time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.spans import located
from monthcast.session import checkpointed

#: In the order in which findings with the same start are listed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be worth running.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = r"[\p{L}\p{N}]++"

#: A word with a capital that doesn't begin a sentence.
NAME = r"(?<=[\p{Ll}\p{N},;:)]\x20)\p{Lu}[\p{L}\p{N}]++"

#: Bits that a term leaves open, at most, to be generalised or removed.
GENERALISE, REMOVE = 1.0, 0.3
#: Largest table sent to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000

FINDING = "struct<start:long,order:int,end:long,kind:string,value:string>"


def _luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _patterned(docs: DataFrame) -> DataFrame:
    """Adds findings: everything the patterns match, by start and then in the patterns' order."""
    matches = {kind: F.when(F.contains("text", F.lit(NEEDS[kind])), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(F.array().cast("array<string>")) for kind, p in PATTERNS.items()}
    found = docs.select("*", *(m.alias(kind) for kind, m in matches.items()))

    def kept(kind: str, order: int) -> Column:
        some = F.exists(kind, lambda value: _holds(kind, value))
        spans = F.filter(located(F.col("text"), PATTERNS[kind], F.col(kind)), lambda s: _holds(kind, s["value"]))
        listed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))
        return F.when(some, listed).otherwise(F.array().cast(f"array<{FINDING}>"))

    each = found.select(*docs.columns, *(kept(kind, order).alias(kind) for order, kind in enumerate(PATTERNS)))
    return each.select(*docs.columns, F.sort_array(F.concat(*PATTERNS)).alias("findings"))


def _terms(text: str, pattern: str = TERM) -> Column:
    """Hashes of a text's distinct terms, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda word: F.xxhash64(F.lower(word))))


def _sent(table: DataFrame) -> DataFrame:
    """The table, materialised, and marked for broadcasting if it is small enough."""
    table = checkpointed(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _open(n_both: Column) -> Column:
    """The bits that a term leaves open about an entity, from the numbers of texts with both and with the term.

    It is estimated as if one more text had the term without the entity, so a few texts prove less than many.
    """
    return F.log2((F.col("n_term") + 1) / n_both)


def revealing_terms(held: DataFrame, by_term: DataFrame) -> DataFrame:
    """key, term, left: the terms of each text that reveal one of its entities, and the bits they leave open.

    ``held`` has key, entities, terms and names (arrays of hashes) of every different text with an entity;
    ``by_term`` has term and n_term of all terms that occur in several texts of the corpus.
    """
    entities = held.select("key", F.explode("entities").alias("entity"))
    several = _sent(entities.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") > 1))
    # An entity that only one text has is revealed by the names that only this text has; they needn't be paired.
    names = held.select("key", F.explode("names").alias("term")).join(by_term, "term", "left").withColumn("n_term", F.coalesce("n_term", F.lit(1)))
    single = names.where(_open(F.lit(1)) <= GENERALISE).select("key", "term", _open(F.lit(1)).alias("left"))

    # Of the others, a term can only reveal an entity that is frequent enough, so few pairs are built.
    often = entities.join(several, "entity")
    most = often.groupBy("key").agg(F.max("n_entity").alias("most"))
    terms = held.select("key", F.explode("terms").alias("term"))
    able = terms.join(most, "key").join(by_term, "term").where(_open(F.least("most", "n_term")) <= GENERALISE).select("key", "term", "n_term")
    pairs = checkpointed(able.join(often, "key").where(_open(F.least("n_entity", "n_term")) <= GENERALISE))
    counted = pairs.groupBy("entity", "term", "n_term").agg(F.count("*").alias("n_both")).select("entity", "term", _open(F.col("n_both")).alias("left"))
    shared = pairs.join(_sent(counted.where(F.col("left") <= GENERALISE)), ["entity", "term"]).select("key", "term", "left")
    return single.unionByName(shared).groupBy("key", "term").agg(F.min("left").alias("left"))


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and findings for every row: start, end (exclusive, in code points), kind and value.

    Kinds are those of PATTERNS, and generalise and remove for terms that reveal an entity of the same
    text. Null texts have none; repeated rows and null ids are kept; other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    some = F.size("findings") > 0
    marked = checkpointed(_patterned(docs).select("doc_id", "key", "findings", F.when(some, F.col("text")).alias("text")))

    copies = marked.groupBy("key").agg(F.count("*").alias("copies"))
    weighed = docs.join(_sent(copies.where(F.col("copies") > 1)), "key", "left").select(_terms("text").alias("terms"), (1 / F.coalesce("copies", F.lit(1))).alias("weight"))
    by_term = weighed.select("weight", F.explode("terms").alias("term")).groupBy("term").agg(F.round(F.sum("weight")).cast("long").alias("n_term"))
    entities = F.array_distinct(F.transform("findings", lambda f: F.xxhash64(f["kind"], F.lower(f["value"]))))
    held = checkpointed(marked.where(some).select("key", entities.alias("entities"), _terms("text").alias("terms"), _terms("text", NAME).alias("names")).dropDuplicates(["key"]))
    revealing = checkpointed(revealing_terms(held, _sent(by_term.where(F.col("n_term") > 1))))

    small = revealing.count() <= BROADCAST_ROWS
    by_text = revealing.groupBy("key").agg(F.collect_list("term").alias("terms"), F.collect_list("left").alias("left"))
    known = marked.join(F.broadcast(by_text) if small else by_text, "key", "left").withColumn("words", F.when(F.col("terms").isNotNull(), F.regexp_extract_all("text", F.lit(TERM), F.lit(0))))
    words = F.transform(located(F.col("text"), TERM, F.col("words")), lambda w: F.struct(w.alias("w"), F.array_position("terms", F.xxhash64(F.lower(w["value"]))).cast("int").alias("at")))
    words = F.filter(words, lambda w: (w["at"] > 0) & ~F.exists("findings", lambda f: (f["start"] < w["w"]["end"]) & (f["end"] > w["w"]["start"])))
    kind = lambda at: F.when(F.get("left", at - 1) <= REMOVE, "remove").otherwise("generalise")
    added = F.transform(words, lambda w: F.struct(w["w"]["start"].alias("start"), F.lit(len(PATTERNS)).alias("order"), w["w"]["end"].alias("end"), kind(w["at"]).alias("kind"), F.lower(w["w"]["value"]).alias("value")))
    every = F.when(F.col("terms").isNull(), F.col("findings")).otherwise(F.sort_array(F.concat("findings", added)))
    return known.select("doc_id", F.transform(every, lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind"), f["value"].alias("value"))).alias("findings"))
