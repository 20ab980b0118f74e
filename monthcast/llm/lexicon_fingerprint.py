"""Document fingerprints over a band of the lexicon (I-Match), on SQL functions only.

Very common terms say nothing about a document and very rare ones change with every typo, so only terms
whose inverse document frequency lies in a band count. A document's distinct terms of the band are hashed
as a set, once for each of several random subsets of the lexicon: exclusive or joins the terms' hashes, so
their order doesn't matter and Spark needs no more than a fixed-width aggregation. The subsets have different sizes: a
small one still matches when much of a text has changed, and a large one notices small changes. The share
of subsets on which two documents agree is how alike they are.

A group of near copies counts as one document, or its terms would seem common and leave the lexicon.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.components import connected_components
from monthcast.session import checkpointed

#: Bounds of a term's inverse document frequency, the logarithm of documents over documents with the term.
LEAST_IDF, MOST_IDF = math.log(20), math.log(2000)
SUBSETS = 60
#: A subset has one term of the lexicon in 4, 8, ... or 2048, in turn, for texts of all lengths.
RATES = tuple(2**k for k in range(2, 12))
#: Largest lexicon sent to every task; a larger one is joined by shuffling. The upper bound of the band keeps
#: it below a document's mean number of distinct terms times exp(MOST_IDF), whatever the size of the corpus.
BROADCAST_TERMS = 2_000_000
#: Near copies agree on the SKETCH smallest hashes of their terms, for one of SKETCHES hash functions.
SKETCHES, SKETCH = 6, 8


def _terms(text: str) -> Column:
    """The distinct words of a text, lower-case, cut at all ASCII characters but letters and digits; the empty word is always one."""
    return F.array_distinct(F.concat(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.array(F.lit(""))))


def _subsets(term: str) -> Column:
    """A bit for each subset that has the term."""
    bits = F.lit(0).cast("long")
    for i in range(SUBSETS):
        bits = bits.bitwiseOR(F.when(F.xxhash64(term, F.lit(i)).bitwiseAND(F.lit(RATES[i % len(RATES)] - 1)) == 0, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """key (a text's hash) and alike: the number of rows in its group of near copies, for groups of several rows."""
    words = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("key"), _terms(text).alias("words"))
    sketch = lambda i: F.xxhash64(F.lit(i), F.slice(F.sort_array(F.transform("words", lambda w: F.xxhash64(w, F.lit(i)))), 1, SKETCH))
    sketched = words.select("key", F.array(*map(sketch, range(SKETCHES))).alias("sketches"))
    rows = checkpointed(sketched.groupBy("key", "sketches").agg(F.count("*").alias("n")))
    each = rows.select("key", F.explode("sketches").alias("sketch"))
    met = each.groupBy("sketch").agg(F.min("key").alias("least"), F.max("key").alias("most")).where(F.col("least") < F.col("most"))
    roots = connected_components(each.join(met, "sketch"), "key", "least").withColumnRenamed("node", "key")
    grouped = rows.join(roots, "key", "left").select("key", "n", F.coalesce("root", "key").alias("root"))
    sizes = grouped.groupBy("root").agg(F.sum("n").alias("alike")).where(F.col("alike") > 1)
    return checkpointed(grouped.join(sizes, "root").select("key", "alike"))


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_IDF, most: float = MOST_IDF) -> DataFrame:
    """term (a 64-bit hash) and subsets (a bit for each one that has it) of all terms in the band.

    Counts all of ``docs``, each group of near copies as one. The empty word belongs to no subset, but is there so that every text meets
    the lexicon. Null texts have no terms.
    """
    copies = near_copies(docs, text)
    small = copies.count() <= BROADCAST_TERMS
    n = docs.count() - (copies.agg(F.sum(1 - 1 / F.col("alike"))).first()[0] or 0)
    texts = docs.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).withColumn("key", F.xxhash64("_text"))
    weighed = texts.join(F.broadcast(copies) if small else copies, "key", "left").select((1 / F.coalesce("alike", F.lit(1))).alias("weight"), F.explode(_terms("_text")).alias("word"))
    counts = weighed.select("weight", F.xxhash64("word").alias("term")).groupBy("term").agg(F.round(F.sum("weight"), 6).alias("n"))
    band = counts.where(F.log(F.lit(float(max(n, 1))) / F.col("n")).between(least, most)).select("term")
    empty = docs.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"), F.lit(0).cast("long").alias("subsets"))
    return checkpointed(band.where(F.col("term") != F.xxhash64(F.lit(""))).select("term", _subsets("term").alias("subsets")).unionByName(empty))


def fingerprints(texts: DataFrame, known: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The ``keys`` columns and fingerprint: a hash for each lexicon subset, null where the text has none of its terms.

    For a text without any term of the lexicon's subsets, the same subsets of its own distinct words are
    hashed; if they have none either, it gets a single hash of all its words. Rows that
    agree in all keys and their text give one row; null texts are empty. If ``texts`` is already partitioned
    by one of the keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.coalesce(F.col(text), F.lit("")).alias("_text")).select(*keys, _terms("_text").alias("_words"))
    words = words.select(*keys, "_words", F.xxhash64(F.sort_array("_words")).alias("_whole"))  # apart from explode, or it is hashed for every word
    every = words.select(*keys, "_whole", F.explode("_words").alias("_word")).select(*keys, "_whole", F.xxhash64("_word").alias("term"))
    small = known.count() <= BROADCAST_TERMS
    met = every.join(F.broadcast(known) if small else known, "term", "left")
    # The lower half of a hash is for terms of the lexicon; others have only the upper half.
    part = F.when(F.col("subsets").isNull(), F.col("term").bitwiseAND(F.lit(-1 << 32))).otherwise(F.col("term"))
    met = met.select(*keys, "_whole", "subsets", part.alias("_part"), F.coalesce("subsets", _subsets("term")).alias("_any"))
    has = lambda bits, i: F.getbit(bits, F.lit(i)) == 1
    sets = met.groupBy(*keys, "_whole").agg(F.coalesce(F.bit_or("subsets"), F.lit(0)).alias("subsets"), F.bit_or("_any").alias("_any"), *(F.bit_xor(F.when(has("_any", i), F.col("_part"))).alias(f"_{i}") for i in range(SUBSETS)))
    banded = F.array(*(F.when(has("subsets", i), F.col(f"_{i}").bitwiseAND(F.lit(0xFFFFFFFF))) for i in range(SUBSETS)))
    others = F.array(*(F.when(has("_any", i), F.shiftrightunsigned(f"_{i}", 32)) for i in range(SUBSETS)))
    hashes = sets.select(*keys, "_whole", F.when(F.col("subsets") != 0, banded).otherwise(others).alias("fingerprint"))
    some = F.exists("fingerprint", lambda h: h.isNotNull())
    return hashes.select(*keys, F.when(some, F.col("fingerprint")).otherwise(F.array("_whole")).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Of the subsets that either document has terms of, the share on which both agree."""
    pairs = F.filter(F.arrays_zip(one.alias("a"), other.alias("b")), lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    return F.when(F.size(one) == F.size(other), F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / F.size(pairs)).otherwise(0.0)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: hexadecimal hashes joined by dots, empty where the document has no terms."""
    return F.array_join(F.transform(fingerprint, lambda h: F.coalesce(F.lower(F.hex(h)), F.lit(""))), ".")


def with_next(docs: DataFrame) -> DataFrame:
    """range, doc_id, extra, text and next_text: that of the next smaller id, and of the largest after the smallest.

    Documents of a range of ids stand together. A range also gets the document that follows its last, marked extra, so that the next text is
    always in the same partition and texts are shuffled once.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({*docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n)}) if n > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    placed = docs.select(place.alias("range"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))

    tops = placed.groupBy("range").agg(F.max("doc_id").alias("top"))
    below = F.lag("top").over(Window.partitionBy(F.lit(0)).orderBy("range"))  # a row per range
    highest = F.max("top").over(Window.partitionBy(F.lit(0)))
    follows = checkpointed(tops.select(F.col("range").alias("above"), F.coalesce(below, highest).alias("follower")))
    extra = placed.join(F.broadcast(follows), F.col("doc_id") == F.col("follower")).select(F.col("above").alias("range"), "doc_id", F.lit(True).alias("extra"), "text")
    both = placed.select("range", "doc_id", F.lit(False).alias("extra"), "text").unionByName(extra)
    return both.repartitionByRange(n, "range").withColumn("next_text", F.lead("text").over(_order()))


def _order():
    return Window.partitionBy("range").orderBy("extra", F.desc("doc_id"))


def compare_versions(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Fingerprints of each document and of another version of it, and how alike they and the next document are.

    ``rows`` is what ``with_next`` gives, with the other version's text as ``edited``. Returns doc_id,
    n_chars (code points of the text), edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (0 to 1).
    """
    digest = F.when(F.col("version") == 1, F.sha2("text", 256))
    versions = rows.select("range", "doc_id", "extra", F.length("text").cast("long").alias("n_chars"), F.posexplode(F.array("text", "edited")).alias("version", "text")).withColumn("edited_sha256", digest)
    prints = fingerprints(versions, known, ["range", "doc_id", "extra", "n_chars", "version", "edited_sha256"])

    of = lambda version, column: F.max(F.when(F.col("version") == version, F.col(column)))
    each = prints.groupBy("range", "doc_id", "extra", "n_chars").agg(of(1, "edited_sha256").alias("edited_sha256"), of(0, "fingerprint").alias("own"), of(1, "fingerprint").alias("edited"))
    each = each.withColumn("next", F.lead("own").over(_order())).where(~F.col("extra"))
    return each.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own")).alias("fingerprint"),
        written(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
