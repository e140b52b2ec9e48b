"""Document fingerprints that add up: one wide vector per paragraph, summed modulo powers of two.

A text's fingerprint is the sum of its paragraphs' vectors, so the order of paragraphs
does not matter, and a paragraph is inserted or deleted by adding or subtracting
its vector. A paragraph's vector has two parts:

* four 32-bit numbers from hashes of the whole paragraph, which tell unequal texts apart;
* 64 counts, each of the word triples whose hash has a certain bit set. Around their
  expected value these counts are a random projection of the triples, so the angle between two
  fingerprints estimates how many triples the texts share.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.session import materialize

COUNTS = 64
WHOLE = 4
_HALF = (1 << 32) - 1
_NO_ID = -(1 << 63)


def text_vectors(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` and the fingerprint ``vector`` of each text: 68 numbers under 2^32, then the number of triples."""
    paragraphs = texts.select(*keys, F.explode(F.split(text_column, "\n")).alias("paragraph"))
    words = F.split(F.trim("paragraph"), r"[ \t\r]+")
    hashed = paragraphs.select(
        *keys,
        F.xxhash64("paragraph", F.lit(1)).alias("one"),
        F.xxhash64("paragraph", F.lit(2)).alias("two"),
        words.alias("w"),
    )
    triples = F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b"), F.slice("w", 3, F.size("w")).alias("c"))
    each = hashed.select(*keys, "one", "two", F.posexplode(triples).alias("at", "t"))
    lead = F.col("at") == 0
    each = each.select(
        *keys,
        F.xxhash64("t.a", "t.b", "t.c").alias("h"),
        F.when(lead, F.col("one")).otherwise(0).alias("one"),
        F.when(lead, F.col("two")).otherwise(0).alias("two"),
    )
    # Each sum holds two counts, one per half; neither reaches 2^31.
    pair = F.lit((1 << 32) | 1)
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(pair)).alias(f"s{i}") for i in range(COUNTS // 2)]
    wholes = [F.sum(half).alias(f"p{i}") for i, half in enumerate(x for c in ("one", "two") for x in (F.col(c).bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(c, 32)))]
    summed = each.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *wholes, *sums)
    halves = [x for i in range(COUNTS // 2) for x in (F.col(f"s{i}").bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(f"s{i}", 32))]
    return summed.select(*keys, F.array(*(F.col(f"p{i}").bitwiseAND(F.lit(_HALF)) for i in range(WHOLE)), *halves, F.col("n")).alias("vector"))


def add(left: Column, right: Column) -> Column:
    """The fingerprint of the paragraphs of both texts together."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(_HALF)))


def subtract(left: Column, right: Column) -> Column:
    """The fingerprint without the paragraphs of ``right``."""
    return F.zip_with(left, right, lambda a, b: (a - b).bitwiseAND(F.lit(_HALF)))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight per number."""
    return F.array_join(F.transform(vector, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """From 0 (no word triples in common) to 1 (equal), by the angle between the centred counts."""

    def centred(vector: Column) -> Column:
        return F.transform(F.slice(vector, WHOLE + 1, COUNTS), lambda v: v * 2.0 - vector[WHOLE + COUNTS])

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)

    a, b = centred(left), centred(right)
    size = F.sqrt(dot(a, a) * dot(b, b))
    angle = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / size))).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(angle)


def following(keys: DataFrame) -> DataFrame:
    """``key`` and ``next_key``: the next smaller key; after the smallest, the greatest.

    Keys are distinct. They are sorted in ranges, and only each range's greatest key (one row per
    partition) is looked at across ranges.
    """
    ranges = materialize(keys.select("key").repartitionByRange(F.desc("key")).withColumn("part", F.spark_partition_id()))
    inside = ranges.withColumn("next_key", F.lead("key").over(Window.partitionBy("part").orderBy(F.desc("key"))))
    heads = ranges.groupBy("part").agg(F.max("key").alias("head"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = Window.partitionBy(F.lit(0))
    heads = heads.select("part", F.coalesce(F.lead("head").over(order), F.max("head").over(whole)).alias("head"))
    return inside.join(heads, "part").select("key", F.coalesce("next_key", "head").alias("next_key"))


def edited_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every text with an edited form, whose last third (rounded down) is as much of the next document's start.

    The next document is the one with the next smaller id; after the smallest, the greatest. Returns the id, text,
    edited, key, next_key and copies. The id is an integer. A null text is empty; a null id
    comes after all others. Of rows that share an id, the one with the greater text hash comes
    first; rows equal in both are one row here, with their number in ``copies``.
    """
    texts = docs.select(
        F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_NO_ID)).alias("id"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"),
    ).select(F.struct("id", F.xxhash64("text").alias("hash")).alias("key"), "text")
    rows = texts.groupBy("key").agg(F.first("text").alias("text"))
    keys = texts.groupBy("key").agg(F.max(F.length("text")).alias("n"), F.count(F.lit(1)).cast("int").alias("copies"))
    links = materialize(following(keys).join(keys, "key").select("key", "next_key", "copies", F.floor(F.col("n") / 3).cast("int").alias("cut")))
    heads = rows.select(F.col("key").alias("next_key"), "text").join(links, "next_key")
    heads = heads.select("key", "next_key", "copies", "cut", F.expr("left(text, cut)").alias("head"))
    edited = F.concat(F.expr("left(text, length(text) - cut)"), "head").alias("edited")
    original = F.when(F.col("key.id") != _NO_ID, F.col("key.id")).alias(id_column)
    return rows.join(heads, "key").select(original, "text", edited, "key", "next_key", "copies")


def compare_edits(edited: DataFrame, keep: list[str]) -> DataFrame:
    """Fingerprints of the rows of :func:`edited_documents`, one result for each copy.

    Returns the columns named in ``keep``, which must not be texts of any length, as they go with
    every word, then vector, edited_vector, near_edited and near_next, the likeness to the next document.
    """
    keys = ["key", "next_key", "copies", *keep]
    forms = edited.select(*keys, F.posexplode(F.array("text", "edited")).alias("form", "_text"))
    vectors = text_vectors(forms, [*keys, "form"], "_text").groupBy(*keys)
    pairs = vectors.agg(*(F.max(F.when(F.col("form") == i, F.col("vector"))).alias(n) for i, n in enumerate(["vector", "edited_vector"])))
    pairs = materialize(pairs)
    after = pairs.select(F.col("key").alias("next_key"), F.col("vector").alias("next_vector"))
    result = pairs.join(after, "next_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    near_edited = likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited")
    return result.select(*keep, "vector", "edited_vector", near_edited, likeness(F.col("vector"), F.col("next_vector")).alias("near_next"))
