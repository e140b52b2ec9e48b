"""Language identification with one Bloom filter per language, laid side by side.

The filters share their hash functions, and each slot holds a bit for every language, in
words of 64. So two look-ups per word return the languages that contain an n-gram. A text
gets, per language, the share of its n-grams found there, less what the filter's false
positives would give; the largest share decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm import textops
from parkflow.llm.workers import free_names, map_batches

UNKNOWN = "und"
GRAM = 4
SLOT_BITS = 20
FEW_TEXTS = 50  # too few to tell from the counts which n-grams are noise
LEAST_COVERED = 0.9

# Letters keep their (lower-case) bytes, all else becomes a blank.
_FOLD = textops.LOWER.copy()
_FOLD[:0x80][[not chr(b).isalpha() for b in range(0x80)]] = 0x20


@dataclass(frozen=True)
class LanguageFilters:
    """Language names, the slots' bit sets (a row for each 64 languages), and each filter's rate of false positives."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two slot numbers for each n-gram, and the number of n-grams before each text.

    Each text is taken with a blank before and after it; n-grams of blanks alone or with
    two blanks in a row say nothing and are left out.
    """
    padded = np.insert(_FOLD[data], np.repeat(bounds, 2), 0x20)  # two blanks between texts
    padded = np.append(padded, np.full(GRAM, 0x20, np.uint8))
    count = len(padded) - GRAM
    value = np.zeros(count, np.uint32)
    for k in range(GRAM):
        value = (value << np.uint32(8)) | padded[k : k + count]
    blank = padded == 0x20
    double = np.concatenate([[0], np.cumsum(blank[1:] & blank[:-1])])
    good = np.flatnonzero(double[GRAM - 1 : GRAM - 1 + count] == double[:count])
    value = value[good].astype(np.uint64)
    first = textops.mix(value)
    shift = np.uint64(64 - SLOT_BITS)
    before = np.searchsorted(good, bounds + 2 * np.arange(len(bounds)))
    return first >> shift, (first << np.uint64(SLOT_BITS)) >> shift, before


def usual_grams(grams: np.ndarray, n_texts: int, min_count: int) -> np.ndarray:
    """The distinct n-grams that occur at least ``min_count`` times in a sample of ``n_texts`` texts.

    Rarer ones are left out as noise only where the sample is large enough for that: all are kept of a few
    texts, and the count is lowered until the kept ones make up ``LEAST_COVERED`` of the sample.
    """
    found, count = np.unique(grams, return_counts=True)
    least = min_count if n_texts >= FEW_TEXTS else 1
    while least > 1 and count[count >= least].sum() < LEAST_COVERED * count.sum():
        least -= 1
    return found[count >= least]


def sample_texts(rows: DataFrame, counts: dict[str, int], per_language: int) -> DataFrame:
    """At most ``per_language`` distinct texts of each language: those with the smallest hashes.

    ``counts`` holds about how many distinct texts each language has. Twice as many as wanted are drawn by
    their hash, so that only these are shuffled, and copies are dropped before they are counted off.
    """
    sizes = F.broadcast(rows.sparkSession.createDataFrame(pa.table({"lang": [*counts], "n": [*counts.values()]})))
    drawn = rows.withColumn("draw", F.xxhash64("text", F.lit(11))).join(sizes, "lang")
    drawn = drawn.where(F.col("draw") / 2.0**64 + 0.5 <= 2.0 * per_language / F.col("n")).select("lang", "draw", "text").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return drawn.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "text").sortWithinPartitions("lang")


def fit_filters(labelled: DataFrame, per_language: int = 500, min_count: int = 3, text_column: str = "text", language_column: str = "lang") -> LanguageFilters:
    """Filters of the n-grams that are usual in a language's sample (see :func:`usual_grams`).

    The sample holds at most ``per_language`` distinct texts of each language, taken by a hash of the
    text, and is fetched language by language, so it doesn't grow with the table. Rows without text or language are left out. The filters take 8 MB
    for each 64 languages.
    """
    rows = labelled.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    languages = sorted(counts)
    slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    sample = sample_texts(rows, counts, per_language).toLocalIterator() if languages else []
    for language, group in groupby(sample, lambda r: r["lang"]):
        number = languages.index(language)
        texts = pa.array([r["text"] for r in group], pa.string())
        found = [np.zeros(0, np.uint64)]
        for _, _, data, bounds in textops.chunks(texts):
            one, two, _ = _grams(data, bounds)
            found.append((one << np.uint64(SLOT_BITS)) | two)
        grams = usual_grams(np.concatenate(found), len(texts), min_count)
        for slot in (grams >> np.uint64(SLOT_BITS), grams & np.uint64((1 << SLOT_BITS) - 1)):
            slots[number // 64, slot] |= np.uint64(1 << number % 64)
    filled = np.array([((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, slots, filled**2)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, filters: LanguageFilters, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the text alone.

    The score is the corrected share of the text's n-grams that the language contains. A
    text that is null or has no letter gets ``und`` and 0, as do all texts if nothing was
    learned. Equal shares go to the first language by name. Repeated rows are judged alike, an empty table gives no rows,
    and a text of many megabytes is judged whole by one task. All columns of ``docs`` are kept as they are; if one is
    called lang_pred or score, the new column gets an underscore in front.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    names = [f.name for f in docs.schema.fields]
    added = free_names(docs, "lang_pred", "score")
    letters, text_copy = free_names(docs, "letters", "judged_text")
    plain = docs.withColumn(letters, has_letter(F.col(f"`{text_column}`"))).withColumn(text_copy, F.col(f"`{text_column}`"))

    def judge(batches):
        model = shared.value
        size = max(1, len(model.languages))
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, last, data, bounds in textops.chunks(batch.column(batch.num_columns - 1)):
                one, two, before = _grams(data, bounds)
                total = np.maximum(np.diff(before), 1)
                shares = np.zeros((size, last - first))
                for i in range(len(model.languages)):
                    if i % 64 == 0:
                        found = model.slots[i // 64, one] & model.slots[i // 64, two]
                    hits = np.concatenate([[0], np.cumsum((found >> np.uint64(i % 64)) & np.uint64(1))]).astype(np.int64)
                    share = np.diff(hits[before]) / total
                    shares[i] = (share - model.false_rate[i]) / (1 - model.false_rate[i])
                best[first:last], score[first:last] = shares.argmax(0), np.clip(shares.max(0), 0, 1)
            known = batch.column(batch.num_columns - 2).to_numpy(zero_copy_only=False) & bool(model.languages)
            language = np.where(known, np.array(model.languages or [UNKNOWN], object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(language, pa.string()), pa.array(np.where(known, score, 0.0))],
                [*batch.schema.names[:-2], *added],
            )

    fields = docs.select(*(f"`{n}`" for n in names)).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"`{added[0]}` string", f"`{added[1]}` double"])
    return map_batches(plain, judge, schema)
