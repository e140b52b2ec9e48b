"""How text filters interact: what each removes, alone and after others, counted while the files stream in.

Which filters a text fails depends on the text alone, save for one: a copy fails if a smaller id has the same
text. That can change as files arrive, so the counts are kept up to date by retraction:

* at first every document is counted as a copy;
* each text's smallest id so far gets that taken back, with a credit of +1;
* when a smaller id arrives, the credit is retracted with -1, and the new smallest id gets one.

Credits are the state, keyed by text, and their sum by part and outcome corrects the counters. All files are processed in
micro-batches of those available now. Each batch writes its changes under its own number and looks up
only earlier ones, so a batch that is repeated after a failure replaces what it wrote. A text with any number of
copies is reduced to its smallest id before it is shuffled.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm.repeats import LAST_ID
from parkflow.session import read_or_none, scratch_path

BATCHES = 4
# The text stands for itself as its length and two hashes.
TEXT_KEY = ["size", "hash", "second_hash"]
CLASS = ["part", "mask", "good", "toxic"]
CREDIT_SCHEMA = "size int, hash long, second_hash long, id long, part string, mask int, good boolean, toxic boolean, n long, batch long"
COUNT_SCHEMA = "part string, mask int, good boolean, toxic boolean, n long, batch long"


def text_filters(text: Column) -> dict[str, Column]:
    """The conditions on which a text fails: too few words (A), repetitive (B), capitals (C), markup (D)."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda word: word != "")
    count = F.size(words)
    return {
        "A": count < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * count,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def flagged_ids(labels: DataFrame) -> DataFrame:
    """id, good and toxic for each labelled document with either; of repeated ids, any row counts."""
    flags = labels.select(F.col("doc_id").cast("long").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return flags.where("id is not null and (good or toxic)").groupBy("id").agg(*(F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("good", "toxic")))


def judged(docs: DataFrame, labels: DataFrame, filters) -> DataFrame:
    """Each document's text key, id, part, labels and ``mask``: bit i is set if it fails the i-th filter."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters(text).values())]
    rows = docs.select(
        F.length(text).alias("size"),
        F.xxhash64(text).alias("hash"),
        F.xxhash64(F.lit(1), text).alias("second_hash"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        sum(bits[1:], bits[0]).alias("mask"),
    )
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    return rows.join(labels, "id", "left").select(*TEXT_KEY, "id", "part", "mask", *flags)


def credit_changes(rows: DataFrame, credits: DataFrame) -> DataFrame:
    """Credits to grant to the smallest ids among ``rows`` and to retract from ids that are no longer the smallest.

    ``credits`` holds all earlier changes. Several rows with the same id and text are all the smallest, or none is.
    """
    held = credits.groupBy(*TEXT_KEY, "id", *CLASS).agg(F.sum("n").alias("n")).where("n <> 0")
    now = rows.groupBy(*TEXT_KEY).agg(F.min("id").alias("least"))
    held = held.join(now, TEXT_KEY)
    before = held.groupBy(*TEXT_KEY).agg(F.min("id").alias("before"))
    least = now.join(before, TEXT_KEY, "left").where("before is null or least <= before").select(*TEXT_KEY, F.col("least").alias("id"))
    granted = rows.groupBy(*TEXT_KEY, "id", *CLASS).agg(F.count(F.lit(1)).alias("n")).join(least, [*TEXT_KEY, "id"], "left_semi")
    return granted.unionByName(held.where("least < id").withColumn("n", -F.col("n")).drop("least"))


def count_failures(spark: SparkSession, path: str, labels: DataFrame, filters=text_filters, batches: int = BATCHES) -> DataFrame:
    """How many documents of each part fail which filters: part, mask, good, toxic and n.

    ``path`` is a Parquet file or a folder of them with doc_id, text and source, read in about ``batches`` micro-batches. The highest
    bit of ``mask`` stands for copies.
    """
    stored = spark.read.parquet(path)
    copy = 1 << len(filters(F.lit("")))
    flags = flagged_ids(labels)
    folder = scratch_path(spark, "filter-audit")
    counts, credits = f"{folder}/counts", f"{folder}/credits"

    def apply(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        rows_path = f"{folder}/rows/batch={number}"
        judged(batch, flags, filters).write.mode("overwrite").parquet(rows_path)
        rows = session.read.parquet(rows_path)
        copies = rows.groupBy(*CLASS).agg(F.count(F.lit(1)).alias("n")).withColumn("mask", F.col("mask") + copy)
        copies.coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch={number}")  # a row for each outcome
        earlier = read_or_none(session, credits, CREDIT_SCHEMA)
        if earlier is None:
            earlier = session.createDataFrame([], CREDIT_SCHEMA)
        credit_changes(rows, earlier.where(F.col("batch") < number)).write.mode("overwrite").parquet(f"{credits}/batch={number}")

    files = stored.inputFiles()
    if len(files) == 1 and files[0].endswith(path.rsplit("/", 1)[-1]):
        path = f"{path[:-1]}[{path[-1]}]"  # a stream reads a folder or a pattern, not a file
    source = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", max(1, -(-len(files) // batches))).parquet(path)
    query = source.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    counted = read_or_none(spark, counts, COUNT_SCHEMA)
    if counted is None:
        return spark.createDataFrame([], COUNT_SCHEMA).drop("batch")
    changes = spark.read.schema(CREDIT_SCHEMA).parquet(credits).groupBy(*CLASS).agg(F.sum("n").alias("n"))
    retracted = changes.withColumns({"mask": F.col("mask") + copy, "n": -F.col("n")})
    every = counted.drop("batch").unionByName(changes).unionByName(retracted)
    return every.groupBy(*CLASS).agg(F.sum("n").alias("n")).where("n <> 0")


def orders_of(letters: str) -> list[tuple[str, int, int, int]]:
    """Every order of the filters, step by step: order, step, the filter's bit and the bits of those before it."""
    steps = []
    for order in permutations(letters):
        before = 0
        for step, letter in enumerate(order, start=1):
            bit = 1 << letters.index(letter)
            steps.append(("".join(order), step, bit, before))
            before |= bit
    return steps


def compare_orders(failures: DataFrame, letters: str) -> DataFrame:
    """What each filter does in each part at each step of every order, from the counts of :func:`count_failures`.

    Returns part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost and shapley: the
    documents removed by the step's filter in all orders together. Work per part depends on the number of filters alone.
    """
    labelled = {name: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(name) for name, flag in (("n_good", "good"), ("n_toxic", "toxic"))}
    masks = failures.groupBy("part", "mask").agg(F.sum("n").alias("n"), *labelled.values())
    steps = orders_of(letters)
    places = [F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before")) for bit, before in sorted({step[2:] for step in steps})]
    orders = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, bit int, before int")

    def total(condition: str, value: str = "n") -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.expr(value))), F.lit(0)).cast("long")

    here = "mask & bit <> 0 and mask & before = 0"
    met = masks.withColumn("place", F.explode(F.array(*places))).select("part", "mask", "n", "n_good", "n_toxic", "place.*")
    effects = met.groupBy("part", "bit", "before").agg(
        total("mask & (bit | before) = 0").alias("kept"),
        total(here).alias("removed"),
        total("mask & bit <> 0 and mask & before <> 0").alias("redundant"),
        total("mask = bit").alias("unique_fails"),
        total(here, "n_good").alias("good_lost"),
        total(here, "n_toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in equally many orders.
        total("mask & bit <> 0", f"n * {factorial(len(letters))} div bit_count(mask)").alias("shapley"),
    )
    return effects.join(F.broadcast(orders), ["bit", "before"]).drop("bit", "before")


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, filters=text_filters, batches: int = BATCHES) -> DataFrame:
    """The effects of all orders of the filters, those of ``filters`` and then copies, on the documents at ``path``.

    ``filters`` maps a letter to a condition for a text column. See :func:`count_failures` and :func:`compare_orders`. Null
    texts are empty and copies of each other; documents without a source are the part ''. Null ids come
    after all others. An empty table gives no rows. ``labels`` has doc_id, quality and toxic.
    """
    letters = "".join(filters(F.lit("")))
    return compare_orders(count_failures(spark, path, labels, filters, batches), letters + chr(ord(max(letters)) + 1))
