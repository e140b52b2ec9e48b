"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder that holds the
tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm import jaccard, language, lines, packing, substrings
from parkflow.llm.workers import free_names, read_file
from parkflow.session import scratch_path

MIN_LANGUAGE_SCORE = 0.5


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought up to date with the text."""
    return docs.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else f"`{c}`" for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents have.

    A text is rejected if it has no letters, or if under half of its n-grams occur in any language.
    """
    judged = language.identify_language(docs, language.fit_filters(docs))
    language_column, score = judged.columns[len(docs.columns) :]
    known = (F.col(f"`{language_column}`") != language.UNKNOWN) & (F.col(f"`{score}`") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select(*(f"`{c}`" for c in docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that are common within their source."""
    return _with_text(lines.drop_boilerplate_lines(docs), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Documents without words resemble nothing and all stay. Ids may be null or repeated.
    """
    linked = jaccard.link_similar(docs)
    last = F.lit((1 << 63) - 1)
    first = F.min(F.struct(F.coalesce("doc_id", last).alias("id"), F.col("node").alias("hash"))).alias("first")
    kept = linked.where("n_shingles > 0").groupBy("root").agg(first).select("first.id", "first.hash", F.lit(True).alias("kept"))
    text = F.coalesce("text", F.lit(""))
    wordless = ~text.rlike(r"[^ \t-\r]")
    # The row travels as one column, so that its names clash with none of those here.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    marked = docs.select(F.coalesce("doc_id", last).alias("id"), F.xxhash64(text).alias("hash"), wordless.alias("wordless"), row).join(kept, ["id", "hash"], "left")
    # Rows alike in id and text are copies too; rows without words get a number each, so that all stay.
    stay = marked.where(F.coalesce("kept", F.lit(False)) | F.col("wordless")).withColumn("alone", F.when(F.col("wordless"), F.monotonically_increasing_id()))
    return stay.dropDuplicates(["id", "hash", "alone"]).select(*(F.col(f"row.`{c}`") for c in docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that a document with a smaller id has."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = substrings.drop_repeated_passages(docs, layout=True, carry=others)
    return _with_text(cut.toDF("doc_id", *free_names(docs, "n_words", "n_removed"), "text", *others), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token pieces, placed in sequences of 4096 tokens."""
    return packing.pack_documents(docs, read_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents; each result is written to shared storage and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
