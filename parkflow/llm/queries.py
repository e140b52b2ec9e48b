"""The corpus jobs: each applies one operator to its whole table.

Every job takes the session and the folder that holds the tables. Tokenizer files are read
from ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.llm import decontamination, filter_audit, fingerprints, jaccard, language, lines, merge_pieces, packing, ranking, substrings, suffixes, topk, urls
from parkflow.llm.workers import read_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> bytes:
    return read_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces, placed in as few sequences of 4096 tokens as possible."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir), capacity=4096, end_id=1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding with all others."""
    return topk.highest_products(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10, scale=1024)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or by links."""
    return jaccard.link_similar(_table(spark, folder, "documents"), percent=75).drop("node", "root")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of 50 words that an earlier document has are removed."""
    cut = substrings.drop_repeated_passages(_table(spark, folder, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when strings of 400 bytes that occur more than once are removed."""
    cut = suffixes.drop_repeated_strings(_table(spark, folder, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a cut may fall inside a character
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), text.alias("text")
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that over a twentieth of their source's pages contain."""
    kept = lines.drop_boilerplate_lines(_table(spark, folder, "documents"), max_share=0.05)
    return kept.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def learned_languages(docs: DataFrame) -> tuple[language.LanguageFilters, DataFrame]:
    """Filters learned from three quarters of the rows, by a hash of the id, and a flag for the other quarter."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    return language.fit_filters(docs.where(~held_out)), docs.withColumn("held_out", held_out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    filters, flagged = learned_languages(_table(spark, folder, "documents"))
    return language.identify_language(flagged.select("doc_id", "held_out", "text"), filters).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited forms of them, with their likeness."""
    edited = fingerprints.edited_documents(_table(spark, folder, "documents"))
    digests = edited.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
    return fingerprints.compare_edits(digests, ["doc_id", "n_chars", "edited_sha256"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("vector")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_vector")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = merge_pieces.encode_and_decode(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


# Which hosts and paths are accepted or rejected outright.
URL_RULES = [
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its characters."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that score highest for each benchmark item as a query."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and in which items'."""
    marked = decontamination.mark_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order, and what each costs in labelled documents."""
    return filter_audit.audit_filters(spark, f"{folder}/documents.parquet", _table(spark, folder, "labels"))
