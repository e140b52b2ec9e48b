"""Removing boilerplate lines, judged by how common they are within their site.

For each host, the share of its pages that contain a line is compared with a limit. Copies of
a page count once, or a page copied often would be boilerplate from end to end. A page
has only so many lines, so a host has at most (lines per page / limit) boilerplate lines,
however many pages it has: the list that is joined to its pages stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.workers import free_names

SPREAD = 32  # parts that the pages of each host are dealt over, as one host may have most of them


def drop_boilerplate_lines(
    docs: DataFrame,
    max_share: float = 0.05,
    min_pages: int = 5,
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` with their boilerplate lines taken out of the text.

    A line goes if more than ``max_share`` of its host's pages contain it, and at least
    ``min_pages`` do; rows of a host with equal texts are one page. Lines of white space alone stay,
    as they part paragraphs. Rows without a host are one host together. Null texts stay null and count as a page. Repeated rows
    all stay, an empty table gives none, and a text of many megabytes is handled whole by one task. Adds ``n_lines`` and
    ``n_removed_lines``; all other columns are left as they are, and if one has the name of a new column, the
    new one gets an underscore in front.
    """
    host = F.coalesce(F.col(f"`{host_column}`").cast("string"), F.lit(""))
    text = F.col(f"`{text_column}`")
    filled = F.filter(F.array_distinct(F.split(text, "\n")), lambda line: F.trim(line) != "")
    # Hashes stand for texts and lines, so that no text is shuffled.
    pages = docs.select(host.alias("host"), F.xxhash64(text).alias("page"), F.transform(filled, lambda line: F.xxhash64(line)).alias("lines")).distinct()
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("with_line"))
    common = seen.where(F.col("with_line") >= min_pages).join(totals, "host").where(F.col("with_line") > max_share * F.col("pages"))
    common = common.groupBy("host").agg(F.collect_list("line").alias("common"))
    spread = common.select("host", "common", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    spread = spread.select(F.struct("host", "part").alias("key"), "common")

    part = F.coalesce(F.pmod(F.xxhash64(text), F.lit(SPREAD)).cast("int"), F.lit(0))
    # The row travels as one column, so that its names clash with none of those here.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(F.struct(host.alias("host"), part.alias("part")).alias("key"), text.alias("text"), row.alias("row"))
    joined = keyed.join(spread, "key", "left").withColumn("lines", F.split("text", "\n"))
    stay = F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))
    cut = joined.withColumn("kept", F.when(F.col("common").isNull(), F.col("lines")).otherwise(stay))
    counted = cut.withColumn("n_lines", F.coalesce(F.size("lines"), F.lit(0))).withColumn("n_removed", F.col("n_lines") - F.coalesce(F.size("kept"), F.lit(0)))
    changed = F.when(F.col("n_removed") > 0, F.array_join("kept", "\n")).otherwise(F.col("text"))
    before = [changed.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns]
    return counted.select(*before, *(F.col(c).alias(name) for c, name in zip(("n_lines", "n_removed"), free_names(docs, "n_lines", "n_removed_lines"))))
