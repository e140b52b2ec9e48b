"""Taking a table of queries, such as benchmark items, through the corpus in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 1 << 23


def item_blocks(items: DataFrame, id_column: str, text_column: str, limit: int = BLOCK_CHARS) -> Iterator[tuple[list[str | None], list[str]]]:
    """The ids, as strings, and texts of all items, as many at once as have ``limit`` characters together.

    A block is small enough to be sent to every task. An item is never cut, so one that is longer makes a
    block of its own. Null texts are empty.
    """
    rows = items.select(F.col(f"`{id_column}`").cast("string").alias("id"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    ids, texts, size = [], [], 0
    for row in rows.toLocalIterator():
        if texts and size + len(row["text"]) > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"])
    if texts:
        yield ids, texts
