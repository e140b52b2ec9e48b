"""Finding benchmark passages in documents: a set join that looks documents up by the rarest shingle of each window.

1. An item is cut into windows of words, and a window into shingles. How often each shingle occurs in the
   documents is counted over all of them.
2. A document can only hold a window if it holds all of its shingles, the rarest too. So that one is all
   of the window's prefix that has to be joined with the documents.
3. Where it occurs, its place in the window says where the window would begin. If it would fit into the
   document there, all its words are compared.

The items go to the documents in blocks of bounded size, so no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm import textops
from parkflow.llm.items import BLOCK_CHARS, item_blocks
from parkflow.llm.workers import map_batches
from parkflow.session import materialize

SHINGLE = 3
FILTER_BITS = 20


@dataclass(frozen=True)
class Windows:
    """Windows of one length: the words of all items, where each window begins, its item, and its shingles' hashes by row."""

    length: int
    words: np.ndarray
    start: np.ndarray
    item: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class Prefixes:
    """The windows sorted by the shingle that they are looked up by, and that shingle's place in its window."""

    windows: Windows
    shingle: np.ndarray
    place: np.ndarray
    present: np.ndarray


def word_values(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, A to Z in lower case, and each text's first word."""
    data = textops.LOWER[data]
    starts, ends, firsts = textops.words(data, bounds, textops.NO_TERM)
    return textops.word_hashes(data, starts, ends), firsts


def shingle_size(length: int) -> int:
    return min(SHINGLE, length)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the shingle that begins at each word; those that cross texts are of no use, and do no harm."""
    at = np.arange(max(0, len(words) - size + 1))
    return textops.stretch(textops.running(words), at, at + size)


def item_windows(texts: list[str], size: int) -> list[Windows]:
    """All windows of ``size`` words; an item with fewer words is one window."""
    parts = [word_values(data, bounds) for _, _, data, bounds in textops.chunks(pa.array(texts, pa.large_string()), 1 << 40)]
    if not parts:
        return []
    words, firsts = parts[0]
    count = np.diff(firsts)
    found = []
    for length in np.unique(np.minimum(count, size)).tolist():
        if not length:
            continue
        start = textops.window_starts(firsts, length)
        item = np.searchsorted(firsts, start, "right") - 1
        own = np.minimum(count[item], size) == length
        start, item = start[own], item[own]
        shingle = shingle_size(length)
        hashes = shingle_hashes(words, shingle)[start[:, None] + np.arange(length - shingle + 1)]
        found.append(Windows(length, words, start, item, hashes))
    return found


def presence(hashes: np.ndarray) -> np.ndarray:
    """A table in which the cells of all given hashes are set, to pass over most others quickly."""
    present = np.zeros(1 << FILTER_BITS, bool)
    present[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    return present


def occurrences(hashes: np.ndarray, wanted: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's shingles are among the sorted ``wanted`` ones, and the first place there."""
    at = np.flatnonzero(present[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
    place = np.searchsorted(wanted, hashes[at])
    same = wanted[np.minimum(place, len(wanted) - 1)] == hashes[at]
    return at[same], place[same]


def count_shingles(texts: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle, sorted by size, occurs in all texts together."""
    shared = texts.sparkSession.sparkContext.broadcast({size: (hashes, presence(hashes)) for size, hashes in wanted.items()})

    def count(batches):
        totals = {size: np.zeros(len(hashes), np.int64) for size, (hashes, _) in shared.value.items()}
        for batch in batches:
            for _, _, data, bounds in textops.chunks(batch.column(0)):
                words, _ = word_values(data, bounds)
                for size, (hashes, present) in shared.value.items():
                    _, place = occurrences(shingle_hashes(words, size), hashes, present)
                    totals[size] += np.bincount(place, minlength=len(hashes))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size, np.int32)), pa.array(seen), pa.array(total[seen])], ["size", "place", "n"])

    counts = map_batches(texts.select("text"), count, "size int, place long, n long").groupBy("size", "place").agg(F.sum("n").alias("n")).toArrow()
    size, place, n = (counts.column(i).to_numpy() for i in range(3))
    totals = {s: np.zeros(len(hashes), np.int64) for s, hashes in wanted.items()}
    for s, total in totals.items():
        total[place[size == s]] = n[size == s]
    return totals


def rarest_prefixes(windows: list[Windows], wanted: dict[int, np.ndarray], counts: dict[int, np.ndarray]) -> list[Prefixes]:
    """Each window under its rarest shingle; windows of which a shingle occurs nowhere are left out."""
    found = []
    for group in windows:
        size = shingle_size(group.length)
        rarity = counts[size][np.searchsorted(wanted[size], group.shingles)]
        place = rarity.argmin(axis=1)
        there = np.flatnonzero(rarity.min(axis=1) > 0)
        shingle = group.shingles[there, place[there]]
        order = np.argsort(shingle, kind="stable")
        there, shingle = there[order], shingle[order]
        kept = Windows(group.length, group.words, group.start[there], group.item[there], group.shingles[:0])
        if len(there):
            found.append(Prefixes(kept, shingle, place[there], presence(shingle)))
    return found


def find_windows(words: np.ndarray, firsts: np.ndarray, prefixes: Prefixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in which windows occur, the word at which each occurrence begins, and the window's item."""
    windows = prefixes.windows
    at, first = occurrences(shingle_hashes(words, shingle_size(windows.length)), prefixes.shingle, prefixes.present)
    # One shingle may stand for several windows.
    several = np.searchsorted(prefixes.shingle, prefixes.shingle[first], "right") - first
    window = np.repeat(first, several) + np.arange(int(several.sum())) - np.repeat(np.cumsum(several) - several, several)
    at = np.repeat(at, several)
    start = at - prefixes.place[window]
    text = np.searchsorted(firsts, at, "right") - 1
    fits = np.flatnonzero((start >= firsts[text]) & (start + windows.length <= firsts[text + 1]))
    start, text, window = start[fits], text[fits], window[fits]
    for k in range(windows.length):
        same = np.flatnonzero(words[start + k] == windows.words[windows.start[window] + k])
        if len(same) < len(start):
            start, text, window = start[same], text[same], window[same]
    return text, start, windows.item[window]


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """For every document its id, n_words, the words that are ``hit`` (by place, from 0) and the ``items`` that hit them.

    Words are runs of digits, ASCII letters and characters beyond ASCII; A to Z are taken in lower case. A window is
    ``window`` words in a row of an item, or all its words if it has fewer. A document's word is hit if it
    lies inside an occurrence of a window. ``items`` are the distinct ids, as strings, in order; an item
    without an id hits words, but isn't named. Null texts have no words. Repeated rows are judged alike. The items' texts
    are sent to all tasks in blocks of ``block_chars`` characters; with more than one block the documents are
    written in between. Documents may have any length; a task holds one whole text and its words at a time.
    """
    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<int>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text string, n_words long, hit array<int>, items array<string>"

    def marker(shared):
        def mark(batches):
            names, groups = shared.value
            for batch in batches:
                for first, last, data, bounds in textops.chunks(batch.column(1)):
                    words, firsts = word_values(data, bounds)
                    change = np.zeros(len(words) + 1, np.int64)
                    pairs = [np.zeros(0, np.int64)]
                    for prefixes in groups:
                        text, start, item = find_windows(words, firsts, prefixes)
                        np.add.at(change, start, 1)
                        np.add.at(change, start + prefixes.windows.length, -1)
                        pairs.append(np.unique(text * len(names) + item))
                    hit = np.cumsum(change[:-1]) > 0
                    before = batch.column(3)[first:last]
                    hit[before.flatten().to_numpy() + np.repeat(firsts[:-1], before.value_lengths().to_numpy())] = True
                    at = np.flatnonzero(hit)
                    text = np.searchsorted(firsts, at, "right") - 1
                    places = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, firsts), pa.int32()), pa.array((at - firsts[text]).astype(np.int32)))
                    named: list = batch.column(4)[first:last].to_pylist()
                    for pair in np.unique(np.concatenate(pairs)).tolist():
                        named[pair // len(names)].append(names[pair % len(names)])
                    values = [batch.column(0)[first:last], batch.column(1)[first:last], pa.array(np.diff(firsts)), places, pa.array(named, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(values, ["id", "text", "n_words", "hit", "items"])

        return mark

    blocks = 0
    for names, texts in item_blocks(items, item_id_column, item_text_column, block_chars):
        if blocks:
            rows = materialize(rows)
        windows = item_windows(texts, window)
        sizes = {shingle_size(group.length) for group in windows}
        wanted = {size: np.unique(np.concatenate([g.shingles.ravel() for g in windows if shingle_size(g.length) == size])) for size in sizes}
        prefixes = rarest_prefixes(windows, wanted, count_shingles(rows, wanted)) if wanted else []
        rows = map_batches(rows, marker(docs.sparkSession.sparkContext.broadcast((names, prefixes))), schema)
        blocks += 1
    if not blocks:
        rows = map_batches(rows, marker(docs.sparkSession.sparkContext.broadcast(([], []))), schema)
    named = F.array_sort(F.array_distinct(F.filter("items", lambda item: item.isNotNull())))
    return rows.select(F.col("id").alias(id_column), "n_words", "hit", named.alias("items"))
