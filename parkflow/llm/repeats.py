"""Finding every stretch of text that occurs elsewhere, exactly and without comparing pairs.

A text is a row of symbols (words or bytes), and a window is a fixed number of them in a
row. Texts are cut into phrases at places that their content alone decides: each window
has an anchor, its part with the smallest hash, and a phrase is a row of windows
with the same anchor. So texts that share a passage also share the phrases inside it.

1. An index over all texts counts every phrase and every anchor.
2. A phrase that the index holds elsewhere is a repeat as a whole, with one look-up.
3. Where a passage begins or ends, the phrase as a whole is new, but its anchor is known from
   other phrases. Only those phrases are checked window by window.

Phrases and windows are shuffled once each: they are counted where they meet, so neither
an index nor its counts are written beside them. Copies that a task finds among its own texts
are not sent to be counted, so a passage that is in a third of all texts fills no task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm import textops
from parkflow.llm.workers import map_batches
from parkflow.session import materialize

LAST_ID = (1 << 63) - 1  # stands for a null id: after all others
_PLACE_BITS = np.uint64(31)  # no text has more bytes than that


@dataclass(frozen=True)
class Symbols:
    """How texts become symbols: ``read`` gives a hash per symbol and the first symbol of each text."""

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    window: int


def word_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = textops.words(data, bounds)
    return textops.word_hashes(data, starts, ends), firsts


def byte_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return textops.byte_values(data), bounds


@dataclass(frozen=True)
class Phrases:
    """Per phrase: its anchor's hash, the hash of all it covers, its text, first window and number of windows."""

    anchor: np.ndarray
    block: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray


def cut_phrases(values: np.ndarray, firsts: np.ndarray, window: int) -> tuple[Phrases, np.ndarray]:
    """The phrases of some texts, and the running sums that give the hash of any stretch."""
    sums = textops.running(values)
    at = textops.window_starts(firsts, window)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Phrases(none.astype(np.uint64), none.astype(np.uint64), none, none, none), sums
    part = window // 2
    begin = np.arange(len(values) - part + 1)
    hashes = textops.stretch(sums, begin, begin + part)
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | begin.astype(np.uint64)
    place = (textops.sliding_min(ranked, window - part + 1)[at] & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)]))
    last = np.append(first[1:], len(at)) - 1
    blocks = textops.stretch(sums, at[first], at[last] + window)
    texts = np.searchsorted(firsts, at[first], "right") - 1
    return Phrases(hashes[place[first]], blocks, texts, at[first], last - first + 1), sums


def _counted_here(block: np.ndarray, ids: np.ndarray, earlier: bool) -> np.ndarray:
    """How many phrases each phrase stands for: 0 for those that others at hand show to be repeats, which need no count."""
    order = np.lexsort((ids, block))
    head = np.flatnonzero(np.diff(block[order], prepend=~block[order[:1]]) != 0)
    size = np.diff(np.append(head, len(order)))
    copies = np.zeros(len(order), np.int32)
    if earlier:
        copies[order] = ids[order] == np.repeat(ids[order[head]], size)
    else:
        copies[order[head]] = size
    return copies


def _marked(phrases: Phrases, lists: pa.ListArray, first: int, last: int) -> np.ndarray:
    """Which phrases are in their text's list of blocks."""
    part = lists[first:last]
    owner = np.repeat(np.arange(last - first), np.diff(part.offsets.to_numpy())).astype(np.uint64)
    listed = textops.mix(part.flatten().to_numpy().view(np.uint64) + textops.mix(owner + np.uint64(1)))
    return np.isin(textops.mix(phrases.block + textops.mix(phrases.text.astype(np.uint64) + np.uint64(1))), listed)


def _list_column(column, rows: int) -> pa.ListArray:
    """An Arrow list column in which null is empty and offsets start at 0."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy()
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), column.flatten())


def keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id (the last possible if null), hash and text (empty if null); id and hash name a text."""
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    ids = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(LAST_ID))
    return docs.select(ids.alias("id"), text.alias("text")).select("id", F.xxhash64("text").alias("hash"), "text")


def mark_repeats(texts: DataFrame, symbols: Symbols, earlier: bool) -> DataFrame:
    """``texts`` with ``blocks`` and ``windows``: the phrases and the single windows that are repeats.

    A window is a repeat if it also occurs anywhere else or, with ``earlier``, if it also
    occurs in a text with a smaller id.
    """

    def phrases(batches):
        for batch in batches:
            for first, last, data, bounds in textops.chunks(batch.column(2)):
                found, _ = cut_phrases(*symbols.read(data, bounds), symbols.window)
                rows = pa.array(first + found.text)
                ids = batch.column(0).take(rows)
                copies = _counted_here(found.block, ids.to_numpy(), earlier)
                # Phrases that need no count get anchors of their own, so that those of a common passage don't meet in one task.
                own = textops.mix(found.block + textops.mix(found.start.astype(np.uint64) + textops.mix(ids.to_numpy().view(np.uint64))))
                anchors = np.where(copies > 0, found.anchor, own).view(np.int64)
                values = [ids, batch.column(1).take(rows), pa.array(anchors), pa.array(found.block.view(np.int64)), pa.array(copies)]
                yield pa.RecordBatch.from_arrays(values, ["id", "hash", "anchor", "block", "copies"])

    def windows(batches):
        for batch in batches:
            lists = _list_column(batch.column(3), batch.num_rows)
            for first, last, data, bounds in textops.chunks(batch.column(2)):
                values, firsts = symbols.read(data, bounds)
                found, sums = cut_phrases(values, firsts, symbols.window)
                chosen = _marked(found, lists, first, last)
                count = found.count[chosen]
                before = np.cumsum(count) - count
                at = np.repeat(found.start[chosen] - before, count) + np.arange(int(count.sum()))
                text = np.repeat(found.text[chosen], count)
                rows = pa.array(first + text)
                hashes = textops.stretch(sums, at, at + symbols.window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((at - firsts[text]).astype(np.int32)), pa.array(hashes)],
                    ["id", "hash", "at", "window"],
                )

    used = map_batches(texts, phrases, "id long, hash long, anchor long, block long, copies int")
    # Equal phrases have equal anchors, so the phrases are shuffled and sorted once for both counts.
    dealt = used.repartition("anchor").sortWithinPartitions("anchor", "block")
    anchor, phrase = Window.partitionBy("anchor"), Window.partitionBy("anchor", "block")
    known = dealt.withColumn("mixed", F.min("block").over(anchor) < F.max("block").over(anchor))
    known = known.withColumn("first", F.min("id").over(phrase)).withColumn("n", F.sum("copies").over(phrase))
    repeat = F.expr("id > first" if earlier else "n > 1")
    whole = repeat | F.expr("copies = 0")
    # One text of each phrase speaks for it when windows are compared.
    unsure = F.expr("mixed and id = first and copies > 0")
    marks = known.where(whole | unsure).groupBy("id", "hash").agg(F.collect_set(F.when(whole, F.col("block"))).alias("blocks"), F.collect_set(F.when(unsure, F.col("block"))).alias("unsure"))
    marks = materialize(marks)

    open_texts = texts.join(marks.where("size(unsure) > 0").select("id", "hash", "unsure"), ["id", "hash"])
    single = map_batches(open_texts.select("id", "hash", "text", "unsure"), windows, "id long, hash long, at int, window long")
    alike = Window.partitionBy("window")
    counted = single.withColumn("first", F.min("id").over(alike)).withColumn("n", F.count(F.lit(1)).over(alike))
    again = counted.where(repeat).groupBy("id", "hash").agg(F.collect_set("at").alias("windows"))
    return texts.join(marks.select("id", "hash", "blocks"), ["id", "hash"], "left").join(again, ["id", "hash"], "left")


def covered(values: np.ndarray, firsts: np.ndarray, window: int, blocks: pa.ListArray, windows: pa.ListArray, first: int, last: int) -> np.ndarray:
    """Which symbols of a chunk lie in a repeated window."""
    change = np.zeros(len(values) + 1, np.int64)
    part = windows[first:last]
    at = part.flatten().to_numpy() + np.repeat(firsts[:-1], np.diff(part.offsets.to_numpy()))
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    if len(blocks[first:last].flatten()):
        found, _ = cut_phrases(values, firsts, window)
        whole = _marked(found, blocks, first, last)
        np.add.at(change, found.start[whole], 1)
        np.add.at(change, found.start[whole] + found.count[whole] - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0
