"""Removing passages that an earlier document already has, by parsing relative to an index.

Each document is parsed into phrases relative to an index of the phrases of all documents
(:mod:`parkflow.llm.repeats`). A phrase found in an earlier document is a duplicate span;
at the borders of such spans the single windows of words are looked up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm import repeats, textops
from parkflow.llm.workers import map_batches


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text", layout: bool = False, carry: list[str] | None = None) -> DataFrame:
    """Every document without the words that a repeated window covers.

    A window is ``window`` words in a row, and repeated if a document with a smaller id has
    it too. Words are parted by blanks and ASCII white space and compared as they are. Returns the id, n_words, n_removed,
    and ``kept``: the words left, joined by one blank
    or, with ``layout``, with the white space that followed them. Columns named in ``carry`` are added; rows alike in
    id and text get those of one of them. A null text has no words. A null id
    counts as greater than all others. Repeated rows are judged alike.
    """
    symbols = repeats.Symbols(repeats.word_symbols, window)

    def cut(batches):
        for batch in batches:
            blocks, windows = (repeats._list_column(batch.column(i), batch.num_rows) for i in (2, 3))
            for first, last, data, bounds in textops.chunks(batch.column(1)):
                starts, ends, firsts = textops.words(data, bounds)
                gone = repeats.covered(textops.word_hashes(data, starts, ends), firsts, window, blocks, windows, first, last)
                kept = []
                raw = data.tobytes()
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[firsts])
                for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
                    if layout:
                        there = np.ones(bounds[i + 1] - bounds[i], bool)
                        if removed[i]:
                            following = np.append(starts[a + 1 : b], bounds[i + 1])
                            change = np.zeros(len(there) + 1, np.int64)
                            np.add.at(change, starts[a:b][gone[a:b]] - bounds[i], 1)
                            np.add.at(change, following[gone[a:b]] - bounds[i], -1)
                            there = np.cumsum(change[:-1]) == 0
                        kept.append(data[bounds[i] : bounds[i + 1]][there].tobytes().decode("utf-8"))
                        continue
                    if removed[i]:
                        stay = np.flatnonzero(~gone[a:b]) + a
                        words = [raw[s:e] for s, e in zip(starts[stay].tolist(), ends[stay].tolist())]
                    else:
                        words = raw[bounds[i] : bounds[i + 1]].split()
                    kept.append(b" ".join(words).decode("utf-8"))
                values = [batch.column(0)[first:last], pa.array(np.diff(firsts)), pa.array(removed), pa.array(kept, pa.string()), batch.column(4)[first:last]]
                yield pa.RecordBatch.from_arrays(values, ["id", "n_words", "n_removed", "kept", "rest"])

    texts = repeats.keyed_texts(docs, id_column, text_column)
    marked = repeats.mark_repeats(texts, symbols, earlier=True)
    rest = F.struct(*(F.col(f"`{c}`") for c in carry or []), F.lit(0).alias("_"))
    if carry:
        key = [F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(repeats.LAST_ID)).alias("id"), F.xxhash64(F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))).alias("hash")]
        others = docs.select(*key, rest.alias("rest")).groupBy("id", "hash").agg(F.first("rest").alias("rest"))
        marked = marked.join(others, ["id", "hash"])
    else:
        marked = marked.withColumn("rest", rest)
    kind = marked.schema["rest"].dataType.simpleString()
    result = map_batches(marked.select("id", "text", "blocks", "windows", "rest"), cut, f"id long, n_words long, n_removed long, kept string, rest {kind}")
    own = F.when(F.col("id") != repeats.LAST_ID, F.col("id")).alias(id_column)
    return result.select(own, "n_words", "n_removed", "kept", *(F.col(f"rest.`{c}`") for c in carry or []))
