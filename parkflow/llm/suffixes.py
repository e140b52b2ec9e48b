"""Removing byte strings that occur more than once anywhere in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm import repeats, textops
from parkflow.llm.workers import map_batches


def drop_repeated_strings(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts at another place, in the same or any other
    document; so of copies none is left. Returns the id, n_bytes, ``spans`` (start and end of each removed
    run) and ``kept`` (the bytes left). A null text is empty. Repeated rows are copies of each other.
    """
    symbols = repeats.Symbols(repeats.byte_symbols, length)

    def cut(batches):
        for batch in batches:
            blocks, windows = (repeats._list_column(batch.column(i), batch.num_rows) for i in (2, 3))
            for first, last, data, bounds in textops.chunks(batch.column(1)):
                gone = repeats.covered(textops.byte_values(data), bounds, length, blocks, windows, first, last)
                spans, kept = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                    spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                    kept.append(data[a:b][~gone[a:b]].tobytes() if len(edges) else data[a:b].tobytes())
                values = [batch.column(0)[first:last], pa.array(np.diff(bounds)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(values, ["id", "n_bytes", "spans", "kept"])

    marked = repeats.mark_repeats(repeats.keyed_texts(docs, id_column, text_column), symbols, earlier=False)
    schema = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    result = map_batches(marked.select("id", "text", "blocks", "windows"), cut, schema)
    return result.select(F.when(F.col("id") != repeats.LAST_ID, F.col("id")).alias(id_column), "n_bytes", "spans", "kept")
