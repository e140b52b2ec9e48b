"""Packing tokenized documents into sequences of a fixed capacity, as few as possible.

Documents longer than a sequence are cut into full pieces and a rest. The pieces are
dealt over groups of bounded size, and each group is packed by best fit decreasing: the
longest piece first, into the fullest sequence that still holds it. Dual feasible
functions give a lower bound on the sequences that any packing of the group needs. A
group that meets its bound keeps its packing, but for its emptiest sequence. A group with
a gap gives up the documents of all sequences that are not nearly full. The documents given
up are dealt out anew and packed again, until they fit into one group or a round saves
no sequence. The last packing is kept whole.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm import textops, tokens
from parkflow.llm.workers import map_batches
from parkflow.session import materialize

GROUP_PIECES = 100_000
NEARLY_FULL = 0.995
MAX_ROUNDS = 99


def token_pieces(docs: DataFrame, tokenizer: bytes, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """One row per piece: id, piece, start, length and the CRC-32 of its ids.

    A null or empty text has the end id alone. Null and repeated ids are kept as they are.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches):
        cache = tokens.word_ids(tokenizer)
        for batch in batches:
            for first, last, data, bounds in textops.chunks(batch.column(1)):
                data, starts, ends, firsts = tokens.word_parts(data, bounds)
                ids, before = cache.encode(data, starts, ends)
                edges = before[firsts].tolist()
                row, piece, start, length, crc = [], [], [], [], []
                for i in range(last - first):
                    own = np.append(ids[edges[i] : edges[i + 1]], end_id).astype("<u4")
                    for k, at in enumerate(range(0, len(own), capacity)):
                        part = own[at : at + capacity]
                        row.append(first + i)
                        piece.append(k)
                        start.append(at)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    return map_batches(texts, cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and how full each sequence is."""
    sequence, offset, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while a sequence with space s is open
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            k = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, k = capacity, len(fill)
            fill.append(0)
        sequence[i], offset[i] = k, fill[k]
        fill[k] += size
        if space > size:
            by_space[space - size].append(k)
            spaces |= 1 << (space - size)
    return sequence, offset, np.array(fill, np.int64)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold pieces of these lengths.

    A dual feasible function never maps the lengths of one full sequence to more than one
    whole; so the sum of its values over all pieces, rounded up, is a bound. Two families are
    tried: one drops pieces under a threshold and counts those that leave less than
    the threshold as whole; the other rounds to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    pieces, total = np.cumsum(count), np.cumsum(count * size)
    least = np.arange(0, capacity // 2 + 1)
    below = np.where(least > 0, total[np.maximum(least - 1, 0)], 0)
    whole = pieces[-1] - pieces[capacity - least]
    bound = int((whole - (-(total[capacity - least] - below) // capacity)).max())
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        bound = max(bound, -int(-(value * count).sum() // (k * capacity)))
    return bound


def _pack_group(capacity: int, turn: int):
    """Packs one partition; ``open`` marks the pieces of the sequences it gives up."""
    from pyspark import TaskContext

    def pack(batches):
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        lengths = table["length"].to_numpy()
        sequence, offset, fill = best_fit_decreasing(lengths, capacity)
        if len(fill) > fewest_sequences(lengths, capacity):
            given = fill < NEARLY_FULL * capacity
        else:
            given = np.zeros(len(fill), bool)
            given[np.argmin(fill)] = fill.min() < capacity
        base = (turn << 56) + (TaskContext.get().partitionId() << 28)
        table = table.append_column("sequence_id", pa.array(base + sequence)).append_column("offset", pa.array(offset))
        yield from table.append_column("open", pa.array(given[sequence])).to_batches(max_chunksize=10_000)

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. Returns the id column,
    piece, start, length, ids_crc32, sequence_id and offset. An empty table gives none.
    """
    left = materialize(token_pieces(docs, tokenizer, capacity, end_id, id_column, text_column))
    columns, done, before = left.columns, [], None
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, open boolean"
    for turn in range(1, MAX_ROUNDS + 1):
        count = left.count()
        groups = -(-count // group_pieces)
        packed = materialize(map_batches(left.repartition(max(1, groups)), _pack_group(capacity, turn), schema))
        given = packed.where("open").agg(F.count_distinct("sequence_id")).first()[0]
        if groups <= 1 or turn == MAX_ROUNDS or (before is not None and given >= before):
            done.append(packed)
            break
        done.append(packed.where("not open"))
        left, before = packed.where("open").select(*columns), given
    result = reduce(DataFrame.unionByName, done)
    return result.select(F.col("id").alias(id_column), *columns[1:], "sequence_id", "offset")
