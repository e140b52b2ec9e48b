"""Encoding and decoding with a SentencePiece vocabulary of the merge type.

A text is split into characters, and the best-scored adjacent pair that is a piece of the
vocabulary is joined until none is left. Pieces of such vocabularies hold blanks only at
their start, and no line feeds, so the stretches between are encoded on their own and
remembered by the worker. Every stretch that is new to a worker is also encoded by the
sentencepiece library, many in one call; should the two differ, an error is raised.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm import textops
from parkflow.llm.tokens import IdCache, kept
from parkflow.llm.workers import map_batches

BLANK = "▁"  # stands for a blank in the pieces


class MergeVocabulary:
    """The pieces of a model, and the merging of texts into them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        self.end_id = self.library.eos_id()
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.ids):
            raise ValueError("pieces with a blank after another character, or with a line feed, are not supported")
        # Joined text -> (cost, id); the heap pops the least cost, then the leftmost pair.
        self.joins = {p: -self.library.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in range(size) if is_byte[i]}
        self.unknown = self.library.unk_id()
        self.bytes = [b"" if special[i] else bytes([int(p[3:5], 16)]) if is_byte[i] else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]

    def merge(self, text: str) -> list[int]:
        """The ids of a text, blanks written as in the pieces, without a leading one added."""
        parts: list[str | None] = list(text)
        count, joins = len(parts), self.joins
        agenda = []
        for i in range(count - 1):
            both = parts[i] + parts[i + 1]
            if both in joins:
                agenda.append((joins[both], i, i + 1, both))
        heapq.heapify(agenda)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        while agenda:
            _, i, j, both = heapq.heappop(agenda)
            if parts[i] is None or parts[j] is None or after[i] != j or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, None
            k = after[i] = after[j]
            if k < count:
                before[k] = i
                if (new := both + parts[k]) in joins:
                    heapq.heappush(agenda, (joins[new], i, k, new))
            h = before[i]
            if h >= 0 and (new := parts[h] + both) in joins:
                heapq.heappush(agenda, (joins[new], h, i, new))
        out = []
        for part in parts:
            if part is not None:
                one = self.ids.get(part)
                if one is not None:
                    out.append(one)
                else:
                    out.extend(self.byte_ids.get(b, self.unknown) for b in part.encode("utf-8"))
        return out

    def learn(self, stretches: list[str]) -> list[list[int]]:
        """Ids of stretches as they stand in a text, checked against the library."""
        # The library adds a blank at the front of a text, so one that a stretch begins with is left to it.
        lead = [s[0] == " " for s in stretches]
        expected = self.library.encode([s[1:] if cut else "\n" + s for s, cut in zip(stretches, lead)], num_threads=1)
        skip = len(self.library.encode("\n"))
        out = []
        for text, cut, wanted in zip(stretches, lead, expected):
            wanted = wanted if cut and len(text) > 1 else [self.ids[BLANK]] if cut else wanted[skip:]
            own = self.merge(text.replace(" ", BLANK))
            if own != wanted:
                raise ValueError(f"merging {text!r} gives the ids {own}, the sentencepiece library {wanted}")
            out.append(own)
        return out


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches no piece reaches across: cut before the first of some blanks and around line feeds."""
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    blank, feed = data == 0x20, data == 0x0A
    cut[1:-1] |= (blank[1:] & ~blank[:-1]) | feed[1:] | feed[:-1]
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


def ragged(values: np.ndarray, bounds: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked stretches of values in a row, and the running length."""
    sizes = bounds[pick + 1] - bounds[pick]
    before = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(bounds[pick] - before[:-1], sizes) + np.arange(before[-1])], before


def encode_and_decode(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of each text, an end id last, and the text that the ids decode to.

    ``model`` is the content of a SentencePiece model file. A null text counts as empty and
    has the end id alone. Rows are judged one by one, whatever their ids.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches):
        vocabulary = kept(("pieces", hash(model)), lambda: MergeVocabulary(model))
        cache = kept(("stretches", hash(model)), lambda: IdCache(vocabulary.learn))
        spelled = np.frombuffer(b"".join(vocabulary.bytes), np.uint8)
        spelling = np.concatenate([[0], np.cumsum([len(b) for b in vocabulary.bytes])])
        for batch in batches:
            # The blank's own sign in a text means a blank, as it does to the library.
            texts = pa.compute.replace_substring(textops.text_array(batch.column(1)), BLANK, " ")
            filled = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False) > 0
            lead = pa.array(np.where(filled, " ", ""), pa.large_string())
            texts = pa.compute.binary_join_element_wise(lead, texts, pa.scalar("", pa.large_string()))
            for first, last, data, bounds in textops.chunks(texts):
                starts, ends = stretches(data, bounds)
                ids, before = cache.encode(data, starts, ends)
                edges = before[np.searchsorted(starts, bounds)]
                decoded, spelled_before = ragged(spelled, spelling, ids)
                from_byte = spelled_before[edges[:-1]] + filled[first:last]  # without the blank in front
                to_byte = spelled_before[edges[1:]]
                raw = decoded.tobytes()
                text = [raw[s:e].decode("utf-8", "replace") for s, e in zip(from_byte.tolist(), to_byte.tolist())]
                ids = np.insert(ids.astype(np.int32), edges[1:], vocabulary.end_id)
                lists = pa.LargeListArray.from_arrays(pa.array(edges + np.arange(len(edges))), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], lists.cast(pa.list_(pa.int32())), pa.array(text, pa.string())], ["id", "ids", "decoded"])

    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    return map_batches(texts, run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)
