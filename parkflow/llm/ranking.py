"""Ranked search for whole texts as queries: Block-Max MaxScore over shards of an inverted index.

1. The documents are indexed once, shard by shard. A shard keeps, for each term that a query has, the
   documents that hold it, in blocks of gaps between document numbers, and for each block
   the most occurrences and the least length in it, which bound the scores of the block.
2. Figures of the whole corpus (documents, length, each term's documents and bound) are summed up from the shards.
3. In a shard, a query's terms are sorted by their bounds. Those whose bounds together stay under the
   query's tenth score so far can't bring up a document alone. Only the other, essential lists are read in full.
   A document found there is looked up in the rest only while what it has and the maximum of the block it
   would be in, with the bounds of the lists still to come, reach that score. All other blocks stay packed.
4. A task keeps the best documents of each query over all its shards, and the tasks' lists are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm import textops
from parkflow.llm.items import BLOCK_CHARS, item_blocks
from parkflow.llm.repeats import LAST_ID
from parkflow.llm.workers import map_batches
from parkflow.session import scratch_path

BLOCK = 64
SHARD_BYTES = 1 << 25
LOOKUP_BITS = 20
INDEX_SCHEMA = "doc array<long>, length array<int>, term array<int>, size array<int>, first array<int>, most array<int>, least array<int>, gap array<int>, count array<int>, total long"


def terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each term, A to Z in lower case, and each text's first term."""
    data = textops.LOWER[data]
    starts, ends, firsts = textops.words(data, bounds, textops.NO_TERM)
    return textops.word_hashes(data, starts, ends), firsts


@dataclass(frozen=True)
class Queries:
    """The sorted distinct terms of some queries, and the places there of each query's terms."""

    vocabulary: np.ndarray
    places: list[np.ndarray]


def read_queries(texts: list[str]) -> Queries:
    found = []
    for _, _, data, bounds in textops.chunks(pa.array(texts, pa.large_string())):
        hashes, firsts = terms(data, bounds)
        found += [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return Queries(vocabulary, [np.searchsorted(vocabulary, own) for own in found])


class Shard:
    """Postings of some documents, gathered text by text and packed into blocks at the end."""

    def __init__(self) -> None:
        self.docs: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.postings: list[np.ndarray] = []
        self.size = self.bytes = 0

    def add(self, docs: np.ndarray, data: np.ndarray, bounds: np.ndarray, vocabulary: np.ndarray, present: np.ndarray) -> None:
        hashes, firsts = terms(data, bounds)
        known = np.flatnonzero(present[(hashes >> np.uint64(64 - LOOKUP_BITS)).astype(np.int64)])
        place = np.searchsorted(vocabulary, hashes[known])
        same = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes[known] if len(vocabulary) else np.zeros(len(known), bool)
        doc = self.size + np.searchsorted(firsts, known[same], "right") - 1
        # A term and a document in one number, with how often they meet.
        self.postings.append(np.stack(np.unique((place[same].astype(np.int64) << 32) | doc, return_counts=True)))
        self.docs.append(docs)
        self.lengths.append(np.diff(firsts))
        self.size += len(docs)
        self.bytes += len(data)

    def pack(self) -> dict[str, np.ndarray | int]:
        """The columns of ``INDEX_SCHEMA``: per list its term and size, per block its first document and
        bounds, and per posting the gap to the one before it and the occurrences."""
        both = np.concatenate(self.postings, axis=1)
        order = np.argsort(both[0], kind="stable")
        term, doc, count = both[0][order] >> 32, both[0][order] & 0xFFFFFFFF, both[1][order]
        length = np.concatenate(self.lengths)
        lists = np.flatnonzero(np.diff(term, prepend=-1))
        size = np.diff(np.append(lists, len(term)))
        place = np.arange(len(term)) - np.repeat(lists, size)
        blocks = np.flatnonzero(place % BLOCK == 0)
        gap = np.diff(doc, prepend=0)
        gap[blocks] = 0
        bounds = (np.maximum.reduceat(count, blocks), np.minimum.reduceat(length[doc], blocks)) if len(blocks) else (count, count)
        return {
            "doc": np.concatenate(self.docs),
            "length": length,
            "term": term[lists],
            "size": size,
            "first": doc[blocks],
            "most": bounds[0],
            "least": bounds[1],
            "gap": gap,
            "count": count,
            "total": int(length.sum()),
        }


def build_index(texts: DataFrame, vocabulary: np.ndarray, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """A row per shard of documents (columns id and text), with the lists of the given terms."""
    present = np.zeros(1 << LOOKUP_BITS, bool)
    present[(vocabulary >> np.uint64(64 - LOOKUP_BITS)).astype(np.int64)] = True
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, present))
    kinds = [("doc", pa.int64()), *((name, pa.int32()) for name in ("length", "term", "size", "first", "most", "least", "gap", "count"))]

    def row(shard: Shard) -> pa.RecordBatch:
        packed = shard.pack()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(packed[name])], pa.int32()), pa.array(packed[name]).cast(kind)) for name, kind in kinds]
        return pa.RecordBatch.from_arrays([*lists, pa.array([packed["total"]])], [*(name for name, _ in kinds), "total"])

    def index(batches):
        shard = Shard()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, last, data, bounds in textops.chunks(batch.column(1)):
                shard.add(ids[first:last], data, bounds, *shared.value)
                if shard.bytes >= shard_bytes:
                    yield row(shard)
                    shard = Shard()
        if shard.size:
            yield row(shard)

    return map_batches(texts, index, INDEX_SCHEMA)


@dataclass(frozen=True)
class Corpus:
    """The number of documents with terms, their length in all, and for each term its weight and its highest score anywhere."""

    documents: int
    length: int
    weight: np.ndarray
    bound: np.ndarray

    def impact(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term that occurs ``count`` times brings to a document of this length, before its weight."""
        norm = 10 + (90 * length.astype(np.int64) * self.documents) // max(1, self.length)
        return (1_000_000_000 * count.astype(np.int64)) // (1000 * count.astype(np.int64) + 8 * norm)


def read_corpus(index: DataFrame, size: int) -> Corpus:
    """Sums and bounds over all shards."""
    documents, length = index.agg(F.sum(F.size(F.filter("length", lambda n: n > 0))), F.sum("total")).first()

    def summarize(batches):
        for batch in batches:
            for shard in batch.select(["term", "size", "most", "least"]).to_pylist():
                number = np.array(shard["size"], np.int64)
                blocks = -(-number // BLOCK)
                first = np.cumsum(blocks) - blocks
                if len(number):
                    most, least = (f.reduceat(np.array(shard[name], np.int64), first) for f, name in ((np.maximum, "most"), (np.minimum, "least")))
                    yield pa.RecordBatch.from_arrays([pa.array(shard["term"], pa.int32()), *(pa.array(x) for x in (number, most, least))], ["term", "n", "most", "least"])

    lists = map_batches(index.select("term", "size", "most", "least"), summarize, "term int, n long, most long, least long")
    table = lists.groupBy("term").agg(F.sum("n").alias("n"), F.max("most").alias("most"), F.min("least").alias("least")).toArrow()
    term, holding, most, least = (table.column(i).to_numpy() for i in range(4))
    corpus = Corpus(documents or 0, length or 0, np.zeros(size, np.int64), np.zeros(size, np.int64))
    corpus.weight[term] = [math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    corpus.bound[term] = corpus.weight[term] * corpus.impact(most, least)
    return corpus


class ShardReader:
    """One shard's lists, of which blocks are unpacked when they are needed."""

    def __init__(self, shard: dict[str, np.ndarray], corpus: Corpus):
        self.corpus, self.shard = corpus, shard
        self.docs, self.length = shard["doc"], shard["length"]
        size = shard["size"].astype(np.int64)
        blocks = -(-size // BLOCK)
        self.posting, self.block = (np.concatenate([[0], np.cumsum(x)]) for x in (size, blocks))
        self.list_of = {t: i for i, t in enumerate(shard["term"].tolist())}
        self.limit = np.repeat(corpus.weight[shard["term"]], blocks) * corpus.impact(shard["most"], shard["least"])

    def whole_list(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents of a list and what the term brings to them."""
        return self.unpack(number, np.arange(self.block[number + 1] - self.block[number]))

    def unpack(self, number: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks of a list and what the term brings to them."""
        at = self.posting[number] + blocks[:, None] * BLOCK + np.arange(BLOCK)
        inside = at < self.posting[number + 1]
        at = np.minimum(at, self.posting[number + 1] - 1)
        gap = np.where(inside, self.shard["gap"][at], 0)
        doc = (self.shard["first"][self.block[number] + blocks][:, None] + np.cumsum(gap, axis=1))[inside]
        weight = self.corpus.weight[self.shard["term"][number]]
        return doc, weight * self.corpus.impact(self.shard["count"][at[inside]], self.length[doc])

    def search(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the shard that score ``least`` or more, all of the ``k`` best among them, and their scores."""
        least = max(least, 1)
        lists = np.array([self.list_of[t] for t in query.tolist() if t in self.list_of], np.int64)
        if not len(lists):
            return lists, lists
        highest = np.array([self.limit[self.block[i] : self.block[i + 1]].max() for i in lists.tolist()])
        highest = np.minimum(highest, self.corpus.bound[self.shard["term"][lists]])
        order = np.argsort(highest, kind="stable")
        lists, below = lists[order], np.cumsum(highest[order])
        essential = int(np.searchsorted(below, least))  # the lists before it stay under ``least`` together
        score = np.zeros(len(self.docs), np.int64)
        for number in lists[essential:].tolist():
            doc, gain = self.whole_list(number)
            score[doc] += gain
        found = np.flatnonzero(score)
        if len(found) > k:  # what the essential lists alone bring is a bound, too
            least = max(least, int(np.partition(score[found], -k)[-k]))
        for i in range(essential - 1, -1, -1):
            found = found[score[found] + below[i] >= least]
            if not len(found):
                break
            number, rest = int(lists[i]), int(below[i - 1]) if i else 0
            start, end = self.block[number], self.block[number + 1]
            block = np.searchsorted(self.shard["first"][start:end], found, "right") - 1
            possible = (block >= 0) & (score[found] + self.limit[start + np.maximum(block, 0)] + rest >= least)
            doc, gain = self.unpack(number, np.unique(block[possible]))
            # Documents that no essential list holds may gain, too, but are never looked at.
            score[doc] += gain
        found = found[score[found] >= least]
        return found, score[found]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_block(texts: DataFrame, queries: Queries, k: int, shard_bytes: int) -> DataFrame:
    """The best documents of each query (column ``query``, its number) in each task's shards."""
    spark = texts.sparkSession
    path = scratch_path(spark, "search-index")
    build_index(texts, queries.vocabulary, shard_bytes).write.parquet(path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    shared = spark.sparkContext.broadcast((queries.places, read_corpus(index, len(queries.vocabulary))))

    def search(batches):
        places, corpus = shared.value
        none = np.zeros(0, np.int64)
        heaps = [(none, none)] * len(places)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].values.to_numpy() for name in batch.schema.names if name != "total"}
                reader = ShardReader(shard, corpus)
                for i, query in enumerate(places):
                    ids, scores = heaps[i]
                    found, score = reader.search(query, k, int(scores[-1]) if len(scores) == k else 1)
                    if len(found):
                        heaps[i] = best(np.concatenate([ids, reader.docs[found]]), np.concatenate([scores, score]), k)
        number = np.repeat(np.arange(len(heaps)), [len(ids) for ids, _ in heaps])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), *(pa.array(np.concatenate([none, *(heap[i] for heap in heaps)])) for i in range(2))], ["query", "id", "score"]
        )

    return map_batches(index, search, "query long, id long, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """For every item its ``k`` highest-scoring documents: item id, rank from 1, document id and score.

    Terms are runs of digits, ASCII letters and characters beyond ASCII; A to Z are taken in lower case. With N
    documents that have terms, L terms in all of them and n in a document, a term that df documents hold and
    that occurs tf times brings floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 8 m)), where
    m = 10 + (90 n N div L). Each distinct term of an item counts once, and the sum is the score. Only scores above 0
    are returned; equal ones are ranked by document id, null ids last. Each row of ``items`` is a query of its own,
    also if its id is null or repeated. Null texts have no terms. Repeated rows of ``docs`` are ranked one by one. An index is
    built for the items of ``block_chars`` characters at once, so with more of them the documents are read again.
    """
    ids = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(LAST_ID))
    texts = docs.select(ids.alias("id"), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit("")).alias("text"))
    spark = docs.sparkSession
    found = []
    for names, item_texts in item_blocks(items, item_id_column, item_text_column, block_chars):
        named = spark.createDataFrame(pa.table({"query": pa.array(range(len(names)), pa.int64()), "item": pa.array(names, pa.string())}))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        top = _search_block(texts, read_queries(item_texts), k, shard_bytes).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(top.join(F.broadcast(named), "query").select("item", "rank", "id", "score"))  # as many rows as the block has items
    ranked = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], "item string, rank int, id long, score long")
    kind = items.select(F.col(f"`{item_id_column}`")).schema[0].dataType
    own = F.when(F.col("id") != LAST_ID, F.col("id"))
    return ranked.select(F.col("item").cast(kind).alias(item_id_column), "rank", own.alias(id_column), "score")
