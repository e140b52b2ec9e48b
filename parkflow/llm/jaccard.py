"""Linking documents whose sets of word shingles have a high Jaccard similarity.

1. The universe of shingles is dealt into segments, more of them for larger sets. A set is indexed by the
   contents of as many segments as two linked sets can differ in, and one more, so that they agree in
   one (:func:`segment_signatures`). Which segments is a matter of cost: those with rare contents, by counts
   over all documents, so a passage that many documents share hardly ever makes them candidates.
2. Sets that share a signature are candidates. First each set is paired with its group's first set, which has
   the least of its own, and with the one before it, which joins up most groups of near copies. Where members of a group are still apart, those outside its
   main component are then compared with the other members. So no link between components is missed,
   and copies are not expanded into all pairs. What two sets have before the first signature they share tells
   them apart, so sets that share a passage but have too much else between them are not compared at all.
3. A parity sketch, a bit per shingle, bounds the difference of a pair from below and drops
   most pairs; the rest are verified on the whole sets.
4. Connected components of the links are found by repeated hooking to the smallest neighbour.

Equal texts are one node throughout, so exact copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkflow.llm import textops
from parkflow.llm.repeats import LAST_ID, keyed_texts
from parkflow.llm.workers import map_batches
from parkflow.session import materialize, scratch_path

SHINGLE = 5
BAND = 16  # sizes of a band differ by less than this factor
FINENESS = 1 << 16  # segments for each shingle of a band's largest sets; in coarse ones shingles crowd, and what crowded segments differ in is not counted
# Signatures are most of what is shuffled. Two leading zero bytes shrink them, and what then coincides by chance is verified away.
UNUSED_BITS = np.uint64(16)
COST_BITS = 21  # counts of signatures are kept in so many cells, whatever the input's size
MARK_BITS = 25  # as are marks of the texts to fetch: at most 4 MB; when crowded they let more texts through, which a join drops


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and where each text's begin.

    A text with fewer words than a shingle has them all as its only shingle; one without words has none.
    """
    data = textops.LOWER[data]
    starts, ends, firsts = textops.words(data, bounds)
    hashes = textops.word_hashes(data, starts, ends)
    sums = textops.running(hashes)
    at = textops.window_starts(firsts, size)
    count = np.diff(firsts)
    short = np.flatnonzero((count > 0) & (count < size))
    shingles = np.concatenate([textops.stretch(sums, at, at + size), textops.stretch(sums, firsts[short], firsts[short + 1])])
    text = np.concatenate([np.searchsorted(firsts, at, "right") - 1, short])
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(bounds)))


def segment_signatures(shingles: np.ndarray, edges: np.ndarray, percent: int, cost: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Signatures such that two linked sets have one in common, the text of each, and two counts that bound differences.

    Sets of sizes r <= s link only if at most D = (r + s) (1 - t) / (1 + t) elements differ, t
    being the similarity. A hash deals the universe out into segments, whose number depends on
    the size band; the smallest sets have each element in a segment of its own. A signature is the hash of a
    segment's elements. Each differing element spoils one segment, so of any D + 1 signatures of a set the other
    has at least one. If both sets are entered under their first D + 1 in an order that all sets share, they meet:
    the order is by ``cost`` (see :func:`signature_cells`), then by value. Without ``cost`` all signatures are
    returned. A set is entered under its own band and, if a smaller partner can lie in the band below, under that one too.

    For each signature, ``earlier`` counts the segments before it in its set's order that hold one shingle, and
    ``crowded`` all segments of the set that hold several. At the first signature that sets A and B share, a
    shingle counted in ``earlier`` of A is missing from B, or B has it in a crowded segment, with another that
    A lacks. So A and B differ by at least the sum of both ``earlier``, and A has at
    least its ``earlier`` less the ``crowded`` of B that B lacks.
    """
    size = np.diff(edges)
    text = np.repeat(np.arange(len(size)), size)
    found = []
    band = np.zeros(len(size), np.int64)
    while (more := BAND ** (band + 1) <= size).any():
        band[more] += 1
    for lower in (False, True):
        use = band - lower
        takes = (size > 0) & (~np.bool_(lower) | ((band > 0) & (percent * size < 100 * BAND**band)))
        segments = np.where(use > 0, np.minimum(FINENESS * BAND ** (np.maximum(use, 0) + 1), 1 << 32), 1 << 32).astype(np.uint64)
        chosen = takes[text]
        one, own = shingles[chosen], text[chosen]
        if not len(own):
            continue
        # Sorted shingles lie in rising segments.
        segment = ((one >> np.uint64(32)) * segments[own]) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (own[1:] != own[:-1])]))
        single = np.diff(np.append(first, len(own))) == 1
        content, own = np.add.reduceat(textops.mix(one), first), own[first]
        crowded = np.bincount(own[~single], minlength=len(size))
        signature = textops.mix(content + textops.mix((segment[first] << np.uint64(8)) + use[own].astype(np.uint64))) >> UNUSED_BITS
        if cost is not None:
            order = np.lexsort((signature, cost[signature_cells(signature)], own))
            signature, own, single = signature[order], own[order], single[order]
            # Largest difference to a partner: one larger by 1/t, or for the lower band a smaller one.
            partner = np.where(lower, np.minimum(size, BAND**band), 100 * size // percent)
            differ = (size + partner) * (100 - percent) // (100 + percent)
            kept = np.arange(len(own)) - np.searchsorted(own, own) <= differ[own]
        else:
            kept = np.ones(len(own), bool)
        before = np.cumsum(single) - single
        before -= before[np.searchsorted(own, own)]
        found.append((signature[kept], own[kept], before[kept].astype(np.int32), crowded[own[kept]].astype(np.int32)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*found))


def signature_cells(signatures: np.ndarray) -> np.ndarray:
    """The cell in which each signature is counted; its count stands for the cost of using the signature."""
    return (signatures & np.uint64((1 << COST_BITS) - 1)).astype(np.int64)


def pack_set(shingles: np.ndarray) -> bytes:
    """48 bits of each sorted shingle hash, the high bytes apart, as they compress well."""
    high = (shingles >> np.uint64(48)).astype(np.uint16)
    return (high >> 8).astype(np.uint8).tobytes() + high.astype(np.uint8).tobytes() + (shingles >> np.uint64(16)).astype(np.uint32).tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    top, next_byte = np.frombuffer(packed, np.uint8, 2 * n).reshape(2, n).astype(np.uint64)
    return (top << np.uint64(40)) | (next_byte << np.uint64(32)) | np.frombuffer(packed[2 * n :], np.uint32)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each cell of the universe, whether it holds an odd number of the shingles; about a bit per shingle."""
    bits = max(6, int(len(shingles)).bit_length())
    cells = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((cells & 1).astype(np.uint8)).tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """A lower bound on the number of shingles that only one of two sets has."""
    if len(one) > len(two):
        one, two = two, one
    short, long = np.unpackbits(np.frombuffer(one, np.uint8)), np.unpackbits(np.frombuffer(two, np.uint8))
    return int((short ^ np.bitwise_xor.reduce(long.reshape(len(short), -1), axis=1)).sum())


def _parts(spark: SparkSession) -> np.ndarray:
    """One number per shuffle partition that Spark's hash sends there."""
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbers = spark.range(count * 40).select(F.col("id").cast("int").alias("part"))
    found = numbers.groupBy(F.pmod(F.hash("part"), F.lit(count))).agg(F.min("part").alias("part"))
    return np.array(sorted(r["part"] for r in found.collect()), np.int32)


def _signature_groups(packed: DataFrame) -> DataFrame:
    """The nodes of every signature that several have, each with the group's first node and the one before it.

    Signatures travel in lists, one per task, batch and partition, and are unpacked where they are
    needed: that takes half the room of single rows. The order of a group varies between signatures.
    """
    here = packed.repartition("part").select("part", F.explode(F.arrays_zip("signature", "node", "n", "earlier", "crowded")).alias("s"))
    signatures = here.select("part", "s.signature", "s.node", "s.n", "s.earlier", "s.crowded")
    order = Window.partitionBy("part", "signature").orderBy("earlier", F.xxhash64("node", F.pmod("signature", F.lit(4))), "node")
    me = F.struct("node", "n")
    near = signatures.select("signature", "node", "n", "earlier", "crowded", F.lag(me).over(order).alias("before"), F.first(me).over(order).alias("first"), F.lead("node").over(order).alias("after"))
    # A text's copies follow each other; one of them stands for all.
    return near.where("(before is null and after is not null) or before.node <> node").drop("after")


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of each row's ``node`` and ``other`` whose sizes permit a link."""
    fits = F.least("n", "other.n") * 100 >= F.greatest("n", "other.n") * percent
    fitting = rows.where("other is not null and other.node <> node").where(fits)
    return fitting.select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct()


def _pairs_between_components(groups: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that may link two components: in each group, the nodes outside its main component with the others.

    A pair is made where the shingles that both have before the signature leave room for a link. That holds at
    the first signature that two linked sets share, and hardly ever at the later ones. Nodes for which it
    fails even with the group's best partner are dropped before any pairs are made.
    """
    least = groups.groupBy("signature").agg(F.min("earlier").alias("least"), F.max("crowded").alias("most"), F.count(F.lit(1)).alias("size"))
    least = least.where("size > 3").drop("size")  # all members of smaller groups have been compared
    # A partner has at most 100 / percent times the shingles, and lacks at most 1 - percent / 100 of them.
    room = F.expr(f"(earlier + least) * {percent}L <= n * {100 - percent}L and (earlier - most) * 100L <= n * {100 - percent}L")
    members = groups.select("signature", "node", "n", "earlier", "crowded").join(least, "signature").where(room).drop("least", "most")
    members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = members.groupBy("signature", "root").agg(F.count(F.lit(1)).alias("size"))
    parts = parts.groupBy("signature").agg(F.max(F.struct("size", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
    members = materialize(members.join(parts.where("parts > 1").select("signature", F.col("main.root").alias("main")), "signature"))
    outside = members.where("root <> main").select("signature", "node", "n", "earlier", "crowded", "root")
    others = members.select("signature", F.struct("node", "n", "earlier", "crowded").alias("other"), F.col("root").alias("other_root"))
    fits = F.expr(
        f"(earlier + other.earlier) * {100 + percent}L <= (n + other.n) * {100 - percent}L"
        f" and (earlier - other.crowded) * {100 + percent}L <= n * 100L - other.n * {percent}L"
        f" and (other.earlier - crowded) * {100 + percent}L <= other.n * 100L - n * {percent}L"
    )
    return _pairs(outside.join(others, "signature").where("root <> other_root").where(fits), percent)


def _mark() -> Column:
    """The bit that stands for a text."""
    return F.pmod(F.xxhash64("node", "id"), F.lit(1 << MARK_BITS))


def _marks(wanted: DataFrame) -> np.ndarray:
    """A bit set in which the marks of all wanted texts are set."""
    marks = wanted.select(_mark().alias("mark"))
    bits = marks.groupBy(F.expr("mark div 32").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark % 32 as int))")).alias("bits")).toArrow()
    words = np.zeros(1 << (MARK_BITS - 5), np.uint32)
    words[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    return words


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    left = nodes.select(F.col("node").alias("a"), F.col(column).alias("left"), F.col("n").alias("n_left"))
    right = nodes.select(F.col("node").alias("b"), F.col(column).alias("right"), F.col("n").alias("n_right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", "n_left", "n_right")


def _filter_pairs(pairs: DataFrame, test) -> DataFrame:
    """The pairs for which ``test(left, right, n_left, n_right)`` holds."""

    def run(batches):
        for batch in batches:
            keep = [test(*row) for row in zip(*(batch.column(i).to_pylist() for i in range(2, 6)))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return map_batches(pairs, run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for all nodes of the links (a, b).

    In turns, every node's larger and then its smaller neighbours are linked to the smallest
    one, until nothing changes. What a node needs to know is a minimum, combined before the shuffle.
    """
    edges, state = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hooked = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(hooked.union(least).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def link_similar(docs: DataFrame, percent: int = 75, shingle: int = SHINGLE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, n_shingles and component_id of every document, its text's hash (``node``) and ``root``.

    Two documents link if their sets of distinct shingles of ``shingle`` words, A to Z in lower case,
    share at least ``percent`` hundredths of their union. component_id is the smallest id that
    can be reached by links. Documents without words, null texts included, link with nothing. A
    null id is greater than all others. Where ids are null or repeated, groups that have nothing in
    common can have the same component_id; ``root``, the smallest node of the group, tells them apart.
    """
    texts = keyed_texts(docs, id_column, text_column).select("id", F.col("hash").alias("node"), "text")
    spark = docs.sparkSession

    def count(batches):
        total = np.zeros(1 << COST_BITS, np.int64)
        for batch in batches:
            for _, _, data, bounds in textops.chunks(batch.column(0)):
                signatures = segment_signatures(*shingle_sets(data, bounds, shingle), percent)[0]
                np.add.at(total, signature_cells(signatures), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["cell", "n"])

    def describe(batches):
        for batch in batches:
            for first, last, data, bounds in textops.chunks(batch.column(2)):
                shingles, edges = shingle_sets(data, bounds, shingle)
                sketches = [parity_sketch(shingles[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                values = [batch.column(0)[first:last], batch.column(1)[first:last], pa.array(np.diff(edges)), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays(values, ["id", "node", "n", "sketch"])

    def sign(batches):
        for batch in batches:
            found = []
            nodes = batch.column(0).to_numpy()
            for first, _, data, bounds in textops.chunks(batch.column(1)):
                shingles, edges = shingle_sets(data, bounds, shingle)
                signatures, owner, *differ = segment_signatures(shingles, edges, percent, cost.value)
                found.append((signatures.view(np.int64), first + owner, np.diff(edges)[owner].astype(np.int32), *differ))
            if not found:
                continue
            signatures, owner, *counts = (np.concatenate(x) for x in zip(*found))
            part = signatures % len(parts)
            order = np.lexsort((owner, part))
            ends = pa.array(np.searchsorted(part[order], np.arange(len(parts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (signatures, nodes[owner], *counts)]
            yield pa.RecordBatch.from_arrays([pa.array(parts), *lists], ["part", "signature", "node", "n", "earlier", "crowded"])

    def collect_sets(marks):
        def run(batches):
            for batch in batches:
                mark = batch.column(3).to_numpy()
                batch = batch.filter(pa.array((marks.value[mark >> 5] >> (mark & 31).astype(np.uint32)) & 1 == 1))
                for first, last, data, bounds in textops.chunks(batch.column(2)):
                    shingles, edges = shingle_sets(data, bounds, shingle)
                    sets = [pack_set(shingles[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                    values = [batch.column(0)[first:last], batch.column(1)[first:last], pa.array(np.diff(edges)), pa.array(sets, pa.binary())]
                    yield pa.RecordBatch.from_arrays(values, ["id", "node", "n", "shingles"])

        return run

    def may_link(left, right, n_left, n_right):
        return least_difference(left, right) * (100 + percent) <= (n_left + n_right) * (100 - percent)

    def do_link(left, right, n_left, n_right):
        both = np.concatenate([unpack_set(left), unpack_set(right)])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (n_left + n_right - common)

    def links(pairs):
        """Those of the pairs that link."""
        pairs = materialize(_filter_pairs(_with_both(pairs, nodes, "sketch"), may_link))
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = wanted.join(rows.groupBy("node").agg(F.min("id").alias("id")), "node")  # one text per node
        wanted = materialize(wanted)
        marks = spark.sparkContext.broadcast(_marks(wanted))
        sets = map_batches(texts.select("id", "node", "text", _mark().alias("mark")), collect_sets(marks), "id long, node long, n long, shingles binary")
        sets = sets.join(wanted, ["id", "node"]).select("node", "n", "shingles")
        sets = materialize(sets.dropDuplicates(["node"]))
        return materialize(_filter_pairs(_with_both(pairs, sets, "shingles"), do_link))

    parts = _parts(spark)
    counts = map_batches(texts.select("text"), count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    costs = np.zeros(1 << COST_BITS, np.int64)
    costs[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()
    cost = spark.sparkContext.broadcast(costs)

    rows = materialize(map_batches(texts, describe, "id long, node long, n long, sketch binary"))
    nodes = rows.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    signed = map_batches(texts.select("node", "text"), sign, "part int, signature array<long>, node array<long>, n array<int>, earlier array<int>, crowded array<int>")
    path = scratch_path(spark, "signature-groups")
    _signature_groups(signed).write.parquet(path)
    groups = spark.read.parquet(path)

    near = links(_pairs(groups.select("node", "n", F.explode(F.array("before", "first")).alias("other")), percent))
    far = links(_pairs_between_components(groups, components(near), percent))
    roots = components(near.union(far))

    rooted = rows.select("id", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.where("n > 0").groupBy("root").agg(F.min("id").alias("component"))
    result = rooted.join(smallest, "root", "left").withColumn("component", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")))
    named = [F.when(F.col(c) != LAST_ID, F.col(c)).alias(name) for c, name in (("id", id_column), ("component", "component_id"))]
    return result.select(named[0], F.col("n").alias("n_shingles"), named[1], "node", "root")
