"""Repeated passages, strings and similar documents against brute force on small built tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from parkflow.llm import jaccard, repeats, substrings, suffixes

LAST = repeats.LAST_ID


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few distinct words: copies, near copies, null, empty, periodic and long ones."""
    draw = random.Random(7)
    base = [" ".join(draw.choice(["a", "b", "cc", "Dé", "e\n"]) for _ in range(draw.choice([0, 2, 6, 40, 90]))) for _ in range(40)]
    near = [" ".join("zz" if draw.random() < 0.02 else w for w in b.split(" ")) for b in base]
    odd = [None, "", " \t\n", "x" * 500, "a b " * 90, "A B " * 90, base[3], base[3]]
    texts = base + near + odd
    return [(i, t) for i, t in enumerate(texts)] + [(None, base[4]), (5, base[5]), (5, "other text under the same id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(k, t, "clash", 1) for k, t in rows], "doc_id long, text string, hash string, id int")


def order(key):
    return LAST if key is None else key


@pytest.mark.parametrize("window", [2, 5, 11])
def test_passages_that_an_earlier_document_has(docs, rows, window):
    first = {}
    for key, text in rows:
        words = words_of(text)
        for i in range(len(words) - window + 1):
            w = tuple(words[i : i + window])
            first[w] = min(first.get(w, LAST), order(key))
    expected = []
    for key, text in rows:
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < order(key):
                gone[i : i + window] = [True] * window
        expected.append((order(key), len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    found = substrings.drop_repeated_passages(docs, window).collect()
    assert sorted((order(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == sorted(expected)
    laid_out = substrings.drop_repeated_passages(docs, window, layout=True).collect()
    assert sorted((order(r.doc_id), " ".join(words_of(r.kept))) for r in laid_out) == sorted((e[0], e[3]) for e in expected)


@pytest.mark.parametrize("length", [4, 30])
def test_strings_that_occur_more_than_once(docs, rows, length):
    seen = Counter()
    for _, text in rows:
        data = (text or "").encode()
        seen.update(data[i : i + length] for i in range(len(data) - length + 1))
    expected = []
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.append((order(key), len(data), runs, sum(gone), bytes(b for b, g in zip(data, gone) if not g)))
    found = suffixes.drop_repeated_strings(docs, length).collect()
    assert sorted((order(r.doc_id), r.n_bytes, len(r.spans), sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in found) == sorted(expected)


def shingles(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_components(rows):
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), LAST), order(key))
    return sorted((order(k), len(sets[i]), least[root(i)]) for i, (k, _) in enumerate(rows))


def test_similar_documents(docs, rows):
    found = jaccard.link_similar(docs).collect()
    assert sorted((order(r.doc_id), r.n_shingles, order(r.component_id)) for r in found) == brute_components(rows)


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(30)] + [(50, 51), (52, 51)]
    found = {r.node: r.root for r in jaccard.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {n: r for n, r in found.items() if n != r} == {**dict.fromkeys(range(1, 31), 0), 51: 50, 52: 50}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.drop_repeated_passages(empty).collect() == []
    assert suffixes.drop_repeated_strings(empty).collect() == []
    assert jaccard.link_similar(empty).collect() == []


@pytest.mark.parametrize("earlier", [False, True])
def test_texts_are_cut_once_to_count_phrases(spark, docs, rows, earlier):
    cut = spark.sparkContext.accumulator(0)

    def read(data, bounds):
        cut.add(len(bounds) - 1)
        return repeats.byte_symbols(data, bounds)

    texts = repeats.keyed_texts(docs, "doc_id", "text")
    repeats.mark_repeats(texts, repeats.Symbols(read, 600), earlier).collect()
    assert cut.value == len(rows)  # no text is long enough to need its windows compared


def test_copies_at_hand_are_not_counted_elsewhere():
    block, ids = np.array([7, 9, 7, 7, 8], np.uint64), np.array([4, 1, 2, 2, 3])
    assert repeats._counted_here(block, ids, earlier=False).tolist() == [0, 1, 3, 0, 1]
    assert repeats._counted_here(block, ids, earlier=True).tolist() == [0, 1, 1, 1, 1]
    assert not len(repeats._counted_here(block[:0], ids[:0], earlier=False))
