"""Ranked search, benchmark passages and the filter audit against brute force on small built tables."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from parkflow.llm import decontamination, filter_audit, ranking

LAST = (1 << 63) - 1
VOCABULARY = ["The", "cat", "zebra", "Ümlaut", "x9", "of", "to", "naïve", "rare", "BIG", "a-b", "end."]


def text_of(draw, words):
    return " ".join(draw.choices(VOCABULARY, weights=range(1, len(VOCABULARY) + 1), k=words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: of many lengths, null, empty, without terms, copies, and one id for several rows."""
    draw = random.Random(5)
    texts = [text_of(draw, draw.choice([1, 3, 12, 30, 200])) for _ in range(150)]
    texts += [None, "", "--- \n", texts[0], texts[0], texts[7], "rare " * 300]
    return [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (4, texts[4]), (4, "another zebra")]


@pytest.fixture(scope="module")
def items(rows):
    """Made-up items: passages of documents, short ones, and ones that occur nowhere."""
    passages = [" ".join(t.split(" ")[5:40]) for _, t in rows[:60] if t and t.count(" ") > 40]
    return list(enumerate([*passages, "zebra", "BIG cat", "unseen words only", "", None, "rare rare rare", passages[0] + " unseen"]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(k, t, "clash", 1) for k, t in rows], "doc_id long, text string, items string, n_words int").repartition(3)


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_ranking(rows, items, k):
    counts = [Counter(terms_of(t)) for _, t in rows]
    lengths = [sum(c.values()) for c in counts]
    n_docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(t for c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (key, _), count, n in zip(rows, counts, lengths):
            m = 10 + (90 * n * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 8 * m))
                for t in set(terms_of(text))
                if count[t]
            )
            if score > 0:
                scores.append((-score, LAST if key is None else key))
        out += [(item, i + 1, key, -s) for i, (s, key) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes, block_chars", [(1 << 25, 1 << 23), (500, 300)])
def test_ranking_equals_scoring_every_document(spark, docs, rows, items, shard_bytes, block_chars):
    table = spark.createDataFrame(items, "item_id long, text string")
    found = ranking.rank_documents(docs, table, k=7, shard_bytes=shard_bytes, block_chars=block_chars)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    got = sorted((r.item_id, r["rank"], LAST if r.doc_id is None else r.doc_id, r.score) for r in found.collect())
    assert got == brute_ranking(rows, items, 7)


def test_packed_blocks_give_back_their_postings():
    import numpy as np

    shard = ranking.Shard()
    vocabulary = np.sort(ranking.terms(np.frombuffer(b"a b c", np.uint8), np.array([0, 5]))[0])
    present = np.ones(1 << ranking.LOOKUP_BITS, bool)
    texts = [b"a " * (i % 5) + b"b z " * (i % 2) for i in range(400)]
    shard.add(np.arange(400), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), vocabulary, present)
    corpus = ranking.Corpus(400, 10, np.ones(3, np.int64), np.ones(3, np.int64))
    packed = {k: v for k, v in shard.pack().items() if k != "total"}
    reader = ranking.ShardReader(packed, corpus)
    holding = sorted(reader.whole_list(i)[0].tolist() for i in range(len(packed["term"])))
    assert holding == sorted([[i for i in range(400) if i % 5], [i for i in range(400) if i % 2]])


def brute_hits(rows, items, window):
    windows = defaultdict(set)
    for item, text in items:
        words = terms_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    out = []
    for key, text in rows:
        words = terms_of(text)
        hit, found = set(), set()
        for size in range(1, window + 1):
            for i in range(len(words) - size + 1):
                names = windows.get(tuple(words[i : i + size]))
                if names:
                    hit |= set(range(i, i + size))
                    found |= names
        out.append((LAST if key is None else key, len(words), sorted(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("window, block_chars", [(10, 1 << 23), (4, 1 << 23), (10, 400)])
def test_windows_of_items_are_found_wherever_they_occur(spark, docs, rows, items, window, block_chars):
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.mark_contamination(docs, table, window, block_chars=block_chars).collect()
    got = sorted((LAST if r.doc_id is None else r.doc_id, r.n_words, r.hit, r["items"]) for r in found)
    assert got == brute_hits(rows, items, window)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id string, text string")
    one_item = spark.createDataFrame([("a", "zebra")], "item_id string, text string")
    assert ranking.rank_documents(none, one_item).collect() == ranking.rank_documents(docs, no_items).collect() == []
    assert decontamination.mark_contamination(none, one_item).collect() == []
    assert {tuple(r.hit) for r in decontamination.mark_contamination(docs, no_items).collect()} == {()}


def brute_audit(rows, labels):
    least = {}
    for key, text, _ in rows:
        least[text or ""] = min(least.get(text or "", LAST), LAST if key is None else key)
    counts = defaultdict(Counter)
    for key, text, source in rows:
        text, key = text or "", LAST if key is None else key
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": key > least[text],
        }
        quality, toxic = labels.get(key, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, start=1):
                count = counts[source or "", "".join(order), step]
                first = fails[letter] and not gone
                count["redundant"] += fails[letter] and gone
                count["removed"] += first
                count["unique_fails"] += fails[letter] and sum(fails.values()) == 1
                count["good_lost"] += first and quality == 1
                count["toxic_lost"] += first and toxic == 1
                gone = gone or fails[letter]
                count["kept"] += not gone
    shapley = Counter()
    for (part, order, step), count in counts.items():
        shapley[part, order[step - 1]] += count["removed"]
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return sorted((*key, *(count[n] for n in names), shapley[key[0], key[1][key[2] - 1]]) for key, count in counts.items())


@pytest.fixture(scope="module")
def pages():
    """Made-up documents that fail any number of filters, with copies under larger and smaller ids."""
    draw = random.Random(9)
    made = []
    for i in range(120):
        words = [f"w{draw.randint(0, draw.choice([20, 4000]))}" for _ in range(draw.choice([10, 60, 90]))]
        text = " ".join(words) + draw.choice(["", " #", " A" * 40, "\tend\n"])
        made.append((draw.randint(0, 10**6), text, draw.choice(["one", "two", None])))
    copies = [(draw.randint(0, 10**6), t, s) for _, t, s in draw.choices(made, k=80)]
    odd = [(None, made[0][1], "one"), (None, made[0][1], "two"), (7, None, "one"), (8, "", "one"), (3, "same row", "two"), (3, "same row", "two")]
    return made + copies + odd


@pytest.mark.parametrize("batches", [1, 6])
def test_audit_counts_what_each_order_removes(spark, pages, tmp_path, batches):
    path = str(tmp_path / "documents.parquet")
    for part in range(6):
        spark.createDataFrame(pages[part::6], "doc_id long, text string, source string").coalesce(1).write.mode("append").parquet(path)
    labels = {key: (i % 2, i % 3 == 0) for i, (key, _, _) in enumerate(pages) if i % 4 and key is not None}
    table = spark.createDataFrame([(k, q, int(t)) for k, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = filter_audit.audit_filters(spark, path, table, batches=batches).select(*columns).collect()
    assert sorted(map(tuple, found)) == brute_audit(pages, labels)


def test_audit_of_a_single_file(spark, tmp_path):
    import pandas as pd

    path = str(tmp_path / "documents.parquet")
    pd.DataFrame({"doc_id": [1, 2], "text": ["a #", "a #"], "source": ["s", "s"]}).to_parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(spark, path, labels).where("filter_order = 'EDABC' and step <= 2").orderBy("step").collect()
    assert [(r.removed, r.redundant, r.kept) for r in found] == [(1, 0, 1), (1, 1, 0)]


def test_smaller_ids_retract_earlier_credits(spark):
    schema = "id long, size int, hash long, second_hash long, part string, mask int, good boolean, toxic boolean"

    def rows(*ids):
        return spark.createDataFrame([(i, 1, 1, 1, f"of {i}", 0, False, False) for i in ids], schema)

    none = spark.createDataFrame([], filter_audit.CREDIT_SCHEMA)
    first = filter_audit.credit_changes(rows(9, 5), none)
    second = filter_audit.credit_changes(rows(3, 8), first)
    third = filter_audit.credit_changes(rows(4), first.unionByName(second))
    assert [(r.id, r.n) for r in first.collect()] == [(5, 1)]
    assert sorted((r.id, r.n) for r in second.collect()) == [(3, 1), (5, -1)]
    assert third.collect() == []


def test_audit_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark, path, labels).where(F.col("kept") >= 0).collect() == []
