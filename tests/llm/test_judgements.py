"""Languages, lines, URLs, fingerprints and top products on built rows and held-out rows."""

import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from parkflow.llm import fingerprints, language, lines, queries, topk, urls


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.max("score")).first()
    assert right > 0.97 and score <= 1


def test_texts_without_letters_or_examples(spark):
    docs = spark.createDataFrame([(1, "12 %%", "en"), (2, None, None), (3, "", "de"), (4, "the cat", None)], "doc_id long, text string, lang_pred_ string")
    nothing = language.fit_filters(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert {(r.lang_pred, r.score) for r in language.identify_language(docs, nothing).collect()} == {("und", 0.0)}
    learned = language.fit_filters(spark.createDataFrame([("the cat sat on the mat " * 5, "en"), ("der hund und die katze " * 5, "de")], "text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, learned).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en"}


def test_more_languages_than_a_word_has_bits(spark):
    letters = "abcdefghijklm"
    made = [(f"{a}{b}{a}{a} {b}{b}{a}{b} {a}{b}{b}{a}", f"{a}{b}") for a in letters for b in letters if a != b]  # made-up languages
    docs = spark.createDataFrame(made, "text string, lang string")
    found = language.identify_language(docs, language.fit_filters(docs)).collect()
    assert len(found) == 156 and all(r.lang == r.lang_pred for r in found)


def test_sample_is_bounded_and_free_of_copies(spark):
    texts = [("copied", "en")] * 500 + [(f"text {i}", "en") for i in range(300)] + [("eins", "de"), ("eins", "de"), ("zwei", "de")]
    rows = spark.createDataFrame(texts, "text string, lang string")
    for limit in (1, 20, 1000):
        found = [tuple(r) for r in language.sample_texts(rows, {"en": 301, "de": 2}, limit).collect()]
        assert len(set(found)) == len(found) == min(limit, 301) + min(limit, 2)


def test_boilerplate_lines(spark):
    pages = [(i, f"menu\nown text {i}\n\nend {i % 2}", "big") for i in range(40)] + [(90 + i, "menu\nmine", "small") for i in range(3)] + [(99, None, None)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in lines.drop_boilerplate_lines(docs, 0.6).collect()}
    assert len(found) == 44
    assert found[3] == ("own text 3\n\nend 1", 4, 1)
    assert found[90] == ("menu\nmine", 2, 0)  # too few pages to tell
    assert found[99] == (None, 0, 0)
    assert lines.drop_boilerplate_lines(docs.limit(0)).collect() == []


def test_copied_pages_are_no_boilerplate(spark):
    copied = "menu\nan article\nthat was copied"
    pages = [(i, copied, "site") for i in range(20)] + [(20 + i, f"menu\nown text {i}", "site") for i in range(20)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.drop_boilerplate_lines(docs).collect()}
    assert found == {i: "an article\nthat was copied" if i < 20 else f"own text {i - 20}" for i in range(40)}


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("https://example.com/de/x#top", "example.com", "/de/x", "example.com/de/", "block"),
        ("https://m.some.org/fr/", "m.some.org", "/fr/", "org/fr/", "allow"),
        ("https://badexample.com/de/", "badexample.com", "/de/", None, None),
        ("http://some.net", "some.net", "", None, None),
        ("no-scheme.net/a", "", "", None, None),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = urls.judge_urls(pages, queries.URL_RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == verdict or (verdict is None and row.verdict in ("allow", "block"))


def test_url_characters_decide_where_no_rule_fits(spark):
    rules = [urls.Rule("allow", "good.org"), urls.Rule("block", "bad.org")]
    made = [f"http://good.org/news/article-{i}" for i in range(200)] + [f"http://bad.org/casino/win$$${i}" for i in range(200)]
    pages = spark.createDataFrame([*enumerate(made), (900, "http://else.com/news/article-x"), (901, "http://else.com/casino/win$$$x")], "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).where("page_id >= 900").collect()}
    assert found == {900: "allow", 901: "block"}


def test_fingerprints_of_edits(spark):
    texts = {1: "one two three four five six seven eight nine", 2: "", 3: "é" * 10, 5: "alpha beta gamma delta " * 9, 9: "x y\nz w"}
    docs = spark.createDataFrame([*texts.items(), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.compare_edits(fingerprints.edited_documents(docs).withColumn("digest", F.sha2("edited", 256)), ["doc_id", "digest"]).collect()}
    ring = [*sorted(texts, reverse=True), None]
    for i, key in enumerate(ring):
        text, after = texts.get(key, ""), texts.get(ring[(i + 1) % len(ring)], "")
        cut = len(text) // 3
        assert found[key].digest == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert 0 <= found[key].near_next <= 1
    assert found[2].near_edited == 1.0 and found[5].near_edited > found[5].near_next


def test_fingerprints_add_up(spark):
    rows = [("both", "a b c d\ne f g"), ("swapped", "e f g\na b c d"), ("one", "a b c d"), ("two", "e f g")]
    vectors = fingerprints.text_vectors(spark.createDataFrame(rows, "key string, text string"), ["key"])
    v = {r.key: r.vector for r in vectors.collect()}
    assert v["both"] == v["swapped"]
    pair = spark.createDataFrame([(v["one"], v["two"], v["both"])], "one array<long>, two array<long>, both array<long>")
    row = pair.select(fingerprints.add(F.col("one"), F.col("two")).alias("sum"), fingerprints.subtract(F.col("both"), F.col("two")).alias("rest")).first()
    assert row["sum"] == v["both"] and row["rest"] == v["one"]


def test_highest_products(spark):
    import random

    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 1) * (1 + i % 5) for _ in range(6)]) for i in range(300)]
    rows += [(1000, rows[0][1]), (1001, rows[0][1]), (0, rows[0][1]), (2000, None), (2001, [1.0, None] * 3), (2002, [math.nan] * 6), (2003, [0.0] * 6), (None, [1.0] * 6)]
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for n, (i, v) in enumerate(good):
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for m, (j, w) in enumerate(good) if m != n)
            expected += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:4])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.highest_products(table, F.col("id") % 10 == 0, k=4).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_url_model_counts_every_url(spark):
    made = spark.range(30_000).selectExpr("concat('http://a.org/', id) as url", "if(id % 3 = 0, 'block', 'allow') as verdict")
    model = urls.fit_url_model(made.unionByName(made.limit(50)))
    held = made.selectExpr("verdict", "pmod(xxhash64(url), 5) = 0 as held", "length(url) as n").where("not held").groupBy("verdict").sum("n")
    characters = {r[0]: r[1] for r in held.collect()}
    for verdict, table in (("allow", model.accepted), ("block", model.rejected)):
        assert table.sum(axis=1, dtype=float).tolist() == [characters[verdict] * (urls.CONTEXT + 1)] * 2
