"""The stages from raw documents to packed sequences, on small built tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["n_lines", "n_removed_lines", "_common", "_key", "score", "lang_pred", "letters", "_id", "_kept", "kept", "n_words", "id", "hash", "row", "text_"]


@pytest.fixture(scope="module")
def crawl(spark):
    """Made-up pages with a menu line, a copied passage, copies and near copies, and columns named like those that stages add."""
    draw = random.Random(8)

    def prose(n):
        return " ".join(draw.choice(["the", "cat", "sat", "on", "a", "mat", "and", "slept", "all", "day"]) + draw.choice(["", "s", "ly"]) for _ in range(n))

    passage = prose(60)
    texts = [f"Home | Contact\n{prose(80)}" for _ in range(40)]
    texts += [f"{prose(70)} {passage} {prose(90)}" for _ in range(3)]
    texts += [texts[0], texts[1] + " more", None, "", "12 34 %%"]
    rows = [(i, t, "en", "site", 0, *(f"{c} {i}" for c in CLASHING)) for i, t in enumerate(texts)]
    schema = ", ".join(["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"`{c}` string" for c in CLASHING)])
    return spark.createDataFrame(rows, schema), passage


def test_each_stage_takes_effect_and_leaves_other_columns_alone(spark, crawl):
    docs, passage = crawl
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").persist()
        assert docs.columns == crawl[0].columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r[c] == f"{c} {r.doc_id}" for r in docs.collect() for c in CLASHING)
    assert set(kept["language_id"]) == set(range(45))
    assert not any("Contact" in t for t in kept["line_dedup"].values())
    assert set(kept["ngram_jaccard_join"]) == set(range(43))
    assert [i for i, t in kept["substring_dedup"].items() if passage in t] == [40]


def test_the_whole_run_packs_what_the_stages_keep(spark, crawl, tmp_path):
    crawl[0].write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(43))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_new_columns_avoid_the_names_of_others(spark):
    from parkflow.llm import language, lines

    docs = spark.createDataFrame([("the cat\nsat", "en", 7, 8, 9)], "text string, lang string, N_lines int, score int, _score int")
    judged = language.identify_language(docs, language.fit_filters(docs))
    assert judged.columns == [*docs.columns, "lang_pred", "__score"]
    assert judged.first()["score"] == 8
    cut = lines.drop_boilerplate_lines(docs, host_column="lang")
    assert cut.columns == [*docs.columns, "_n_lines", "n_removed_lines"]
    assert tuple(cut.first()) == ("the cat\nsat", "en", 7, 8, 9, 2, 0)


def test_unrelated_documents_stay_whatever_their_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(None, one), (None, two), (None, two + " more"), (5, three), (5, four), (5, four), (6, four + " more"), (None, None), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == 6
    assert {(None, one), (5, three), (5, four), (None, None), (None, " ")} < set(kept)
    assert ((None, two) in kept) != ((None, two + " more") in kept)


def test_languages_with_few_examples(spark):
    # Made-up sentences; two texts are all there is of the language.
    rare = ["今天天气很好,我们一起去公园散步吧。", "图书馆每天早上九点开门,晚上六点关门。"]
    rows = [(i, f"the cat number {i} sat on the mat and slept", "en") for i in range(80)] + [(100 + i, t, "zh") for i, t in enumerate(rare)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows}
