"""Stages of the corpus pipeline on rows built here."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tidewire.llm.columns import written
from tidewire.tables import read_table


def test_unlabelled_corpus_stays(spark, sf0001):
    texts = ["A text whose language nobody has named", "Ещё один", "12 + 30 = 42", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, sf0001)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_rows_without_own_id(spark, sf0001):
    text = "This text has more than ten different words and stands here several times over"
    rows = [(-1, text, "en"), (-1, text, "en"), (None, text, "en"), (None, "1 2 3", "en"), (None, "Three short words", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda stage: sorted((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, sf0001).collect())
    copies = [(-1, text), (-1, text), (0, text)]
    assert kept(corpus_pipeline.good_quality) == copies
    assert kept(corpus_pipeline.without_near_copies) == [(-1, text), (0, "1 2 3"), (0, "Three short words")]
    assert kept(corpus_pipeline.known_language) == [*copies, (0, "Three short words")]


def test_near_copies_are_found_without_copying_the_texts(spark, sf001, monkeypatch):
    docs = read_table(spark, sf001, "documents")
    names = []
    monkeypatch.setattr(corpus_pipeline, "written", lambda df, name: names.append(name) or written(df, name))
    kept = corpus_pipeline.without_near_copies(spark, docs, sf001)
    assert names == ["near-copies"]
    assert kept.count() == kept.select("doc_id").distinct().count() < docs.count()


def test_texts_are_sent_once_to_find_their_language(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(500)
    kept = corpus_pipeline.known_language(spark, docs, sf001)
    assert kept.schema.simpleString() == docs.schema.simpleString() and kept.exceptAll(docs).count() == 0
    sent = kept._jdf.queryExecution().analyzed().toString().split("MapInArrow")[1].split("Project [")[1].split("]")[0]
    assert sent.count("text#") == 1


def test_gibberish_goes_and_language_stays(spark, sf001):
    rng = random.Random(2)
    docs = read_table(spark, sf001, "documents")
    # Made-up text: random letters in no language.
    junk = [(-i, "".join(rng.choice("bcdfghjklmnpqrstvwxyz ") for _ in range(400)), None) for i in range(1, 9)]
    both = docs.select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame(junk, "doc_id long, text string, lang string"))
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, both, sf001).select("doc_id").collect()}
    assert kept >= {r["doc_id"] for r in docs.select("doc_id").collect()} and not kept & {i for i, _, _ in junk}


def test_whole_pipeline(spark, sf0001, odd_docs, no_docs, monkeypatch):
    docs = read_table(spark, sf0001, "documents")
    odd = odd_docs.select("doc_id", "text", "lang", F.lit("s").alias("source"), "n_chars")
    for table in (docs.unionByName(odd, True), docs.limit(0)):
        monkeypatch.setattr(corpus_pipeline, "read_table",
                            lambda s, root, name: table if name == "documents" else read_table(s, root, name))
        rows = corpus_pipeline.run(spark, sf0001).collect()
        assert bool(rows) == bool(table.count())
    clean = read_table(spark, sf0001, "documents").where("text is not null")
    redacted = corpus_pipeline.without_personal_data(spark, clean, sf0001)
    assert redacted.columns == clean.columns and redacted.count() == clean.count()
