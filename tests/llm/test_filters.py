"""Language, quality, license and personal data operators on rows built here."""

import re
from collections import Counter

import numpy as np
import pytest

from tidewire.llm import language_id, license_scan, personal_data, quality_rules
from tidewire.tables import read_table


def test_language_on_held_out_documents(spark, sf001, odd_docs, no_docs):
    docs = read_table(spark, sf001, "documents")
    found = language_id.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out and lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows) > 0
    trained = language_id.train(docs, docs_per_language=5, steps=5)
    for r in language_id.identify(odd_docs, trained).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] != "und") == letters and 0 <= r["score"] <= 1
    assert language_id.train(docs.where("lang is null")) is None
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, None).collect()} == {"und"}
    assert language_id.identify(no_docs, trained).count() == 0


def test_gradients_match_differences():
    model = language_id.ByteGRU(3, hidden=4)
    model.weights = [w.astype(float) for w in model.weights]
    words, labels = np.frombuffer(b"abcabdxyz", np.uint8).reshape(3, 3), np.array([0, 1, 2])

    def loss():
        p = model.probabilities(words)[0]
        return -np.log(p[:, np.arange(3), labels]).mean()

    for weight, gradient in zip(model.weights, model.gradients(words, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-3
        up = loss()
        weight[at] -= 2e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradient[at], rel=0.02)
        weight[at] += 1e-3


def _quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), repeated, len(words) < 10 or 100 * repeated > 20 * len(words))


def test_quality_counts_and_cutoffs(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    judged = quality_rules.judge(odd_docs, labels)
    got = Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"],
                   r["base_failed"]) for r in judged.collect())
    assert got == Counter((r["doc_id"], *_quality(r["text"])) for r in odd_docs.collect())
    assert judged.where("kept = base_failed").count() == 0  # one label proves nothing, so no rule applies
    assert quality_rules.judge(no_docs, labels).count() == 0


def test_cutoff_limits_false_rejection():
    good = {5: 9000, 20: 900, 100: 100}
    cutoff = quality_rules.choose_cutoff(good, 10_000, 0.02, 0.01)
    rejected = sum(n for step, n in good.items() if step > 200 * cutoff)
    assert rejected == 100 and quality_rules.binomial_at_most(rejected, 10_000, 0.02) <= 0.01
    assert quality_rules.choose_cutoff({5: 50}, 50, 0.02, 0.01) is None
    assert quality_rules.binomial_at_most(1, 2, 0.5) == pytest.approx(0.75)


def test_few_labels_reject_junk(spark):
    # Made-up documents: 120 good ones in each of two languages, and junk with symbols after every word.
    good = "Plain words that differ from each other make up this short text number"
    rows = [(i, f"{good} {i}", "de" if i % 2 else "fr", 1) for i in range(240)]
    rows += [(i, f"{good} {i}".replace(" ", " $$$ "), "de" if i % 2 else "fr", None) for i in range(240, 250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.judge(docs.drop("quality"), docs.select("doc_id", "quality")).where("not base_failed")
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(240))
    assert judged.count() == 250


def test_licenses(spark, odd_docs, no_docs):
    texts = ["Released under the MIT License.", "mit der license", "CC-BY cc by", None,
             "x\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in license_scan.scan(docs).collect()}
    assert tuple(rows[0])[1:] == (5, 1, 3, 3, "mit", "mit", 1.0)
    assert tuple(rows[1])[1:] == (3, 0, None, None, "", "", 0.0)
    assert tuple(rows[2])[1:6] == (4, 2, 0, 2, "cc-by")
    assert (rows[4]["n_base"], rows[4]["labels"], rows[4]["score"]) == (0, "mit", 1.0)
    assert license_scan.scan(odd_docs).count() == odd_docs.count()
    assert license_scan.scan(no_docs).count() == 0


def test_wrapped_license_notices(spark):
    texts = ["# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software",
             "Redistribution and use in source and binary forms, with or without\r\nmodification, are permitted"]
    texts += ["\n".join(t.split(" ")) for t in texts]
    # Wherever the notice starts, it lies whole within a block.
    rows = [("mit" if i % 2 == 0 else "bsd", "word " * before + t) for i, t in enumerate(texts) for before in range(0, 70, 3)]
    rows.append(("", texts[0].replace("\n", "\n" + "word " * 100)))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in license_scan.scan(docs).collect()}
    assert found == {i: label for i, (label, _) in enumerate(rows)}


def _licenses(text, notices, threshold=0.9):
    """Labels by looking at every run of words for every notice."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    def runs(n):
        for start in (i for i, w in enumerate(words) if w in n.words):
            held = words[start:start + n.span]
            shared = n.words & set(held)
            if len(shared) >= n.needed:
                yield start, start + n.span - 1, len(shared), start + max(map(held.index, shared))

    known = [license_scan.Notice.of(*n, threshold) for n in notices]
    return {n.label for n in known for start, _, shared, end in runs(n)
            if not any(s <= start and last >= end and more > shared
                       for r in known if r.label != n.label and n.resembles(r) for s, last, more, _ in runs(r))}


def test_notices_that_resemble_each_other(spark):
    texts = {
        "Licensed under the GNU Lesser General Public License, version 2.1": "lgpl",
        "Licensed under the GNU General Public License, version 2": "gpl",
        "# This library is free software; you can redistribute it and/or modify\n# it under the terms of the GNU "
        "Lesser General Public\n# License as published by the Free Software Foundation": "lgpl",
        "all of us have human rights and some seats are reserved": "",
        "It was released late, and under pressure the team at MIT lost its license": "",
        "(c) 2020. All rights reserved. Released under the MIT license": "all-rights-reserved,mit",
        "licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "reserved: all rights": "all-rights-reserved",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["labels"] for r in license_scan.scan(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_notices_against_every_run_of_words(spark):
    notices = [("ab", "a b c d e"), ("ax", "a x b c d e f"), ("cd", "c d"), ("rep", "e e f g h h")]
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("abcdefghx") + ["other"], size=rng.integers(0, 30))) for _ in range(400)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for threshold in (0.8, 1.0):
        found = {r["doc_id"]: set(filter(None, r["labels"].split(",")))
                 for r in license_scan.scan(docs, notices, threshold).collect()}
        assert found == {i: _licenses(t, notices, threshold) for i, t in enumerate(texts)}
        assert len({frozenset(x) for x in found.values()}) > 4


def test_personal_data(spark, odd_docs, no_docs):
    # Invented addresses, numbers and credentials.
    text = ('é a.b@mail.example, 10.0.0.255 1.2.3.256, 4111-1111-1111-1111, 4111 1111 1111 1112, +1 (555) 010-9999; '
            '+1 (555) 010-9999 4111111111111111 token = "0123456789abcdef0123"')
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.find(docs).collect()}
    kinds = Counter(s.split(":")[0] for s in rows[1]["base_spans"].split(","))
    assert kinds == {"email": 1, "ip": 1, "card": 1, "phone": 1}
    assert "email:2:18" in rows[1]["base_spans"] and rows[2]["spans"] == rows[3]["spans"] == ""
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[2] is None and clean[3] == "nothing here"
    assert "010-9999" not in clean[1] and "4111111111111111" not in clean[1] and "[email]" in clean[1]
    redacted = personal_data.redact(odd_docs)
    assert redacted.columns == odd_docs.columns and redacted.exceptAll(odd_docs).count() == 0
    assert personal_data.find(no_docs).count() == 0
