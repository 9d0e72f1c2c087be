"""Spelling variants equal those of comparing every word with every other."""

import random
import re
from collections import Counter

from tidewire.llm import spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(texts, min_length, min_count=2, ratio=10):
    low = str.maketrans(spelling_variants.UPPER, spelling_variants.LOWER)
    n = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= min_length)
    n = {w: k for w, k in n.items() if k >= min_count}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def test_equals_comparing_all_words(spark):
    rng = random.Random(3)
    # Words over few letters, so runs of equal letters and near words abound; frequencies span three steps of ten.
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randrange(3, 7))) for _ in range(250)]
    texts = [" ".join([w] * rng.choice([1, 2, 3, 30, 400])) + "." for w in words] + [None, "", "Ab-aB AB, 12"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    got = [tuple(r) for r in spelling_variants.group_variants(docs, min_length=3).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(texts, 3)
    assert any(form and form != root for _, _, _, form, _, root in got)


def test_odd_texts(spark, odd_docs, no_docs):
    long = "xy" * 40_000
    docs = odd_docs.select("text").unionByName(spark.createDataFrame([(long,), (long + "z",), (long + " " + long + "z",)], "text string"))
    texts = [r["text"] for r in docs.collect()]
    got = {tuple(r) for r in spelling_variants.group_variants(docs).collect()}
    assert {r[0]: r[2] for r in got}[long] == 1
    assert {r[:2] for r in got} == {r[:2] for r in _plain([t for t in texts if len(t or "") < 30_000], 7)} | {(long, 2), (long + "z", 2)}
    assert spelling_variants.group_variants(no_docs).count() == 0
