"""Estimates and similarity against exact, brute-force answers at sf0.01."""

import pytest
from pyspark.sql import functions as F

from tidewire import tables
from tidewire.functions.text import title_tokens
from tidewire.operators import sketches, words


@pytest.fixture(scope="module")
def h(spark, sf001):
    return tables.headlines(spark, sf001)


def test_vocabulary_size(h):
    est = sketches.approx_vocabulary_size(h).first()["n_words"]
    exact = h.select(F.explode(title_tokens("title")).alias("w")).distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_lag_quantiles(h):
    from tidewire.operators.counts import lag_seconds
    est = {r.source: r for r in sketches.approx_lag_quantiles(h).collect()}
    lags = h.where("source IS NOT NULL AND ts IS NOT NULL").select("source", lag_seconds().alias("lag")).toPandas()
    for source, g in lags.groupby("source"):
        v = sorted(g["lag"])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            import math
            exact = v[max(0, math.ceil(q * len(v)) - 1)]
            got = est[source][name]
            assert abs(got - exact) <= max(0.05 * abs(exact), 1.0 if abs(exact) < 20 else 0.0), (source, name)


def test_heavy_hitters(h):
    exact = words.word_counts(h.select("title"))
    n = exact.agg(F.sum("count")).first()[0]
    got = {r.word: r.est_count for r in sketches.approx_top_words(h).collect()}
    ex = {r.word: r["count"] for r in exact.collect()}
    assert all(w in got for w, c in ex.items() if c >= 0.01 * n)
    assert all(ex[w] >= 0.0025 * n and abs(got[w] - ex[w]) <= 0.01 * ex[w] for w in got)


def test_word_pairs_on_small_rows(spark):
    df = spark.createDataFrame([("war iran war ship",), ("iran ship",), ("war iran war ship",), (None,)], "title string")
    got = {(r.word1, r.word2): r["count"] for r in words.word_pair_counts(df).collect()}
    assert got == {("iran", "war"): 2, ("ship", "war"): 2, ("iran", "ship"): 3}
