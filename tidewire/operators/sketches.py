"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Each estimate is one aggregate whose partial state has a fixed size (HLL++
registers, a quantile summary, a frequent-items sketch), so partial aggregation
merges sketches instead of shuffling rows, whatever the skew of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import title_tokens, without_stop_words
from tidewire.operators.counts import lag_seconds



def approx_vocabulary_size(df: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct title tokens (HLL++, relative sd `rsd`)."""
    words = df.select(F.explode(title_tokens("title")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words"))


def approx_stories_per_source(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (title, url) stories per source (HLL++ per group)."""
    rows = df.where(F.col("source").isNotNull() & F.col("title").isNotNull())
    story = F.struct(F.col("title"), F.coalesce(F.col("url"), F.lit("")))
    return rows.groupBy("source").agg(F.approx_count_distinct(story, rsd).cast("double").alias("stories"))


def approx_lag_quantiles(df: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Per source: exact row count and approximate p50/p90/p99 of ingest lag."""
    rows = df.where(F.col("source").isNotNull() & F.col("ts").isNotNull())
    q = F.percentile_approx(lag_seconds(), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "source", "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_words(df: DataFrame, support: float = 0.005, candidates: int = 1000,
                     tracked: int = 20000, stop=None) -> DataFrame:
    """Heavy-hitter words: those holding at least `support` of all token occurrences.

    Pass one finds candidates with a frequent-items sketch (`approx_top_k`,
    bounded by `tracked` counters per partial aggregate). Pass two counts only
    those candidates exactly: the candidate list has at most `candidates`
    entries, a proven bound, so it is broadcast. Reported counts are exact.
    """
    words = df.select(F.explode(without_stop_words(title_tokens("title"), stop)).alias("word"))
    sketch = words.agg(
        F.expr(f"approx_top_k(word, {candidates}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n_tokens"),
    )
    cand = sketch.select(F.explode("top.item").alias("word"), "n_tokens")
    exact = words.join(F.broadcast(cand), "word").groupBy("word", "n_tokens").agg(
        F.count(F.lit(1)).alias("c")
    )
    return exact.where(F.col("c") >= F.col("n_tokens") * F.lit(support)).select(
        "word", F.col("c").cast("double").alias("est_count")
    )
