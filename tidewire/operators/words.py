"""Word operators: tokens, stop-word filtering, word counts and top-k lists.

Counting explodes titles into one row per token and aggregates with a partial
(map-side) count before the shuffle, so a very frequent word costs one row per
partition in the exchange, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import (
    DASHBOARD_STOP_WORDS,
    STREAM_STOP_WORDS,
    is_stop_word,
    title_tokens,
    without_stop_words,
)


def tokenize(df: DataFrame, keep: tuple[str, ...] = ("tick", "source")) -> DataFrame:
    """One row per token occurrence of `title`, carrying the `keep` columns."""
    return df.select(*keep, F.explode(title_tokens("title")).alias("word"))


def stopword_filter(tokens: DataFrame, stop=None) -> DataFrame:
    """Remove token rows whose `word` is in the stop list (default: dashboard)."""
    return tokens.where(~is_stop_word(F.col("word"), stop))


def word_counts(df: DataFrame, stop=None, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every non-stop word, optionally per group columns `by`."""
    toks = df.select(*by, F.explode(without_stop_words(title_tokens("title"), stop)).alias("word"))
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_k(counts: DataFrame, k: int = 15, key: str = "word", value: str = "count") -> DataFrame:
    """The k rows with the largest `value`, ties by `key` ascending, ranked 1..k.

    Planned as TakeOrderedAndProject: each partition keeps its own k best rows,
    so only k rows per partition reach the final task.
    """
    best = counts.orderBy(F.desc(value), F.asc_nulls_last(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc_nulls_last(key)))
    return best.select(rank.cast("int").alias("rank"), key, value)


def top_k_by_group(counts: DataFrame, group: list[str], k: int = 15,
                   key: str = "word", value: str = "count") -> DataFrame:
    """Per-group top k, ranked 1..k, ties by `key` ascending.

    A `row_number() <= k` filter becomes a WindowGroupLimit, which trims each
    group to k rows before and after the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(value), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", key, value)


def word_pair_counts(df: DataFrame, stop=None) -> DataFrame:
    """Number of rows whose title holds both words of each unordered word pair.

    Identical titles are merged first (re-polling repeats them), so each
    distinct title's pairs are generated once and weighted by its row count.
    """
    titles = df.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    ws = F.array_sort(F.array_distinct(without_stop_words(title_tokens("title"), stop)))
    with_words = titles.select(ws.alias("ws"), "n").where(F.size("ws") >= 2)
    pairs = F.expr(
        "flatten(transform(sequence(1, size(ws) - 1), i -> "
        "transform(slice(ws, i + 1, size(ws) - i), w -> "
        "named_struct('word1', element_at(ws, i), 'word2', w))))"
    )
    exploded = with_words.select(F.explode(pairs).alias("p"), "n")
    return exploded.groupBy(F.col("p.word1").alias("word1"), F.col("p.word2").alias("word2")).agg(
        F.sum("n").alias("count")
    )


def top_word_pairs(df: DataFrame, k: int = 50, stop=None) -> DataFrame:
    counts = word_pair_counts(df, stop)
    order = [F.desc("count"), F.asc("word1"), F.asc("word2")]
    best = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "word1", "word2", "count")


__all__ = [
    "DASHBOARD_STOP_WORDS",
    "STREAM_STOP_WORDS",
    "tokenize",
    "stopword_filter",
    "word_counts",
    "top_k",
    "top_k_by_group",
    "word_pair_counts",
    "top_word_pairs",
]
