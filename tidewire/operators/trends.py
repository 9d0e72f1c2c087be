"""What stands out in the headlines: bursts, rising words, distinctive words, shared stories.

All work on counts: rows are aggregated before anything is compared, so a busy
source or a common word costs one row for each partition in the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import collapse_ws, is_blank
from tidewire.functions.timefmt import poll_time
from tidewire.operators.counts import minute_windows
from tidewire.operators.words import word_counts


def source_bursts(df: DataFrame, multiple: float = 5) -> DataFrame:
    """Minutes in which a source has more than `multiple` times the headlines of its median minute.

    The median is exact, over the source's minutes with at least one headline. Its
    state is one entry for each different count, not one for each minute.
    """
    minutes = minute_windows(df.select("source", "ts")).groupBy("source", "window_start").agg(
        F.count(F.lit(1)).alias("count"))
    usual = minutes.groupBy(F.col("source").alias("of")).agg(F.median("count").alias("median_count"))
    return minutes.join(usual, F.col("source").eqNullSafe(F.col("of"))).where(
        F.col("count") > multiple * F.col("median_count")).select("source", "window_start", "count", "median_count")


def _best(scored: DataFrame, group: str, by: str, k: int) -> DataFrame:
    """The k words with the largest `by` in each group, ranked; ties by word."""
    order = Window.partitionBy(group).orderBy(F.desc(by), F.asc("word"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def rising_words(df: DataFrame, k: int = 15, stop=None) -> DataFrame:
    """For each poll hour, the k words whose count rose most over the clock hour before.

    A word that the hour before doesn't have, or that has no headlines at all, rises from 0.
    """
    hours = df.select(F.date_trunc("hour", poll_time("tick")).alias("hour"), "title")
    counts = word_counts(hours, stop, by=("hour",))
    earlier = Window.partitionBy("word").orderBy("hour")
    follows = F.lag("hour").over(earlier) == F.col("hour") - F.expr("INTERVAL 1 HOUR")
    previous = F.when(follows, F.lag("count").over(earlier)).otherwise(F.lit(0))
    rises = counts.withColumn("previous", previous).withColumn("rise", F.col("count") - F.col("previous"))
    return _best(rises.where("rise > 0"), "hour", "rise", k).select("hour", "rank", "word", "count", "previous", "rise")


def distinctive_words(df: DataFrame, k: int = 15, stop=None) -> DataFrame:
    """For each source, the k words that most set its headlines apart from all others'.

    Words that are more frequent in the source than elsewhere are scored by their
    log-likelihood ratio.
    """
    here = word_counts(df.where(F.col("source").isNotNull()).select("source", "title"), stop, by=("source",))
    everywhere = here.groupBy("word").agg(F.sum("count").alias("word_total"))
    # One row for each source, so one task can add them up.
    sizes = here.groupBy("source").agg(F.sum("count").alias("c"))
    sizes = sizes.withColumn("d", F.sum("c").over(Window.partitionBy()) - F.col("c"))
    a, b, c, d = F.col("count"), F.col("word_total") - F.col("count"), F.col("c"), F.col("d")
    exact = lambda x, y: x.cast("decimal(18,0)") * y.cast("decimal(18,0)")

    def share(observed: Column, size: Column) -> Column:
        expected = size * (a + b) / (c + d)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    scored = here.join(everywhere, "word").join(sizes, "source").where(exact(a, d) > exact(b, c)).withColumn(
        "score", 2 * (share(a, c) + share(b, d)))
    return _best(scored, "source", "score", k).select("source", "rank", "word", "count", "score")


def shared_headlines(df: DataFrame) -> DataFrame:
    """Titles that at least two sources carry, and which source had each first.

    Titles and sources are compared without regard to case and white space, so two
    spellings of one outlet count as one.
    """
    plain = lambda name: collapse_ws(F.lower(name)).alias(name)
    rows = df.where(~is_blank(F.col("source")) & ~is_blank(F.col("title"))).select(plain("source"), plain("title"), "tick")
    per_source = rows.groupBy("title", "source").agg(F.count(F.lit(1)).alias("n"), F.min("tick").alias("first"))
    return per_source.groupBy("title").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("n").alias("sightings"), F.min("first").alias("first_tick"),
        F.min_by("source", F.struct("first", "source")).alias("first_source")).where("sources >= 2")
