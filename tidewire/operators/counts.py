"""Counting operators over the headline table `(source, title, url, ts, tick)`.

Every count is of sightings: re-polled stories and exact repeats count again.
Group keys are compared exactly, and a null key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import is_blank, strip_ws
from tidewire.functions.timefmt import POLL_SECONDS, poll_epoch_seconds, poll_time



def total_headlines(df: DataFrame) -> DataFrame:
    """One row: every record, including all-null rows and exact repeats."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def count_by_source(df: DataFrame) -> DataFrame:
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("count"))


def minute_windows(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Rows with a time, tagged with their UTC minute [window_start, window_end)."""
    start = F.date_trunc("minute", F.col(ts))
    return df.where(F.col(ts).isNotNull()).withColumn("window_start", start)


def count_by_minute(df: DataFrame) -> DataFrame:
    """Rows per UTC minute of event time; empty minutes have no row."""
    counted = minute_windows(df.select("ts")).groupBy("window_start").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "count",
    )


def count_by_source_hour(df: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", F.col("ts")).alias("hour")
    return df.where(F.col("ts").isNotNull()).groupBy("source", hour).agg(F.count(F.lit(1)).alias("count"))


def rows_per_tick(df: DataFrame) -> DataFrame:
    return df.groupBy("tick").agg(F.count(F.lit(1)).alias("count"))


def source_coverage(registry: DataFrame, df: DataFrame) -> DataFrame:
    """Rows per registered source, zero for feeds that delivered nothing.

    Headlines are counted per source first (partial aggregation), so the join
    sees one row per source; the registry side is small and fixed.
    """
    counts = df.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    joined = registry.join(counts, "source", "left")
    return joined.select("source", "feed_url", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))


def sources_ranked(counts: DataFrame) -> DataFrame:
    """Rank the rows of `count_by_source`: count descending, source ascending, null last.

    The input has one row per distinct source, so the single ordered window
    runs over an aggregate, never over raw records.
    """
    w = Window.orderBy(F.desc("count"), F.asc_nulls_last("source"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "source", "count")


def preview(df: DataFrame, n: int = 5, width: int = 80) -> DataFrame:
    """The first n rows in full column order (nulls last), long strings cut to `width`."""
    cols = ["source", "title", "url", "ts", "tick"]
    order = [F.asc_nulls_last(c) for c in cols]
    first = df.select(*cols).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return first.select(
        F.row_number().over(w).cast("int").alias("row_no"),
        *[F.substring(c, 1, width).alias(c) for c in ("source", "title", "url")],
        "ts",
        "tick",
    )


def busiest_minutes(df: DataFrame, n: int = 10) -> DataFrame:
    """The n minutes with the most records, ties by earlier minute."""
    minutes = count_by_minute(df)
    order = [F.desc("count"), F.asc("window_start")]
    best = minutes.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "window_start", "count")


def drop_blank_titles(df: DataFrame) -> DataFrame:
    """Keep rows with a title holding a non-white-space character; empty urls stay."""
    return df.where(~is_blank(F.col("title")))


def drop_null_fields(df: DataFrame) -> DataFrame:
    """How many rows can enter time windows and word counts, next to the total."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("ts").alias("n_with_ts"),
        F.count("title").alias("n_with_title"),
    )


def lag_seconds(tick: str = "tick", ts: str = "ts"):
    """Seconds from event time to the poll that recorded it (negative if future-dated)."""
    poll_us = (F.lit(poll_epoch_seconds()) + F.col(tick) * F.lit(POLL_SECONDS)) * F.lit(1_000_000)
    return ((poll_us - F.unix_micros(F.col(ts))) / F.lit(1_000_000.0)).cast("double")


def ingest_lag(df: DataFrame) -> DataFrame:
    rows = df.where(F.col("source").isNotNull() & F.col("ts").isNotNull())
    lag = lag_seconds()
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(lag).alias("min_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.avg(lag).alias("avg_lag_s"),
    )


def source_activity(df: DataFrame) -> DataFrame:
    """Per source: rows, first and last tick, and the number of distinct ticks.

    Ticks are first reduced per (source, tick), so the distinct count is an
    ordinary count over a small aggregate.
    """
    per_tick = df.where(F.col("source").isNotNull()).groupBy("source", "tick").agg(F.count(F.lit(1)).alias("n"))
    return per_tick.groupBy("source").agg(
        F.sum("n").alias("rows"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.count(F.lit(1)).alias("active_ticks"),
    )


def headline_validation(df: DataFrame) -> DataFrame:
    """Per source data-quality counts: missing times, titles, links, future times."""
    title = F.col("title")
    url = F.col("url")
    future = F.col("ts") > poll_time("tick") + F.expr(f"INTERVAL {POLL_SECONDS} SECONDS")
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(title.isNull()).alias("null_title"),
        F.count_if(title.isNotNull() & is_blank(title)).alias("blank_title"),
        F.count_if(url.isNull() | (url == "")).alias("no_url"),
        F.count_if(F.coalesce(future, F.lit(False))).alias("future_ts"),
    )


def unregistered_sources(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Headline sources missing from the registry, with the registered name they likely mean.

    Sources are counted first; the anti-join and the lookup then work on one row
    per distinct source. The registry side is a small dimension table.
    """
    counts = df.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counts.join(registry.select("source"), "source", "left_anti")
    norm = registry.select(
        F.lower(strip_ws(F.col("source"))).alias("norm"), F.col("source").alias("match")
    ).groupBy("norm").agg(F.min("match").alias("match"))
    keyed = unknown.withColumn("norm", F.lower(strip_ws(F.col("source"))))
    return keyed.join(norm, "norm", "left").select("source", "rows", "match")
