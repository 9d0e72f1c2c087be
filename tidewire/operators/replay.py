"""What an event-time stream makes of files that have already arrived.

A stream with a watermark drops rows that come after their window has closed.
`replay` applies that rule to files at rest, in their order of arrival and as if
each were a micro-batch of its own. So the rows that a delay would cost are known
before a stream is started with it, and the windows of the past can be filled in
without streaming through every old file.

After file k the watermark is the newest event time of files 1 to k, in
milliseconds, less the delay. A row of file k is late if its window ends at or
before the watermark after file k - 2, and a window is closed if it ends at or
before the last watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import title_tokens, without_stop_words
from tidewire.sources.jsonl import classify_lines


def arrivals(lines: DataFrame) -> DataFrame:
    """What `replay_rows` needs of raw lines `(file, mtime, line)`."""
    return classify_lines(lines.select("file", "mtime", "line")).select("file", "mtime", "source", "title", "ts")


def replay(lines: DataFrame, size: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    """`replay_rows` of raw lines `(file, mtime, line)`."""
    return replay_rows(arrivals(lines), size, delay)


def replay_rows(rows: DataFrame, size: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    """Dated headlines with their window, and whether it is `closed` and they are `late`.

    `rows` come from `arrivals` and are read twice, so large ones are best kept as a
    table first. Files with equal times count in the order of their names.
    """
    arrival = Window.orderBy("mtime", "file")

    def watermark(last: int) -> Column:
        newest = F.max("newest").over(arrival.rowsBetween(Window.unboundedPreceding, last))
        return F.date_trunc("millisecond", newest) - F.expr(f"interval {delay}")

    # One short row for each file is put in order, never the rows themselves.
    files = rows.groupBy("file").agg(F.min("mtime").alias("mtime"), F.max("ts").alias("newest")).select(
        "file", watermark(-2).alias("before"), watermark(Window.unboundedFollowing).alias("at_last"))
    windowed = rows.where(F.col("ts").isNotNull()).select("file", "source", "title", F.window("ts", size).alias("w"))
    return windowed.join(files, "file").select(
        "source", "title", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.coalesce(F.col("w.end") <= F.col("before"), F.lit(False)).alias("late"),
        (F.col("w.end") <= F.col("at_last")).alias("closed"))


def closed_window_counts(replayed: DataFrame, *keys: str) -> DataFrame:
    """Rows that were in time, by closed window and `keys`."""
    return replayed.where("closed and not late").groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"))


def closed_window_words(replayed: DataFrame, stop: str = "stream") -> DataFrame:
    """Title words of rows that were in time, by closed window."""
    words = replayed.withColumn("word", F.explode(without_stop_words(title_tokens("title"), stop)))
    return closed_window_counts(words, "word").select("window_start", "window_end", "word", "count")


def late_counts(replayed: DataFrame) -> DataFrame:
    """Rows that came too late for their window."""
    return replayed.where("late").groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("dropped"))
