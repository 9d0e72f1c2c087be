"""What successive polls of a feed tell: outages, changes of its front page, and its history.

A source is polled once a tick at most, so its polls can be put in order in one
task; headlines are spread over all tasks by story.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.stories import story_rows


def feed_outages(health: DataFrame) -> DataFrame:
    """Longest runs of successive failed or dead polls of a source, from (fetch_id, source, fetched_at, status).

    `up_again` is the time of the poll that ended the outage, null while it lasts.
    """
    down = F.col("status").isin("failed", "dead")
    before = Window.partitionBy("source").orderBy("fetched_at", "fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    # Polls with as many good ones before them: the bad ones in a row, and the good one that ends them.
    runs = health.withColumn("run", F.coalesce(F.count_if(~down).over(before), F.lit(0)))
    first = F.min(F.when(down, F.struct("fetched_at", "fetch_id")))
    return runs.groupBy("source", "run").agg(
        first["fetch_id"].alias("first_fetch_id"), first["fetched_at"].alias("down_since"),
        F.max(F.when(~down, F.col("fetched_at"))).alias("up_again"), F.count_if(down).alias("polls"),
    ).where("polls > 0").drop("run")


def poll_changes(entries: DataFrame, polls: DataFrame) -> DataFrame:
    """Headlines new, kept and gone at each poll, against the same source's poll before it.

    `entries` are the headlines (fetch_id, title, url) of all polls, `polls` their
    (fetch_id, source, fetched_at). Polls without a headline are passed over.
    """
    on_page = entries.where("title != ''").select("fetch_id", "title", "url").distinct()
    sizes = on_page.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("size"))
    in_order = Window.partitionBy("source").orderBy("fetched_at", "fetch_id")
    numbered = polls.join(sizes, "fetch_id").select(
        "fetch_id", "source", "size", F.row_number().over(in_order).alias("n"),
        F.lag("fetch_id").over(in_order).alias("previous_fetch_id"), F.lag("size", 1, 0).over(in_order).alias("before"))
    story = Window.partitionBy("source", "title", "url").orderBy("n")
    stayed = on_page.join(numbered.select("fetch_id", "source", "n"), "fetch_id").withColumn(
        "stayed", F.coalesce(F.lag("n").over(story) == F.col("n") - 1, F.lit(False)))
    kept = stayed.groupBy("fetch_id").agg(F.count_if("stayed").alias("kept"))
    return numbered.join(kept, "fetch_id").select(
        "fetch_id", "source", "previous_fetch_id", (F.col("size") - F.col("kept")).alias("added"), "kept",
        (F.col("before") - F.col("kept")).alias("gone"))


def front_page_history(df: DataFrame) -> DataFrame:
    """When each story stood in its source's feed: a row for each unbroken run of polls.

    The front page at poll t is every story with from_tick <= t <= to_tick.
    """
    seen = story_rows(df).select("source", "title", F.coalesce("url", F.lit("")).alias("url"), "tick").distinct()
    polls = seen.select("source", "tick").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("source").orderBy("tick")))
    story = Window.partitionBy("source", "title", "url").orderBy("n")
    # In a run, the poll's number and the story's own count rise together.
    runs = seen.join(polls, ["source", "tick"]).withColumn("run", F.col("n") - F.row_number().over(story))
    return runs.groupBy("source", "title", "url", "run").agg(
        F.min("tick").alias("from_tick"), F.max("tick").alias("to_tick"), F.count(F.lit(1)).alias("polls")).drop("run")
