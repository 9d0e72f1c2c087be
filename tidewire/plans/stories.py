"""Story jobs: the upserted story table and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import tables
from tidewire.operators import stories
from tidewire.plans.sqlparts import NOT_WS
from tidewire.session import work_dir
from tidewire.sources.story_table import StoryTable


def tick_batches(df: DataFrame, n_batches: int) -> list[tuple[int, int]]:
    """Split the tick range into `n_batches` consecutive [lo, hi] ranges."""
    lo, hi = df.agg(F.min("tick"), F.max("tick")).first()
    if lo is None:
        return []
    step = max(1, (hi - lo + n_batches) // n_batches)
    return [(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]


def story_upsert(spark: SparkSession, root: str, n_batches: int = 4) -> DataFrame:
    """Merge all headlines into a persistent story table, batch of ticks by batch.

    The batches run in tick order; the last batch is merged a second time to
    show that a repeated merge is skipped. Returns the final story table.
    """
    h = tables.headlines(spark, root).select("source", "title", "url", "ts", "tick")
    table = StoryTable(spark, work_dir(spark, "stories"))
    batches = tick_batches(h, n_batches)
    for lo, hi in batches:
        table.merge(h.where(F.col("tick").between(lo, hi)))
    if batches:
        lo, hi = batches[-1]
        table.merge(h.where(F.col("tick").between(lo, hi)))
    return table.stories()


def folded_stories(spark: SparkSession, root: str, n_batches: int = 6) -> DataFrame:
    """The same table, folded after every second merge and at the end."""
    h = tables.headlines(spark, root).select("source", "title", "url", "ts", "tick")
    table = StoryTable(spark, work_dir(spark, "stories"))
    for i, (lo, hi) in enumerate(tick_batches(h, n_batches)):
        table.merge(h.where(F.col("tick").between(lo, hi)))
        if i % 2:
            table.fold()
    table.fold()
    return table.stories()


STORY_UPSERT_SQL = f"""
SELECT source, title, coalesce(url, '') AS url, min(tick) AS first_tick, max(tick) AS last_tick,
       count(*) AS sightings, min(ts) AS first_ts
FROM headlines
WHERE source IS NOT NULL AND title IS NOT NULL AND regexp_matches(title, '{NOT_WS}')
GROUP BY 1, 2, 3
"""


def _stories(spark: SparkSession, root: str) -> DataFrame:
    return stories.stories_of(tables.headlines(spark, root).select("source", "title", "url", "ts", "tick"))


def new_stories_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stories by the hour of the poll that first saw them."""
    return stories.new_stories_per_hour(_stories(spark, root))


NEW_STORIES_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', (TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_seconds(45 * first_tick))) AS hour,
       count(*) AS new_stories
FROM ({STORY_UPSERT_SQL}) GROUP BY 1
"""


def repoll_depth(spark: SparkSession, root: str) -> DataFrame:
    """How many stories were sighted exactly n times."""
    return stories.repoll_depth(_stories(spark, root))


REPOLL_DEPTH_SQL = f"""
SELECT sightings, count(*) AS stories FROM ({STORY_UPSERT_SQL}) GROUP BY sightings
"""
