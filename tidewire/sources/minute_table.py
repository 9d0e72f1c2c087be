"""The published table of headlines by minute, and correcting it in place.

A stream publishes each minute once, when its watermark closes it. Rows that came
later, and minutes that never closed, are missing. `backfill` puts the full counts
in their place and keeps beside them what the stream had published. Each change is
a new version of the table, which readers see only when it is whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.counts import count_by_minute
from tidewire.sources.commits import commit_marker, committed, new_run_dir

MINUTES = "window_start timestamp, window_end timestamp, live_count bigint, count bigint"


def read_minutes(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the table, empty if there is none."""
    runs = committed(spark, table)
    return spark.read.schema(MINUTES).parquet(f"{runs[-1]}/minutes") if runs else spark.createDataFrame([], MINUTES)


def _publish(minutes: DataFrame, table: str) -> None:
    run = new_run_dir(table)
    minutes.select("window_start", "window_end", "live_count", "count").write.parquet(f"{run}/minutes")
    commit_marker(minutes.sparkSession, run)


def publish_live(windows: DataFrame, table: str) -> None:
    """Start the table with the windows (window_start, window_end, count) that a stream has closed."""
    _publish(windows.withColumn("live_count", F.col("count")), table)


def backfill(headlines: DataFrame, table: str) -> bool:
    """Give every minute its full count of `headlines`; False if the table has them all already.

    Minutes that the stream never published have a `live_count` of 0.
    """
    current = read_minutes(headlines.sparkSession, table)
    full = count_by_minute(headlines).join(current.select("window_start", "live_count", F.col("count").alias("old")),
                                           "window_start", "left")
    full = full.withColumn("live_count", F.coalesce("live_count", F.lit(0))).cache()
    try:
        if full.where(~F.col("old").eqNullSafe(F.col("count"))).isEmpty():
            return False
        _publish(full, table)
        return True
    finally:
        full.unpersist()
