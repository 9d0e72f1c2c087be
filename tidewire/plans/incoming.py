"""Jobs over the incoming JSON Lines folder, given as its table of raw lines.

`headline_lines` holds every line of the folder with its file name and line
number, so these jobs apply exactly the rules that `sources.jsonl` applies to a
folder read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire import tables
from tidewire.operators import counts, replay, words
from tidewire.operators.summaries import fallback_text
from tidewire.session import work_dir
from tidewire.sources import jsonl, minute_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.headline_lines(spark, root).select("file", "line_no", "line")


def jsonl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Plain scan: one row per non-blank line of '.json' files, all-null if unreadable."""
    return jsonl.scan_rows(jsonl.json_files_only(_lines(spark, root)))


def jsonl_scan_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Tolerant scan: only lines that are one JSON object."""
    return jsonl.tolerant_rows(jsonl.json_files_only(_lines(spark, root)))


def land_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Land the folder into a committed headline table (plus quarantine); return its rows."""
    table = work_dir(spark, "landed")
    lines = _lines(spark, root)
    jsonl.land_lines(spark, lines, table)
    return jsonl.landed_headlines(spark, table)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Per incoming file: line counts that are blank, unreadable or with a bad time."""
    return jsonl.quarantine_report(_lines(spark, root))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard panel recomputed from the tolerant reader's rows.

    The lines are parsed once and written as a table; each panel reads the columns
    that it needs from there.
    """
    parsed, path = jsonl.tolerant_rows(jsonl.json_files_only(_lines(spark, root))), work_dir(spark, "dashboard")
    parsed.write.parquet(path)
    rows = spark.read.schema(parsed.schema).parquet(path)
    null_s, null_t, null_i, null_l = (F.lit(None).cast(t) for t in ("string", "timestamp", "int", "bigint"))
    total = counts.total_headlines(rows).select(
        F.lit("total").alias("panel"), null_s.alias("label"), null_t.alias("minute"),
        null_i.alias("rank"), F.col("total").alias("value"), null_s.alias("text"))
    by_source = counts.count_by_source(rows).select(
        F.lit("by_source"), F.col("source"), null_t, null_i, F.col("count"), null_s)
    by_minute = counts.count_by_minute(rows).select(
        F.lit("by_minute"), null_s, F.col("window_start"), null_i, F.col("count"), null_s)
    top = words.top_k(words.word_counts(rows), 15)
    top_rows = top.select(F.lit("top_words"), F.col("word"), null_t, F.col("rank"), F.col("count"), null_s)
    kw = top.agg(F.array_sort(F.collect_list(F.struct("rank", "word", "count"))).alias("r"))
    kw_arr = F.transform(F.coalesce(F.col("r"), F.array()), lambda x: F.struct(x["word"].alias("word"),
                                                                               x["count"].alias("count")))
    summary = kw.select(F.lit("summary"), null_s, null_t, null_i, null_l, fallback_text(kw_arr))
    cols = ["panel", "label", "minute", "rank", "value", "text"]
    parts = [p.toDF(*cols) for p in (total, by_source, by_minute, top_rows, summary)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jsonl_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish all titled headlines as JSON Lines files, then read them back."""
    folder = work_dir(spark, "published")
    h = tables.headlines(spark, root).where(F.col("title").isNotNull())
    jsonl.write_jsonl(h, folder)
    return jsonl.jsonl_scan(spark, folder)


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The parsed lines with their file, kept as a table: parsing costs far more than reading them again."""
    lines = tables.headline_lines(spark, root).withColumnRenamed("file_mtime", "mtime")
    rows, path = replay.arrivals(jsonl.json_files_only(lines)), work_dir(spark, "arrivals")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _replayed(spark: SparkSession, root: str, size: str = "1 minute", delay: str = "2 minutes") -> DataFrame:
    return replay.replay_rows(_arrivals(spark, root), size, delay)


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headlines by minute, without those that came too late for a two-minute watermark."""
    return replay.closed_window_counts(_replayed(spark, root)).select("window_start", "window_end", "count")


def source_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The same by source and minute; the watermark is that of all sources together."""
    return replay.closed_window_counts(_replayed(spark, root), "source")


def window_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Title words by hour, without rows that came too late for a two-hour watermark."""
    return replay.closed_window_words(_replayed(spark, root, "1 hour", "2 hours"))


def late_headlines(spark: SparkSession, root: str) -> DataFrame:
    """How many headlines of each minute a two-minute watermark drops."""
    return replay.late_counts(_replayed(spark, root))


def backfill_windows(spark: SparkSession, root: str) -> DataFrame:
    """The live table of headlines by minute, completed with late rows and minutes that never closed."""
    table, rows = work_dir(spark, "minutes"), _arrivals(spark, root)
    minute_table.publish_live(replay.closed_window_counts(replay.replay_rows(rows)), table)
    minute_table.backfill(rows, table)
    return minute_table.read_minutes(spark, table)
