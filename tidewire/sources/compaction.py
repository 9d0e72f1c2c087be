"""Compacting many small JSON Lines files into a few large ones, again and again.

Lines are copied verbatim, so every record (unreadable lines included) reads
back exactly as before. Each compaction takes the files that no earlier one has
taken. It writes a new run folder with the compacted files and the names of the
originals, and commits it with a marker written last: readers see either the
originals or the whole run, never part of it. One that is stopped halfway is
invisible, and the next takes the same files.

Files are chosen by name before any is opened, so originals that are compacted can
be deleted by their owner at any time. One compaction runs at a time.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidewire.session import sized_for_cores
from tidewire.sources.commits import commit_marker, committed, exists, new_run_dir, rename_files, size_of
from tidewire.sources.jsonl import RECORD_COLUMNS, scan_lines, scan_rows

TARGET_FILE_BYTES = 128 * 1024 * 1024


def new_files(spark: SparkSession, source: str, runs: list[str]) -> tuple[DataFrame | None, list[str]]:
    """The lines of all files in `source`, not read yet, and the names of those that none of the compaction `runs` has taken.

    Spark lists the folder at once, without opening a file.
    """
    if not exists(spark, source):
        return None, []
    lines = scan_lines(spark, source)
    names = [unquote(name) for name in lines.inputFiles()]
    if runs and names:
        files = spark.createDataFrame([(name,) for name in names], "file string")
        taken = spark.read.schema("file string").parquet(*[f"{r}/_originals" for r in runs])
        names = [r.file for r in files.join(taken, "file", "left_anti").collect()]
    return lines, names


def compact(spark: SparkSession, source: str, dest: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact the new files of `source` into one run under `dest`; returns how many there were."""
    runs = committed(spark, dest)
    lines, names = new_files(spark, source, runs)
    if names:
        run = new_run_dir(dest)
        if runs:  # else the folder is read as it was listed, which needs no list of paths
            lines = scan_lines(spark, names)
        with sized_for_cores(spark):
            lines.select("line").repartition(size_of(spark, source) // target_bytes + 1).write.text(f"{run}/data")
        rename_files(spark, f"{run}/data", ".txt", ".json")
        spark.createDataFrame([(n,) for n in names], "file string").write.parquet(f"{run}/_originals")
        commit_marker(spark, run)
    return len(names)


def current_scan(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """The plain scan of everything: compacted files, and the files that came since."""
    runs = committed(spark, dest)
    paths = [f"{r}/data" for r in runs] + new_files(spark, source, runs)[1]
    if not paths:
        return spark.createDataFrame([], "source string, title string, url string, ts timestamp").select(*RECORD_COLUMNS)
    return scan_rows(scan_lines(spark, paths))
