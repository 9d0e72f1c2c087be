"""Run folders committed by a marker file, on any Hadoop-compatible file system.

A writer puts each run's output in a new folder `run-<time>-<id>` and creates
`_COMMITTED` in it last. Readers only use runs that carry the marker, so a run
that failed half-way is invisible and a retried run never mixes with it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run_dir(table: str) -> str:
    return f"{table.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_marker(spark: SparkSession, run: str) -> None:
    fs, p = _fs(spark, f"{run}/{MARKER}")
    fs.create(p, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, table: str) -> list[str]:
    """Committed run folders of `table`, oldest first."""
    fs, markers = _fs(spark, f"{table}/run-*/{MARKER}")
    return sorted(st.getPath().getParent().toString() for st in fs.globStatus(markers) or ())


def write_names(spark: SparkSession, path: str, names: list[str]) -> None:
    """Write a short list of names as a new file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray("\n".join(names), "utf-8"))
    out.close()


def read_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a file of `write_names`, none if there is no such file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    file = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8").split()
    finally:
        file.close()


def size_of(spark: SparkSession, folder: str) -> int:
    """Bytes of all files in `folder`."""
    fs, p = _fs(spark, folder)
    return int(fs.getContentSummary(p).getLength())


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[tuple[str, int]]:
    """(path, bytes) of the files in `folder` ending in `suffix`."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [(st.getPath().toString(), int(st.getLen())) for st in fs.listStatus(p)
            if st.isFile() and st.getPath().getName().endswith(suffix)]


def rename_files(spark: SparkSession, folder: str, suffix: str, new_suffix: str) -> None:
    """Change the ending of the files of a run that is not committed yet."""
    fs, _ = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name, _ in list_files(spark, folder, suffix):
        if not fs.rename(path(name), path(name.removesuffix(suffix) + new_suffix)):
            raise OSError(f"cannot rename {name}")
