"""Session settings and the shared work folder.

The library never creates a SparkSession on its own; callers pass one in.
`recommended_conf` lists the settings the jobs are designed for, and
`work_dir` resolves the shared folder used for checkpoints and written tables.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings the jobs assume: UTC session clock, adaptive execution (coalescing,
# skew-join splitting) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_ON_DISK,
}


def build_session(master: str = "local[*]", app: str = "tidewire", **conf) -> SparkSession:
    """Create a session with the recommended settings (for command-line use)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC; the session clock must agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


FILES_LISTED_AT_ONCE = 2000


@contextmanager
def sized_for_cores(spark: SparkSession) -> Iterator[None]:
    """Within this, many small files are listed, and the state of streams that start is kept, in one part for each core.

    Spark's own settings give every file a listing task of its own, and a stream writes
    each part of its state in every micro-batch, however little is in it. Up to
    FILES_LISTED_AT_ONCE files are looked up without a Spark job, and a task reads hundreds
    of small files instead of 32. State is kept on disk, of
    which a micro-batch writes only what it changed. A stream keeps the settings it was
    started with.
    """
    parts = spark.sparkContext.defaultParallelism
    listing = "spark.sql.sources.parallelPartitionDiscovery"
    names = (f"{listing}.parallelism", f"{listing}.threshold", "spark.sql.shuffle.partitions")
    tasks, threshold, state = (int(spark.conf.get(name)) for name in names)
    settings = dict(zip(names, (min(parts, tasks), max(FILES_LISTED_AT_ONCE, threshold), min(parts, state)))) | STATE_ON_DISK
    settings["spark.sql.files.openCostInBytes"] = "256k"
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When a local session names none, as in tests, a fresh folder is made and
    registered, so later calls in the same session share it. Executors on other
    machines could not see such a folder, so on a cluster this is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewire-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
