"""Near-duplicate vectors by an exact join on subspaces.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart. A rotation turns the
coordinates, which are then split into a few blocks, and the squared distance
allowed is shared out among the blocks in proportion to their spread. A pair
within the whole distance must be within the share of at least one block
(pigeonhole), so it is found by joining each block by range:

- A block is cut into strips along its widest coordinate, as wide as the block's
  range, so partners lie in the same strip or the next.
- The vectors of a strip meet in one task, or in several that take pairs of parts
  of it. Pairs within the block's range are compared exactly, in double precision.
- A pair within range in several blocks counts in the first of them only.

Tasks return counts and one link for each vector, never the pairs. Equal vectors
are joined once and count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.columns import written
from tidewire.llm.components import components
from tidewire.tables import read_table

BLOCKS = 4
PART = 12_000  # vectors of a strip's part; a task holds two parts
SLACK = 1e-5  # of the ranges, for rounding; what it lets in is compared exactly


class Blocks:
    """Rotation of vectors of one length, and the squared range of each block."""

    def __init__(self, size: int, allowed: float, sample: np.ndarray | None = None):
        spread, axes = np.ones(size), np.eye(size)
        if sample is not None and len(sample) > 1:
            spread, axes = np.linalg.eigh(np.cov(sample.T).reshape(size, size))
            spread, axes = np.maximum(spread[::-1], 0) + 1e-9, axes[:, ::-1]
        n = min(BLOCKS, size)
        self.axes = [axes[:, b::n] for b in range(n)]  # each block starts with one of the widest axes
        self.ranges = [allowed * spread[b::n].sum() / spread.sum() + SLACK for b in range(n)]


def _unit(keys: pa.Array, kind: str) -> np.ndarray:
    """Vectors of one length, from their bytes, scaled to length 1 in double precision."""
    rows = np.frombuffer(b"".join(keys.to_pylist()), kind).reshape(len(keys), -1).astype(float)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares within range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _link(group: dict[str, np.ndarray], units: np.ndarray, both_parts: bool, block: int, blocks: Blocks,
          cosine: float) -> pa.Table:
    """Links found in one task: for each vector its number of linked rows and one vector to reach the others by."""
    order = np.argsort(~group["home"], kind="stable")  # those at home first
    ids, times, home, part = (group[c][order] for c in ("id", "times", "home", "part"))
    units = units[order]
    coords = [units @ a for a in blocks.axes]
    # One product gives the squared distances less the range: (own, |own|^2 - range, 1) x (-2 own, 1, |own|^2).
    own, one = coords[block].astype(np.float32), np.ones((len(ids), 1), np.float32)
    square = (own * own).sum(1, keepdims=True)
    left = np.hstack([own, square - np.float32(blocks.ranges[block] + SLACK), one])
    right = np.hstack([-2 * own, one, square]).T.copy()
    counts, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    step = max(1, 4_000_000 // len(ids))
    for lo in range(0, int(home.sum()), step):
        near = (left[lo:lo + step] @ right[:, lo:] <= 0).ravel()
        for at in range(0, near.size, 4_000_000):
            i, j = np.divmod(np.flatnonzero(near[at:at + 4_000_000]) + at, len(ids) - lo)
            i, j = i + lo, j + lo
            # Each pair once: one of them at home here; of two at home, in order; of two parts, one from each.
            pick = home[i] & (~home[j] | (i < j)) & ((part[i] != part[j]) | (not both_parts))
            i, j = i[pick], j[pick]
            for cut in range(0, len(i), 100_000):
                a, b = i[cut:cut + 100_000], j[cut:cut + 100_000]
                apart = [((c[a] - c[b]) ** 2).sum(1) <= r for c, r in zip(coords[:block + 1], blocks.ranges)]
                linked = apart[block] & ~np.any(apart[:block], 0) & ((units[a] * units[b]).sum(1) >= cosine)
                a, b = a[linked], b[linked]
                np.add.at(counts, a, times[b])
                np.add.at(counts, b, times[a])
                for x, y in zip(a.tolist(), b.tolist()):
                    x, y = find(x), find(y)
                    if x != y:
                        root[max(x, y)] = min(x, y)
    hit = np.flatnonzero(counts)
    return pa.table({"id": pa.array(ids[hit]), "n": pa.array(counts[hit]),
                     "to": pa.array(ids[[find(int(i)) for i in hit]] if len(hit) else ids[:0])})


def link_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                 sample: int = 4000) -> DataFrame:
    """A row for each vector: n_links, component_id, and `kept` for the first of its component.

    `n_links` counts the other vectors with at least this cosine; `component_id` is
    the smallest id reachable by links. Vectors that are null, empty, zero, or hold
    nulls or numbers that aren't finite link with nothing, nor do vectors of
    different lengths. Rows that share an id add up their links; rows without an id
    share one, and their component is null unless it has an id. Other columns are not
    read. The rotation is fitted on `sample` vectors; it affects speed alone.
    """
    none = -(2 ** 63)
    kind = "<f8" if "double" in vectors.schema[vector_col].dataType.simpleString() else "<f4"
    rows = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(none)).alias("id"),
                          F.col(vector_col).alias("vector"))

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for v in batch.column(1):
                x = np.array([] if v.as_py() is None else [np.nan if c is None else c for c in v.as_py()], kind)
                keys.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary())], ["id", "key"])

    read = written(rows.mapInArrow(to_bytes, "id long, key binary"), "vector-keys")
    classes = read.where("key is not null").groupBy("key").agg(F.min("id").alias("id"),
                                                              F.count(F.lit(1)).alias("times"))
    classes = written(classes, "vector-classes")
    allowed = 2 - 2 * cosine
    chosen: dict[int, list[bytes]] = {}
    for r in classes.orderBy(F.xxhash64("key")).select("key").limit(sample).collect():
        chosen.setdefault(len(r["key"]), []).append(r["key"])
    fitted = {size: Blocks(size // np.dtype(kind).itemsize, allowed, _unit(pa.array(keys), kind))
              for size, keys in chosen.items()}
    blocks_of = lambda size: fitted.get(size) or Blocks(size // np.dtype(kind).itemsize, allowed)

    def to_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            lengths = np.array([len(k.as_py()) for k in keys])
            for size in np.unique(lengths):
                pick = np.flatnonzero(lengths == size)
                some, blocks = keys.take(pa.array(pick)), blocks_of(int(size))
                units = _unit(some, kind)
                for b, (axes, limit) in enumerate(zip(blocks.axes, blocks.ranges)):
                    strip = np.floor(units @ axes[:, 0] / math.sqrt(limit + SLACK)).astype(np.int64)
                    for home in (True, False):  # at home in its strip, and a visitor in the one before
                        n = len(pick)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(1).take(pa.array(pick)), batch.column(2).take(pa.array(pick)), some,
                            pa.array(np.full(n, size)), pa.array(np.full(n, b)), pa.array(strip - (not home)),
                            pa.array(np.full(n, home))], ["id", "times", "key", "size", "block", "strip", "home"])

    strips = classes.select("key", "id", "times").mapInArrow(
        to_strips, "id long, times long, key binary, size long, block long, strip long, home boolean")
    place = ["size", "block", "strip"]
    # A block has few strips (twice the inverse of its range), so their sizes are a small table.
    sizes = strips.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"),
                                       F.count_if("home").alias("at_home")).where("at_home > 0")
    tasks = strips.join(F.broadcast(sizes), place).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = tasks.select("id", "times", "key", *place, "home", "part", F.least("part", "other").alias("i"),
                         F.greatest("part", "other").alias("j"))

    def link(group: pa.Table) -> pa.Table:
        first = {c: group[c][0].as_py() for c in ("size", "block", "i", "j")}
        columns = {c: group[c].to_numpy() for c in ("id", "times", "home", "part")}
        return _link(columns, _unit(group["key"], kind), first["i"] != first["j"], first["block"],
                     blocks_of(first["size"]), cosine)

    found = written(tasks.groupBy(*place, "i", "j").applyInArrow(link, "id long, n long, to long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    equal = read.where("key is not null").join(classes, "key").select(
        read["id"], classes["id"].alias("first"), "times")
    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b")).unionByName(
        equal.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    names = groups.where(F.col("node") != none).groupBy("component").agg(F.min("node").alias("name"))
    named = groups.join(names, "component", "left").select(F.col("node").alias("id"), "name")
    linked = equal.join(counts.withColumnRenamed("id", "first"), "first", "left").groupBy("id").agg(
        F.sum(F.coalesce("n", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    own = F.when(F.col("id") != none, F.col("id"))
    return rows.select("id").join(linked, "id", "left").join(named, "id", "left").select(
        own.alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("name", own).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull()))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    return link_vectors(read_table(spark, root, "embeddings"))
