"""Exact similarity join of documents on their sets of word n-grams.

Two documents are linked if the Jaccard similarity of their n-gram sets reaches
the threshold. All sets are ordered alike, rarest n-gram first, so a linked pair
must share n-grams among the first few of both sets (its prefixes):

1. Every document deals out the n-grams with the smallest hashes, twice as many as
   its prefix needs, to tasks that count each in how many documents it occurs.
2. Those that occur nowhere else cannot be shared and are left out, which is nearly
   all of them. Of the others, every document leaves out the most frequent ones that
   its prefix can spare. Documents of like size that share one of the rest form clusters;
   no link crosses two clusters.
3. The sets of a cluster meet in one task, or in several that take pairs of parts
   of it if it is large. There an adaptive join finds the links: each document
   lengthens its prefix by l - 1 n-grams where that costs less, and only documents
   that share l of them are compared. Pairs that are connected already are skipped.

All counts stay spread over the tasks, so nothing here is bound to a size of corpus.
Documents with equal sets count as one throughout, so copies are never paired.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.columns import written
from tidewire.llm.components import components
from tidewire.llm.shingles import mix, shingle_sets
from tidewire.tables import read_table

BUCKETS = 2 ** 10  # groups of n-grams, by hash, that are counted one at a time
DEALT_AT_ONCE = 2_000_000  # n-grams that a task holds before it deals them out
CLUSTER_PART = 4000  # sets that a task joins at once, at most twice as many
MOST_SHARED = 4  # largest l
NO_ID = -(2 ** 63)  # stands for a missing doc_id


def _needed(size: int, percent: int) -> int:
    """Fewest n-grams that a set of this size shares with any set it is linked to."""
    return -(-percent * size // 100)


def _fingerprint(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that tell different sets apart."""
    return tuple(int(np.bitwise_xor.reduce(mix(grams + np.uint64(k))).astype(np.int64)) if len(grams) else 0
                 for k in (1, 2))


def _prefix(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The n-grams that a prefix is chosen from, and how many of them it can spare.

    All sets are ordered alike: n-grams with a hash below a limit by their frequency, then the others by hash.
    """
    needed = len(grams) - _needed(len(grams), percent) + 1 if len(grams) else 0
    limit = np.uint64(min(2 * (100 - percent), 99) * (2 ** 64 // 100))
    counted = int(np.searchsorted(grams, limit))
    return grams[:max(counted, needed)], max(counted - needed, 0)


def repeated_grams(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, gram, times) for the n-grams that prefixes are chosen from and that occur in several documents."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of a hash, the lowest bits are the bucket and the upper half is kept.
        def packed(ids: list[int], held: list[np.ndarray]) -> pa.RecordBatch:
            grams = np.concatenate(held)
            bucket = (grams % np.uint64(BUCKETS)).astype(np.uint16)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(1, BUCKETS, dtype=np.uint16))
            keys = np.split((grams >> np.uint64(32)).astype("<u4")[order], cuts)
            owners = np.split(np.repeat(np.array(ids, "<i8"), [len(h) for h in held])[order], cuts)
            # Ids go byte by byte, first the lowest bytes of all: the upper ones are much alike and compress well.
            return pa.RecordBatch.from_arrays(
                [pa.array(range(BUCKETS), pa.int32()), pa.array([k.tobytes() for k in keys], pa.binary()),
                 pa.array([o.view(np.uint8).reshape(-1, 8).T.tobytes() for o in owners], pa.binary())],
                ["bucket", "keys", "owners"])

        ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, grams in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), n)):
                ids.append(doc_id)
                held.append(_prefix(grams, percent)[0].copy())
                size += len(held[-1])
                if size > DEALT_AT_ONCE:
                    yield packed(ids, held)
                    ids, held, size = [], [], 0
        if held:
            yield packed(ids, held)

    def count(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k.as_py(), "<u4") for k in group["keys"]])
        owners = np.concatenate([np.frombuffer(o.as_py(), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
                                 for o in group["owners"]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        times = np.diff(np.append(first, len(keys)))
        times = np.repeat(times, times)
        again = times > 1
        grams = (keys[again].astype(np.int64) << 10) + group["bucket"][0].as_py()
        return pa.table({"doc_id": owners[order[again]], "gram": grams, "times": times[again].astype(np.int64)})

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "bucket int, keys binary, owners binary")
    return dealt.groupBy("bucket").applyInArrow(count, "doc_id long, gram long, times long")


def read_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """For each document: size and fingerprint of its set, and how many n-grams its prefix can spare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(grams), *_fingerprint(grams), _prefix(grams, percent)[1])
                    for grams in shingle_sets(batch.column(1), n)]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in columns]],
                                             ["doc_id", "n_shingles", "print1", "print2", "spare"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, print1 long, print2 long, spare long")


def whole_sets(docs: DataFrame, n: int) -> DataFrame:
    """(node, grams): each document's set, as packed hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.tobytes() for grams in shingle_sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "node long, grams binary")


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches the threshold, at most one for each set."""
    if len(ids) < 2:
        return []
    words, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(words))
    times = np.sort(counts)
    ends = np.cumsum([len(s) for s in sets])
    sets = [np.sort(rank[places[end - len(s):end]]) for s, end in zip(sets, ends)]
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    # index[l][word]: sets that have the word in their prefix for l, but not in that for l - 1
    index: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(MOST_SHARED + 1)]
    links, here = [], np.zeros(len(words), bool)
    sizes = np.array([len(s) for s in sets])
    for x in np.argsort(sizes, kind="stable"):
        own, size = sets[x], len(sets[x])
        first = size - _needed(size, percent) + 1
        # Reading a list costs one for each entry, and each set found some forty; of those found by one
        # shared word, about as many remain for l as have l of the words by chance.
        lengths = np.cumsum(times[own[:first + MOST_SHARED - 1]] - 1)
        most = min(MOST_SHARED, len(lengths) - first + 1, _needed(size, percent))
        level = min(range(1, most + 1), key=lambda k: lengths[first + k - 2] * (1 + 40 / k ** 2))
        found: list[int] = []
        for word in own[:first + level - 1].tolist():
            for k in range(1, level + 1):
                found += index[k].get(word, ())
        if found:
            others, shared = np.unique(found, return_counts=True)
            others = others[(shared >= level) & (100 * sizes[others] >= percent * size)]
            here[own] = True
            for y in others.tolist():
                if find(x) != find(y):
                    both = int(here[sets[y]].sum())
                    if 100 * both >= percent * (size + len(sets[y]) - both):
                        root[find(x)] = find(y)
                        links.append((ids[x], ids[y]))
            here[own] = False
        for i, word in enumerate(own[:first + MOST_SHARED - 1].tolist()):
            index[max(1, i - first + 2)][word].append(x)
    return links


def group_similar(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """A row for each document: n_shingles, and component_id, the smallest doc_id reachable by links.

    Documents without a word have no n-grams and are linked with nothing. Rows that
    share a doc_id count as one document, as do rows without one, whose component
    is null unless they are linked with a document that has an id. Other columns are
    not read; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    read = written(read_sets(docs, n, percent), "ngram-sizes")
    same = ["n_shingles", "print1", "print2"]
    named = read.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.min("spare").alias("spare"))
    # Linked sets are in the same class of sizes or in neighbouring ones, so each belongs to its own and the next.
    level = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 1e-4))
    # Rows that share a doc_id spare no more than each of them can.
    spare = named.groupBy("first").agg(
        F.min("spare").cast("int").alias("spare"), F.array_distinct(F.flatten(F.collect_set(F.array(level, level + 1)))).alias("levels"))
    ranked = repeated_grams(docs, n, percent).groupBy(F.col("doc_id").alias("first")).agg(
        F.sort_array(F.collect_list(F.struct("times", "gram")), asc=False).alias("grams"))
    # Sets of like size with a repeated n-gram of their prefixes in common belong together.
    tokens = written(ranked.join(spare, "first").where(F.size("grams") > F.col("spare")).select(
        "first", "levels", F.explode(F.slice("grams", F.col("spare") + 1, F.size("grams"))["gram"]).alias("gram")), "ngram-prefixes")
    tokens = tokens.select("first", "gram", F.explode("levels").alias("level"))
    heads = tokens.groupBy("gram", "level").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head < last")
    clusters = written(components(tokens.join(heads, ["gram", "level"]).where("first > head").select(
        F.col("first").alias("a"), F.col("head").alias("b"))), "ngram-clusters")
    parts = F.ceil(F.col("size") / CLUSTER_PART).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    sized = clusters.join(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")
    # A part meets every other part of its cluster, and itself where the cluster has one part only.
    tasks = sized.withColumn("parts", parts).withColumn("own", own).select(
        "node", "component", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tasks = tasks.select("node", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def link(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(g.as_py(), np.uint64) for g in group["grams"]]
        links = link_sets(group["node"].to_pylist(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    sets = whole_sets(may_be_in(docs, "doc_id", clusters.select(F.col("node").alias("doc_id"))).where("maybe"), n)
    links = tasks.join(sets, "node").groupBy("component", "i", "j").applyInArrow(link, "a long, b long")
    equal = read.join(named.select(*same, "first"), same).where("doc_id > first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = components(written(links.unionByName(equal), "ngram-links"))
    return _named(read, groups)


def _named(read: DataFrame, groups: DataFrame) -> DataFrame:
    """Each document with its component; a component is named by its smallest real doc_id."""
    real = groups.where(F.col("node") != NO_ID).groupBy("component").agg(F.min("node").alias("id"))
    found = groups.join(real, "component", "left").select("node", "id")
    known = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return read.join(found, read["doc_id"] == found["node"], "left").select(
        known.alias("doc_id"), "n_shingles", F.coalesce("id", known).alias("component_id"))


def may_be_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows with `maybe`, true where `key` is in `wanted` and in few other rows, without a shuffle of the rows.

    The wanted keys set bits of 2 ** 25 by their hash, which are 1024 rows of 4 kB at any corpus size.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(2 ** 25))
    part, bit = F.shiftright(slot, 15).alias("_part"), slot.bitwiseAND(F.lit(2 ** 15 - 1))
    bits = wanted.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright("_bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.select("*", part, bit.alias("_bit")).join(F.broadcast(bits), "_part", "left").select(
        *rows.columns, F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False)).alias("maybe"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    return group_similar(read_table(spark, root, "documents"))
