"""Prefix trie of conversations: which ones start alike, and what sharing the start saves.

Every distinct sequence of first turns is a node. Conversations that share it need
its turns computed or stored only once.

1. Each distinct turn gets a number, so a conversation becomes a short row of numbers
   and its texts are read once.
2. Conversations are sorted by these numbers and dealt to shards by range. Equal ones
   meet in one shard and become one row, read in order of their ids.
3. Each shard builds a ternary search tree of its sequences. They are inserted medians
   first, so that the tree is balanced, and walked without recursion to sum up
   members, leaves and savings from the ends to the root.
4. Only the turns on which neighbouring shards agree can have members in several. These
   boundary nodes, a few for each shard, are left open by the shards and merged.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.columns import written
from tidewire.tables import read_table

SHARD_TURNS = 200_000  # turns of a shard, on average
NO_ENDS = hashlib.sha256().hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# An open node has members in several shards; `path` names it, and `above` the open node that a node hangs from.
PART = NODE + ", open boolean, path binary, above binary, chars long"


def encode(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, ids, chars): each conversation as the numbers and lengths of its turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("key"),
                        F.length(text).cast("long").alias("chars"))
    dictionary = written(rows.groupBy("key").agg(F.first("chars").alias("chars")).orderBy("key").select(
        F.monotonically_increasing_id().alias("id"), "key", "chars"), "trie-turns")
    # Turns without a place come first; those that share one follow the digests of their texts.
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("placed"), "turn", "id", "chars")))
    encoded = rows.drop("chars").join(dictionary, "key").groupBy("conv_id").agg(ordered.alias("t")).select(
        "conv_id", F.col("t.id").alias("ids"), F.col("t.chars").alias("chars"))
    if conversations is None:
        return encoded
    none = F.array().cast("array<long>")
    return conversations.select("conv_id").distinct().join(encoded, "conv_id", "full").select(
        "conv_id", F.coalesce("ids", none).alias("ids"), F.coalesce("chars", none).alias("chars"))


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct sequence of sorted rows (shard, ids, chars, conv_id), with the digest of its ids."""
    names = ["shard", "ids", "chars", "conv_id", "n", "ends"]
    last, digest = None, None
    for batch in batches:
        rows = []
        for shard, ids, chars, conv in zip(*[c.to_pylist() for c in batch.columns]):
            if last is None or last["ids"] != ids:
                if last is not None:
                    rows.append({**last, "ends": digest.hexdigest()})
                last = {"shard": shard, "ids": ids, "chars": chars, "conv_id": conv, "n": 0}
                digest = hashlib.sha256()
            digest.update(f",{conv}".encode() if last["n"] else str(conv).encode())
            last["n"] += 1
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _MERGED).select(names)
    if last is not None:
        yield pa.RecordBatch.from_pylist([{**last, "ends": digest.hexdigest()}], _MERGED).select(names)


_MERGED = pa.schema([("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("chars", pa.list_(pa.int64())),
                     ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])


class TernaryTree:
    """Ternary search tree of sequences of numbers, kept in lists; node 0 is the root, without a number.

    `down` is the first node of the next place, `left` and `right` others of the same place.
    """

    def __init__(self) -> None:
        self.key, self.left, self.right, self.down = [0], [0], [0], [0]
        self.end: dict[int, int] = {}  # node to the sequence that ends there

    def insert(self, sequence: list[int], number: int) -> None:
        at = 0
        for key in sequence:
            links, place = self.down, at
            at = links[place]
            while at and self.key[at] != key:
                links, place = (self.left if key < self.key[at] else self.right), at
                at = links[place]
            if not at:
                at = links[place] = len(self.key)
                self.key.append(key)
                for other in (self.left, self.right, self.down):
                    other.append(0)
        self.end[at] = number

    def top_down(self) -> Iterator[tuple[int, int]]:
        """(node, parent) for every node, parents first."""
        yield 0, -1
        waiting = [(self.down[0], 0)] if self.down[0] else []
        while waiting:
            node, parent = waiting.pop()
            yield node, parent
            waiting += [(other, parent) for other in (self.left[node], self.right[node]) if other]
            if self.down[node]:
                waiting.append((self.down[node], node))


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves and so on."""
    spans = deque([(0, n)])
    while spans:
        lo, hi = spans.popleft()
        if lo < hi:
            middle = (lo + hi) // 2
            yield middle
            spans += [(lo, middle), (middle + 1, hi)]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The trie nodes of one shard; of open ones, what this shard knows."""
    ids, chars = shard["ids"].to_pylist(), shard["chars"].to_pylist()
    order = sorted(range(len(ids)), key=ids.__getitem__)
    tree = TernaryTree()
    for i in median_first(len(order)):
        tree.insert(ids[order[i]], order[i])
    conv, counts, ends = (shard[c].to_pylist() for c in ("conv_id", "n", "ends"))
    size = len(tree.key)
    # The first and last sequences, as far as they agree with the neighbouring shards, are open.
    paths: dict[int, bytes] = {0: b""}
    for sequence, shared in ((ids[order[0]], shard["left"][0].as_py()), (ids[order[-1]], shard["right"][0].as_py())):
        digest, at = hashlib.sha256(), 0
        for key in sequence[:shared]:
            digest.update(key.to_bytes(8))
            at = tree.down[at]
            while tree.key[at] != key:
                at = tree.left[at] if key < tree.key[at] else tree.right[at]
            paths[at] = digest.digest()
    parent, depth, last = [-1] * size, [0] * size, [0] * size
    way = list(tree.top_down())
    for node, above in way[1:]:
        parent[node], depth[node] = above, depth[above] + 1
    least, members = [None] * size, [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, i in tree.end.items():
        least[node], members[node] = conv[i], counts[i]
    example = [tree.end.get(node) for node in range(size)]  # a sequence through each node
    for node, above in reversed(way):
        last[node] = chars[example[node]][depth[node] - 1] if depth[node] else 0
        if node not in paths:
            leaves[node] += children[node] == 0
            saved[node] += (members[node] - 1) * last[node]
        if above >= 0:
            example[above] = example[node]
            members[above] += members[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
            if node not in paths:
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
    closed_parent = [None if node == 0 or parent[node] in paths else least[parent[node]] for node in range(size)]
    return pa.table({
        "conv_id": least, "depth": depth, "parent_conv_id": closed_parent, "n_convs": members, "n_children": children,
        "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [ends[tree.end[node]] if node in tree.end else None for node in range(size)],
        "open": [node in paths for node in range(size)], "path": [paths.get(node) for node in range(size)],
        "above": [paths.get(parent[node]) for node in range(size)], "chars": last}, _PARTS)


_PARTS = pa.schema([*[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                "saved_tokens")], ("ends_sha256", pa.string()), ("open", pa.bool_()),
                    ("path", pa.binary()), ("above", pa.binary()), ("chars", pa.int64())])


def merge_open(parts: pa.Table) -> pa.Table:
    """Boundary nodes of all shards as whole nodes, ends first."""
    nodes: dict[bytes, dict] = {}
    for part in parts.to_pylist():
        node = nodes.setdefault(part["path"], part)
        if node is not part:
            for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[name] += part[name]
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node["ends_sha256"] = node["ends_sha256"] or part["ends_sha256"]
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if node["depth"]:
            above = nodes[node["above"]]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return pa.Table.from_pylist(list(nodes.values()), _PARTS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each node of the trie of conversations, from turns (conv_id, turn, role, text).

    A node is named by `conv_id`, its smallest member, and `depth`, its number of turns.
    It has its parent's conv_id; numbers of members, children and leaves below it;
    `saved_tokens`, the characters of text that sharing its turns and those below
    saves; and `ends_sha256`, the digest of the ids of the conversations that end there.

    Turns are taken in order, those without a place first. A null role or text counts
    as empty, repeated rows are turns of their own, and other columns are not read.
    `conversations` may name ones without turns, which are members of the root only.
    Rows without a conv_id are left out. An empty table gives no rows.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").where("conv_id is not null")
    encoded = written(encode(turns, conversations), "trie-conversations")
    total = encoded.agg(F.sum(F.size("ids") + 1)).first()[0]
    if not total:
        return turns.sparkSession.createDataFrame([], NODE)
    in_order = encoded.repartitionByRange(-(-total // SHARD_TURNS), "ids").sortWithinPartitions("ids", "conv_id")
    distinct = written(in_order.select(F.spark_partition_id().alias("shard"), "ids", "chars", "conv_id").mapInArrow(
        _merge_equal, "shard int, ids array<long>, chars array<long>, conv_id long, n long, ends string"), "trie-sequences")
    # How many turns each shard's first and last sequences share with the shards beside it: a row for each shard.
    beside = Window.orderBy("shard")
    alike = lambda a, b: F.coalesce(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)), F.lit(1))
    edges = distinct.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    shared = edges.select("shard", (alike("first", F.lag("last").over(beside)) - 1).alias("left"),
                          (alike("last", F.lead("first").over(beside)) - 1).alias("right"))
    parts = written(distinct.join(shared, "shard").groupBy("shard").applyInArrow(shard_nodes, PART), "trie-nodes")
    merged = written(parts.where("open").groupBy("open").applyInArrow(merge_open, PART), "trie-boundary")
    columns = [c.split()[0] for c in NODE.split(", ")]
    hanging = parts.where("not open and above is not null").drop("parent_conv_id").join(
        merged.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above")
    whole = parts.where("not open and above is null").select(columns).unionByName(hanging.select(columns)).unionByName(
        merged.select(columns))
    return whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))


def shared_starts(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations."""
    return prefix_trie(read_table(spark, root, "conversations"))
