r"""Grouping the spelling variants of a corpus's words.

Two words are near if one letter more, less or other turns one into the other. They
are found exactly, without comparing words, by the nodes of two tries: one of the
words read forwards, one read backwards. Every word can be cut, or have a letter
skipped, at any place, which leaves the node of what stands before and the node of
what stands behind. A pair of such nodes names a whole string:

* words with the same pair around a skipped letter differ in that letter;
* a word with a skipped letter whose pair is that of another word's cut has one
  letter more than it.

So near words meet by joining on pairs of numbers. A group holds one word for each
letter that can stand at its place and at most one that is cut there, however
frequent the words are.

A node's number is made from its parent's number and its letter, so all tasks
number it alike without a shared table. Numbers have 64 bits, and a false pair
would need two nodes that share one by chance with equal nodes on their other side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.columns import written
from tidewire.llm.shingles import mix

LATIN_WORDS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NODES_AT_ONCE = 500_000  # rows that a task makes at a time; a longer word's are made together


def word_counts(docs: DataFrame, pattern: str = LATIN_WORDS, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for the words of `text` that are long and frequent enough; A-Z count as a-z."""
    words = F.filter(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda w: F.length(w) >= min_length)
    exact = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return exact.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def _nodes(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers of the trie nodes on each word's way, root included: length + 1 for each word, words in order.

    `letters` holds the code points of all words; longer words come first.
    """
    starts, out_starts = np.cumsum(lengths) - lengths, np.cumsum(lengths + 1) - lengths - 1
    nodes = np.zeros(len(letters) + len(lengths), np.uint64)
    here = np.zeros(len(lengths), np.uint64)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "left")  # words longer than each depth
    for depth in range(int(lengths[0])):
        n = active[depth]
        here = mix(here[:n] * np.uint64(3) + letters[starts[:n] + depth] + np.uint64(1))
        nodes[out_starts[:n] + depth + 1] = here
    return nodes


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and place: its nodes before and behind, with the letter there skipped, or cut before it."""
    for batch in batches:
        words, ids, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy(), batch.column(2).to_numpy()
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        at = 0
        while at < len(order):
            some, size = [], 0
            while at < len(order) and (not some or size + 2 * len(words[order[at]]) < NODES_AT_ONCE):
                some.append(order[at])
                size += 2 * len(words[order[at]]) + 1
                at += 1
            lengths = np.array([len(words[i]) for i in some])
            letters = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32).astype(np.uint64)
            backwards = np.frombuffer("".join(words[i][::-1] for i in some).encode("utf-32-le"), np.uint32)
            before, behind = _nodes(letters, lengths), _nodes(backwards.astype(np.uint64), lengths)
            # Turned round within each word, `behind` has the node of what follows each cut.
            firsts = np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)
            place = np.arange(len(before)) - firsts
            behind = behind[firsts + np.repeat(lengths, lengths + 1) - place]
            owner = np.repeat(np.array(some), lengths + 1)
            inner = place < np.repeat(lengths, lengths + 1)  # places that have a letter
            # Skipping any letter of a run of equal ones gives the same string: only the first stands for it.
            first_of_run = np.append(True, letters[1:] != letters[:-1]) | (place[inner] == 0)
            skips = np.flatnonzero(inner)
            owner = np.concatenate([owner[skips], owner])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([before[skips], before]).view(np.int64)),
                pa.array(np.concatenate([behind[skips + 1], behind]).view(np.int64)),
                pa.array(ids[owner]), pa.array(counts[owner]),
                pa.array(np.concatenate([np.where(first_of_run, 1, 0), np.full(len(before), 2)]).astype(np.int32)),
            ], ["before", "behind", "id", "n", "kind"])


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, form) for the words (id, word, n) that have near ones.

    `form` is a struct (n, id) of the most frequent near word, ties by the smallest id.
    """
    pairs = words.select("word", "id", "n").mapInArrow(_node_pairs, "before long, behind long, id long, n long, kind int")
    # kind 0 and 1: a letter is skipped, 1 if it is the first of equal ones; kind 2: the word is cut.
    groups = pairs.groupBy("before", "behind").agg(
        F.collect_list(F.struct("n", (-F.col("id")).alias("less"), "kind")).alias("all")).where(F.size("all") > 1)
    members = groups.select(F.explode("all").alias("own"), "all")
    is_near = lambda other: (other["less"] != F.col("own.less")) & F.when(F.col("own.kind") == 2, other["kind"] == 1).otherwise(
        (other["kind"] < 2) | (F.col("own.kind") == 1))
    near = members.select((-F.col("own.less")).alias("id"), F.filter("all", is_near).alias("near")).where(F.size("near") > 0)
    best = F.max(F.array_max("near"))
    return near.groupBy("id").agg(F.sum(F.size("near")).alias("n_near"),
                                  F.struct(best["n"].alias("n"), (-best["less"]).alias("id")).alias("form"))


def follow(links: DataFrame) -> DataFrame:
    """The last node that each node (id, to) leads to. No path may return to itself.

    Every round doubles the steps taken, and is written to the shared work folder.
    """
    while True:
        on = links.select(F.col("id").alias("to"), F.col("to").alias("next"))
        links = written(links.join(on, "to", "left").select(
            "id", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("id", F.col("to").alias("root"))
        links = links.select("id", "to")


def group_variants(docs: DataFrame, pattern: str = LATIN_WORDS, min_length: int = 7, min_count: int = 2,
                   ratio: int = 10) -> DataFrame:
    """A row for each word with the form that it is probably a variant of.

    Columns: word, n (occurrences), n_near (near words), form (the most frequent near
    word, if it is at least `ratio` times as frequent; ties by code point), form_n, and
    root (where following forms ends; the word itself if it has none).

    Null and empty texts have no words; repeated rows count each; columns other than
    `text` are not read; an empty table gives no rows. Words may be of any length.
    """
    # Ids follow the order of the words, so they also break ties.
    words = written(word_counts(docs, pattern, min_length, min_count).orderBy("word").select(
        F.monotonically_increasing_id().alias("id"), "word", "n"), "spelling-words")
    near = written(words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("form.n") >= ratio * F.col("n"), F.col("form.id")).alias("form_id")), "spelling-near")
    roots = follow(near.where("form_id is not null").select("id", F.col("form_id").alias("to")))
    named = lambda name, *more: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name), *more)
    grouped = near.join(roots.withColumnRenamed("root", "root_id"), "id", "left")
    with_form = grouped.join(named("form", F.col("n").alias("form_n")), "form_id", "left")
    return with_form.join(named("root"), "root_id", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
