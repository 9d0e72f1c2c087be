r"""Finding license notices in documents.

Two searches add up. Short license names are found wherever their words stand
next to each other. Longer notices are found by an exact set-similarity join:
a document holds a notice if a run of its words, a quarter longer than the
notice at most, has at least `threshold` of the notice's distinct words, in any
order. Line breaks and punctuation don't count, so notices may be wrapped or
stand in comments.

The join orders words by how many documents of the corpus hold them, rarest
first. A run that reaches the threshold must hold one of the notice's first few
words in that order (prefix filter), so only the surroundings of such words are
looked at. They must have enough of the notices' words (length filter), and
enough of them must come before and after the shared word in the order
(positional filter). Only what remains is compared word by word.

Many notices differ in a word or two. Where one matches within the run of another,
the one with more of its words there counts.

Everything runs as Spark SQL functions. Notices are a short list given by the
caller, so they and the counts of their words are small at any corpus size.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.columns import let, written
from tidewire.tables import read_table

# Names searched as consecutive words, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices searched by their set of words, and their labels.
NOTICES = (
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation"),
    ("lgpl", "licensed under the gnu lesser general public license version"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the "
             "gnu lesser general public license as published by the free software foundation"),
    ("agpl", "licensed under the gnu affero general public license version"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu affero general public license as published by the free software foundation"),
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "licensed under cc by nc 4.0"),
    ("cc-by-nd", "licensed under cc by nd 4.0"),
    ("cc-by-sa", "licensed under cc by sa 4.0"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4.0"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4.0"),
    ("all-rights-reserved", "all rights reserved"),
)

# What the join knows of each word in a notice's prefix.
_PREFIXES = ("array<struct<token:string,before:int,label:string,needed:int,span:int,words:array<string>,"
             "rivals:array<struct<words:array<string>,needed:int,span:int>>,reach:int>>")

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; every character outside ASCII counts as a letter."""
    return F.array_remove(F.split(F.lower(text), _BREAKS), "")


def _named(words: Column) -> Column:
    """Places where a name's words stand, as structs (at, label), in order."""
    def label(word: Column, i: Column) -> Column:
        out = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            first, *rest = phrase.split()
            test = word == first
            for k, other in enumerate(rest, 1):
                test = test & F.coalesce(F.get(words, i + k) == other, F.lit(False))
            out = F.when(test, F.lit(name)).otherwise(out)
        return out

    return F.filter(F.transform(words, lambda w, i: F.struct(i.cast("long").alias("at"), label(w, i).alias("label"))),
                    lambda x: x["label"].isNotNull())


def _notice_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text)


@dataclass(frozen=True)
class Notice:
    """A notice as the join sees it."""

    label: str
    words: frozenset[str]
    needed: int  # how many of the words a run must hold
    span: int  # how many words a run may have

    @classmethod
    def of(cls, label: str, text: str, threshold: float) -> Notice:
        words = _notice_words(text)
        return cls(label, frozenset(words), math.ceil(threshold * len(set(words))), len(words) + len(words) // 4)

    def resembles(self, other: Notice) -> bool:
        """Whether text with one of the two may pass for the other."""
        return len(self.words & other.words) >= min(self.needed, other.needed) - 1


def read_documents(docs: DataFrame, notices: list[Notice]) -> DataFrame:
    """One pass over the texts: counts, places of names, and where words of the notices stand."""
    vocabulary = sorted(frozenset().union(*(n.words for n in notices)))
    starts = F.array(*[F.lit(p.split()[0]) for p in PHRASES])
    no_names = F.array().cast("array<struct<at:bigint,label:string>>")
    place = lambda word, at: F.struct(at.alias("at"), word.alias("word"))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        let(words_of(F.coalesce(F.col("text"), F.lit(""))), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.when(F.arrays_overlap(w, starts), _named(w)).otherwise(no_names).alias("names"),
            F.filter(F.transform(w, place), lambda x: x["word"].isin(vocabulary)).alias("found"),
        )).alias("m")).select("row", "doc_id", "m.*")


def _runs(around: Column, notice: Column | DataFrame) -> Column:
    """Runs of words that begin with a word of the notice and hold enough of its distinct words, as structs.

    `start` and `last` bound the run, `shared` counts those words, and the last of them to come up stands at `end`.
    """
    own = F.filter(around, lambda x: F.array_contains(notice["words"], x["word"]))

    def run(held: Column) -> Column:
        words = F.transform(held, lambda x: x["word"])
        at = lambda word: F.get(held, F.array_position(words, word).cast("int") - 1)["at"]
        return let(F.array_distinct(words), lambda distinct: F.when(F.size(distinct) >= notice["needed"], F.struct(
            held[0]["at"].alias("start"), (held[0]["at"] + notice["span"] - 1).alias("last"),
            F.size(distinct).alias("shared"), F.array_max(F.transform(distinct, at)).alias("end"))))

    held = lambda s: F.filter(own, lambda x: (x["at"] >= s["at"]) & (x["at"] < s["at"] + notice["span"]))
    return F.array_compact(F.transform(own, lambda s: let(held(s), run)))


def candidates(read: DataFrame, notices: list[Notice]) -> DataFrame:
    """Places that may hold a notice, by the prefix, length and positional filters, with the words around them."""
    counts = {r["word"]: r["count"] for r in read.select(
        F.explode(F.array_distinct(F.transform("found", lambda x: x["word"]))).alias("word")).groupBy("word").count()
        .collect()}  # at most one row for each word of the notices
    order = sorted(frozenset().union(*(n.words for n in notices)), key=lambda w: (counts.get(w, 0), w))
    prefixes = []
    for notice in notices:
        words = sorted(notice.words, key=order.index)
        rivals = [n for n in notices if n.label != notice.label and notice.resembles(n)]
        prefixes += [{
            "token": word, "before": i, "label": notice.label, "needed": notice.needed, "span": notice.span, "words": words,
            "rivals": [{"words": sorted(n.words), "needed": n.needed, "span": n.span} for n in rivals],
            "reach": notice.span + max((n.span for n in rivals), default=0),
        } for i, word in enumerate(words[:len(words) - notice.needed + 1])]
    small = read.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(prefixes)), _PREFIXES)))
    places = read.select("row", "found", F.posexplode("found").alias("i", "place")).select(
        "row", "found", "i", F.col("place.at").alias("at"), F.col("place.word").alias("token"))
    places = places.where(F.col("token").isin(sorted({p["token"] for p in prefixes})))
    around = F.filter(F.slice("found", F.greatest(F.col("i") + 2 - F.col("reach"), F.lit(1)), 2 * F.col("reach")),
                      lambda x: F.abs(x["at"] - F.col("at")) < F.col("reach"))
    pairs = places.join(F.broadcast(small), "token").select("row", "at", *small.columns, around.alias("around"))
    near = F.array_distinct(F.transform(F.filter("around", lambda x: F.abs(x["at"] - F.col("at")) < F.col("span")),
                                        lambda x: x["word"]))
    ranks = F.array(*map(F.lit, order))
    earlier = F.size(F.filter("near", lambda w: F.array_position(ranks, w) < F.array_position(ranks, F.col("token"))))
    most = F.least(earlier, "before") + F.least(F.size("near") - earlier, F.size("words") - F.col("before"))
    return pairs.withColumn("near", near).where(F.size("near") >= F.col("needed")).where(most >= F.col("needed")).drop("near")


def join_notices(read: DataFrame, notices: list[Notice]) -> DataFrame:
    """(row, label, containment) for the places where a document holds a notice."""
    pairs = candidates(read, notices)
    runs = F.filter(_runs(F.col("around"), pairs), lambda x: (x["start"] <= F.col("at")) & (x["last"] >= F.col("at")))
    found = pairs.withColumn("runs", runs).where(F.size("runs") > 0)
    rivals = F.flatten(F.transform("rivals", lambda n: _runs(F.col("around"), n)))
    outdone = lambda x, others: F.exists(others, lambda o: (
        (o["start"] <= x["start"]) & (o["last"] >= x["end"]) & (o["shared"] > x["shared"])))
    best = let(rivals, lambda others: F.array_max(F.transform(
        F.filter("runs", lambda x: ~outdone(x, others)), lambda x: x["shared"])))
    return found.select("row", "label", (best / F.size("words")).alias("containment")).where("containment is not null")


def scan(docs: DataFrame, notices=NOTICES, threshold: float = 0.9) -> DataFrame:
    """A row for each document with the licenses named in it.

    `n_base`, `first_word`, `last_word` and `base_labels` tell of names found as
    consecutive words; `labels` has the notices' labels too, and `score` is 1 where
    a name stands, else the best share of a notice's words. Null texts count as
    empty. Repeated rows are scanned each by itself, and an empty table gives no rows.
    """
    known = [Notice.of(label, text, threshold) for label, text in notices]
    read = written(read_documents(docs, known), "license-words")
    found = join_notices(read, known).groupBy("row").agg(
        F.collect_set("label").alias("notices"), F.max("containment").alias("containment"))
    names = F.array_distinct(F.transform("names", lambda x: x["label"]))
    none = F.array().cast("array<string>")
    return read.join(found, "row", "left").select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.get("names", F.lit(0))["at"].alias("first_word"),
        F.get("names", F.size("names") - 1)["at"].alias("last_word"),
        F.array_join(F.sort_array(names), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(names, F.coalesce("notices", none))), ",").alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    return scan(read_table(spark, root, "documents"))
