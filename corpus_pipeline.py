"""Cleans and packs a corpus of documents for training.

Each stage takes the documents that the stage before it has kept, and its
result is written before the next one reads it:

1. language ID: documents whose language can't be told go
2. quality rules: documents that fail them go
3. near duplicates: one document of each group stays
4. personal data: replaced by its kind
5. packing: the rest becomes sequences of fixed length
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm import language_id, ngram_join, packing, personal_data, quality_rules
from tidewire.llm.columns import written
from tidewire.tables import read_table

# Near duplicates share this many words in a row, and this percentage of such runs.
DUPLICATE_WORDS, DUPLICATE_PERCENT = 5, 80


def _whole(docs: DataFrame) -> DataFrame:
    """The documents with a copy of all their columns in `doc`, to be handed on by an operator."""
    return docs.withColumn("doc", F.struct("*"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Null texts go, and those without a letter or more like random letters than like any learned language.

    Without labelled documents there is nothing to compare with, and all texts with a letter stay.
    """
    trained = language_id.train(docs, with_noise=True)
    if trained is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = language_id.identify(docs.withColumn("doc", others), trained, carry=("text", "doc"))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(
        *["text" if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Null and short texts go, and those that the rules reject; repeated rows are judged alike."""
    judged = quality_rules.judge(_whole(docs), read_table(spark, root, "labels"), carry=("doc",))
    return judged.where("kept").select("doc.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document in `doc` with its own number in `row`, which is the same each time the rows are read.

    The number is that of the row's file and its place there, so a table in files needs no copy.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")]
    try:
        rows = docs.select(*place, F.struct("*").alias("doc"))
    except AnalysisException:  # not a table in files
        rows = written(docs, "keyed-rows").select(*place, F.struct("*").alias("doc"))
    files = rows.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).alias("number"))
    return rows.join(F.broadcast(files), "file").select(
        (F.shiftleft(F.col("number").cast("long"), 40) + F.col("place")).alias("row"), "doc")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group, the document with the smallest id stays; one without an id only if none has any.

    Repeated rows are copies of each other. Texts without a word are copies of nothing.
    """
    rows = _keyed(docs)  # ids may be missing or repeated
    texts = rows.select(F.col("row").alias("doc_id"), "doc.text")
    groups = ngram_join.group_similar(texts, DUPLICATE_WORDS, DUPLICATE_PERCENT).select(F.col("doc_id").alias("row"), "component_id")
    ids = groups.join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = ids.groupBy("component_id").agg(F.min(order)["row"].alias("first"))
    copies = written(ids.join(first, "component_id").where(F.col("row") != F.col("first")).select("row"), "near-copies")
    # Most documents are surely no copies and stay where they are; only the others are joined.
    marked = ngram_join.may_be_in(rows, "row", copies)
    return marked.where("not maybe").unionByName(marked.where("maybe").join(copies, "row", "left_anti")).select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return personal_data.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    # Workers still hold some memory of the stages before, so they remember fewer chunks than by default.
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=100_000)


STAGES = [
    ("language_id", known_language),
    ("quality_rules", good_quality),
    ("near_duplicates", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences made of the documents in `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
