"""Token ids of a corpus in compressed binary shards with direct access.

Documents are short, so each is compressed alone and can be read alone; a
zstandard dictionary trained on serialised id arrays gives short documents the
ratio that they lack by themselves. A shard holds, in this order:

    magic, SHA-256 of the dictionary    8 + 32 bytes
    one zstandard frame per document    its ids as little-endian unsigned 32-bit
    index                               doc_id, position, number of ids: 3 x int64 a document
    footer                              position of the index, number of documents: 2 x int64; magic

The dictionary lies beside the shards as `dictionary.zstd`. Shards cover
ascending ranges of doc_id and are ascending inside. A task writes its shard
under a name of its own attempt and reports it; only reported shards are listed
in the manifest table, so a repeated or lost task leaves no double or half shard.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.encoding import tokenizer_json, worker_encoder
from tidewire.session import work_dir
from tidewire.tables import read_table

MAGIC = b"TOKIDS01"
DICTIONARY = "dictionary.zstd"
MANIFEST = "shard long, path string, n_docs long, n_tokens long, first_doc_id long, last_doc_id long, n_bytes long"


def open_fs(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a local path or of a URI such as hdfs://, s3:// or file:/."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path) if ":" in path else (pafs.LocalFileSystem(), path)


def train_dictionary(docs: DataFrame, spec: str, size: int, sample_docs: int) -> bytes:
    """Dictionary of about `size` bytes, trained on the ids of at most `sample_docs` documents.

    The documents with the smallest hash of their id are taken, 4,000 characters
    of each. The sample affects only how small the shards get. Too few or too
    uniform documents give an empty dictionary, and frames then stand alone.
    """
    rows = docs.select("doc_id", F.substring("text", 1, 4000).alias("text")).where(F.length("text") > 0).orderBy(
        F.xxhash64("doc_id"), "doc_id", "text").limit(sample_docs).collect()
    encoder = worker_encoder(spec)
    samples = [encoder.encode(r["text"]) for r in rows]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, dictionary_bytes: int = 65536,
                 sample_docs: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents under `folder`; gives the manifest, a row per shard.

    A document is its text's ids and `end_id`; null or empty text gives the end
    id alone. Documents stand in ascending order of id, null ids first, equal ids
    by text; repeated rows are kept. Other columns are not read. An empty table
    gives an empty manifest.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    spec = tokenizer_json(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    shared = train_dictionary(docs, spec, dictionary_bytes, sample_docs)
    store, root = open_fs(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{DICTIONARY}") as f:
        f.write(shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_encoder(spec)
        level = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        store, root = open_fs(folder)
        out, index, at, name = None, [], 0, f"part-{uuid.uuid4().hex}.tokids"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    out = store.open_output_stream(f"{root}/{name}")
                    at = out.write(MAGIC + hashlib.sha256(shared).digest())
                ids = encoder.encode(text.as_py()) + end
                index.append((NULL_ID if doc_id is None else doc_id, at, len(ids) // 4))
                at += out.write(level.compress(ids))
        if out is None:
            return
        table = np.array(index, "<i8")
        out.write(table.tobytes() + struct.pack("<qq", at, len(index)) + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pylist([{
            "shard": TaskContext.get().partitionId(), "path": f"{folder}/{name}", "n_docs": len(index),
            "n_tokens": int(table[:, 2].sum()), "first_doc_id": int(table[0, 0]), "last_doc_id": int(table[-1, 0]),
            "n_bytes": at}])

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


NULL_ID = -(2 ** 63)  # how an index states a missing doc_id


class Shard:
    """A shard opened for reading: `len()`, `doc_ids`, `counts`, and `ids(i)` of the i-th document."""

    def __init__(self, path: str):
        store, local = open_fs(path)
        self._file = store.open_input_file(local)
        size = self._file.size()
        at, n = struct.unpack("<qq", self._file.read_at(24, size - 24)[:16])
        head = self._file.read_at(40, 0)
        with store.open_input_stream(f"{os.path.dirname(local)}/{DICTIONARY}") as f:
            shared = f.read()
        if head[:8] != MAGIC or head[8:] != hashlib.sha256(shared).digest():
            raise ValueError(f"{path} is not a shard written with the dictionary beside it")
        index = np.frombuffer(self._file.read_at(24 * n, at), "<i8").reshape(n, 3)
        self.doc_ids, self._starts, self.counts = index.T
        self._ends = np.append(self._starts[1:], at)
        self._frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)

    def __len__(self) -> int:
        return len(self.counts)

    def ids(self, i: int) -> np.ndarray:
        start, end = int(self._starts[i]), int(self._ends[i])
        return np.frombuffer(self._frames.decompress(self._file.read_at(end - start, start)), "<u4")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """All documents of the shards: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    # One row a shard, a few for each gigabyte of text, so this running sum is small.
    first = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards = manifest.select("path", first.alias("base"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, base in zip(frame["path"], frame["base"]):
                shard = Shard(path)
                start = base + np.cumsum(shard.counts) - shard.counts
                for lo in range(0, len(shard), 10_000):
                    part = range(lo, min(lo + 10_000, len(shard)))
                    ids = pd.Series(shard.doc_ids[lo:lo + 10_000])
                    yield pd.DataFrame({
                        "doc_id": ids.astype("Int64").mask(ids == NULL_ID), "start": start[lo:lo + 10_000],
                        "n_tokens": shard.counts[lo:lo + 10_000],
                        "ids_crc32": [zlib.crc32(shard.ids(i)) for i in part]})

    tasks = max(1, manifest.count())
    return shards.repartition(tasks).mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents as shards in the shared work folder, and read them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(read_table(spark, root, "documents"), path, work_dir(spark, "token-ids")))
