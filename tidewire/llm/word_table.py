"""Encoding and decoding a corpus through a table of its distinct words.

Each distinct word is encoded once for the whole corpus:

1. Documents are dealt into blocks, and each block lists its distinct words,
   sorted, in buckets by the word's hash.
2. A bucket's lists from all blocks meet in one task, which encodes every word
   once and returns each list's ids in the order of its words.
3. Back in its block, a word finds its ids by its position in the sorted list,
   and the documents are put together from their words. Text is decoded by
   looking up each id in the vocabulary's table of pieces.

Word lists and ids travel compressed, a row for a list rather than for a word.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.encoding import UnitEncoder, chunks, tokenizer_json
from tidewire.tables import read_table

_WORDS = "block long, bucket long, words binary"
_IDS = "block long, bucket long, ids binary"
_ENCODED = "doc_id long, n_tokens long, ids string, decoded string"
_HASHED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _distinct_chunks(texts: pa.ChunkedArray) -> set[str]:
    seen: set[str] = set()
    for text in texts:
        if text.is_valid:
            seen.update(chunks(text.as_py()))
    seen.discard("")
    return seen


def _word_lists(encoder: UnitEncoder, seen: set[str], buckets: int) -> dict[int, list[str]]:
    """The words of the chunks by bucket, each list sorted."""
    words = set()
    for chunk in seen:
        words.update(encoder.units(chunk))
    lists = defaultdict(list)
    for word in words:
        lists[zlib.crc32(word.encode()) % buckets].append(word)
    for words in lists.values():
        words.sort()
    return lists


def encode_words(docs: DataFrame, tokenizer_path: str, blocks: int | None = None, id_col: str = "doc_id",
                 text_col: str = "text", hashed: bool = False) -> DataFrame:
    """Token ids and decoded text of every document, by the distinct-word table.

    `ids` are decimal, joined by one space; `decoded` is what the tokenizer's
    own decoding of them gives, special tokens kept. With `hashed`, both come as
    lower-case hex SHA-256 instead. Null text counts as empty: no ids, empty
    text. Repeated rows stay, null ids stay null, and other columns are not read.

    A block is held in memory by one task, so `blocks` (by default the session's
    number of shuffle partitions) must grow with the corpus.
    """
    spark = docs.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spec = tokenizer_json(tokenizer_path)
    if not UnitEncoder(spec).separable:
        raise ValueError(f"{tokenizer_path}: words can only be encoded alone if the tokenizer drops white space")
    dealt = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n)))

    def list_words(block: pa.Table) -> pa.Table:
        lists = _word_lists(UnitEncoder(spec), _distinct_chunks(block["text"]), n)
        pack = zstandard.ZstdCompressor(level=1).compress
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(lists), pa.int64()),
                         "bucket": pa.array(list(lists), pa.int64()),
                         "words": pa.array([pack("\n".join(w).encode()) for w in lists.values()], pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(spec)
        table: dict[str, bytes] = {}
        pack, unpack = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed in batch.column(2):
                ids = []
                for word in unpack(packed.as_py()).decode().split("\n"):
                    if word not in table:
                        table[word] = np.array(encoder.ids(word), "<u4").tobytes()
                    ids.append(table[word])
                counts = np.array([len(i) // 4 for i in ids], "<u4").tobytes()
                out.append(pack(counts + b"".join(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())],
                                             ["block", "bucket", "ids"])

    def put_together(block: pa.Table, lists: pa.Table) -> pa.Table:
        encoder = UnitEncoder(spec)
        seen = _distinct_chunks(block["text"])
        words = _word_lists(encoder, seen, n)
        unpack = zstandard.ZstdDecompressor().decompress
        pieces = [encoder.tokenizer.id_to_token(i) for i in range(encoder.tokenizer.get_vocab_size())]
        numbers = list(map(str, range(len(pieces))))
        ids_of, text_of = {}, {}  # of each word, then of each chunk; those without a token are left out
        for bucket, packed in zip(lists["bucket"].to_pylist(), lists["ids"]):
            data, own = np.frombuffer(unpack(packed.as_py()), "<u4"), words.pop(bucket)
            counts, ids, at = data[:len(own)].tolist(), data[len(own):].tolist(), 0
            for word, count in zip(own, counts):
                part = ids[at:at + count]
                at += count
                if count == 1:
                    ids_of[word], text_of[word] = numbers[part[0]], pieces[part[0]]
                elif count:
                    ids_of[word] = " ".join([numbers[i] for i in part])
                    text_of[word] = " ".join([pieces[i] for i in part])
        chunk_ids, chunk_text = {}, {}
        for chunk in seen:
            parts = [u for u in encoder.units(chunk) if u in ids_of]
            if parts:
                chunk_ids[chunk] = " ".join([ids_of[u] for u in parts])
                chunk_text[chunk] = " ".join([text_of[u] for u in parts])
        finish = (lambda s: hashlib.sha256(s.encode()).hexdigest()) if hashed else (lambda s: s)
        counts, ids, texts = [], [], []
        for text in block["text"]:
            own = [c for c in chunks(text.as_py() or "") if c in chunk_ids]
            joined = " ".join(map(chunk_ids.__getitem__, own))
            counts.append(joined.count(" ") + 1 if own else 0)
            ids.append(finish(joined))
            texts.append(finish(" ".join(map(chunk_text.__getitem__, own))))
        names = [c.split()[0] for c in (_HASHED if hashed else _ENCODED).split(", ")]
        return pa.table([block["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                         pa.array(texts, pa.string())], names=names)

    lists = dealt.groupBy("block").applyInArrow(list_words, _WORDS)
    ids = lists.repartition(n, "bucket").mapInArrow(encode, _IDS)
    return dealt.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(
        put_together, _HASHED if hashed else _ENCODED)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens and hashes of the ids and of the decoded text, for every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_words(read_table(spark, root, "documents"), path, hashed=True)
