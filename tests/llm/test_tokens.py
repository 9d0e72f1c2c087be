"""Encoding, packing and storing tokens, against the tokenizers library itself."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewire.llm import packing, token_store, word_table
from tidewire.session import work_dir


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids, tokenizer.decode


def test_word_table_equals_library(odd_docs, no_docs, tokenizer_path, encode):
    ids, decode = encode
    got = Counter(map(tuple, word_table.encode_words(odd_docs, tokenizer_path, blocks=3).collect()))
    want = Counter((r["doc_id"], len(e), " ".join(map(str, e)), decode(e, skip_special_tokens=False))
                   for r in odd_docs.collect() for e in [ids(r["text"])])
    assert got == want
    assert word_table.encode_words(no_docs, tokenizer_path).count() == 0


def test_packing_keeps_every_id_once(odd_docs, no_docs, tokenizer_path, encode):
    pieces = packing.pack(odd_docs, tokenizer_path, capacity=64).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) // 4 > 0
        found[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for r in odd_docs.dropDuplicates().collect():
        times = 2 if r["doc_id"] == 5 else 1
        whole = encode[0](r["text"]) + [2]
        assert sorted(x for _, part in found[r["doc_id"]] for x in part) == sorted(whole * times)
        for start, part in found[r["doc_id"]]:
            assert whole[start:start + len(part)] == part
    partial = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
        partial += at < 64
    assert partial <= 3  # one for each input split
    assert packing.pack(no_docs, tokenizer_path).count() == 0


def test_levels_minimise_squares():
    packer, rng = packing.LevelPacker(16), np.random.default_rng(1)
    for size in rng.integers(1, 16, 300):
        counts = packer.counts.copy()
        costs = {}
        for level in range(0, 17 - size):
            if level == 0 or counts[level]:
                after = counts.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                costs[level] = int((after[1:16] ** 2).sum())
        assert costs[packer.level_for(int(size))] == min(costs.values())
        list(packer.place((0, 0, bytes(4 * int(size)), int(size))))


def test_shards_read_back(spark, odd_docs, no_docs, tokenizer_path, encode):
    manifest = token_store.write_tokens(odd_docs, tokenizer_path, work_dir(spark, "shards"))
    rows = sorted(token_store.read_tokens(manifest).collect(), key=lambda r: r["start"])
    docs = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    at = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = np.array(encode[0](doc["text"]) + [2], "<u4")
        assert tuple(row) == (doc["doc_id"], at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    shard = token_store.Shard(manifest.first()["path"])
    assert shard.ids(len(shard) - 1)[-1] == 2
    assert token_store.read_tokens(token_store.write_tokens(no_docs, tokenizer_path, work_dir(spark, "shards"))).count() == 0
