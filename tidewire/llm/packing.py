"""Packing documents into training sequences of fixed length.

Documents arrive one by one and each goes into the window whose fill level
keeps the sum of squared level counts smallest: with N(h) windows filled up to
h, the packer picks the level h that minimises the sum of N(h)^2 after the move
from h to h + size. That keeps many different levels open, so later documents
find a gap that fits them.

Every task packs the rows of its own input split, so nothing is shuffled and a
lost task is simply run again. A document longer than a window fills whole
windows first and only its rest is placed by level. At the end of a split (or
when too many windows are open) the emptiest windows are cut up to fill the
fullest, so a split leaves at most one window with padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.encoding import tokenizer_json, worker_encoder
from tidewire.tables import read_table

SEQUENCE_TOKENS = 4096
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class LevelPacker:
    """Sum-of-squares packing of pieces (doc_id, start, ids, doc_tokens) into windows."""

    def __init__(self, capacity: int, max_open: int = 2048):
        self.capacity, self.max_open = capacity, max_open
        self.counts = np.zeros(capacity + 1, np.int64)  # open windows by fill level
        self.windows: dict[int, list[list]] = {}
        self.n_open = 0

    def level_for(self, size: int) -> int:
        """Fill level to add `size` tokens to; 0 opens a new window. Ties go to the fullest."""
        last = self.capacity - size
        change = 2 * self.counts[size:] + 2  # one more window at the new level, one less at the old
        change[last] = 1  # a full window counts no longer
        change[1:] -= 2 * self.counts[1:last + 1]
        change[0] -= 1
        allowed = np.flatnonzero(self.counts[:last + 1])
        if not len(allowed):
            return 0
        best = allowed[::-1][np.argmin(change[allowed[::-1]])]
        return int(best) if change[best] <= change[0] else 0

    def place(self, piece: tuple) -> Iterator[list]:
        """Add a piece of at most `capacity` tokens; gives the windows that this closes."""
        size = len(piece[2]) // 4
        level = self.level_for(size)
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        else:
            window = []
        window.append(piece)
        if level + size == self.capacity:
            yield window
            return
        self._keep(window, level + size)
        if self.n_open > self.max_open:
            *full, rest = self.settle()
            yield from full
            self._keep(rest, sum(len(p[2]) for p in rest) // 4)

    def _keep(self, window: list, level: int) -> None:
        self.windows.setdefault(level, []).append(window)
        self.counts[level] += 1
        self.n_open += 1

    def settle(self) -> list[list]:
        """Close all open windows: cut up the emptiest to fill the fullest."""
        left = [(level, w) for level in sorted(self.windows, reverse=True) for w in self.windows[level]]
        self.windows, self.n_open = {}, 0
        self.counts[:] = 0
        out, first, last = [], 0, len(left) - 1
        while first <= last:
            level, window = left[first]
            while level < self.capacity and first < last:
                source = left[last][1]
                doc_id, start, ids, total = source.pop()
                room = 4 * (self.capacity - level)
                window.append((doc_id, start, ids[:room], total))
                level += min(room, len(ids)) // 4
                if len(ids) > room:
                    source.append((doc_id, start + room // 4, ids[room:], total))
                elif not source:
                    last -= 1
            out.append(window)
            first += 1
        return out


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text", keep: int = 600_000) -> DataFrame:
    """Pieces of documents, placed in sequences of at most `capacity` tokens.

    Each row is a run of one document's ids (little-endian unsigned 32-bit) and
    its place: `offset` within `sequence_id`. A document is its text's ids and
    `end_id`; null or empty text gives the end id alone. Repeated rows are
    packed as often as they occur, null ids stay null, other columns are not
    read, and an empty table gives no rows. `keep` bounds the chunks of text whose ids
    a worker remembers; fewer take less memory and more time.
    """
    spec = tokenizer_json(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(spec, keep), LevelPacker(capacity)
        sequence = TaskContext.get().partitionId() << 33  # as monotonically_increasing_id counts
        rows, held = [], 0

        def lay(window: list) -> None:
            nonlocal sequence, held
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))
                offset += len(ids) // 4
                held += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            nonlocal rows, held
            cols = list(zip(*rows)) or [()] * len(_ARROW)
            rows, held = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cols, _ARROW)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total, cut = len(ids) // 4, 0
                while len(ids) - cut >= 4 * capacity:
                    lay([(doc_id, cut // 4, ids[cut:cut + 4 * capacity], total)])
                    cut += 4 * capacity
                if cut < len(ids):
                    for window in packer.place((doc_id, cut // 4, ids[cut:], total)):
                        lay(window)
                if held > 8_000_000:
                    yield flush()
        for window in packer.settle():
            lay(window)
        yield flush()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digest(pack(read_table(spark, root, "documents"), path))


def digest(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
