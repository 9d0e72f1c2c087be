"""Language identification with a recurrent network over bytes.

A small bidirectional gated recurrent network reads the bytes of each word in
both directions and labels every byte with a probability for each language. A
document's probabilities are the mean over all its bytes. The network is
trained in numpy by backpropagation through time, on a bounded sample of
labelled documents, and then runs inside Spark's tasks over every whole text.

The network reads one word at a time, so equal words have equal labels and a
task runs it once for each distinct word it meets.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewire.llm.encoding import chunks
from tidewire.tables import read_table

UNDETERMINED = "und"
WORD_BYTES = 32  # longer words are read in parts of this length
ROWS_AT_ONCE = 2000  # texts whose words a task looks up together
_LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteGRU:
    """Bidirectional gated recurrent network; its inputs are words of one length, as bytes."""

    def __init__(self, n_labels: int, hidden: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        init = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        # For each direction: byte table (input weights and bias) and recurrent weights of update, reset, candidate.
        self.weights = [init(256, 3 * hidden), init(hidden, 3 * hidden), init(256, 3 * hidden),
                        init(hidden, 3 * hidden), init(2 * hidden, n_labels), np.zeros(n_labels, np.float32)]

    def _read(self, words: np.ndarray, table: np.ndarray, recurrent: np.ndarray, steps: list[int],
              tape: list | None = None) -> np.ndarray:
        n, k = len(words), self.hidden
        h, out = np.zeros((n, k), np.float32), np.empty((words.shape[1], n, k), np.float32)
        for t in steps:
            a, u = table[words[:, t]], h @ recurrent
            gates = _sigmoid(a[:, :2 * k] + u[:, :2 * k])
            z, r = gates[:, :k], gates[:, k:]
            c = np.tanh(a[:, 2 * k:] + r * u[:, 2 * k:])
            if tape is not None:
                tape.append((t, h, z, r, u[:, 2 * k:], c))
            h = c + z * (h - c)
            out[t] = h
        return out

    def _back(self, words: np.ndarray, recurrent: np.ndarray, tape: list, d_out: np.ndarray) -> tuple:
        d_table, d_recurrent = np.zeros((256, 3 * self.hidden), np.float32), np.zeros_like(recurrent)
        carry = np.zeros_like(d_out[0])
        for t, h, z, r, u, c in reversed(tape):
            d = d_out[t] + carry
            d_c = d * (1 - z) * (1 - c * c)
            d_z, d_r = d * (h - c) * z * (1 - z), d_c * u * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_c * r], 1)
            one_hot = (words[:, t, None] == np.arange(256)).astype(np.float32)
            d_table += one_hot.T @ np.concatenate([d_z, d_r, d_c], 1)
            d_recurrent += h.T @ d_u
            carry = d * z + d_u @ recurrent.T
        return d_table, d_recurrent

    def probabilities(self, words: np.ndarray, tapes: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every byte (length, words, labels), and the states behind them."""
        forward, backward = list(range(words.shape[1])), list(range(words.shape[1]))[::-1]
        states = np.concatenate([self._read(words, *self.weights[:2], forward, tapes[0]),
                                 self._read(words, *self.weights[2:4], backward, tapes[1])], 2)
        scores = np.exp(np.clip(states @ self.weights[4] + self.weights[5], -30, 30))
        return scores / scores.sum(2, keepdims=True), states

    def gradients(self, words: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy over all bytes, each labelled as its word."""
        tapes: tuple[list, list] = [], []
        p, states = self.probabilities(words, tapes)
        p[:, np.arange(len(labels)), labels] -= 1
        p /= words.size
        d_states, k = p @ self.weights[4].T, self.hidden
        return [*self._back(words, self.weights[1], tapes[0], d_states[:, :, :k]),
                *self._back(words, self.weights[3], tapes[1], d_states[:, :, k:]),
                np.einsum("tnk,tnl->kl", states, p), p.sum((0, 1))]

    def train(self, groups: dict[int, tuple[np.ndarray, np.ndarray]], steps: int, batch: int = 512,
              rate: float = 0.02, seed: int = 11) -> None:
        """Adam over batches of words of one length, drawn in proportion to their number."""
        rng = np.random.default_rng(seed)
        lengths = list(groups)
        weight = np.array([len(groups[n][1]) * n for n in lengths], float)
        mean, square = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        for step in range(1, steps + 1):
            words, labels = groups[lengths[rng.choice(len(lengths), p=weight / weight.sum())]]
            pick = rng.integers(0, len(labels), batch)
            for w, m, s, g in zip(self.weights, mean, square, self.gradients(words[pick], labels[pick])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                step_size = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
                w -= step_size * m / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)


def _parts(word: str) -> list[bytes]:
    data = word.encode()
    return [data[i:i + WORD_BYTES] for i in range(0, len(data), WORD_BYTES)]


def _by_length(parts: list[bytes], rows: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words as bytes, their row numbers) for each length."""
    groups: dict[int, tuple[list, list]] = {}
    for part, row in zip(parts, rows):
        group = groups.setdefault(len(part), ([], []))
        group[0].append(part)
        group[1].append(row)
    for length, (words, numbers) in groups.items():
        yield np.frombuffer(b"".join(words), np.uint8).reshape(-1, length), np.array(numbers)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, docs_per_language: int = 150, chars: int = 2000, steps: int = 500,
          with_noise: bool = False) -> tuple[list[str], ByteGRU] | None:
    """Learn the languages found in `lang` from at most `docs_per_language` documents each.

    The sample takes, for each language, the documents outside the held-out fold
    with the smallest hash of their id, and `chars` characters of each. Gives None
    if no document is labelled. `with_noise` teaches 'und' as one more language, whose
    words are letters drawn at random, so that texts in no language can be told.
    """
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.withColumn("rank", rank).where(F.col("rank") <= docs_per_language).select("doc_id", "lang")
    # At most docs_per_language rows for each language, so small enough to send to every task.
    rows = docs.select("doc_id", F.substring("text", 1, chars).alias("text")).join(
        F.broadcast(chosen.distinct()), "doc_id").where(F.col("text").isNotNull()).orderBy("doc_id", "text").collect()
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    parts, labels = [], []
    for r in rows:
        for word in chunks(r["text"]):
            for part in _parts(word):
                parts.append(part)
                labels.append(languages.index(r["lang"]))
    if with_noise:
        rng = random.Random(5)
        letters = sorted({c for r in rows for c in r["text"] if c.isalpha()})
        for part in parts[::len(languages)] if letters else ():
            parts += _parts("".join(rng.choices(letters, k=len(part))))[:1]
            labels.append(len(languages))
        languages.append(UNDETERMINED)
    model = ByteGRU(len(languages))
    if parts:
        model.train({w.shape[1]: (w, y) for w, y in _by_length(parts, labels)}, steps)
    return languages, model


def identify(docs: DataFrame, trained: tuple[list[str], ByteGRU] | None, keep: int = 200_000,
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (the language's mean probability).

    A null text, one without a letter, or any text when nothing was learned gives
    'und' with score 0. Repeated rows are labelled alike, and null ids stay null.
    Columns named in `carry` are handed on, others are not read. `keep` bounds the
    words that a task remembers.
    """
    languages, model = trained or ([], None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        sums = np.zeros((0, len(languages) + 1), np.float32)  # of each known word: probabilities, and bytes
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = batch.column(1).to_pylist()
            if len(known) > keep:
                known, sums = {}, sums[:0]
            where, counts = [], []
            first = len(known)
            new: list[str] = []
            for text in texts:
                at = len(where)
                if model is not None and text and _LETTER.search(text):
                    for word in chunks(text):
                        number = known.get(word)
                        if number is None:
                            number = known[word] = first + len(new)
                            new.append(word)
                        where.append(number)
                counts.append(len(where) - at)
            added = np.zeros((len(new), len(languages) + 1), np.float32)
            pairs = [(part, i) for i, word in enumerate(new) for part in _parts(word)]
            for words, rows in _by_length(*zip(*pairs)) if pairs else ():
                for lo in range(0, len(words), 4096):
                    part = words[lo:lo + 4096]
                    np.add.at(added[:, :-1], rows[lo:lo + 4096], model.probabilities(part)[0].sum(0))
                    np.add.at(added[:, -1], rows[lo:lo + 4096], part.shape[1])
            sums = np.concatenate([sums, added])
            totals = np.zeros((len(texts), sums.shape[1]))
            filled = np.flatnonzero(counts)
            if len(filled):
                starts = (np.cumsum(counts) - counts)[filled]
                for i, start in zip(filled, starts):
                    totals[i] = sums[where[start:start + counts[i]]].sum(0, dtype=float)
            best = totals[:, :-1].argmax(1) if languages else np.zeros(len(texts), int)
            score = [float(t[b] / t[-1]) if t[-1] else 0.0 for t, b in zip(totals, best)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([languages[b] if t[-1] else UNDETERMINED for t, b in zip(totals, best)],
                                          pa.string()),
                pa.array(np.clip(score, 0, 1), pa.float64()), *map(batch.column, carry)],
                ["doc_id", "lang_pred", "score", *carry])

    # Texts are the bulk of a batch, so they are sent once even if they are handed on.
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[c for c in carry if c != "text"])
    schema = StructType().add("doc_id", "long").add("lang_pred", "string").add("score", "double")
    return read.mapInArrow(run, StructType(schema.fields + [read.schema[c] for c in carry]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the labelled documents outside the held-out fold, and label all documents."""
    docs = read_table(spark, root, "documents")
    found = identify(docs, train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
