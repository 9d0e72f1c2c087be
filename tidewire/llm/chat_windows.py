r"""Formatting conversations as training windows with a token budget.

A turn is written as

    <|im_start|>role
    text<|im_end|>

Control strings inside texts (`<|`, `<s>`, `</s>`, `[INST]`, `[/INST]`) get a
backslash after their first character, one more than they have already, so no
text can open or close a turn and unescaping gives back every text exactly.

A conversation longer than the budget becomes several windows. Running sums of
the turns' tokens choose the spans: a window takes whole new turns while they
fit, after the conversation's system turn and the last few turns of the window
before. Loss is taken on assistant texts only, and only where they are new, so
every assistant text is a target once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.encoding import tokenizer_json, worker_encoder

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]))"
_PLAIN_SITE = re.compile(r"([<\[])" + _CONTROL)
_ESCAPED_SITE = re.compile(r"([<\[])\\" + _CONTROL)
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)

WINDOWS = ("conv_id long, window long, text string, n_tokens long, n_turns long, n_repeated long, "
           "loss array<struct<start:long,end:long>>")
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WINDOWS_ARROW = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                            ("n_tokens", pa.int64()), ("n_turns", pa.int64()), ("n_repeated", pa.int64()),
                            ("loss", _SPANS)])
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, n_windows long")


def escape(text: str) -> str:
    return _PLAIN_SITE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_SITE.sub(r"\1", text)


def write_turn(role: str, text: str) -> tuple[str, int]:
    """The formatted turn, and where its text starts in it."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + END + "\n", len(head)


def read_turns(window: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted window."""
    plain = {"n": "\n", "\\": "\\"}
    return [(re.sub(r"\\(.)", lambda m: plain[m[1]], unescape(role)), unescape(text))
            for role, text in _TURN.findall(window)]


class _Conversation:
    """Lays the turns of one conversation into windows, holding one window at a time."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple | None = None
        self.turns: list[tuple] = []  # (formatted, start of text or None if no target, tokens)
        self.repeated = self.tokens = self.window = 0

    def add(self, role: str, text: str, formatted: str, text_start: int, tokens: int) -> Iterator[dict]:
        turn = formatted, text_start if role == "assistant" else None, tokens
        if self.turns and self.tokens + tokens > self.budget:
            yield self.close()
            repeat = self.system and (self.system[2] <= self.budget // 2 or self.system[2] + tokens <= self.budget)
            head = [self.system] if repeat else []
            spent = tokens + sum(t[2] for t in head)
            room, keep = min(self.history, self.budget - spent), []
            for old in reversed([t for t in self.turns if t is not self.system]):
                room -= old[2]
                if room < 0:
                    break
                keep.append(old)
            self.turns = head + keep[::-1]
            self.repeated = len(self.turns)
            self.tokens = sum(t[2] for t in self.turns)
        elif not self.turns and role == "system":
            self.system = turn
        self.turns.append(turn)
        self.tokens += tokens

    def close(self) -> dict:
        spans, at = [], 0
        for i, (formatted, text_start, _) in enumerate(self.turns):
            if text_start is not None and i >= self.repeated:
                spans.append({"start": at + text_start, "end": at + len(formatted) - len(END) - 1})
            at += len(formatted)
        self.window += 1
        return {"conv_id": self.conv_id, "window": self.window - 1, "text": "".join(t[0] for t in self.turns),
                "n_tokens": self.tokens, "n_turns": len(self.turns), "n_repeated": self.repeated, "loss": spans}


def format_windows(turns: DataFrame, tokenizer_path: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training windows of conversations given by turn (conv_id, turn, role, text).

    Each row is a window: its text, its turns, how many of them at its start
    repeat earlier windows, and the spans (code points) that count for the loss.
    Turns are never cut: one that exceeds `budget` alone stands in a window that
    exceeds it too. A system turn of over half the budget is repeated where it fits
    beside the next new turn, before any other turn is; a shorter one always is,
    even if the window then exceeds the budget.

    Turns are ordered by `turn`, nulls first, ties by role and text; repeated
    rows are turns of their own. Null texts and roles count as empty, and rows
    without conv_id form one conversation. Other columns are not read; an empty
    table gives no windows.
    """
    spec = tokenizer_json(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, now, rows, held = worker_encoder(spec), None, [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        rows.append(now.close())
                    now = _Conversation(conv_id, budget, history)
                formatted, start = write_turn(role, text)
                held += len(formatted)
                rows.extend(now.add(role, text, formatted, start, len(encoder.encode(formatted)) // 4))
            if held > 4_000_000:
                yield pa.RecordBatch.from_pylist(rows, _WINDOWS_ARROW)
                rows, held = [], 0
        if now is not None:
            rows.append(now.close())
        yield pa.RecordBatch.from_pylist(rows, _WINDOWS_ARROW)

    ordered = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """A row for each conversation, read from its windows alone.

    `turns_sha256` covers role and text of every turn once, each followed by a
    line end; `loss_sha256` all text under the loss mask. Both are unescaped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []

        def finish() -> None:
            rows.append({**now, "turns_sha256": now["turns_sha256"].hexdigest(),
                         "loss_sha256": now["loss_sha256"].hexdigest()})

        for batch in batches:
            for w in batch.to_pylist():
                if now is None or now["conv_id"] != w["conv_id"]:
                    if now is not None:
                        finish()
                    now = {"conv_id": w["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                           "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "n_windows": 0}
                for role, text in read_turns(w["text"])[w["n_repeated"]:]:
                    now["n_turns"] += 1
                    now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                for span in w["loss"]:
                    target = unescape(w["text"][span["start"]:span["end"]])
                    now["loss_chars"] += len(target)
                    now["loss_sha256"].update(target.encode())
                now["formatted_chars"] += len(w["text"])
                now["n_windows"] += 1
        if now is not None:
            finish()
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        types = [pa.string() if c.endswith("string") else pa.int64() for c in DIGESTS.split(", ")]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types))))

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, DIGESTS)


def formatted_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format all conversations and read the result back, a row for each conversation."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_back(format_windows(turns, path))
