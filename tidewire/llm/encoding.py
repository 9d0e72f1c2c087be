"""Fast exact encoding of texts with a `tokenizers` file.

A tokenizer that drops white space gives a text the ids of its white-space
separated chunks, one after the other. The encoder keeps the ids of the chunks
it has seen, so a corpus costs one tokenizer call for each new chunk rather
than one for each word. Chunks of ASCII and Latin-1 letters are split further
by the tokenizer's own pattern; everything else goes to the library as it is.
"""

from __future__ import annotations

import json
import re
import sys
import types
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

# Chunks made of these characters are unchanged by Unicode normalisation and
# lower-case one character at a time.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
# What a tokenizer must do to texts for the chunk-wise path to be exact.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def tokenizer_json(path: str) -> str:
    """The tokenizer file's text, read once where the job is started."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class UnitEncoder:
    """Splits chunks into the units a tokenizer treats alone, and encodes units."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        conf = json.loads(spec)
        steps = [n["type"] for n in (conf.get("normalizer") or {}).get("normalizers", [])]
        splits = (conf.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.separable = (steps == _NORMALIZERS and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                          and splits[0]["invert"] and splits[0]["behavior"] == "Removed")
        if self.separable:
            self._find = regex.compile(splits[0]["pattern"]["Regex"]).findall
            level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self._bytes = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def units(self, chunk: str) -> list[str]:
        """The parts of a chunk that are encoded independently of each other."""
        if _PLAIN.fullmatch(chunk) and "<|" not in chunk:
            return self._find(chunk.lower())
        return [chunk]

    def ids(self, unit: str) -> list[int]:
        if unit.isalpha() and unit.isascii():
            return [t.id for t in self.model.tokenize(unit)]
        if _PLAIN.fullmatch(unit) and "<|" not in unit:
            return [t.id for t in self.model.tokenize(unit if unit.isascii() else unit.translate(self._bytes))]
        return self.tokenizer.encode(unit, add_special_tokens=False).ids


def chunks(text: str) -> list[str]:
    """Parts of the text between blanks, tabs and line ends (some may be empty)."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


class TextEncoder(dict):
    """Text to token ids, as little-endian unsigned 32-bit integers.

    As a dict it maps known chunks to their ids; it starts afresh when it holds
    `keep` chunks, which bounds its memory and changes no result.
    """

    def __init__(self, spec: str, keep: int = 600_000):
        super().__init__()
        self.encoder = UnitEncoder(spec)
        self.keep = keep
        self._units: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.keep:
            self.clear()
        if len(self._units) >= self.keep:
            self._units.clear()
        out = []
        for unit in self.encoder.units(chunk) if chunk else ():
            ids = self._units.get(unit)
            if ids is None:
                ids = array("I", self.encoder.ids(unit)).tobytes()
                if len(unit) <= 64:
                    self._units[unit] = ids
            out.append(ids)
        joined = b"".join(out)
        if len(chunk) <= 64:
            self[chunk] = joined
        return joined

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text, without special tokens added; null counts as empty."""
        if not text:
            return b""
        if not self.encoder.separable:
            ids = self.encoder.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, chunks(text)))


def worker_encoder(spec: str, keep: int = 600_000) -> TextEncoder:
    """The encoder of this Python worker, kept from one task to the next with up to `keep` chunks that it knows."""
    kept = sys.modules.setdefault("tidewire_kept_encoders", types.ModuleType("tidewire_kept_encoders")).__dict__
    if spec not in kept:
        kept.clear()
        kept[spec] = TextEncoder(spec)
    kept[spec].keep = keep
    return kept[spec]
