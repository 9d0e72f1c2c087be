r"""Finding credentials in documents with a trigram index.

Most documents hold no secret, and most rules need certain letters to stand in a
row: a key that starts with AKIA can only be where `aki` and `kia` are. From each
rule's pattern a Boolean query of such trigrams is derived. Documents are indexed
in small blocks, with a sorted list of the documents that hold each trigram; the
query unites and intersects these lists, and the pattern itself runs over the
documents that remain. A pattern without trigrams that every match must have,
such as a run of hexadecimal digits, runs over all of them.

The index holds only trigrams that some rule asks for, in lower case. It belongs to
its block and is made and used in one task, so nothing is shuffled, a lost executor
costs its blocks only, and memory is bounded by a block and its longest text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import product
from re import _parser as pattern_parser  # the standard library's own reading of a pattern
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.tables import read_table

BLOCK_BYTES = 1_000_000  # of text indexed at once
MOST_STRINGS = 64  # alternatives followed exactly in a pattern
MOST_CLAUSES = 64  # clauses of a query


class Rule(NamedTuple):
    """Finds leftmost matches of `pattern`, one after the other, that are long enough.

    `least` is the number of characters that the match, or its group `group`, needs.
    A shorter match is dropped, and the search goes on behind it. Only ASCII letters
    are alike in either case with `any_case`.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


GENERAL_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
# Published token formats of common services, and keys in PEM form.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"(?:gh[pousr]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{60,})"),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9.-]+"),
)
RULES = GENERAL_RULES + SERVICE_RULES

# A query is a list of clauses, of which one must hold; a clause is a set of trigrams that must all be there.
Query = list[frozenset[bytes]]
ANYTHING: Query = [frozenset()]


def _either(queries: list[Query]) -> Query:
    clauses = {c for q in queries for c in q}
    least = [c for c in clauses if not any(other < c for other in clauses)]
    return least if len(least) <= MOST_CLAUSES else ANYTHING


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MOST_CLAUSES:  # the narrower one alone still holds wherever both do
        return max(a, b, key=lambda q: min(map(len, q)))
    return _either([[x | y] for x, y in product(a, b)])


def _trigrams(strings: set[bytes]) -> Query:
    """What a text with one of these strings in it must hold."""
    return _either([[frozenset(s[i:i + 3] for i in range(len(s) - 2))] for s in strings])


def _read(items) -> tuple[set[bytes] | None, Query]:
    """Of a parsed pattern: all strings that it matches, if they are few, and its query."""
    query, exact = ANYTHING, True
    latest = {b""}  # what the latest items match, as long as that is known exactly
    for operation, value in items:
        strings, inner = None, ANYTHING
        match str(operation):
            case "LITERAL":
                letter = chr(value)
                strings = {(letter.lower() if letter.isascii() else letter).encode()}
            case "IN" if all(str(o) == "LITERAL" for o, _ in value):
                strings = set.union(*[_read([item])[0] for item in value])
            case "SUBPATTERN":
                strings, inner = _read(value[-1])
            case "BRANCH":
                found, queries = zip(*map(_read, value[1]))
                strings, inner = None if None in found else set.union(*found), _either(queries)
            case "MAX_REPEAT" | "MIN_REPEAT" if value[0] >= 1:
                inner = _read(value[2])[1]
            case "MAX_REPEAT" | "MIN_REPEAT" if value[:2] == (0, 1):
                found = _read(value[2])[0]
                strings = None if found is None else found | {b""}
            case "AT" | "ASSERT" | "ASSERT_NOT":
                strings = {b""}
        longer = None if strings is None else {a + b for a, b in product(latest, strings)}
        if longer is None or len(longer) > MOST_STRINGS:
            query, exact = _both(_both(query, _trigrams(latest)), inner), False
            longer = {b""} if strings is None else strings
        latest = longer
    return (latest if exact else None), _both(query, _trigrams(latest))


def trigram_query(pattern: str) -> Query:
    """Trigrams in lower case that a text must hold for the pattern to match anywhere in it."""
    return _read(pattern_parser.parse(pattern))[1]


class TrigramIndex:
    """For each of the wanted trigrams, the sorted numbers of the texts that hold it."""

    def __init__(self, wanted: set[bytes]):
        self.codes = np.array(sorted(int.from_bytes(g) for g in wanted), np.int64)
        self.is_wanted = np.zeros(2 ** 24, bool)
        self.is_wanted[self.codes] = True
        self.lists: dict[bytes, np.ndarray] = {}

    def read(self, data: np.ndarray, starts: np.ndarray) -> None:
        """Index a block of texts, given as UTF-8 and the first byte of each."""
        self.lists = {}
        low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int32)
        grams = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
        at = np.flatnonzero(self.is_wanted[grams])
        texts = np.searchsorted(starts, at, "right") - 1
        held = np.unique(np.searchsorted(self.codes, grams[at]) * len(starts) + texts)
        cuts = np.searchsorted(held, np.arange(len(self.codes) + 1) * len(starts))
        for code, lo, hi in zip(self.codes.tolist(), cuts[:-1], cuts[1:]):
            self.lists[code.to_bytes(3)] = held[lo:hi] % len(starts)

    def search(self, query: Query, n_texts: int) -> np.ndarray:
        """Numbers of the texts for which the query holds."""
        if query == ANYTHING:
            return np.arange(n_texts)
        both = lambda lists: reduce(lambda a, b: np.intersect1d(a, b, True), sorted(lists, key=len))
        return np.unique(np.concatenate([both([self.lists[g] for g in clause]) for clause in query]))


def _matches(text: str, rule: Rule, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    for m in pattern.finditer(text):
        if len(m[rule.group] or "") >= rule.least:
            yield m.span()


def find(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A row for each document: doc_id and `spans`, an array of (kind, start, end).

    Places are code points of the whole text, `end` excluded; spans are in the order
    of their start, then of the rules. Null texts count as empty and have no spans,
    null ids stay null, repeated rows are searched each by itself, other columns are
    not read, and an empty table gives no rows.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [rule.compiled() for rule in rules]
        index = TrigramIndex({gram for query in queries for clause in query for gram in clause})
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            lo = 0
            while lo < len(texts):
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES)) - 1)
                index.read(data[offsets[lo]:offsets[hi]], offsets[lo:hi] - offsets[lo])
                found: list[list[tuple]] = [[] for _ in range(lo, hi)]
                block = texts.slice(lo, hi - lo).to_pylist()
                for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                    for i in index.search(query, hi - lo).tolist():
                        found[i] += [(start, order, end) for start, end in _matches(block[i], rule, pattern)]
                spans = [[(rules[order].kind, start, end) for start, order, end in sorted(f)] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(spans, span_type)], ["doc_id", "spans"])
                lo = hi

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts and a digest for the general rules, and all spans."""
    general = [rule.kind for rule in GENERAL_RULES]
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find(read_table(spark, root, "documents")).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in general],
        F.sha2(_listed(of(*general)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
