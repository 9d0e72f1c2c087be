"""Text helpers: tokenising titles, stop lists, white-space handling, word caps.

All of these are Column expressions built from Spark's own functions, so they
stay inside whole-stage code generation and work the same on streams.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words of the streaming word count, in their original order.
STREAM_STOP_WORDS: tuple[str, ...] = tuple(
    """
    the a an and or but if then else for of to in on
    at by with from is are was were be been being this
    that these those it its as not no do does did has
    have had will would can could should may might says say
    said new over into up down out off about after before
    you your we our i he she they them his her their
    us more than also just like get got one two amid via
    """.split()
)

# Extra stop words of the dashboard list (it is the stream list plus these).
DASHBOARD_EXTRA_STOP_WORDS: tuple[str, ...] = tuple(
    "what when where who how why which while than there here".split()
)

DASHBOARD_STOP_WORDS: tuple[str, ...] = tuple(
    dict.fromkeys(STREAM_STOP_WORDS + DASHBOARD_EXTRA_STOP_WORDS)
)

# A token is a maximal run of three or more ASCII letters of the lower-cased title.
TOKEN_PATTERN = "[a-z]{3,}"

# Python's str.strip()/str.split() white space: Unicode white space plus the
# information separators U+001C..U+001F. Java's \s with (?U) matches the rest.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
WS_RUN = r"(?U)" + WS_CLASS + "+"
_STRIP = r"(?U)^" + WS_CLASS + "+|" + WS_CLASS + "+$"


def stop_words(name: str | None) -> tuple[str, ...]:
    """Resolve a stop-list preset: 'dashboard' (default), 'stream' or 'none'."""
    if name in (None, "dashboard"):
        return DASHBOARD_STOP_WORDS
    if name == "stream":
        return STREAM_STOP_WORDS
    if name == "none":
        return ()
    raise ValueError(f"unknown stop list {name!r}")


def _as_stop_tuple(stop: str | tuple[str, ...] | list[str] | None) -> tuple[str, ...]:
    if stop is None or isinstance(stop, str):
        return stop_words(stop)
    return tuple(stop)


def title_tokens(title: Column | str) -> Column:
    """Array of word tokens of a title: lower-case (full Unicode), then runs of a-z.

    A null title gives null, which `explode` turns into no rows.
    """
    col = F.col(title) if isinstance(title, str) else title
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), F.lit(0))


def without_stop_words(tokens: Column, stop=None) -> Column:
    """Drop stop words from an array of tokens (keeps order and repeats)."""
    stops = [w for w in _as_stop_tuple(stop) if len(w) >= 3]
    if not stops:
        return tokens
    stop_arr = F.array(*[F.lit(w) for w in sorted(stops)])
    return F.filter(tokens, lambda w: ~F.array_contains(stop_arr, w))


def is_stop_word(word: Column, stop=None) -> Column:
    """True when a token is in the stop list; `isin` folds to an INSET lookup."""
    stops = [w for w in _as_stop_tuple(stop) if len(w) >= 3]
    if not stops:
        return F.lit(False)
    return word.isin(sorted(stops))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python's str.strip())."""
    return F.regexp_replace(col, _STRIP, "")


def collapse_ws(col: Column) -> Column:
    """Remove outer Unicode white space and turn each inner run of it into one space."""
    return F.regexp_replace(strip_ws(col), WS_RUN, " ")


def is_blank(col: Column) -> Column:
    """True for null or for text made only of white space; null-safe."""
    return F.coalesce(~col.rlike(r"(?U)[^\s\x{1c}-\x{1f}]"), F.lit(True))


def truncate_words(text: Column, max_words: int = 80) -> Column:
    """Cap a text at `max_words` words.

    Within the cap the text is only stripped. Over it, the first words are
    joined by single spaces, trailing ',.;:' are removed and '.' appended.
    """
    stripped = strip_ws(text)
    words = F.filter(F.split(stripped, WS_RUN), lambda w: w != "")
    head = F.array_join(F.slice(words, 1, max_words), " ")
    cut = F.concat(F.regexp_replace(head, "[,.;:]+$", ""), F.lit("."))
    return F.when(text.isNull(), F.lit(None).cast("string")).when(
        F.size(words) <= max_words, stripped
    ).otherwise(cut)
