"""Shared fragments of the reference SQL (DuckDB dialect) used to check the jobs."""

from tidewire.functions.text import DASHBOARD_STOP_WORDS, STREAM_STOP_WORDS

# Title tokens: DuckDB lower-cases 'İ' to plain 'i', while full Unicode mapping
# gives 'i' plus a combining dot, so the capital is expanded first.
TOKENS = "regexp_extract_all(lower(replace(title, 'İ', 'i' || chr(775))), '[a-z]{3,}')"

DASHBOARD_STOPS = "(" + ", ".join(f"'{w}'" for w in DASHBOARD_STOP_WORDS) + ")"
STREAM_STOPS = "(" + ", ".join(f"'{w}'" for w in STREAM_STOP_WORDS) + ")"

# Poll time of a tick.
POLL_TIME = "(TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_seconds(45 * tick))"

# Python's str.strip() white space, as an RE2 character class.
WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

# Any character that is not such white space.
NOT_WS = "[^" + WS[1:]
