"""Time helpers: poll-tick clock, strict ISO-8601 and RFC 822 parsing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The poll clock: tick t starts at this instant plus 45 seconds times t.
POLL_EPOCH = _dt.datetime(2025, 3, 3, 0, 0, 0, tzinfo=_dt.timezone.utc)
POLL_SECONDS = 45

# ISO-8601 date-time with a mandatory offset ('Z' or +hh:mm / +hhmm / +hh); seconds may be left out.
ISO_OFFSET_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
)

# US time-zone letters accepted in RFC 822 dates, as fixed UTC offsets.
US_ZONE_OFFSETS = {
    "EST": "-0500", "EDT": "-0400",
    "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600",
    "PST": "-0800", "PDT": "-0700",
}

# RFC 822: optional weekday, day, month name, year, time with optional seconds, zone.
RFC822_PATTERN = (
    r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
    r"\s+(\d{4}|\d{2})\s+(\d{2}:\d{2}(?::\d{2})?)\s+"
    r"(GMT|UT|UTC|Z|[+-]\d{4}|EST|EDT|CST|CDT|MST|MDT|PST|PDT)\s*$"
)


def poll_time(tick: Column | str) -> Column:
    """Start of a poll tick as a UTC timestamp."""
    col = F.col(tick) if isinstance(tick, str) else tick
    epoch = int(POLL_EPOCH.timestamp())
    return F.timestamp_seconds(F.lit(epoch) + col * F.lit(POLL_SECONDS))


def poll_epoch_seconds() -> int:
    return int(POLL_EPOCH.timestamp())


def parse_iso_offset(text: Column) -> Column:
    """ISO-8601 date-time with offset to a UTC timestamp; anything else is null."""
    trimmed = F.trim(text)
    with_seconds = F.regexp_replace(trimmed, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return F.when(trimmed.rlike(ISO_OFFSET_PATTERN), F.try_to_timestamp(with_seconds))


def parse_rfc822(text: Column) -> Column:
    """RFC 822 date (weekday optional) to a UTC timestamp; invalid text is null.

    Zone names are mapped to fixed offsets first, so 'EST' in summer is still -5.
    """
    day = F.regexp_extract(text, RFC822_PATTERN, 1)
    month = F.regexp_extract(text, RFC822_PATTERN, 2)
    year = F.regexp_extract(text, RFC822_PATTERN, 3)
    clock = F.regexp_extract(text, RFC822_PATTERN, 4)
    zone = F.regexp_extract(text, RFC822_PATTERN, 5)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    clock6 = F.when(F.length(clock) == 5, F.concat(clock, F.lit(":00"))).otherwise(clock)
    offset = F.when(zone.isin("GMT", "UT", "UTC", "Z"), F.lit("+0000"))
    for name, off in US_ZONE_OFFSETS.items():
        offset = offset.when(zone == name, F.lit(off))
    offset = offset.otherwise(zone)
    canonical = F.concat_ws(" ", F.lpad(day, 2, "0"), month, year4, clock6, offset)
    parsed = F.try_to_timestamp(canonical, F.lit("dd MMM yyyy HH:mm:ss Z"))
    return F.when(text.rlike(RFC822_PATTERN), parsed)


def parse_feed_date(text: Column) -> Column:
    """A feed date in RFC 822 or ISO-8601-with-offset form, else null."""
    return F.coalesce(parse_rfc822(text), parse_iso_offset(text))
