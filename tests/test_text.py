"""Column helpers on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tidewire.functions.text import (
    DASHBOARD_STOP_WORDS,
    STREAM_STOP_WORDS,
    is_blank,
    strip_ws,
    title_tokens,
    truncate_words,
)
from tidewire.functions.timefmt import parse_feed_date, parse_iso_offset


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_stop_lists():
    assert len(STREAM_STOP_WORDS) == 84
    assert len(DASHBOARD_STOP_WORDS) == 94
    assert len([w for w in STREAM_STOP_WORDS if len(w) >= 3]) == 63


def test_tokens(spark):
    cases = {
        "Café don't U.S. COVID-19 cease-fire AI war WAR": ["caf", "don", "covid", "cease", "fire", "war", "war"],
        "Straße": ["stra"],
        "İstanbul": ["stanbul"],
        "": [],
    }
    for title, want in cases.items():
        assert _one(spark, title_tokens(F.col("v")), title) == want
    assert _one(spark, title_tokens(F.col("v")), None) is None


def test_truncate_words_cap_three(spark):
    cases = {
        " a  b\nc ": "a  b\nc",
        "a b c d": "a b c.",
        "a b c,; d": "a b c.",
        "a  b c! d": "a b c!.",
        "a b ... d": "a b .",
        "": "",
    }
    for text, want in cases.items():
        assert _one(spark, truncate_words(F.col("v"), 3), text) == want


def test_truncate_never_exceeds_cap(spark):
    text = " ".join(f"w{i}," for i in range(200))
    out = _one(spark, truncate_words(F.col("v"), 80), text)
    assert len(out.split()) == 80 and out.endswith("w79.")


def test_strip_and_blank(spark):
    assert _one(spark, strip_ws(F.col("v")), "\t\n title  \x1c") == "title"
    assert _one(spark, is_blank(F.col("v")), " \t ") is True
    assert _one(spark, is_blank(F.col("v")), None) is True
    assert _one(spark, is_blank(F.col("v")), " x ") is False


def test_iso_offsets(spark):
    utc = dt.timezone.utc
    got = _one(spark, parse_iso_offset(F.col("v")), "2024-01-01T03:00:10.123456+03:00")
    assert got.replace(tzinfo=utc) == dt.datetime(2024, 1, 1, 0, 0, 10, 123456, tzinfo=utc)
    assert _one(spark, parse_iso_offset(F.col("v")), "2024-01-01T00:00:10Z") is not None
    for bad in ("soon", "", "2024-01-01", "2024-01-01T00:00:10"):
        assert _one(spark, parse_iso_offset(F.col("v")), bad) is None


def test_feed_dates(spark):
    utc = dt.timezone.utc
    want = dt.datetime(2025, 3, 3, 16, 24, 11, tzinfo=utc)
    for text in ("Mon, 03 Mar 2025 09:24:11 MST", "03 Mar 2025 16:24:11 GMT", "Mon, 03 Mar 2025 17:24:11 +0100",
                 "Mon, 03 Mar 2025 12:24:11 EDT", "2025-03-03T16:24:11Z", "Mon, 3 Mar 2025 16:24:11 UT"):
        got = _one(spark, parse_feed_date(F.col("v")), text)
        assert got is not None and got.replace(tzinfo=utc) == want, text
    for bad in ("TBD", "not a date", "03 Foo 2025 16:24:11 GMT", None):
        assert _one(spark, parse_feed_date(F.col("v")), bad) is None
