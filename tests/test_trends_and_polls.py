"""Bursts, rising and shared headlines, outages and front pages on made-up rows."""

import datetime as dt

import pytest

from tidewire.operators import polls, trends

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
HOUR_TICKS = 80  # polls in an hour


def _minutes(counts):
    return [(source, START + dt.timedelta(minutes=m, seconds=i % 60)) for source, m, n in counts for i in range(n)]


@pytest.mark.parametrize("usual, median", [([2, 2, 4], 2.0), ([1, 2, 3, 30], 2.5), ([2, 4], 3.0)])
def test_bursts_over_the_exact_median(spark, usual, median):
    rows = _minutes([("a", m, n) for m, n in enumerate(usual)] + [(None, 0, 1), (None, 1, 6), (None, 2, 1)])
    got = {(r["source"], r["count"], r["median_count"])
           for r in trends.source_bursts(spark.createDataFrame(rows + [("a", None)], "source string, ts timestamp")).collect()}
    # Six is over five times one; a count of just five times the median would not be.
    assert got == {(None, 6, 1.0)} | {("a", n, median) for n in usual if n > 5 * median}


def test_rise_after_a_missing_hour(spark):
    rows = [(0, "storm storm calm"), (HOUR_TICKS, "storm storm storm calm"), (3 * HOUR_TICKS, "storm"), (3 * HOUR_TICKS, None)]
    got = [tuple(r)[1:] for r in trends.rising_words(spark.createDataFrame(rows, "tick long, title string")).orderBy(
        "hour", "rank").collect()]
    assert got == [(1, "storm", 2, 0, 2), (2, "calm", 1, 0, 1), (1, "storm", 3, 2, 1), (1, "storm", 1, 0, 1)]


def test_two_spellings_are_one_source(spark):
    rows = [("Daily  Wire", "Port\topens ", 4), ("daily wire ", "port opens", 3), ("b", "PORT OPENS", 3),
            ("daily wire", "Only here", 1), (" Daily Wire", "only HERE", 2), (None, "port opens", 0), (" ", "port opens", 0)]
    got = [tuple(r) for r in trends.shared_headlines(spark.createDataFrame(rows, "source string, title string, tick long")).collect()]
    assert got == [("port opens", 2, 3, 3, "b")]


def _health(spark, *sources):
    rows = [(100 * s + i, name, START + dt.timedelta(seconds=i // 2), status)
            for s, (name, states) in enumerate(sources) for i, status in enumerate(states)]
    return spark.createDataFrame(rows[::-1], "fetch_id long, source string, fetched_at timestamp, status string")


def test_outages(spark):
    health = _health(spark, ("a", ["ok", "failed", "dead", "empty", "dead", "ok"]), ("b", ["failed", "failed"]), ("c", ["ok"]))
    got = {r["first_fetch_id"]: (r["source"], r["polls"], r["down_since"], r["up_again"]) for r in polls.feed_outages(health).collect()}
    time = {r["fetch_id"]: r["fetched_at"] for r in health.collect()}
    assert got == {1: ("a", 2, time[1], time[3]), 4: ("a", 1, time[4], time[5]), 100: ("b", 2, time[100], None)}


def test_changes_between_polls(spark):
    pages = {1: "xyz", 2: "yzzw", 3: "", 4: "w", 5: "w"}
    entries = spark.createDataFrame([(f, t, "u") for f, page in pages.items() for t in page] + [(3, "", "u")],
                                    "fetch_id long, title string, url string")
    fetches = spark.createDataFrame([(f, "b" if f == 5 else "a", START) for f in pages], "fetch_id long, source string, fetched_at timestamp")
    got = {tuple(r) for r in polls.poll_changes(entries, fetches).collect()}
    assert got == {(1, "a", None, 3, 0, 0), (2, "a", 1, 1, 2, 1), (4, "a", 2, 0, 1, 2), (5, "b", None, 1, 0, 0)}


def test_front_pages_can_be_rebuilt(spark):
    pages = {1: "xy", 2: "x", 5: "xy", 6: "yy", 9: "x"}
    rows = [("a", t, None, tick) for tick, page in pages.items() for t in page] + [("b", "x", "", 3), ("a", " ", "", 4)]
    runs = polls.front_page_history(spark.createDataFrame(rows, "source string, title string, url string, tick long")).collect()
    for tick, page in pages.items():
        held = [r["title"] for r in runs if r["source"] == "a" and r["from_tick"] <= tick <= r["to_tick"]]
        assert sorted(held) == sorted(set(page))
    assert {(r["title"], r["from_tick"], r["polls"]) for r in runs if r["source"] == "a"} == {
        ("x", 1, 3), ("y", 1, 1), ("y", 5, 2), ("x", 9, 1)}
