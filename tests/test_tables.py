"""The story table and the table of minutes, on made-up headlines."""

import datetime as dt

import pytest
from tidewire.sources import minute_table
from tidewire.sources.commits import committed

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
HEADLINES = "source string, title string, url string, ts timestamp, tick long"


@pytest.fixture
def headlines(spark):
    rows = [(s, f"story {i % 7}", None if i % 3 else "", START + dt.timedelta(seconds=i * 7), i // 4)
            for i in range(80) for s in ("a", "b")[:1 + i % 2]]
    return spark.createDataFrame(rows + [("a", " ", "", None, 3), (None, "x", "", None, 4)], HEADLINES)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_backfill_completes_live_minutes(spark, headlines, tmp_path):
    table, seen = str(tmp_path / "minutes"), headlines.where("tick < 9")
    live = minute_table.count_by_minute(seen).where("minute(window_start) < 3")
    minute_table.publish_live(live, table)
    assert minute_table.backfill(headlines, table) and not minute_table.backfill(headlines, table)
    got = {r["window_start"]: (r["live_count"], r["count"]) for r in minute_table.read_minutes(spark, table).collect()}
    published = {r["window_start"]: r["count"] for r in live.collect()}
    assert got == {r["window_start"]: (published.get(r["window_start"], 0), r["count"])
                   for r in minute_table.count_by_minute(headlines).collect()}
    more = headlines.unionByName(headlines.limit(1))  # one more late row
    assert minute_table.backfill(more, table) and len(committed(spark, table)) == 3
