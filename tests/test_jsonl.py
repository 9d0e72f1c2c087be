"""JSON Lines scanning, publishing, landing and compaction on files written here."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

from tidewire.sources import compaction, jsonl

# Made-up incoming lines, several deliberately broken.
DIRTY = [
    '{"source": "wire_a", "title": "Port reopens", "url": "https://a.example/1", "ts": "2024-01-01T00:00:10+00:00"}',
    "",
    "   ",
    "{broken",
    "null",
    "[1,2]",
    '{"source": "wire_a", "title": "Cut',
    '{"source": "wire_b", "title": "Soon", "url": "", "ts": "soon"}',
    '{"source": "wire_b", "title": "Zone", "ts": "2024-01-01T03:00:10.123456+03:00", "extra": 1}',
    '{"source": "wire_\\u00e9", "title": "Caf\\u00e9", "url": null, "ts": "2024-01-01T00:00:10Z"}',
]


def _folder(lines_by_file):
    base = tempfile.mkdtemp(prefix="jsonl-test-")
    for name, lines in lines_by_file.items():
        with open(os.path.join(base, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return base


def _rows(df):
    out = Counter()
    for r in df.collect():
        ts = None if r.ts is None else r.ts.replace(tzinfo=dt.timezone.utc).isoformat()
        out[(r.source, r.title, r.url, ts)] += 1
    return out


def test_scan_and_tolerant(spark):
    base = _folder({"batch_1.json": DIRTY, "batch_2.json.tmp": DIRTY[:1]})
    scan = _rows(jsonl.jsonl_scan(spark, base))
    nulls = (None, None, None, None)
    assert scan[nulls] == 4
    assert sum(scan.values()) == 4 + 4
    assert scan[("wire_b", "Soon", "", None)] == 1
    assert scan[("wire_b", "Zone", None, "2024-01-01T00:00:10.123456+00:00")] == 1
    assert scan[("wire_é", "Café", None, "2024-01-01T00:00:10+00:00")] == 1
    tolerant = _rows(jsonl.jsonl_scan_tolerant(spark, base))
    assert nulls not in tolerant and sum(tolerant.values()) == 4


def test_lines_that_only_look_like_one_object(spark):
    seconds = "2024-01-01T00:00:10+00:00"
    # Made-up lines: text behind an object, two objects, fields that aren't strings, and times of several forms.
    lines = {
        '{"title":"x"}],[{"title":"y"}': None, '{"title":"x"} {"title":"y"}': None, '{"title":"x"},{"title":"y"}': None,
        '{"title":"x"}],"w":[{"title":"y"}': None, '{"title":"x"},"b":{"c":2}': None, '{"title":"x"}}': None,
        '{"title":5,"source":["a"],"url":{"b":1}}': (None, None, None, None), '{"title":"5","title":"6"}': (None, "6", None, None),
        ' {"title":"{\\"title\\":1}","ts":"2024-01-01T00:00+00:00"} ': (None, '{"title":1}', None, seconds.replace(":10+", ":00+")),
        '{"ts":"2024-01-01T00:00:10"}': (None,) * 4, '{"ts":20240101}': (None,) * 4, "{}": (None,) * 4,
    }
    for line, want in lines.items():
        base = _folder({"batch_1.json": [line]})
        assert list(_rows(jsonl.jsonl_scan_tolerant(spark, base))) == ([want] if want else []), line
        assert list(_rows(jsonl.jsonl_scan(spark, base))) == [want or (None,) * 4], line


def test_tolerant_missing_folder(spark):
    df = jsonl.jsonl_scan_tolerant(spark, os.path.join(tempfile.mkdtemp(), "absent"))
    assert df.columns == ["source", "title", "url", "ts"] and df.count() == 0


def test_publish_round_trip(spark):
    utc = dt.timezone.utc
    rows = [("wire_a", "Ünïcode “quotes”", "", dt.datetime(2024, 1, 1, 0, 0, 10, 123456, tzinfo=utc)),
            ("wire_a", "Ünïcode “quotes”", "", dt.datetime(2024, 1, 1, 0, 0, 10, 123456, tzinfo=utc)),
            (None, "No source", None, None)]
    df = spark.createDataFrame(rows, "source string, title string, url string, ts timestamp")
    out = os.path.join(tempfile.mkdtemp(), "pub")
    assert jsonl.write_jsonl(df, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.endswith(".json"))
    assert "Ünïcode" in text and "+00:00" in text and ".123456" in text
    assert _rows(jsonl.jsonl_scan(spark, out)) == _rows(df)
    before = sorted(os.listdir(out))
    assert jsonl.write_jsonl(df, out)
    assert set(before) <= set(os.listdir(out))
    assert sum(_rows(jsonl.jsonl_scan(spark, out)).values()) == 6


def test_publish_empty_writes_nothing(spark):
    out = os.path.join(tempfile.mkdtemp(), "pub")
    empty = spark.createDataFrame([], "source string, title string, url string, ts timestamp")
    assert not jsonl.write_jsonl(empty, out)
    assert not os.path.exists(out)


def test_land_is_idempotent(spark):
    lines = spark.createDataFrame([("incoming/batch_1.json", i + 1, l) for i, l in enumerate(DIRTY)]
                                  + [("incoming/batch_1.json.tmp", 1, DIRTY[0])],
                                  "file string, line_no bigint, line string")
    table = os.path.join(tempfile.mkdtemp(), "landed")
    jsonl.land_lines(spark, lines, table)
    jsonl.land_lines(spark, lines, table)
    landed = jsonl.landed_headlines(spark, table)
    assert landed.count() == 4
    assert landed.select("file", "line_no").distinct().count() == 4
    assert jsonl.landed_quarantine(spark, table).count() == 4


def test_quarantine_report(spark):
    lines = spark.createDataFrame([("f.json", i + 1, l) for i, l in enumerate(DIRTY)] + [("f.json.tmp", 1, "{")],
                                  "file string, line_no bigint, line string")
    got = {r.file: r for r in jsonl.quarantine_report(lines).collect()}
    assert (got["f.json"].lines, got["f.json"].blank, got["f.json"].invalid, got["f.json"].bad_ts) == (10, 2, 4, 1)
    assert got["f.json.tmp"].temp and not got["f.json"].temp


def test_compaction_again_and_again(spark):
    base = _folder({f"batch_{i}.json": DIRTY for i in range(5)} | {"batch_1.json.tmp": DIRTY})
    dest = os.path.join(tempfile.mkdtemp(), "compacted")
    original = _rows(jsonl.jsonl_scan(spark, base))
    assert _rows(compaction.current_scan(spark, base, dest)) == original
    assert compaction.compact(spark, base, dest, target_bytes=1 << 20) == 5
    assert compaction.compact(spark, base, dest) == 0
    run, = [os.path.join(dest, d, "data") for d in os.listdir(dest)]
    assert len([f for f in os.listdir(run) if f.endswith(".json")]) == 1
    assert _rows(jsonl.jsonl_scan(spark, run)) == original
    with open(os.path.join(base, "batch_9.json"), "w", encoding="utf-8") as fh:  # comes after the compaction
        fh.write(DIRTY[0] + "\n")
    both = original + _rows(jsonl.jsonl_scan(spark, os.path.join(base, "batch_9.json")))
    # A compacted original can go, and one that was stopped before its marker has no part in anything.
    os.remove(os.path.join(base, "batch_3.json"))
    shutil.copytree(os.path.dirname(run), os.path.join(dest, "run-9-stopped"), ignore=shutil.ignore_patterns("_COMMITTED", "._*"))
    assert _rows(compaction.current_scan(spark, base, dest)) == both
    assert compaction.compact(spark, base, dest) == 1
    os.remove(os.path.join(base, "batch_9.json"))
    assert _rows(compaction.current_scan(spark, base, dest)) == both


def test_scan_matches_line_table(spark, sf0001):
    from tidewire.plans import incoming
    lines = spark.read.parquet(f"{sf0001}/headline_lines.parquet")
    assert incoming.jsonl_scan(spark, sf0001).count() == jsonl.scan_rows(
        jsonl.json_files_only(lines.select("file", "line_no", "line"))).count()


def test_what_counts_as_one_object(spark):
    lines = {'\t{"title":"a"}\r': "record", '{"title":"a"} ': "record", "{'title':'a'}": "invalid",
             '{"title":"a"}{"title":"b"}': "invalid", '{"title":"a"},{"title":"b"}': "invalid", "{broken}": "invalid",
             "[1]": "invalid", "null": "invalid", "{}": "record", " \t": "blank"}
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r["line"]: r["kind"] for r in jsonl.classify_lines(df).collect()} == lines


def test_a_line_is_parsed_once_whatever_is_filtered(spark):
    lines = spark.range(3).selectExpr("'f.json' file", """concat('{"source": "a", "title": "t', id, '"}') line""")
    rows = jsonl.scan_rows(lines).where("source is not null and title is not null")
    assert rows.count() == 3
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
