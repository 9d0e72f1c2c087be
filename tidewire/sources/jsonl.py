"""JSON Lines headline files: parsing, scanning, landing and publishing.

The incoming folder holds one JSON object `{source, title, url, ts}` per line.
Parsing works on a DataFrame of raw lines `(file, line)`, which comes
either from a folder (`scan_lines`) or from a table of lines already loaded, so
batch scans, the tolerant reader and streams share one set of rules:

* a line that is empty or only white space gives nothing;
* a line that is one JSON object gives a record; `ts` is ISO-8601 with an
  offset ('Z' = UTC), converted to UTC with microseconds, null when invalid;
* any other line (cut objects, `null`, arrays) is unreadable: the plain scan
  keeps an all-null row for it, the tolerant reader drops (quarantines) it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidewire.functions.timefmt import parse_iso_offset
from tidewire.session import sized_for_cores
from tidewire.sources.commits import committed, new_run_dir, commit_marker

RECORD_COLUMNS = ("source", "title", "url", "ts")

HEADLINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

# ISO-8601 with microseconds and a "+00:00" offset, as written to files.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

JSON_GLOB = "*.json"


def _is_blank(line: Column) -> Column:
    return F.coalesce(~line.rlike(r"(?U)[^\s\x{1c}-\x{1f}]"), F.lit(True))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `kind` ('blank', 'invalid', 'record'), the fields that are strings, and `ts`.

    Of a name that an object repeats, the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    trimmed = F.trim("line", F.lit(" \t\r\n"))
    # The parser stops after one value. In a list with the line's own checksum behind it, a line with
    # anything after its object is malformed, or doesn't have the checksum in second place.
    seal = F.xxhash64("line")
    listed = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(","), seal.cast("string"), F.lit("]")))
    sealed = F.try_variant_get("_v", "$[1]", "bigint") == seal
    is_record = trimmed.startswith("{") & trimmed.endswith("}") & F.coalesce(sealed, F.lit(False))
    kind = F.when(_is_blank(F.col("line")), "blank").when(is_record, "record").otherwise("invalid")

    def text(name: str) -> Column:
        value = F.try_variant_get("_v", f"$[0].{name}", "variant")
        return F.when((F.col("kind") == "record") & (F.schema_of_variant(value) == "STRING"),
                      F.try_variant_get("_v", f"$[0].{name}", "string"))

    # As the one element of a list that is unfolded, the parsed line stays in its place: a filter on
    # the fields would otherwise move in front of it and parse each line again for every field.
    once = F.explode(F.array(listed))
    return lines.select("*", once.alias("_v")).withColumn("kind", kind).select(
        *lines.columns, "kind", *[text(c).alias(c) for c in ("source", "title", "url")],
        parse_iso_offset(text("ts")).alias("ts"))


def scan_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the plain scan: one per non-blank line, all-null for unreadable lines."""
    return classify_lines(lines.where(~_is_blank(F.col("line")))).select(*keep, *RECORD_COLUMNS)


def tolerant_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the tolerant reader: only lines that are one JSON object."""
    c = classify_lines(lines)
    return c.where(F.col("kind") == "record").select(*keep, *RECORD_COLUMNS)


def json_files_only(lines: DataFrame, glob_suffix: str = ".json") -> DataFrame:
    """Lines of finished files only: temp files (`.json.tmp`) are never read."""
    return lines.where(F.col("file").endswith(glob_suffix))


def scan_lines(spark: SparkSession, path: str | list[str], glob: str = JSON_GLOB, tolerant: bool = False) -> DataFrame:
    """Raw lines `(file, line)` of the files under `path` matching `glob`; Spark splits large files.

    With `tolerant`, unreadable or vanished files and a missing folder give no rows
    instead of an error.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n")
    if tolerant:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    try:
        with sized_for_cores(spark):  # the files are listed here
            lines = reader.text(path)
        return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    except AnalysisException:
        if not tolerant:
            raise
        return spark.createDataFrame([], "file string, line string")


def jsonl_scan(spark: SparkSession, path: str, glob: str = JSON_GLOB) -> DataFrame:
    """Batch read of a JSON Lines folder, an all-null row for each unreadable line."""
    return scan_rows(scan_lines(spark, path, glob))


def jsonl_scan_tolerant(spark: SparkSession, path: str, glob: str = JSON_GLOB) -> DataFrame:
    """Read a JSON Lines folder, skipping blank and invalid lines and bad files."""
    return tolerant_rows(scan_lines(spark, path, glob, tolerant=True))


def write_jsonl(df: DataFrame, path: str) -> bool:
    """Append records to `path` as new uniquely named JSON Lines files.

    Spark's output committer publishes files only when the job commits, so a
    reader never sees a half-written file; existing files are never replaced.
    An empty input writes nothing. Returns whether anything was written.
    """
    records = df.select(*RECORD_COLUMNS)
    if records.isEmpty():
        return False
    (records.write.mode("append")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false")
     .json(path))
    return True


# ---------------------------------------------------------------- landing


def land_lines(spark: SparkSession, lines: DataFrame, table: str) -> dict[str, int]:
    """Land raw lines (file, line_no, line) into a headline table and a quarantine table under `table`.

    Lines of unknown number, as `scan_lines` gives them, land without one.
    Each run writes its rows to a new run folder and commits by writing its
    file ledger last; files already in a committed ledger are skipped, so a
    rerun over the same files adds nothing.
    """
    lines = json_files_only(lines)
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    done = landed_files(spark, table)
    if done is not None:
        lines = lines.join(done, "file", "left_anti")
    c = classify_lines(lines).cache()
    try:
        run = new_run_dir(table)
        rows = c.where(F.col("kind") == "record").select("file", "line_no", *RECORD_COLUMNS)
        bad = c.where(F.col("kind") == "invalid").select("file", "line_no", "line")
        files = c.select("file").distinct()
        rows.write.parquet(f"{run}/headlines")
        bad.write.parquet(f"{run}/quarantine")
        files.write.parquet(f"{run}/files")
        commit_marker(spark, run)
    finally:
        c.unpersist()
    return {"run": run}


def _read_committed(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame | None:
    runs = committed(spark, table)
    if not runs:
        return None
    return spark.read.schema(schema).parquet(*[f"{r}/{part}" for r in runs])


def landed_files(spark: SparkSession, table: str) -> DataFrame | None:
    return _read_committed(spark, table, "files", "file string")


def landed_headlines(spark: SparkSession, table: str) -> DataFrame:
    df = _read_committed(spark, table, "headlines",
                         "file string, line_no bigint, source string, title string, url string, ts timestamp")
    if df is None:
        return spark.createDataFrame([], "file string, line_no bigint, source string, title string, "
                                         "url string, ts timestamp")
    return df


def landed_quarantine(spark: SparkSession, table: str) -> DataFrame:
    df = _read_committed(spark, table, "quarantine", "file string, line_no bigint, line string")
    if df is None:
        return spark.createDataFrame([], "file string, line_no bigint, line string")
    return df


# ---------------------------------------------------------------- monitoring


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Per file, including temp files: blank, unreadable and bad-time line counts."""
    c = classify_lines(lines)
    bad_ts = (F.col("kind") == "record") & F.col("ts").isNull()
    return c.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "invalid").alias("invalid"),
        F.count_if(bad_ts).alias("bad_ts"),
    ).withColumn("temp", F.col("file").endswith(".tmp"))
