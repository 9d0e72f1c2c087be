"""Batch reports over the landed headline table.

Each job reads only the columns it needs (the Parquet scan is pruned), then
runs one operator chain. The `*_SQL` constants state the same result in DuckDB
SQL over the tables registered as views; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire import tables
from tidewire.operators import counts, polls, sketches, stories, trends, words
from tidewire.plans.sqlparts import DASHBOARD_STOPS, NOT_WS, POLL_TIME, TOKENS, WS


def _h(spark: SparkSession, root: str) -> DataFrame:
    return tables.headlines(spark, root)


# ---------------------------------------------------------------- totals


def total_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Number of headline records, each sighting counted."""
    return counts.total_headlines(_h(spark, root).select("tick"))


TOTAL_HEADLINES_SQL = "SELECT count(*) AS total FROM headlines"


def count_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Records per source; a null source is its own group."""
    return counts.count_by_source(_h(spark, root).select("source"))


COUNT_BY_SOURCE_SQL = "SELECT source, count(*) AS count FROM headlines GROUP BY source"


def count_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records per UTC minute of event time, empty minutes absent."""
    return counts.count_by_minute(_h(spark, root))


COUNT_BY_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS count
FROM headlines WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def timeline(spark: SparkSession, root: str) -> DataFrame:
    """Headlines by minute, in time order."""
    return count_by_minute(spark, root).select("window_start", "count").orderBy("window_start")


def count_by_source_hour(spark: SparkSession, root: str) -> DataFrame:
    """Records per source and UTC hour of event time."""
    return counts.count_by_source_hour(_h(spark, root))


COUNT_BY_SOURCE_HOUR_SQL = """
SELECT source, date_trunc('hour', ts) AS hour, count(*) AS count
FROM headlines WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def rows_per_tick(spark: SparkSession, root: str) -> DataFrame:
    """Records produced by each poll tick."""
    return counts.rows_per_tick(_h(spark, root).select("tick"))


ROWS_PER_TICK_SQL = "SELECT tick, count(*) AS count FROM headlines GROUP BY tick"


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Records per registered feed, zero for feeds that delivered nothing."""
    return counts.source_coverage(tables.feed_registry(spark, root), _h(spark, root).select("source"))


SOURCE_COVERAGE_SQL = """
SELECT r.source, r.feed_url, coalesce(c.n, 0) AS count
FROM feed_registry r
LEFT JOIN (SELECT source, count(*) AS n FROM headlines GROUP BY source) c ON c.source = r.source
"""


def sources_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Sources ranked by record count, ties by name, null source last among equals."""
    return counts.sources_ranked(counts.count_by_source(_h(spark, root).select("source")))


SOURCES_RANKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, source ASC NULLS LAST) AS INTEGER) AS rank,
       source, count
FROM (SELECT source, count(*) AS count FROM headlines GROUP BY source)
"""


def preview(spark: SparkSession, root: str) -> DataFrame:
    """Five records in full sort order, long cells cut to 80 characters."""
    return counts.preview(_h(spark, root))


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source NULLS LAST, title NULLS LAST, url NULLS LAST,
                                        ts NULLS LAST, tick NULLS LAST) AS INTEGER) AS row_no,
       left(source, 80) AS source, left(title, 80) AS title, left(url, 80) AS url, ts, tick
FROM headlines
ORDER BY source NULLS LAST, title NULLS LAST, url NULLS LAST, ts NULLS LAST, tick NULLS LAST
LIMIT 5
"""


def busiest_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The ten minutes with the most records."""
    return counts.busiest_minutes(_h(spark, root).select("ts"))


BUSIEST_MINUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, window_start) AS INTEGER) AS rank,
       window_start, count
FROM (SELECT date_trunc('minute', ts) AS window_start, count(*) AS count
      FROM headlines WHERE ts IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""


def drop_blank_titles(spark: SparkSession, root: str) -> DataFrame:
    """Records whose title holds a non-white-space character."""
    return counts.drop_blank_titles(_h(spark, root))


DROP_BLANK_TITLES_SQL = f"""
SELECT source, title, url, ts, tick FROM headlines
WHERE title IS NOT NULL AND regexp_matches(title, '{NOT_WS}')
"""


def drop_null_fields(spark: SparkSession, root: str) -> DataFrame:
    """Records usable for time windows and for words, next to the total."""
    return counts.drop_null_fields(_h(spark, root).select("ts", "title"))


DROP_NULL_FIELDS_SQL = """
SELECT count(*) AS n_rows, count(ts) AS n_with_ts, count(title) AS n_with_title FROM headlines
"""


def headline_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per-source data-quality counts."""
    return counts.headline_validation(_h(spark, root))


HEADLINE_VALIDATION_SQL = f"""
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE title IS NULL) AS null_title,
       count(*) FILTER (WHERE title IS NOT NULL
                        AND NOT regexp_matches(title, '{NOT_WS}'))
         AS blank_title,
       count(*) FILTER (WHERE url IS NULL OR url = '') AS no_url,
       count(*) FILTER (WHERE ts > {POLL_TIME} + INTERVAL 45 SECOND) AS future_ts
FROM headlines GROUP BY source
"""


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per source: minimum, maximum and mean seconds from publication to poll."""
    return counts.ingest_lag(_h(spark, root).select("source", "ts", "tick"))


INGEST_LAG_SQL = f"""
SELECT source, count(*) AS n,
       min(lag) AS min_lag_s, max(lag) AS max_lag_s, avg(lag) AS avg_lag_s
FROM (SELECT source, (epoch_us({POLL_TIME}) - epoch_us(ts)) / 1e6 AS lag
      FROM headlines WHERE source IS NOT NULL AND ts IS NOT NULL)
GROUP BY source
"""


def source_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per source: first and last productive poll and how many polls produced rows."""
    return counts.source_activity(_h(spark, root).select("source", "tick"))


SOURCE_ACTIVITY_SQL = """
SELECT source, count(*) AS rows, min(tick) AS first_tick, max(tick) AS last_tick,
       count(DISTINCT tick) AS active_ticks
FROM headlines WHERE source IS NOT NULL GROUP BY source
"""


def unregistered_sources(spark: SparkSession, root: str) -> DataFrame:
    """Headline sources missing from the registry, with the likely registered name."""
    return counts.unregistered_sources(_h(spark, root).select("source"),
                                       tables.feed_registry(spark, root))


UNREGISTERED_SOURCES_SQL = f"""
WITH c AS (SELECT source, count(*) AS rows FROM headlines WHERE source IS NOT NULL GROUP BY source),
u AS (SELECT * FROM c WHERE source NOT IN (SELECT source FROM feed_registry)),
n AS (SELECT lower(regexp_replace(source, '^{WS}+|{WS}+$', '', 'g')) AS norm, min(source) AS match
      FROM feed_registry GROUP BY 1)
SELECT u.source, u.rows, n.match
FROM u LEFT JOIN n ON n.norm = lower(regexp_replace(u.source, '^{WS}+|{WS}+$', '', 'g'))
"""


# ---------------------------------------------------------------- words


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per title token occurrence, with the record's tick and source."""
    return words.tokenize(_h(spark, root).select("tick", "source", "title"))


TOKENIZE_SQL = f"SELECT tick, source, unnest({TOKENS}) AS word FROM headlines"


def stopword_filter(spark: SparkSession, root: str, stop=None) -> DataFrame:
    """Title tokens without the stop list (default: the dashboard list)."""
    toks = words.tokenize(_h(spark, root).select("tick", "source", "title"))
    return words.stopword_filter(toks, stop)


STOPWORD_FILTER_SQL = f"""
SELECT * FROM (SELECT tick, source, unnest({TOKENS}) AS word FROM headlines)
WHERE word NOT IN {DASHBOARD_STOPS}
"""


def word_counts(spark: SparkSession, root: str, stop=None) -> DataFrame:
    """Occurrences of every non-stop word over all records."""
    return words.word_counts(_h(spark, root).select("title"), stop)


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({TOKENS}) AS word FROM headlines)
WHERE word NOT IN {DASHBOARD_STOPS} GROUP BY word
"""


def top_words(spark: SparkSession, root: str, k: int = 15, stop=None) -> DataFrame:
    """The k most frequent non-stop words, ties by word."""
    return words.top_k(words.word_counts(_h(spark, root).select("title"), stop), k)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) ORDER BY rank LIMIT 15
"""


def top_words_by_source(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Each source's k most frequent non-stop words over all history."""
    h = _h(spark, root).select("source", "title").where("source IS NOT NULL")
    return words.top_k_by_group(words.word_counts(h, by=("source",)), ["source"], k)


TOP_WORDS_BY_SOURCE_SQL = f"""
SELECT * FROM (
  SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS INTEGER)
         AS rank, word, count
  FROM (SELECT source, word, count(*) AS count
        FROM (SELECT source, unnest({TOKENS}) AS word FROM headlines WHERE source IS NOT NULL)
        WHERE word NOT IN {DASHBOARD_STOPS} GROUP BY source, word))
WHERE rank <= 15
"""


def top_words_by_hour(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k most frequent non-stop words of each poll hour, all sources together."""
    from pyspark.sql import functions as F

    from tidewire.functions.timefmt import poll_time

    h = _h(spark, root).select(F.date_trunc("hour", poll_time("tick")).alias("hour"), "title")
    return words.top_k_by_group(words.word_counts(h, by=("hour",)), ["hour"], k)


TOP_WORDS_BY_HOUR_SQL = f"""
SELECT * FROM (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY count DESC, word) AS INTEGER)
         AS rank, word, count
  FROM (SELECT hour, word, count(*) AS count
        FROM (SELECT date_trunc('hour', {POLL_TIME}) AS hour, unnest({TOKENS}) AS word FROM headlines)
        WHERE word NOT IN {DASHBOARD_STOPS} GROUP BY hour, word))
WHERE rank <= 15
"""


def word_cooccurrence_top(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k word pairs that share the most headlines."""
    return words.top_word_pairs(_h(spark, root).select("title"), k)


WORD_COOCCURRENCE_TOP_SQL = f"""
WITH w AS (
  SELECT rid, word FROM (
    SELECT row_number() OVER () AS rid, unnest({TOKENS}) AS word FROM headlines)
  WHERE word NOT IN {DASHBOARD_STOPS} GROUP BY rid, word),
p AS (SELECT a.word AS word1, b.word AS word2, count(*) AS count
      FROM w a JOIN w b ON a.rid = b.rid AND a.word < b.word GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word1, word2) AS INTEGER) AS rank,
       word1, word2, count
FROM p ORDER BY rank LIMIT 50
"""


# ---------------------------------------------------------------- stories


def distinct_stories(spark: SparkSession, root: str) -> DataFrame:
    """Per source: distinct stories next to total sightings."""
    return stories.distinct_stories(_h(spark, root).select("source", "title", "url"))


DISTINCT_STORIES_SQL = """
SELECT source, count(DISTINCT (title, coalesce(url, ''))) AS stories, count(*) AS sightings
FROM headlines WHERE source IS NOT NULL AND title IS NOT NULL GROUP BY source
"""


def title_edits(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose headline changed between polls, first and last wording."""
    return stories.title_edits(_h(spark, root).select("source", "title", "url", "tick"))


TITLE_EDITS_SQL = """
WITH r AS (SELECT source, url, title, tick FROM headlines
           WHERE source IS NOT NULL AND title IS NOT NULL AND url IS NOT NULL AND url <> '')
SELECT source, url, count(DISTINCT title) AS n_titles,
       arg_min(title, (tick, title)) AS first_title,
       arg_max(title, (tick, title)) AS last_title
FROM r GROUP BY source, url HAVING count(DISTINCT title) >= 2
"""


# ---------------------------------------------------------------- estimates


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct title tokens."""
    return sketches.approx_vocabulary_size(_h(spark, root).select("title"))


def approx_stories_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stories per source."""
    return sketches.approx_stories_per_source(_h(spark, root).select("source", "title", "url"))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ingest lag per source."""
    return sketches.approx_lag_quantiles(_h(spark, root).select("source", "ts", "tick"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter words with bounded-memory candidate search and exact counts."""
    return sketches.approx_top_words(_h(spark, root).select("title"))


# ---------------------------------------------------------------- what stands out


def source_bursts(spark: SparkSession, root: str, multiple: float = 5) -> DataFrame:
    """Minutes with over `multiple` times the headlines of the source's median minute."""
    return trends.source_bursts(_h(spark, root), multiple)


SOURCE_BURSTS_SQL = """
WITH m AS (SELECT source, date_trunc('minute', ts) AS window_start, count(*) AS count
           FROM headlines WHERE ts IS NOT NULL GROUP BY 1, 2),
     u AS (SELECT source, median(count) AS median_count FROM m GROUP BY source)
SELECT m.source, window_start, count, median_count
FROM m JOIN u ON m.source IS NOT DISTINCT FROM u.source WHERE count > 5 * median_count
"""


def rising_words(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """For each poll hour, the k words that rose most over the hour before."""
    return trends.rising_words(_h(spark, root), k)


RISING_WORDS_SQL = f"""
WITH c AS (SELECT hour, word, count(*) AS count
           FROM (SELECT date_trunc('hour', {POLL_TIME}) AS hour, unnest({TOKENS}) AS word FROM headlines)
           WHERE word NOT IN {DASHBOARD_STOPS} GROUP BY hour, word),
     r AS (SELECT c.hour, c.word, c.count, coalesce(p.count, 0) AS previous, c.count - coalesce(p.count, 0) AS rise
           FROM c LEFT JOIN c p ON p.word = c.word AND p.hour = c.hour - INTERVAL 1 HOUR)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY rise DESC, word) AS INTEGER) AS rank,
       word, count, previous, rise
FROM r WHERE rise > 0 QUALIFY rank <= 15
"""


def distinctive_words(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """For each source, the k words that most set its headlines apart."""
    return trends.distinctive_words(_h(spark, root), k)


DISTINCTIVE_WORDS_SQL = f"""
WITH w AS (SELECT source, word, count(*) AS a
           FROM (SELECT source, unnest({TOKENS}) AS word FROM headlines WHERE source IS NOT NULL)
           WHERE word NOT IN {DASHBOARD_STOPS} GROUP BY source, word),
     n AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY source) AS c,
                  sum(a) OVER () - sum(a) OVER (PARTITION BY source) AS d FROM w),
     s AS (SELECT source, word, a AS count, 2 * (a * ln(a * (c + d) / (c * (a + b)))
                  + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (c + d) / (d * (a + b))) END) AS score
           FROM n WHERE a * d > b * c)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank,
       word, count, score
FROM s QUALIFY rank <= 15
"""


def shared_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Headlines that several sources carry, and which had each first."""
    return trends.shared_headlines(_h(spark, root))


# DuckDB lower-cases a dotted capital to plain 'i', full Unicode mapping to 'i' with a combining dot.
_PLAIN = "regexp_replace(regexp_replace(lower(replace({0}, 'İ', 'i' || chr(775))), '^{1}+|{1}+$', '', 'g'), '{1}+', ' ', 'g')"
SHARED_HEADLINES_SQL = f"""
WITH r AS (SELECT {_PLAIN.format("title", WS)} AS title, {_PLAIN.format("source", WS)} AS source, tick FROM headlines
           WHERE regexp_matches(title, '{NOT_WS}') AND regexp_matches(source, '{NOT_WS}'))
SELECT title, count(DISTINCT source) AS sources, count(*) AS sightings, min(tick) AS first_tick,
       arg_min(source, (tick, source)) AS first_source
FROM r GROUP BY title HAVING count(DISTINCT source) >= 2
"""


def front_page_history(spark: SparkSession, root: str) -> DataFrame:
    """When each headline stood in its source's feed, so that any past front page can be rebuilt."""
    return polls.front_page_history(_h(spark, root))


FRONT_PAGE_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT source, title, coalesce(url, '') AS url, tick FROM headlines
           WHERE source IS NOT NULL AND regexp_matches(title, '{NOT_WS}')),
     n AS (SELECT *, dense_rank() OVER (PARTITION BY source ORDER BY tick)
                     - row_number() OVER (PARTITION BY source, title, url ORDER BY tick) AS run FROM s)
SELECT source, title, url, min(tick) AS from_tick, max(tick) AS to_tick, count(*) AS polls
FROM n GROUP BY source, title, url, run
"""
