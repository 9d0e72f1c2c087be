"""Headline reports against their reference SQL at sf0.01."""

import pytest

from tests.oracle import assert_same, duck
from tidewire.plans import headline_reports as hr

CASES = [
    (hr.total_headlines, hr.TOTAL_HEADLINES_SQL),
    (hr.count_by_source, hr.COUNT_BY_SOURCE_SQL),
    (hr.count_by_minute, hr.COUNT_BY_MINUTE_SQL),
    (hr.count_by_source_hour, hr.COUNT_BY_SOURCE_HOUR_SQL),
    (hr.rows_per_tick, hr.ROWS_PER_TICK_SQL),
    (hr.source_coverage, hr.SOURCE_COVERAGE_SQL),
    (hr.sources_ranked, hr.SOURCES_RANKED_SQL),
    (hr.preview, hr.PREVIEW_SQL),
    (hr.busiest_minutes, hr.BUSIEST_MINUTES_SQL),
    (hr.drop_blank_titles, hr.DROP_BLANK_TITLES_SQL),
    (hr.drop_null_fields, hr.DROP_NULL_FIELDS_SQL),
    (hr.headline_validation, hr.HEADLINE_VALIDATION_SQL),
    (hr.ingest_lag, hr.INGEST_LAG_SQL),
    (hr.source_activity, hr.SOURCE_ACTIVITY_SQL),
    (hr.unregistered_sources, hr.UNREGISTERED_SOURCES_SQL),
    (hr.tokenize, hr.TOKENIZE_SQL),
    (hr.stopword_filter, hr.STOPWORD_FILTER_SQL),
    (hr.word_counts, hr.WORD_COUNTS_SQL),
    (hr.top_words, hr.TOP_WORDS_SQL),
    (hr.top_words_by_source, hr.TOP_WORDS_BY_SOURCE_SQL),
    (hr.top_words_by_hour, hr.TOP_WORDS_BY_HOUR_SQL),
    (hr.word_cooccurrence_top, hr.WORD_COOCCURRENCE_TOP_SQL),
    (hr.distinct_stories, hr.DISTINCT_STORIES_SQL),
    (hr.title_edits, hr.TITLE_EDITS_SQL),
    (hr.source_bursts, hr.SOURCE_BURSTS_SQL),
    (hr.rising_words, hr.RISING_WORDS_SQL),
    (hr.distinctive_words, hr.DISTINCTIVE_WORDS_SQL),
    (hr.shared_headlines, hr.SHARED_HEADLINES_SQL),
    (hr.front_page_history, hr.FRONT_PAGE_HISTORY_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_timeline_is_in_time_order(spark, sf001, con):
    line = hr.timeline(spark, sf001)
    assert line.columns == ["window_start", "count"]
    minutes = [r["window_start"] for r in line.collect()]
    assert minutes == sorted(minutes) and len(minutes) == hr.count_by_minute(spark, sf001).count()
