"""Cleaning functions and event counts agree with their SQL statement."""

import pytest

from shopstream.plans import events as E
from tests.conftest import sf_dir
from tests.sql_check import assert_same

CASES = [
    (E.clean_events, E.CLEAN_EVENTS_SQL),
    (E.blank_brand_to_null, E.BLANK_BRAND_TO_NULL_SQL),
    (E.strip_utc_suffix, E.STRIP_UTC_SUFFIX_SQL),
    (E.parse_event_time, E.PARSE_EVENT_TIME_SQL),
    (E.parse_price, E.PARSE_PRICE_SQL),
    (E.parse_ids, E.PARSE_IDS_SQL),
    (E.canonical_category_id, E.CANONICAL_CATEGORY_ID_SQL),
    (E.event_date, E.EVENT_DATE_SQL),
    (E.event_hour, E.EVENT_HOUR_SQL),
    (E.category_levels, E.CATEGORY_LEVELS_SQL),
    (E.ingest_validation_counts, E.INGEST_VALIDATION_COUNTS_SQL),
    (E.events_by_category, E.EVENTS_BY_CATEGORY_SQL),
    (E.events_by_brand, E.EVENTS_BY_BRAND_SQL),
    (E.events_by_type, E.EVENTS_BY_TYPE_SQL),
    (E.event_type_share, E.EVENT_TYPE_SHARE_SQL),
    (E.sort_by_events, E.SORT_BY_EVENTS_SQL),
    (E.top_summary_rows, E.TOP_SUMMARY_ROWS_SQL),
    (E.event_type_preview, E.EVENT_TYPE_PREVIEW_SQL),
    (E.daily_event_counts, E.DAILY_EVENT_COUNTS_SQL),
    (E.hourly_event_counts, E.HOURLY_EVENT_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf, query, sql):
    assert_same(query(spark, sf_dir(sf)), sql, sf_dir(sf))
