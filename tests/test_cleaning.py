"""Cleaning of hand-made edge rows, with ANSI mode on and off."""

import datetime as dt

import pytest

from shopstream.functions.cleaning import clean_events
from shopstream.schemas import RAW_EVENT_SCHEMA

# Made-up raw rows, one per dirt kind; user_session names the case.
RAW = [
    ("2024-01-05 23:59:59 UTC", "view", "10", "2053013555631882655", "home.kitchen.kettle", "acme", "35.79", "1", "a"),
    ("2024-01-06 00:00:00", "cart", "10", "2.05301E+18", "home", " acme ", "1e2", "1", "b"),
    ("2024-02-30 00:00:00 UTC", "view", "abc", "abc", "a.b.c.d", "  ", "n/a", "2", "c"),
    ("2024-01-05 10:00:00 utc", "purchase", "12.9", "12.5", "a..c", "ACME", "-1", " 42 ", "d"),
    ("2024-1-5 1:2:3", None, "1e3", "1E+38", ".b", None, "1,5", None, "e"),
    ("2024-03-10 02:30:00 UTC", "view", "11", "007", "a.", "\t", "0", "4294967297", "f"),
    ("2024-03-10T02:30:00Z", " View", "9223372036854775808", "-0.5", "", " ", " 7.5 ", "+5", "g"),
]

WANT = {
    "a": (dt.date(2024, 1, 5), 23, 10, "2053013555631882655", "home", "kitchen", "kettle", "acme", 35.79, 1),
    "b": (dt.date(2024, 1, 6), 0, 10, "2053010000000000000", "home", None, None, " acme ", 100.0, 1),
    "c": (None, None, None, None, "a", "b", "c", None, None, 2),
    "d": (None, None, 12, "13", "a", "", "c", "ACME", -1.0, 42),
    "e": (None, None, None, None, "", "b", None, None, None, None),
    "f": (dt.date(2024, 3, 10), 2, 11, "7", "a", "", None, "\t", 0.0, 4294967297),
    "g": (None, None, None, "-1", "", None, None, " ", 7.5, 5),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_rows(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = clean_events(spark.createDataFrame(RAW, RAW_EVENT_SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert len(rows) == len(RAW)
    for r in rows:
        got = (r.date, r.hour, r.product_id, r.category_id_long, r.cat_l1, r.cat_l2, r.cat_l3, r.brand, r.price, r.user_id)
        assert got == WANT[r.user_session], r.user_session
        assert (r.event_ts is None) == (r.date is None)
