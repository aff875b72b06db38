"""Reports on customers and the range of goods: visitors, returns, decisions, prices and the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import stored_sketches as K
from shopstream.operators import visits as V
from shopstream.operators.summaries import category_tree
from shopstream.plans.events import CLEAN_EVENTS_SQL, clean_raw_events
from shopstream.session import fresh_folder


def last_view_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase the buyer's last earlier view of the product."""
    return V.last_view_before_purchase(clean_raw_events(spark, data_dir))


LAST_VIEW_BEFORE_PURCHASE_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, product_id, event_ts, event_type FROM ({CLEAN_EVENTS_SQL})
           WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT p.user_id, p.product_id, p.event_ts AS purchase_ts, max(v.event_ts) AS view_ts
FROM e p LEFT JOIN e v ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.event_type = 'view' AND v.event_ts < p.event_ts
WHERE p.event_type = 'purchase' GROUP BY ALL
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back in the weeks after their first one."""
    return V.weekly_retention(clean_raw_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ({CLEAN_EVENTS_SQL})
           WHERE date IS NOT NULL AND user_id IS NOT NULL),
     f AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week FROM w),
     c AS (SELECT first_week, CAST((week - first_week) / 7 AS INTEGER) AS weeks_later, count(*) AS users FROM f GROUP BY ALL)
SELECT *, users / first_value(users) OVER (PARTITION BY first_week ORDER BY weeks_later) AS share FROM c
"""


def category_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, purchases and visitors at every level of the category tree and in total."""
    return category_tree(clean_raw_events(spark, data_dir))


CATEGORY_TREE_REPORT_SQL = f"""
SELECT CAST(3 - log2(1 + grouping(cat_l1, cat_l2, cat_l3)) AS INTEGER) AS level, cat_l1, cat_l2, cat_l3,
       count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS visitors
FROM ({CLEAN_EVENTS_SQL}) GROUP BY ROLLUP (cat_l1, cat_l2, cat_l3)
"""


def visitors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly visitors for every day, from one stored result per day."""
    path = fresh_folder(spark, "daily-visitors")
    K.store_days(K.visitor_sketches(clean_raw_events(spark, data_dir)), path)
    return K.visitors_by_period(K.stored_days(spark, path))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price spread per top-level category and day, from stored results that longer periods can merge."""
    path = fresh_folder(spark, "daily-prices")
    K.store_days(K.price_sketches(clean_raw_events(spark, data_dir)), path)
    return K.price_quantiles(K.stored_days(spark, path), "cat_l1", "date")
