"""Queries over the raw event export: cleaning, its column functions and counts.

Each query takes a session and a data folder (see
:mod:`shopstream.sources.tables`) and returns a lazy DataFrame.  Next to each
query sits SQL stating the same result over the same tables, used by the
tests to check it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions import cleaning as C
from shopstream.operators import summaries as S
from shopstream.session import use_utc
from shopstream.sources.tables import read_table


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export of a data folder, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, "raw_events")


def clean_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export typed into clean event columns."""
    return C.clean_events(raw_events(spark, data_dir))


# The fifteen clean columns as DuckDB expressions over the nine raw strings.
_CLEAN_SELECT = r"""
  CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?$')
       THEN try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END AS event_ts,
  event_type,
  try_cast(regexp_extract(product_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(?:[.][0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS product_id,
  category_id,
  CAST(try_cast(category_id AS DECIMAL(38,0)) AS VARCHAR) AS category_id_long,
  category_code,
  string_split(category_code, '.')[1] AS cat_l1,
  string_split(category_code, '.')[2] AS cat_l2,
  string_split(category_code, '.')[3] AS cat_l3,
  CASE WHEN trim(brand, ' ') <> '' THEN brand END AS brand,
  CASE WHEN regexp_matches(price, '^[ \t\n\x0B\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*$')
       THEN try_cast(price AS DOUBLE) END AS price,
  try_cast(regexp_extract(user_id, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(?:[.][0-9]*)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS user_id,
  user_session,
  CAST(CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?$')
       THEN try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END AS DATE) AS date,
  CAST(hour(CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?$')
       THEN try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END) AS INTEGER) AS hour
"""

# The raw export cleaned into the fifteen clean columns.
CLEAN_EVENTS_SQL = f"SELECT {_CLEAN_SELECT} FROM raw_events"

# Each raw row's nine texts (prefixed raw_) beside its clean columns.
RAW_AND_CLEAN_EVENTS_SQL = (
    "SELECT "
    + "event_time AS raw_event_time, product_id AS raw_product_id, price AS raw_price, "
    + "user_id AS raw_user_id, category_id AS raw_category_id, "
    + f"{_CLEAN_SELECT} FROM raw_events"
)


def clean_sql(table: str) -> str:
    """The cleaning SQL over another nine-string table."""
    return CLEAN_EVENTS_SQL.replace("FROM raw_events", f"FROM {table}")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row typed into the fifteen clean columns, none dropped."""
    return clean_raw_events(spark, data_dir)


def blank_brand_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw brand beside its cleaned value (blank or all-space text becomes NULL)."""
    return raw_events(spark, data_dir).select(
        F.col("brand").alias("brand_raw"), C.blank_brand_to_null("brand").alias("brand")
    )


BLANK_BRAND_TO_NULL_SQL = """
SELECT brand AS brand_raw, CASE WHEN trim(brand, ' ') <> '' THEN brand END AS brand FROM raw_events
"""


def strip_utc_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw event time beside the text without one trailing ' UTC'."""
    return raw_events(spark, data_dir).select("event_time", C.strip_utc_suffix("event_time").alias("stripped"))


STRIP_UTC_SUFFIX_SQL = """
SELECT event_time, regexp_replace(event_time, ' UTC$', '') AS stripped FROM raw_events
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw event time beside its UTC timestamp, NULL when malformed."""
    return raw_events(spark, data_dir).select("event_time", C.parse_event_time("event_time").alias("event_ts"))


PARSE_EVENT_TIME_SQL = f"""
SELECT raw_event_time AS event_time, event_ts FROM ({RAW_AND_CLEAN_EVENTS_SQL})
"""


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw price beside its value as a double, NULL when not a number."""
    return raw_events(spark, data_dir).select("price", C.parse_price("price").alias("price_value"))


PARSE_PRICE_SQL = f"""
SELECT raw_price AS price, price AS price_value FROM ({RAW_AND_CLEAN_EVENTS_SQL})
"""


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product and user id texts beside their 64-bit integer values."""
    return raw_events(spark, data_dir).select(
        F.col("product_id").alias("product_id_text"),
        F.col("user_id").alias("user_id_text"),
        C.parse_id("product_id").alias("product_id"),
        C.parse_id("user_id").alias("user_id"),
    )


PARSE_IDS_SQL = f"""
SELECT raw_product_id AS product_id_text, raw_user_id AS user_id_text, product_id, user_id
FROM ({RAW_AND_CLEAN_EVENTS_SQL})
"""


def canonical_category_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw category id beside its plain-digit form."""
    return raw_events(spark, data_dir).select(
        "category_id", C.canonical_category_id("category_id").alias("category_id_long")
    )


CANONICAL_CATEGORY_ID_SQL = """
SELECT category_id, CAST(try_cast(category_id AS DECIMAL(38,0)) AS VARCHAR) AS category_id_long FROM raw_events
"""


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed event time beside its UTC calendar date."""
    ts = C.parse_event_time("event_time")
    return raw_events(spark, data_dir).select(ts.alias("event_ts"), C.event_date(ts).alias("date"))


EVENT_DATE_SQL = f"SELECT event_ts, date FROM ({CLEAN_EVENTS_SQL})"


def event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed event time beside its UTC hour of day."""
    ts = C.parse_event_time("event_time")
    return raw_events(spark, data_dir).select(ts.alias("event_ts"), C.event_hour(ts).alias("hour"))


EVENT_HOUR_SQL = f"SELECT event_ts, hour FROM ({CLEAN_EVENTS_SQL})"


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category path beside its first three levels."""
    return raw_events(spark, data_dir).select("category_code", *C.category_levels("category_code"))


CATEGORY_LEVELS_SQL = f"SELECT category_code, cat_l1, cat_l2, cat_l3 FROM ({CLEAN_EVENTS_SQL})"


def ingest_validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable field counts of the raw export, in one pass."""
    return S.ingest_validation_counts(raw_events(spark, data_dir), C.clean_expressions())


INGEST_VALIDATION_COUNTS_SQL = f"""
SELECT
  count(*) AS rows,
  count(*) FILTER (WHERE raw_event_time IS NULL) AS null_time,
  count(*) FILTER (WHERE raw_product_id IS NULL) AS null_product,
  count(*) FILTER (WHERE raw_price IS NULL) AS null_price,
  count(*) FILTER (WHERE raw_user_id IS NULL) AS null_user,
  count(*) FILTER (WHERE raw_category_id IS NULL) AS null_category_id,
  count(*) FILTER (WHERE raw_event_time IS NOT NULL AND event_ts IS NULL) AS bad_time,
  count(*) FILTER (WHERE raw_product_id IS NOT NULL AND product_id IS NULL) AS bad_product,
  count(*) FILTER (WHERE raw_price IS NOT NULL AND price IS NULL) AS bad_price,
  count(*) FILTER (WHERE raw_user_id IS NOT NULL AND user_id IS NULL) AS bad_user,
  count(*) FILTER (WHERE raw_category_id IS NOT NULL AND category_id_long IS NULL) AS bad_category_id,
  count(DISTINCT date) AS dates
FROM ({RAW_AND_CLEAN_EVENTS_SQL})
"""


def events_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per top-level category; NULL is its own group."""
    return S.events_by_category(clean_raw_events(spark, data_dir))


EVENTS_BY_CATEGORY_SQL = f"SELECT cat_l1, count(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY cat_l1"


def events_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per cleaned brand; NULL is its own group."""
    return S.events_by_brand(clean_raw_events(spark, data_dir))


EVENTS_BY_BRAND_SQL = f"SELECT brand, count(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY brand"


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type as recorded; NULL is its own group."""
    return S.events_by_type(clean_raw_events(spark, data_dir))


EVENTS_BY_TYPE_SQL = f"SELECT event_type, count(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY event_type"


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type's count and fraction of all events."""
    return S.event_type_share(events_by_type(spark, data_dir))


EVENT_TYPE_SHARE_SQL = f"""
SELECT event_type, events, events / sum(events) OVER () AS share FROM ({EVENTS_BY_TYPE_SQL})
"""


def sort_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories and brands ranked by events, from one scan and one aggregation."""
    stacked = S.stacked_summaries(clean_raw_events(spark, data_dir), ("cat_l1", "brand"))
    return S.rank_summaries(stacked)


SORT_BY_EVENTS_SQL = f"""
WITH s AS (
  SELECT 'cat_l1' AS summary, cat_l1 AS key, events FROM ({EVENTS_BY_CATEGORY_SQL})
  UNION ALL
  SELECT 'brand' AS summary, brand AS key, events FROM ({EVENTS_BY_BRAND_SQL})
)
SELECT summary,
       CAST(row_number() OVER (PARTITION BY summary ORDER BY events DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
       key, events
FROM s
"""


def top_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories and brands by events."""
    stacked = S.stacked_summaries(clean_raw_events(spark, data_dir), ("cat_l1", "brand"))
    return S.top_of_summaries(stacked, ("cat_l1", "brand"), 10)


TOP_SUMMARY_ROWS_SQL = f"SELECT * FROM ({SORT_BY_EVENTS_SQL}) WHERE rank <= 10"


def event_type_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten event types in a stable order, with their counts."""
    return S.event_type_preview(events_by_type(spark, data_dir))


EVENT_TYPE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_type ASC NULLS LAST) AS INTEGER) AS rank, event_type, events
FROM ({EVENTS_BY_TYPE_SQL})
ORDER BY event_type ASC NULLS LAST
LIMIT 10
"""


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per calendar date and event type."""
    return S.daily_event_counts(clean_raw_events(spark, data_dir))


DAILY_EVENT_COUNTS_SQL = f"SELECT date, event_type, count(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY date, event_type"


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC hour and event type, the batch form of the streaming hourly counts."""
    return S.hourly_event_counts(clean_raw_events(spark, data_dir))


HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, event_type, count(*) AS events
FROM ({CLEAN_EVENTS_SQL}) WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""
