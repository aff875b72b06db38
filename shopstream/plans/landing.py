"""Queries over landed CSV lines and re-delivered exports, straight from the tables.

``event_csv_lines`` holds landed CSV files one row per line; the CSV rules
are those of :mod:`shopstream.sources.csv_events`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.cleaning import clean_events, event_date, parse_event_time
from shopstream.plans.events import CLEAN_EVENTS_SQL, clean_sql
from shopstream.schemas import RAW_FIELDS
from shopstream.session import use_utc
from shopstream.sources.csv_events import field_count, parse_event_lines
from shopstream.sources.tables import read_table


def csv_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV data lines as (file_name, line_no) plus the nine raw fields."""
    return parse_event_lines(read_table(spark, data_dir, "event_csv_lines"))


# Landed data lines split into the nine raw fields (DuckDB dialect): a field is
# a double-quoted section (doubled quotes inside) or text up to the next comma.
CSV_EVENT_SCAN_SQL = r"""
WITH data AS (
  SELECT file_name, line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields
  FROM event_csv_lines WHERE line_no <> 1 AND line <> ''
), fields AS (
  SELECT file_name, line_no, list_transform(raw_fields, lambda x: CASE
      WHEN x = '' THEN NULL
      WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN nullif(replace(x[2:-2], '""', '"'), '')
      ELSE x END) AS f
  FROM data
)
SELECT file_name, line_no,
  f[1] AS event_time, f[2] AS event_type, f[3] AS product_id, f[4] AS category_id, f[5] AS category_code,
  f[6] AS brand, f[7] AS price, f[8] AS user_id, f[9] AS user_session
FROM fields
"""


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: line counts by kind and the span of clean event dates.

    Blank lines are empty lines other than the header; short and long rows
    are data lines with fewer or more than nine fields.  Dates come from the
    data lines cleaned exactly as the landing ingest cleans them.
    """
    use_utc(spark)
    lines = read_table(spark, data_dir, "event_csv_lines")
    header = F.col("line_no") == 1
    blank = ~header & (F.col("line") == F.lit(""))
    data = ~header & ~blank
    fields = field_count(F.col("line"))
    event_time = F.from_csv(F.col("line"), f"{RAW_FIELDS[0]} string", {"escape": '"'})[RAW_FIELDS[0]]
    day = F.when(data, event_date(parse_event_time(event_time)))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & (fields < 9)).alias("short_rows"),
        F.count_if(data & (fields > 9)).alias("long_rows"),
        F.min(day).alias("first_event_date"),
        F.max(day).alias("last_event_date"),
    )


# Per landed file: line kinds and the span of clean dates (DuckDB dialect).
LANDING_FILE_REPORT_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line,
         line_no = 1 AS is_header,
         line_no <> 1 AND line = '' AS is_blank,
         line_no <> 1 AND line <> '' AS is_data,
         length(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'))
           - length(replace(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',', '')) + 1 AS fields,
         string_split(line, ',')[1] AS event_time
  FROM event_csv_lines
), d AS (
  SELECT *, CASE WHEN is_data AND regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?$')
                 THEN CAST(try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
  FROM l
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE is_blank) AS blank_lines,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_data AND fields < 9) AS short_rows,
       count(*) FILTER (WHERE is_data AND fields > 9) AS long_rows,
       min(day) AS first_event_date, max(day) AS last_event_date
FROM d GROUP BY file_name
"""


def redelivery_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date a re-export touches: clean rows before and after the merge.

    Both sides are counted per date first (partial aggregation), and only the
    per-date counts are joined, so hot dates never skew the join.
    """
    use_utc(spark)
    before = clean_events(read_table(spark, data_dir, "raw_events")).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows_before")
    )
    after = clean_events(read_table(spark, data_dir, "redelivered_events")).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows_after")
    )
    joined = after.join(before, after.date.eqNullSafe(before.date), "left")
    return joined.select(
        after.date.alias("date"),
        F.coalesce(before.rows_before, F.lit(0)).alias("rows_before"),
        after.rows_after,
    )


REDELIVERY_DATE_REPORT_SQL = f"""
WITH a AS (SELECT date, count(*) AS rows_after FROM ({clean_sql('redelivered_events')}) GROUP BY date),
     b AS (SELECT date, count(*) AS rows_before FROM ({CLEAN_EVENTS_SQL}) GROUP BY date)
SELECT a.date, coalesce(b.rows_before, 0) AS rows_before, a.rows_after
FROM a LEFT JOIN b ON a.date IS NOT DISTINCT FROM b.date
"""
