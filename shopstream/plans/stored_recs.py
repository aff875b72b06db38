"""Queries over stored recommendation files and recommendation-page lookups.

The ``rec_lines`` table holds the stored files one row per line;
``user_lookups`` holds the users picked or typed on the recommendation page.
Next to each query sits SQL stating the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import stored_recs as R
from shopstream.sources.tables import read_table


def parsed_rec_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line of the stored .json files, checked and parsed."""
    return R.parse_stored_lines(read_table(spark, data_dir, "rec_lines"))


def stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored list of every user."""
    return R.last_recs_per_user(parsed_rec_lines(spark, data_dir))


# Each non-blank line of the .json files, checked and parsed (DuckDB dialect).
PARSED_REC_LINES_SQL = r"""
WITH kept AS (
  SELECT file_name, line_no, line FROM rec_lines
  WHERE file_name LIKE '%.json' AND NOT regexp_matches(line, '^\s*$')
), valid AS (
  SELECT *, CASE WHEN json_valid(line) THEN line END AS v FROM kept
), obj AS (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM valid
), typed AS (
  SELECT file_name, line_no, line, j,
         json_type(j, '$.user_id') AS user_type,
         CASE WHEN json_type(j, '$.recommendations') = 'ARRAY'
              THEN json_extract(j, '$.recommendations[*]') END AS items
  FROM obj
)
SELECT file_name, line_no, line,
  coalesce(user_type IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND items IS NOT NULL AND
    coalesce(list_bool_and(list_transform(items, lambda x: json_type(x) = 'OBJECT'
      AND json_exists(x, '$.product_id') AND json_exists(x, '$.rating'))), true), false) AS accepted,
  CASE WHEN user_type IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN json_extract_string(j, '$.user_id') END AS user_id,
  list_transform(items, lambda x: {
    'product_id': CASE WHEN json_type(x, '$.product_id') IN ('BIGINT', 'UBIGINT')
                       THEN try_cast(json_extract_string(x, '$.product_id') AS BIGINT) END,
    'rating': CASE WHEN json_type(x, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN CAST(json_extract_string(x, '$.rating') AS DOUBLE) END}) AS recommendations
FROM typed
"""

# One current list per user: the user's last accepted line in (file, line) order.
LAST_RECS_PER_USER_SQL = f"""
SELECT user_id, recommendations FROM (
  SELECT user_id, recommendations,
         row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({PARSED_REC_LINES_SQL}) WHERE accepted
) WHERE rn = 1
"""


def json_recs_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-blank line of the stored .json files."""
    return R.json_recs_scan(parsed_rec_lines(spark, data_dir))


JSON_RECS_SCAN_SQL = f"SELECT file_name, line_no, user_id, recommendations FROM ({PARSED_REC_LINES_SQL})"


def reject_malformed_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored line marked accepted or rejected."""
    return R.reject_malformed_recs(parsed_rec_lines(spark, data_dir))


REJECT_MALFORMED_RECS_SQL = f"SELECT file_name, line_no, line, accepted FROM ({PARSED_REC_LINES_SQL})"


def last_recs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored list per user, from the last accepted line."""
    return stored_lists(spark, data_dir)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users offered for a quick pick: first met in the stored files."""
    return R.sample_users(parsed_rec_lines(spark, data_dir))


SAMPLE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS position, user_id FROM (
  SELECT user_id, file_name, line_no FROM (
    SELECT user_id, file_name, line_no,
           row_number() OVER (PARTITION BY user_id ORDER BY file_name, line_no) AS rn
    FROM ({PARSED_REC_LINES_SQL}) WHERE accepted
  ) WHERE rn = 1 ORDER BY file_name, line_no LIMIT 10
)
"""


def flatten_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every current list, with its stored position."""
    return R.flatten_recs(stored_lists(spark, data_dir))


FLATTEN_RECS_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, item.product_id AS product_id, item.rating AS score FROM (
  SELECT user_id, generate_subscripts(recommendations, 1) AS rank, unnest(recommendations) AS item
  FROM ({LAST_RECS_PER_USER_SQL})
)
"""


def label_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored item with its position, product id as text and display label."""
    return R.label_recs(R.flatten_recs(stored_lists(spark, data_dir)))


LABEL_RECS_SQL = f"""
SELECT user_id, rank, CAST(product_id AS VARCHAR) AS product_id, score,
       'Product ' || CAST(product_id AS VARCHAR) AS product_label
FROM ({FLATTEN_RECS_SQL})
"""


def top_recs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten stored items of every list, as stored."""
    return R.top_recs_per_user(stored_lists(spark, data_dir))


TOP_RECS_PER_USER_SQL = f"SELECT * FROM ({FLATTEN_RECS_SQL}) WHERE rank <= 10"


def recommendation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled first-ten view of every stored list."""
    return R.recommendation_view(stored_lists(spark, data_dir))


RECOMMENDATION_VIEW_SQL = f"SELECT * FROM ({LABEL_RECS_SQL}) WHERE rank <= 10"


def recs_have_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user's list holds any usable score."""
    return R.recs_have_scores(stored_lists(spark, data_dir))


RECS_HAVE_SCORES_SQL = f"""
SELECT user_id,
       coalesce(list_bool_or(list_transform(recommendations, lambda x: x.rating IS NOT NULL AND NOT isnan(x.rating))), false)
         AS has_score
FROM ({LAST_RECS_PER_USER_SQL})
"""


def user_recs_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matching page lookup with the user's whole stored list."""
    return R.user_recs_lookup(stored_lists(spark, data_dir), read_table(spark, data_dir, "user_lookups"))


_REQUESTED_USER_SQL = r"""
SELECT lookup_id,
       CASE WHEN typed_user IS NOT NULL AND typed_user <> ''
            THEN regexp_replace(typed_user, '^\s+|\s+$', '', 'g') ELSE selected_user END AS user_id
FROM user_lookups
"""

USER_RECS_LOOKUP_SQL = f"""
SELECT r.lookup_id, r.user_id, l.recommendations
FROM ({_REQUESTED_USER_SQL}) r JOIN ({LAST_RECS_PER_USER_SQL}) l ON r.user_id = l.user_id
WHERE regexp_matches(r.user_id, '^[0-9]+$')
"""


def user_recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matching page lookup's labelled first ten stored items."""
    return R.user_recommendation_report(stored_lists(spark, data_dir), read_table(spark, data_dir, "user_lookups"))


USER_RECOMMENDATION_REPORT_SQL = f"""
SELECT lookup_id, user_id, CAST(rank AS INTEGER) AS rank, CAST(item.product_id AS VARCHAR) AS product_id,
       item.rating AS score, 'Product ' || CAST(item.product_id AS VARCHAR) AS product_label
FROM (
  SELECT lookup_id, user_id, generate_subscripts(recommendations, 1) AS rank, unnest(recommendations) AS item
  FROM ({USER_RECS_LOOKUP_SQL})
) WHERE rank <= 10
"""


def recs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected stored lines with their file name, line number and text."""
    return R.quarantine(parsed_rec_lines(spark, data_dir))


RECS_QUARANTINE_SQL = f"SELECT file_name, line_no, line FROM ({PARSED_REC_LINES_SQL}) WHERE NOT accepted"
