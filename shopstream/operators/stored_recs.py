"""Stored recommendation lists: validation, current list per user and the views
the recommendation page shows.

Input is a DataFrame of stored lines ``(file_name, line_no, line)``: either
the lines table or :func:`shopstream.sources.recs_files.read_rec_files`.  The
order "line read last" is ``(file_name, line_no)`` ascending, compared by code
point.  Per-user choices are partial aggregates (``max_by`` / ``min``), so a
user that appears in every file costs one partial row per task; lists are
cut with ``slice`` before they are exploded, so no list is unnested further
than the view needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.recs import PARSED_COLUMNS, is_blank, parse_batches

READ_ORDER = ["file_name", "line_no"]


def parse_stored_lines(lines: DataFrame, suffix: str = ".json") -> DataFrame:
    """Non-blank lines of files named ``*<suffix>``, each parsed once.

    Columns: file_name, line_no, line, accepted, user_id, recommendations.
    """
    kept = lines.where(F.col("file_name").endswith(suffix) & ~is_blank("line")).select(*READ_ORDER, "line")
    schema = f"file_name string, line_no bigint, line string, {PARSED_COLUMNS}"
    return kept.mapInArrow(parse_batches, schema)


def json_recs_scan(parsed: DataFrame) -> DataFrame:
    """One row per stored line with its user id text and items."""
    return parsed.select(*READ_ORDER, "user_id", "recommendations")


def reject_malformed_recs(parsed: DataFrame) -> DataFrame:
    """Each stored line marked accepted or rejected, with its text."""
    return parsed.select(*READ_ORDER, "line", "accepted")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their file name, line number and text."""
    return parsed.where(~F.col("accepted")).select(*READ_ORDER, "line")


def last_recs_per_user(parsed: DataFrame) -> DataFrame:
    """One list per user: the one from the user's last accepted line."""
    accepted = parsed.where(F.col("accepted"))
    return accepted.groupBy("user_id").agg(
        F.max_by("recommendations", F.struct(*READ_ORDER)).alias("recommendations")
    )


def sample_users(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users whose first accepted line comes earliest, positions 1..n."""
    first = (
        parsed.where(F.col("accepted"))
        .groupBy("user_id")
        .agg(F.min(F.struct(*READ_ORDER)).alias("first_line"))
    )
    earliest = first.orderBy("first_line").limit(n)
    w = Window.orderBy("first_line")
    return earliest.select(F.row_number().over(w).alias("position"), "user_id")


def flatten_recs(recs: DataFrame) -> DataFrame:
    """One row per item of every list, rank = 1-based stored position."""
    return recs.select(
        "user_id",
        F.posexplode("recommendations").alias("pos", "item"),
    ).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.rating").cast("double").alias("score"),
    )


def top_recs_per_user(recs: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` stored items of each list, by position, not re-sorted."""
    cut = recs.select("user_id", F.slice("recommendations", 1, k).alias("recommendations"))
    return flatten_recs(cut)


def label_recs(flat: DataFrame) -> DataFrame:
    """Product id as text and a display label 'Product <id>'."""
    pid = F.col("product_id").cast("string")
    return flat.select(
        "user_id",
        "rank",
        pid.alias("product_id"),
        "score",
        F.concat(F.lit("Product "), pid).alias("product_label"),
    )


def recommendation_view(recs: DataFrame, k: int = 10) -> DataFrame:
    """The labelled top-``k`` view of every stored list."""
    return label_recs(top_recs_per_user(recs, k))


def recs_have_scores(recs: DataFrame) -> DataFrame:
    """Whether a list holds any rating that is neither NULL nor NaN."""
    usable = F.exists("recommendations", lambda x: x["rating"].isNotNull() & ~F.isnan(x["rating"]))
    return recs.select("user_id", F.coalesce(usable, F.lit(False)).alias("has_score"))


def requested_user(lookups: DataFrame) -> DataFrame:
    """The user id text each lookup asks for.

    A typed id (white space stripped) overrides the picked one whenever
    something was typed, even if it then matches nothing.  Only non-empty
    ASCII-digit text can match, and it must equal a stored id as text, so
    leading zeros, signs and full-width digits never match.
    """
    typed = F.col("typed_user")
    stripped = F.regexp_replace(typed, r"^\s+|\s+\z", "")
    asked = F.when(typed.isNotNull() & (typed != F.lit("")), stripped).otherwise(F.col("selected_user"))
    return lookups.select("lookup_id", asked.alias("user_id")).where(F.col("user_id").rlike(r"^[0-9]+\z"))


def user_recs_lookup(recs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each matching lookup with the user's whole stored list."""
    return requested_user(lookups).join(recs, "user_id").select("lookup_id", "user_id", "recommendations")


def user_recommendation_report(recs: DataFrame, lookups: DataFrame, k: int = 10) -> DataFrame:
    """Each matching lookup's labelled top-``k`` items, one row per item."""
    cut = recs.select("user_id", F.slice("recommendations", 1, k).alias("recommendations"))
    matched = requested_user(lookups).join(cut, "user_id")
    items = matched.select("lookup_id", "user_id", F.posexplode("recommendations").alias("pos", "item"))
    pid = F.col("item.product_id").cast("string")
    return items.select(
        "lookup_id",
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        pid.alias("product_id"),
        F.col("item.rating").cast("double").alias("score"),
        F.concat(F.lit("Product "), pid).alias("product_label"),
    )
