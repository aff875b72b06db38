"""Recommendation lists as JSON Lines files, one object per user.

Reading gives one row per physical line with its file and 1-based line
number, which the stored-list operators use to decide which line of a user
is the last.  Line numbers are exact even when a large file is split across
tasks: each split's rows are numbered at the scan, and the line counts of
the earlier splits of the same file are added as an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_rec_files(spark: SparkSession, path: str, suffix: str = ".json") -> DataFrame:
    """Lines of every ``*<suffix>`` file under ``path`` as (file_name, line_no, line).

    Files with other names, such as backups, are ignored.
    """
    raw = (
        spark.read.option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "split_start",
        "first_row_id",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
    )
    numbered = raw.join(offsets, ["file_name", "split_start"])
    line_no = F.col("row_id") - F.col("first_row_id") + F.col("lines_before") + 1
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def rec_json_line(user_id: Column | str = "user_id", recommendations: Column | str = "recommendations") -> Column:
    """One JSON object per user: ``{"user_id":..,"recommendations":[..]}``.

    NULL ratings are written as ``null`` (never dropped), and NaN or infinite
    ratings as the bare numbers ``NaN`` / ``Infinity``, which Spark's JSON
    writer would otherwise quote as strings.
    """
    doc = F.to_json(
        F.struct(F.col(user_id).alias("user_id") if isinstance(user_id, str) else user_id.alias("user_id"),
                 F.col(recommendations).alias("recommendations") if isinstance(recommendations, str)
                 else recommendations.alias("recommendations")),
        {"ignoreNullFields": "false"},
    )
    return F.regexp_replace(doc, r'"rating":"(NaN|Infinity|-Infinity)"', '"rating":$1')


#: Make Spark's CSV writer write single-column lines as they are, in files ending in .json.
JSON_LINES = {
    "extension": "json",
    "header": "false",
    "quote": "",
    "sep": "\u0001",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_recs_json(recs: DataFrame, path: str) -> None:
    """Replace ``path`` with JSON Lines files of (user_id, recommendations).

    Items keep their stored order.  The files appear together, with the
    ``.json`` extension that readers of the folder select on.
    """
    recs.select(rec_json_line().alias("value")).write.mode("overwrite").options(**JSON_LINES).csv(path)
