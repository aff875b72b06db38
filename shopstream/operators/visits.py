"""What customers did before and after: earlier views of a product, and weeks in which they came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(moments: DataFrame, keys: list[str]) -> DataFrame:
    """For each row of ``moments`` the latest earlier time at which ``seen`` was true for the same keys.

    ``moments`` holds the keys, ``at`` (timestamp), ``seen`` and ``asked``, one
    row for each keys and time.  Returns the rows where ``asked`` is true, as
    keys, at and before (null if there is none).

    Rows are ordered within one key's day only, so that a key with very many
    rows is spread over its days.  What earlier days hold comes from a table
    with one time per key and day.
    """
    moments = moments.withColumn("day", F.to_date("at"))
    ordered = Window.partitionBy(*keys, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    same_day = moments.withColumn("before", F.max(F.when(F.col("seen"), F.col("at"))).over(ordered)).where("asked")

    days = moments.groupBy(*keys, "day").agg(F.max(F.when(F.col("seen"), F.col("at"))).alias("last"))
    past = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.max("last").over(past)).where("earlier is not null").drop("last")
    return same_day.join(days, [*keys, "day"], "left").select(*keys, "at", F.coalesce("before", "earlier").alias("before"))


def last_view_before_purchase(clean: DataFrame) -> DataFrame:
    """For each purchase the buyer's last earlier view of the product; null if there is none.

    Rows without a time, user or product are left out.  Repeated rows count
    once, and a view at the time of the purchase isn't earlier.
    """
    met = clean.where("event_type in ('view', 'purchase') and event_ts is not null and user_id is not null and product_id is not null")
    moments = met.groupBy("user_id", "product_id", F.col("event_ts").alias("at")).agg(
        F.bool_or(F.col("event_type") == "view").alias("seen"), F.bool_or(F.col("event_type") == "purchase").alias("asked")
    )
    return last_before(moments, ["user_id", "product_id"]).withColumnsRenamed({"at": "purchase_ts", "before": "view_ts"})


def weekly_retention(clean: DataFrame) -> DataFrame:
    """How many users come back in the weeks (from Monday) after their first one.

    Rows without a date or user are left out.  Returns first_week,
    weeks_later, users and their share of all who came first in that week.
    """
    week = F.to_date(F.date_trunc("week", "date"))
    weeks = clean.where("date is not null and user_id is not null").select("user_id", week.alias("week")).distinct()
    # One small row per user: a user has at most as many weeks as the table spans.
    users = weeks.groupBy("user_id").agg(F.min("week").alias("first_week"), F.collect_list("week").alias("weeks"))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = users.select("first_week", F.explode("weeks").alias("week")).groupBy("first_week", later).agg(F.count("*").alias("users"))
    new = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("share", F.col("users") / new)
