"""Follow each customer through the event stream: carts left behind, and visits by pauses in activity.

Both keep their state for as long as the stream lives: however late a row
comes, it counts as if it had come in time.  State is kept per cart and
purchase, and per user and half-hour, so that a row changes little of it.
Tasks first combine the rows that they hold, so that a very active user sends
few rows to its state.  Each micro-batch writes what changed to a folder of its own,
like the running counts, and readers take the latest version of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.cleaning import clean_events
from shopstream.session import use_utc
from shopstream.streaming.counts import raw_parquet_stream, read_running_counts, start_updates, use_disk_state

#: In microseconds: how long a cart may wait for a purchase, and the longest pause within a visit.
DAY = 24 * 3600 * 1_000_000
PAUSE = 30 * 60 * 1_000_000


def _timed_rows(spark: SparkSession, raw_path: str, max_files_per_trigger: int | None, *more: Column) -> DataFrame:
    clean = clean_events(raw_parquet_stream(spark, raw_path, max_files_per_trigger))
    timed = clean.where("event_ts is not null and user_id is not null")
    return timed.select("user_id", "product_id", F.unix_micros("event_ts").alias("at"), *more)


def start_abandoned_carts(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint_path: str,
    processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start to follow carts and purchases over new raw Parquet files."""
    use_utc(spark)
    use_disk_state(spark)
    purchase = F.col("event_type") == "purchase"
    listed = F.when(F.col("event_type") == "cart", F.col("product_id")).alias("listed")
    rows = _timed_rows(spark, raw_path, max_files_per_trigger, purchase.alias("purchase"), listed)
    # Each different cart and purchase is a group, and all other rows are one: they only tell how late it is.
    followed = F.col("purchase") | F.col("listed").isNotNull()
    carts = rows.groupBy(
        F.when(followed, F.col("user_id")).alias("user_id"), F.col("listed").alias("product_id"), F.when(followed, F.col("at")).alias("moment")
    ).agg(F.max("at").alias("at"), F.max("purchase").alias("purchase")).drop("moment")
    return start_updates(carts, out_path, checkpoint_path, processing_time)


def read_abandoned_carts(spark: SparkSession, out_path: str) -> DataFrame:
    """Products left in a cart by users who bought nothing, of whatever kind, for a day: user_id, product_id, cart_ts.

    Carts less than a day older than the latest event are undecided and not
    listed.  A late purchase takes back carts that were listed before.
    """
    latest = spark.read.parquet(out_path).agg(F.max("at")).first()[0]
    rows = read_running_counts(spark, out_path, ["user_id", "product_id", "at"], "purchase").where("user_id is not null")
    # A purchase decides the carts of its own day and of the day before, so a user's days are looked at apart.
    day = F.col("at") - F.pmod("at", F.lit(DAY))
    days = F.when(F.col("purchase"), F.array(day, day - DAY)).otherwise(F.array(day))
    from_then_on = Window.partitionBy("user_id", "day").orderBy(F.desc("at"))
    bought = F.min(F.when(F.col("purchase"), F.col("at"))).over(from_then_on)
    carts = rows.withColumn("day", F.explode(days)).withColumn("bought", bought).where("not purchase")
    left = carts.where((F.col("at") + DAY <= F.lit(latest)) & (F.col("bought").isNull() | (F.col("bought") > F.col("at") + DAY)))
    return left.select("user_id", "product_id", F.timestamp_micros("at").alias("cart_ts"))


def start_visits(
    spark: SparkSession, raw_path: str, out_path: str, checkpoint_path: str,
    processing_time: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start to build visits, cut at pauses of over 30 minutes, over new raw Parquet files."""
    use_utc(spark)
    use_disk_state(spark)
    # Rows of one half-hour of the clock are never more than a pause apart, so a visit consists of whole half-hours.
    slot = (F.col("at") - F.pmod("at", F.lit(PAUSE))).alias("slot")
    slots = _timed_rows(spark, raw_path, max_files_per_trigger).groupBy("user_id", slot).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"), F.collect_set("product_id").alias("products")
    )
    return start_updates(slots, out_path, checkpoint_path, processing_time)


def read_visits(spark: SparkSession, out_path: str) -> DataFrame:
    """Every visit so far: user_id, start_ts, end_ts, events and different products."""
    updates = spark.read.parquet(out_path).withColumn("latest", F.struct("first", "last", "events", "products"))
    slots = updates.groupBy("user_id", "slot").agg(F.max_by("latest", "batch").alias("latest")).select("user_id", "latest.*")
    by_time = Window.partitionBy("user_id").orderBy("first")
    begins = F.when(F.col("first") - F.lag("last", 1).over(by_time) <= PAUSE, None).otherwise(F.col("first"))
    slots = slots.withColumn("begins", begins).withColumn("start", F.last("begins", ignorenulls=True).over(by_time))
    met = slots.select("user_id", "start", "last", "events", F.posexplode_outer("products").alias("place", "product_id"))
    visits = met.groupBy("user_id", "start").agg(
        F.max("last").alias("last"),
        F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("events"))).alias("events"),
        F.count_distinct("product_id").alias("products"),
    )
    return visits.select(
        "user_id", F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("last").alias("end_ts"), "events", "products"
    )
