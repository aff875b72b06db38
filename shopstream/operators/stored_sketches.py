"""Daily results that can be merged: visitors and price spreads of any period without reading events again.

Users that come on several days can't be added up, and neither can medians.
So each day stores a sketch, a small summary of bounded size; merged sketches
answer for the whole period with the same error as one day's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2^14 registers count distinct users with a standard error of 0.8 %, in 16 KB at most.
REGISTERS_LOG2 = 14
#: Size of a price sketch: ranks are off by 0.7 % of all rows in 99 of 100 cases.
PRICE_SKETCH_SIZE = 400


def visitor_sketches(clean: DataFrame) -> DataFrame:
    """One row per date with users: date and a sketch of its different users."""
    seen = clean.where("date is not null and user_id is not null")
    return seen.groupBy("date").agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("visitors"))


def price_sketches(clean: DataFrame) -> DataFrame:
    """One row per top-level category and date with prices, nulls as values of their own: number and sketch of the prices."""
    return clean.where("price is not null").groupBy("cat_l1", "date").agg(
        F.count("*").alias("prices"), F.kll_sketch_agg_double("price", PRICE_SKETCH_SIZE).alias("spread")
    )


def store_days(sketches: DataFrame, path: str) -> None:
    """Store daily sketches, replacing exactly the dates they hold; other stored dates stay."""
    (
        sketches.repartition("date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def stored_days(spark: SparkSession, path: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Stored sketches, optionally of the dates from ``first_day`` to ``last_day`` only."""
    days = spark.read.parquet(path).withColumn("date", F.col("date").cast("date"))
    if first_day is not None:
        days = days.where(F.col("date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        days = days.where(F.col("date") <= F.lit(last_day).cast("date"))
    return days


def visitors_by_period(days: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each stored date the users of the periods that end with it, one column per number of days.

    Each day's sketch goes to the dates whose periods hold it.  There are as
    many of these as the longest period has days, however many events.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("ahead")
    parts = days.select("date", "visitors", ahead).withColumn("end", F.date_add("date", F.col("ahead")))
    ends = days.select(F.col("date").alias("end"))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("visitors")))).cast("double").alias(f"visitors_{n}_day{'s' * (n > 1)}")
        for n in periods
    ]
    return parts.join(ends, "end").groupBy(F.col("end").alias("date")).agg(*counts)


def price_quantiles(days: DataFrame, *by: str, shares: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Number of prices and their quantiles for each group of ``by``, merged from stored days."""
    merged = days.groupBy(*by).agg(F.sum("prices").alias("prices"), F.kll_merge_agg_double("spread").alias("spread"))
    found = [F.kll_sketch_get_quantile_double("spread", F.lit(q)).alias(f"p{round(100 * q)}") for q in shares]
    return merged.select(*by, "prices", *found)
