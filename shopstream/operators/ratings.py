"""Implicit-feedback ratings: per-user product event counts and the hold-out split.

Every event type and every repeated row weighs 1 and time plays no part, so
a rating is simply the number of clean rows for a (user, product) pair.  The
two-key count is combined map-side, which absorbs the crawler user that
holds a large share of all rows before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def interaction_counts(clean: DataFrame) -> DataFrame:
    """Rows per (user_id, product_id) pair, NULL ids included as values."""
    return clean.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("events"))


def narrow_id(c: str) -> Column:
    """A 64-bit id as a 32-bit int, failing the query if it does not fit.

    Wrapping would silently merge unrelated users, and NULLing would silently
    drop them, so an out-of-range id raises instead.
    """
    col = F.col(c)
    fits = col.isNull() | col.between(INT32_MIN, INT32_MAX)
    return F.when(fits, col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{c} outside the 32-bit range: "), col.cast("string")))
    )


def rating_projection(counts: DataFrame) -> DataFrame:
    """Pair counts as (user_id int, product_id int, rating double)."""
    return counts.select(
        narrow_id("user_id").alias("user_id"),
        narrow_id("product_id").alias("product_id"),
        F.col("events").cast("double").alias("rating"),
    )


def drop_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that have both a user and a product."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())


def training_ratings(clean: DataFrame) -> DataFrame:
    """The recommender's ratings: complete pairs only, counted and narrowed.

    The completeness filter is on the grouping keys, so Catalyst applies it
    before the aggregation and no incomplete row is shuffled.
    """
    complete = clean.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    return rating_projection(interaction_counts(complete))


def split_draw(seed: int, *cols: str) -> Column:
    """A uniform draw in [0, 1) from a seeded hash of the given columns.

    The first 32 bits of ``md5("seed:c1:c2")`` divided by 2^32: it depends
    only on the seed and the values, never on partitioning or row order, so
    a rerun holds out exactly the same pairs.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") / F.lit(2.0**32)


def train_test_split(ratings: DataFrame, test_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Every rating with ``is_test``: about ``test_fraction`` of pairs held out."""
    held_out = split_draw(seed, "user_id", "product_id") >= F.lit(1.0 - test_fraction)
    return ratings.withColumn("is_test", held_out)
