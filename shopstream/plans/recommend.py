"""Recommender queries over the raw event export and page lookups.

Ratings, the split and their SQL statements are exact; the ALS queries fit a
fresh model with the production settings (rank 32, 6 rounds, alpha 20,
regularisation 0.1, seed 42) on the training part of the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.cleaning import clean_events
from shopstream.operators import ratings as RT
from shopstream.operators.approx_topk import approx_recommend_top_k as chunked_top_k
from shopstream.operators.approx_topk import scoring_work
from shopstream.operators import recommender as M
from shopstream.operators.new_users import recommend_new_users
from shopstream.operators.tuning import compare_settings
from shopstream.plans.events import CLEAN_EVENTS_SQL, clean_raw_events
from shopstream.plans.landing import csv_event_scan
from shopstream.session import cut_lineage
from shopstream.sources.tables import read_table


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (user, product) pair, NULL ids included."""
    return RT.interaction_counts(clean_raw_events(spark, data_dir))


INTERACTION_COUNTS_SQL = f"""
SELECT user_id, product_id, count(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY user_id, product_id
"""


def rating_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts as double ratings with 32-bit ids."""
    return RT.rating_projection(interaction_counts(spark, data_dir))


RATING_PROJECTION_SQL = f"""
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(product_id AS INTEGER) AS product_id,
       CAST(events AS DOUBLE) AS rating
FROM ({INTERACTION_COUNTS_SQL})
"""


def drop_incomplete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's ratings: pairs with both a user and a product."""
    return RT.drop_incomplete_ratings(rating_projection(spark, data_dir))


DROP_INCOMPLETE_RATINGS_SQL = f"""
SELECT * FROM ({RATING_PROJECTION_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete (user, product) pairs counted as double ratings with 32-bit ids."""
    return RT.training_ratings(clean_raw_events(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with is_test; about 10% held out, reproducibly for seed 42."""
    return RT.train_test_split(training_ratings(spark, data_dir))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT *,
  CAST(('0x' || substr(md5(concat_ws(':', '42', CAST(user_id AS VARCHAR), CAST(product_id AS VARCHAR))), 1, 8))
       AS UBIGINT) / 4294967296.0 >= 0.9 AS is_test
FROM ({DROP_INCOMPLETE_RATINGS_SQL})
"""


def fitted_model(spark: SparkSession, data_dir: str, settings: M.AlsSettings = M.AlsSettings()):
    """The split ratings and a model fitted on their training part."""
    split = cut_lineage(train_test_split(spark, data_dir))
    train = split.where(~F.col("is_test")).drop("is_test")
    return split, M.fit_als(train, settings)


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product factors of the fitted model, as (side, id, features)."""
    _, model = fitted_model(spark, data_dir)
    return M.factors(model)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pairs scored by the model; pairs with unseen ids are dropped."""
    split, model = fitted_model(spark, data_dir)
    return M.predict(model, split.where(F.col("is_test")))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out root mean squared error and the number of scored pairs."""
    return M.rmse(als_predict(spark, data_dir))


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best products for every user with factors, best first."""
    _, model = fitted_model(spark, data_dir)
    return M.recommend_top_k(model, 10)


def picked_users(lookups: DataFrame) -> DataFrame:
    """Distinct users picked on the recommendation page, as 32-bit ids.

    Only non-empty ASCII-digit picks are read; ids beyond 32 bits cannot
    have factors and are ignored.
    """
    picked = F.col("selected_user")
    as_long = F.when(picked.rlike(r"^[0-9]+\z"), picked.try_cast("long"))
    ids = lookups.select(as_long.alias("user_id")).where(F.col("user_id") <= RT.INT32_MAX)
    return ids.select(F.col("user_id").cast("int").alias("user_id")).distinct()


def recommend_for_user_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best products for the users picked on the page only."""
    _, model = fitted_model(spark, data_dir)
    users = picked_users(read_table(spark, data_dir, "user_lookups"))
    return M.recommend_for_users(model, users, 10)


def recommender_tuning(spark: SparkSession, data_dir: str, first_future_day: str = "2026-04-24") -> DataFrame:
    """How well each candidate setting, fitted on the days before, foresees the events from a day on."""
    future = F.col("event_ts") >= F.lit(first_future_day).cast("timestamp")
    return compare_settings(clean_raw_events(spark, data_dir), future)


def new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best products for users whom the model doesn't know, counting landed events too."""
    _, model = fitted_model(spark, data_dir)
    events = [clean_raw_events(spark, data_dir), clean_events(csv_event_scan(spark, data_dir))]
    ids = [rows.select("user_id", "product_id") for rows in events]
    ratings = RT.training_ratings(ids[0].union(ids[1]))
    return recommend_new_users(ratings, model.userFactors, model.itemFactors, 10)


def approx_recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best products for every user, leaving out products too weak to reach the list."""
    _, model = fitted_model(spark, data_dir)
    return chunked_top_k(model, 10)


def approx_recommend_top_k_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalogue is scored to find ten products for every user."""
    _, model = fitted_model(spark, data_dir)
    return scoring_work(model, 10)


def ranking_hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the held-out pairs that the users' top-ten lists contain."""
    split, model = fitted_model(spark, data_dir)
    return M.hit_share(M.predict(model, split.where(F.col("is_test"))), M.recommend_top_k(model, 10))
