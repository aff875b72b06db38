"""Implicit-feedback ALS: fitting, scoring, hold-out error and top-k lists.

The model is that of Hu, Koren and Volinsky, "Collaborative Filtering for
Implicit Feedback Datasets" (ICDM 2008): a count r gives preference 1 with
confidence 1 + alpha * r, unseen pairs preference 0 with confidence 1, and
non-negative factors minimise the confidence-weighted squared error plus an
L2 penalty scaled by each user's and product's number of ratings.  Spark
MLlib's blocked ALS does the fitting; a score is an estimate of preference,
not a count, and may exceed 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.approx_topk import top_k

#: Ratings in a block of users or of products on average, and the fewest blocks.
BLOCK_RATINGS = 5_000_000
LEAST_BLOCKS = 8


@dataclass(frozen=True)
class AlsSettings:
    """Model settings; the defaults are the recommender's production values.

    ``blocks`` says into how many parts the ratings fall on either side.  A
    task holds one block, so without a value there are LEAST_BLOCKS, or as
    many as keep an average block at BLOCK_RATINGS ratings.  The model depends
    on the blocks, which follow the data alone, never the cluster.
    """

    rank: int = 32
    max_iter: int = 6
    reg_param: float = 0.1
    alpha: float = 20.0
    seed: int = 42
    blocks: int | None = None


def fit_als(train: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel:
    """Fit non-negative implicit ALS on (user_id, product_id, rating) rows.

    The same ratings and settings give the same model on any cluster.
    Held-out pairs whose user or product never occurs in training are
    dropped when scored.  ``train`` is read twice, so materialise it if it is
    costly to compute.
    """
    blocks = settings.blocks or max(LEAST_BLOCKS, -(-train.count() // BLOCK_RATINGS))
    als = ALS(
        userCol="user_id",
        itemCol="product_id",
        ratingCol="rating",
        implicitPrefs=True,
        nonnegative=True,
        coldStartStrategy="drop",
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        alpha=settings.alpha,
        seed=settings.seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    return als.fit(train)


def factors(model: ALSModel) -> DataFrame:
    """Both factor tables stacked as (side, id, features)."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    products = model.itemFactors.select(F.lit("product").alias("side"), "id", "features")
    return users.unionByName(products)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Score (user_id, product_id, rating) pairs; unseen users or products drop."""
    return model.transform(pairs.select("user_id", "product_id", "rating")).select(
        "user_id", "product_id", "rating", "prediction"
    )


def rmse(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of rating vs prediction, and the pair count.

    One row; rmse is NULL when nothing was scored.
    """
    err = F.col("rating") - F.col("prediction").cast("double")
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).alias("n"),
    )


def hit_share(held_out: DataFrame, lists: DataFrame) -> DataFrame:
    """How many held-out (user_id, product_id) pairs the users' lists contain.

    One row: pairs, hits and hit_share, which is NULL without pairs.
    """
    listed = lists.select("user_id", F.explode("recommendations.product_id").alias("product_id")).withColumn("hit", F.lit(1))
    found = held_out.select("user_id", "product_id").join(listed, ["user_id", "product_id"], "left")
    pairs, hits = F.count(F.lit(1)), F.count("hit")
    return found.agg(pairs.alias("pairs"), hits.alias("hits"), (hits / F.nullif(pairs, F.lit(0))).alias("hit_share"))


def recommend_top_k(model: ALSModel, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring products for every user, best first.

    Already-seen products are allowed.  Every list is exact, but products too
    weak to reach it aren't scored, and the full user x product score matrix is
    never materialised as rows.
    """
    return top_k(model.userFactors, model.itemFactors, k)


def recommend_for_users(model: ALSModel, users: DataFrame, k: int = 10) -> DataFrame:
    """Top-``k`` lists for the given users only (column ``user_id``).

    Only the requested users' factors are scored, instead of every user.
    """
    return model.recommendForUserSubset(users.select("user_id"), k).select("user_id", "recommendations")
