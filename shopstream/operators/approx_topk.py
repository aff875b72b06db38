"""Top-k products for every user without scoring the whole catalogue.

Products are sorted by the length of their factors and go to every task in
chunks of a fixed size, with each user's best list so far at hand.  A score is
at most the product of both lengths, so a user is done as soon as the next
chunk's longest product can't beat the user's k-th best score.  Lists are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.schemas import MODEL_LIST

#: Products scored at a time, and users scored side by side, so that their scores fit in a processor's cache.
PRODUCT_CHUNK = 2048
USER_CHUNK = 256
#: Products that are sent to a task at a time (128 bytes each at rank 32); larger catalogues are scored in slices.
BROADCAST_PRODUCTS = 500_000
#: Users in a task, if there are enough to keep all cores busy.
TASK_USERS = 20_000


def _score_chunked(users: np.ndarray, products: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Places and scores of each user's k best products, and how many products were scored for it."""
    k = min(k, len(products))
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-5)
    best = np.full((len(users), k), -np.inf, dtype=np.float32)
    place = np.zeros((len(users), k), dtype=np.int64)
    least = np.full(len(users), -np.inf, dtype=np.float32)
    scored = np.zeros(len(users), dtype=np.int64)
    open_users = np.arange(len(users))
    for at in range(0, len(products), PRODUCT_CHUNK):
        open_users = open_users[reach[open_users] * lengths[at] >= least[open_users]]
        if not len(open_users):
            break
        chunk = products[at : at + PRODUCT_CHUNK]
        scores = users[open_users] @ chunk.T
        scored[open_users] += len(chunk)
        better = scores.max(axis=1) > least[open_users]
        rows = open_users[better]
        scores = np.hstack([best[rows], scores[better]])
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        place[rows] = np.where(top < k, np.take_along_axis(place[rows], np.minimum(top, k - 1), 1), top - k + at)
        best[rows] = np.take_along_axis(scores, top, 1)
        least[rows] = best[rows].min(axis=1)
    order = np.argsort(-best, axis=1, kind="stable")
    return np.take_along_axis(place, order, 1), np.take_along_axis(best, order, 1), scored


def _send(products: DataFrame) -> Broadcast:
    """Ids, factors and their lengths, longest first, for every task."""
    table = products.select("id", "features").toArrow().combine_chunks()
    factors = _matrix(table["features"].combine_chunks()) if len(table) else np.zeros((0, 1), dtype=np.float32)
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    return products.sparkSession.sparkContext.broadcast((table["id"].to_numpy()[order], factors[order], lengths[order]))


def _matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1).astype(np.float32)


def _lists(users: DataFrame, sent: Broadcast, k: int) -> DataFrame:
    """Each user's ``k`` best of the products sent: user_id, recommendations, scored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors, lengths = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows if len(ids) else 0, USER_CHUNK):
                part = batch.slice(at, USER_CHUNK)
                places, scores, scored = _score_chunked(_matrix(part.column(1)), factors, lengths, k)
                items = pa.StructArray.from_arrays([pa.array(ids[places.ravel()], pa.int32()), pa.array(scores.ravel())], ["product_id", "rating"])
                ends = pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32())
                columns = [part.column(0), pa.ListArray.from_arrays(ends, items), pa.array(scored)]
                yield pa.RecordBatch.from_arrays(columns, ["user_id", "recommendations", "scored"])

    schema = f"user_id int, recommendations {MODEL_LIST.simpleString()}, scored long"
    return users.select("id", "features").mapInArrow(score, schema)


def chunked_top_k(users: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products of each user, with the number of products scored for it.

    Both tables hold ``id`` and ``features``; ``products`` has at most
    BROADCAST_PRODUCTS rows.  Returns user_id, recommendations, scored.
    """
    return _lists(users, _send(products), k)


def scored_top_k(users: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`chunked_top_k`, for factor tables of any size; ``users`` is read more than once.

    A catalogue above BROADCAST_PRODUCTS is scored in slices of about that
    size, whose lists are merged.
    """
    tasks = max(users.sparkSession.sparkContext.defaultParallelism, -(-users.count() // TASK_USERS))
    users = users.select("id", "features").repartition(tasks, "id")
    slices = -(-products.count() // BROADCAST_PRODUCTS)
    if slices <= 1:
        return chunked_top_k(users, products, k)
    own = F.pmod(F.xxhash64("id"), F.lit(slices))
    lists = reduce(DataFrame.union, (_lists(users, _send(products.where(own == n)), k) for n in range(slices)))
    best = F.array_sort(F.flatten(F.collect_list("recommendations")), lambda a, b: F.signum(b["rating"] - a["rating"]).cast("int"))
    return lists.groupBy("user_id").agg(F.slice(best, 1, k).alias("recommendations"), F.sum("scored").alias("scored"))


def top_k(users: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products of each user, best first, for factor tables (id, features) of any size."""
    return scored_top_k(users, products, k).select("user_id", "recommendations")


def approx_recommend_top_k(model: ALSModel, k: int = 10) -> DataFrame:
    """The ``k`` best products for every user of a fitted model, best first."""
    return top_k(model.userFactors, model.itemFactors, k)


def scoring_work(model: ALSModel, k: int = 10) -> DataFrame:
    """One row: users, products, and the share of all user-product scores that ``approx_recommend_top_k`` computes."""
    products = model.itemFactors.count()
    pairs = F.nullif(F.count("*") * products, F.lit(0))
    return scored_top_k(model.userFactors, model.itemFactors, k).agg(
        F.count("*").alias("users"),
        F.lit(products).cast("long").alias("products"),
        F.count_if(F.col("scored") < products).alias("users_done_early"),
        (F.sum("scored") / pairs).alias("scored_share"),
    )
