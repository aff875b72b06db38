"""Recommendations for users whom a fitted model doesn't know.

Product factors stay as they are.  A new user's factors minimise the same
confidence-weighted error that the fit minimises, which for fixed products is
a small non-negative least-squares problem per user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.approx_topk import top_k
from shopstream.operators.recommender import AlsSettings
from shopstream.session import cut_lineage

#: Gradients below this share of the largest target count as zero.
TOLERANCE = 1e-10


def nonnegative_minimum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises x'ax / 2 - b'x for a positive definite ``a``.

    An active-set search: entries are freed one by one where that helps most,
    and the free ones are solved exactly; on the way, entries that would turn
    negative stop at 0 and are fixed again.
    """
    x, free = np.zeros(len(b)), np.zeros(len(b), dtype=bool)
    least = TOLERANCE * max(np.abs(b).max(initial=0), 1e-300)
    for _ in range(20 * len(b)):
        gain = np.where(free, 0, b - a @ x)
        if gain.max(initial=0) <= least:
            break
        free[gain.argmax()] = True
        while True:
            target = np.zeros(len(b))
            target[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            low = free & (target <= 0)
            if not low.any():
                break
            reach = x[low] / np.maximum(x[low] - target[low], 1e-300)
            x = x + reach.min() * (target - x)
            free &= ~(low & (x <= x[low][reach.argmin()] + 1e-15))
            x[~free] = 0
        x = target
    return x


def gram_matrix(products: DataFrame) -> np.ndarray:
    """The sum of y y' over all products' factors y; each task sends one small matrix to the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                y = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.float64)
                total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["total"])

    parts = [row.total for row in products.select("features").mapInArrow(add, "total array<double>").collect()]
    size = int(len(parts[0]) ** 0.5) if parts else 0
    return np.sum(parts, axis=0).reshape(size, size) if parts else np.zeros((0, 0))


def user_factors(ratings: DataFrame, products: DataFrame, settings: AlsSettings = AlsSettings()) -> DataFrame:
    """Factors of each user in ``ratings`` (user_id, product_id, rating), as (id, features).

    ``products`` holds (id, features).  Users without a rated product there
    have none.  A user's ratings are solved together; they are at most as
    many as there are products.
    """
    gram = gram_matrix(products)
    known = products.select(F.col("id").alias("product_id"), "features")
    rated = ratings.join(known, "product_id").groupBy("user_id").agg(F.collect_list(F.struct("rating", "features")).alias("rated"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        penalty = settings.reg_param * np.eye(len(gram))
        for batch in batches:
            counts = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            factors = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(counts), -1).astype(np.float64)
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            found = []
            for start, end in zip([0, *ends[:-1]], ends):
                y, extra = factors[start:end], settings.alpha * counts[start:end]
                a = gram + (y.T * extra) @ y + (end - start) * penalty
                found.append(nonnegative_minimum(a, y.T @ (1 + extra)).astype(np.float32).tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float32()))], names=["id", "features"])

    flat = rated.select("user_id", F.col("rated.rating").alias("ratings"), F.flatten("rated.features").alias("features"))
    return flat.mapInArrow(solve, "id int, features array<float>")


def recommend_new_users(
    ratings: DataFrame, users: DataFrame, products: DataFrame, k: int = 10, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """The ``k`` best products for each user of ``ratings`` who has no factors in ``users``, best first.

    ``users`` and ``products`` are a model's factor tables (id, features);
    ``settings`` are those it was fitted with.  Products already seen may be
    listed.  Returns user_id and recommendations.
    """
    new = ratings.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return top_k(cut_lineage(user_factors(new, products, settings)), products, k)
