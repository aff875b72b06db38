"""Choose the recommender's settings by how well its lists foresee later interactions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators import ratings as RT
from shopstream.operators import recommender as M
from shopstream.operators.approx_topk import approx_recommend_top_k
from shopstream.session import cut_lineage

#: Rank and confidence weight of each candidate.
CANDIDATES = ((16, 1), (16, 20), (32, 1), (32, 20))
#: Candidates fitted side by side, since the few tasks of one fit don't keep a cluster busy.
FITS_AT_ONCE = 2


def _scored(share: DataFrame, rank: int | None, alpha: int | None) -> DataFrame:
    setting = lambda value: F.lit(value).cast("int")
    return share.select(setting(rank).alias("rank"), setting(alpha).alias("alpha"), "pairs", "hits", "hit_share")


def compare_settings(
    clean: DataFrame, future: Column, candidates: Sequence[tuple[int, int]] = CANDIDATES, k: int = 10,
    settings: M.AlsSettings = M.AlsSettings(),
) -> DataFrame:
    """Fit each candidate on the past and count the later pairs of user and product that its lists contain.

    ``future`` tells which rows of ``clean`` are later; rows without a time,
    user or product are left out, and so are later users without a past.  One
    row per candidate, and one without rank and alpha that gives everyone the
    ``k`` products with most past rows.  The candidate with most hits is
    chosen; of equal ones, the one with the smaller rank, then alpha.
    """
    known = clean.where("event_ts is not null and user_id is not null and product_id is not null")
    past = cut_lineage(RT.training_ratings(known.where(~future)))
    later = known.where(future).select("user_id", "product_id").distinct()
    pairs = cut_lineage(later.join(past.select("user_id").distinct(), "user_id", "left_semi"))

    best = past.groupBy("product_id").agg(F.sum("rating").alias("rows")).orderBy(F.desc("rows"), "product_id").limit(k)
    listed = pairs.join(F.broadcast(best.select("product_id", F.lit(1).alias("hit"))), "product_id", "left")
    share = F.count("hit") / F.nullif(F.count("*"), F.lit(0))
    rows = [_scored(listed.agg(F.count("*").alias("pairs"), F.count("hit").alias("hits"), share.alias("hit_share")), None, None)]

    def fit_and_score(candidate: tuple[int, int]) -> DataFrame:
        rank, alpha = candidate
        model = M.fit_als(past, replace(settings, rank=rank, alpha=float(alpha)))
        return _scored(M.hit_share(pairs, approx_recommend_top_k(model, k)), rank, alpha)

    with ThreadPool(FITS_AT_ONCE) as pool:
        rows += pool.map(inheritable_thread_target(clean.sparkSession)(fit_and_score), candidates, chunksize=1)
    place = F.row_number().over(Window.orderBy(F.isnull("rank"), F.desc("hits"), "rank", "alpha"))  # over a handful of rows
    return reduce(DataFrame.union, rows).withColumn("chosen", F.col("rank").isNotNull() & (place == 1))
