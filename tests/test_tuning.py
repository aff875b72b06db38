"""Hits of each candidate against lists of a model fitted anew, and of the bestsellers against a count."""

from collections import Counter
from threading import Barrier

from pyspark.sql import functions as F

from shopstream.operators import ratings as RT
from shopstream.operators import recommender as M
from shopstream.operators.tuning import compare_settings
from shopstream.plans.events import clean_raw_events
from tests.conftest import sf_dir


def test_hits_of_candidates_and_bestsellers(spark):
    clean = clean_raw_events(spark, sf_dir("sf0.001")).where("event_ts is not null and user_id is not null and product_id is not null")
    future = F.col("event_ts") >= "2026-04-20"
    settings = M.AlsSettings(max_iter=2)
    found = {(r.rank, r.alpha): r for r in compare_settings(clean, future, [(4, 1), (4, 20)], 5, settings).collect()}
    past = [(r.user_id, r.product_id) for r in clean.where(~future).collect()]
    users, times = {user for user, _ in past}, Counter(product for _, product in past)
    pairs = {(r.user_id, r.product_id) for r in clean.where(future).collect() if r.user_id in users}
    top = sorted(times, key=lambda product: (-times[product], product))[:5]
    assert set(found) == {(None, None), (4, 1), (4, 20)} and {r.pairs for r in found.values()} == {len(pairs)}
    assert found[None, None].hits == sum(product in top for _, product in pairs)
    model = M.fit_als(RT.training_ratings(clean.where(~future)), M.AlsSettings(rank=4, alpha=1.0, max_iter=2))
    lists = {r.user_id: {i.product_id for i in r.recommendations} for r in M.recommend_top_k(model, 5).collect()}
    assert abs(found[4, 1].hits - sum(product in lists[user] for user, product in pairs)) <= 2  # near-ties may swap
    chosen = [r for r in found.values() if r.chosen]
    assert len(chosen) == 1 and chosen[0].rank and chosen[0].hits == max(r.hits for r in found.values() if r.rank)


def test_candidates_are_fitted_side_by_side(spark, monkeypatch):
    """Each fit waits until another one begins, which never happens if they run one after the other."""
    both, fit = Barrier(2, timeout=60), M.fit_als

    def fit_together(*args):
        both.wait()
        return fit(*args)

    monkeypatch.setattr(M, "fit_als", fit_together)
    rows = [(day, user, product) for day in (1, 2) for user in range(4) for product in range(user + 1)]
    clean = spark.createDataFrame(rows, "event_ts int, user_id long, product_id long")
    found = compare_settings(clean, F.col("event_ts") == 2, [(2, 1), (2, 20)], 4, M.AlsSettings(max_iter=1)).collect()
    assert len(found) == 3
    assert {(r.rank, r.alpha, r.pairs, r.hits) for r in found} == {(None, None, 10, 10), (2, 1, 10, 10), (2, 20, 10, 10)}
