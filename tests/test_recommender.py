"""Ratings, split and ALS: planted preferences, brute-force scores and error paths."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.operators import approx_topk as A
from shopstream.operators import ratings as RT
from shopstream.operators import recommender as M
from shopstream.plans import recommend as P
from tests.conftest import sf_dir
from tests.sql_check import assert_same


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (P.interaction_counts, P.INTERACTION_COUNTS_SQL),
        (P.rating_projection, P.RATING_PROJECTION_SQL),
        (P.drop_incomplete_ratings, P.DROP_INCOMPLETE_RATINGS_SQL),
        (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    ],
    ids=["interaction_counts", "rating_projection", "drop_incomplete_ratings", "train_test_split"],
)
def test_ratings_match_sql(spark, sf, query, sql):
    assert_same(query(spark, sf_dir(sf)), sql, sf_dir(sf))


def test_rating_projection_fails_on_wide_ids(spark):
    counts = spark.createDataFrame([(1, 10, 3), (4294967297, 11, 1)], "user_id long, product_id long, events long")
    with pytest.raises(Exception, match="32-bit"):
        RT.rating_projection(counts).collect()


def test_rating_projection_keeps_nulls(spark):
    counts = spark.createDataFrame([(None, 10, 3), (7, None, 1)], "user_id long, product_id long, events long")
    rows = RT.rating_projection(counts).collect()
    assert sorted(((r.user_id, r.product_id, r.rating) for r in rows), key=str) == sorted(
        [(None, 10, 3.0), (7, None, 1.0)], key=str
    )


def test_split_is_stable_under_repartitioning(spark):
    ratings = P.training_ratings(spark, sf_dir("sf0.01"))
    a = RT.train_test_split(ratings).where("is_test").select("user_id", "product_id")
    b = RT.train_test_split(ratings.repartition(7)).where("is_test").select("user_id", "product_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = ratings.count()
    share = a.count() / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n)


def planted(spark):
    """80 users and 40 products in four groups; one held-out pair per user."""
    rows = []
    for u in range(80):
        for p in range(40):
            if u % 4 == p % 4:
                rows.append((u, p, float(1 + (u + p) % 3), (u // 4) % 10 == p // 4))
    return spark.createDataFrame(rows, "user_id int, product_id int, rating double, is_test boolean")


@pytest.fixture(scope="module")
def planted_fit(spark):
    data = planted(spark)
    train = data.where(~F.col("is_test")).drop("is_test")
    model = M.fit_als(train, M.AlsSettings(rank=8, blocks=4))
    return data, model


def factor_arrays(model):
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    return users, items


def test_planted_groups_are_recovered(planted_fit):
    data, model = planted_fit
    recs = {r.user_id: [i.product_id for i in r.recommendations] for r in M.recommend_top_k(model, 40).collect()}
    held = {r.user_id: r.product_id for r in data.where("is_test").collect()}
    seen = {}
    for r in data.where("not is_test").collect():
        seen.setdefault(r.user_id, set()).add(r.product_id)
    in_group = np.mean([all(p % 4 == u % 4 for p in recs[u][:9]) for u in recs])
    best_unseen = np.mean([[p for p in recs[u] if p not in seen[u]][0] == held[u] for u in recs])
    assert in_group >= 0.95 and best_unseen >= 0.95


def test_factors_are_non_negative_with_rank_entries(planted_fit):
    _, model = planted_fit
    rows = M.factors(model).collect()
    assert {r.side for r in rows} == {"user", "product"}
    assert all(len(r.features) == 8 and min(r.features) >= 0 for r in rows)


def test_predictions_are_factor_dot_products(spark, planted_fit):
    data, model = planted_fit
    users, items = factor_arrays(model)
    unknown = spark.createDataFrame([(999, 1, 1.0), (1, 999, 1.0)], "user_id int, product_id int, rating double")
    scored = M.predict(model, data.where("is_test").drop("is_test").unionByName(unknown)).collect()
    assert len(scored) == 80
    for r in scored:
        assert r.prediction == pytest.approx(users[r.user_id] @ items[r.product_id], rel=1e-5, abs=1e-6)


def test_top_k_matches_brute_force(planted_fit):
    _, model = planted_fit
    users, items = factor_arrays(model)
    ids = sorted(items)
    mat = np.stack([items[i] for i in ids])
    for r in M.recommend_top_k(model, 10).collect():
        scores = mat @ users[r.user_id]
        got = [i.rating for i in r.recommendations]
        assert got == sorted(got, reverse=True)
        assert np.allclose(got, np.sort(scores)[::-1][:10], rtol=1e-5, atol=1e-6)


def test_top_k_joins_no_users_with_all_products(planted_fit):
    _, model = planted_fit
    plan = M.recommend_top_k(model, 10)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_k_above_catalogue_returns_whole_catalogue(planted_fit):
    _, model = planted_fit
    assert all(len(r.recommendations) == 40 for r in M.recommend_top_k(model, 100).collect())


def test_pruned_top_k_equals_exact(planted_fit):
    _, model = planted_fit
    exact = {r.user_id: [i.rating for i in r.recommendations] for r in M.recommend_top_k(model, 10).collect()}
    pruned = {r.user_id: [i.rating for i in r.recommendations] for r in A.approx_recommend_top_k(model, 10).collect()}
    assert exact.keys() == pruned.keys()
    for u in exact:
        assert np.allclose(pruned[u], exact[u], rtol=1e-5, atol=1e-6)


def test_rmse_matches_numpy_and_empty_input(spark):
    preds = spark.createDataFrame([(1, 1, 3.0, 0.5), (1, 2, 1.0, 1.25)], "user_id int, product_id int, rating double, prediction float")
    row = M.rmse(preds).first()
    assert row.n == 2 and row.rmse == pytest.approx(math.sqrt(((3 - 0.5) ** 2 + (1 - 1.25) ** 2) / 2))
    empty = M.rmse(preds.where("false")).first()
    assert empty.n == 0 and empty.rmse is None


def implicit_objective(model, rows, alpha=20.0, reg=0.1):
    """Confidence-weighted squared error over all pairs plus the scaled L2 penalty."""
    users = sorted({r.user_id for r in rows})
    items = sorted({r.product_id for r in rows})
    ui, ii = {u: i for i, u in enumerate(users)}, {p: i for i, p in enumerate(items)}
    counts = np.zeros((len(users), len(items)))
    for r in rows:
        counts[ui[r.user_id], ii[r.product_id]] = r.rating
    uf, pf = factor_arrays(model)
    x = np.stack([uf[u] for u in users])
    y = np.stack([pf[p] for p in items])
    seen = counts > 0
    err = (1 + alpha * counts) * (seen - x @ y.T) ** 2
    penalty = reg * ((seen.sum(1) * (x**2).sum(1)).sum() + (seen.sum(0) * (y**2).sum(1)).sum())
    return err.sum() + penalty


def test_objective_is_stable_across_seeds_and_falls_with_rounds(spark):
    split = P.train_test_split(spark, sf_dir("sf0.001"))
    train = split.where(~F.col("is_test")).drop("is_test")
    rows = train.collect()
    base = implicit_objective(M.fit_als(train), rows)
    other = implicit_objective(M.fit_als(train, M.AlsSettings(seed=7)), rows)
    longer = implicit_objective(M.fit_als(train, M.AlsSettings(max_iter=12)), rows)
    assert abs(base - other) <= 0.05 * base
    assert longer < base


def test_user_subset_equals_full_top_k_for_those_users(spark, planted_fit):
    _, model = planted_fit
    full = {r.user_id: [(i.product_id, i.rating) for i in r.recommendations] for r in M.recommend_top_k(model, 10).collect()}
    # Made-up page picks: two known users, a repeat and an unknown id.
    picks = spark.createDataFrame([(3,), (41,), (3,), (999,)], "user_id int")
    sub = {r.user_id: [(i.product_id, i.rating) for i in r.recommendations]
           for r in M.recommend_for_users(model, picks.distinct(), 10).collect()}
    assert set(sub) == {3, 41}
    for u in sub:
        assert [p for p, _ in sub[u]] == [p for p, _ in full[u]] or np.allclose(
            [s for _, s in sub[u]], [s for _, s in full[u]], rtol=1e-5
        )


def test_picked_users_reads_only_digit_picks(spark):
    # Made-up page lookups with dirt in the picked ids.
    lookups = spark.createDataFrame(
        [(1, "510000123", None), (2, " 7", None), (3, "007", "x"), (4, None, "5"), (5, "99999999999", None), (6, "510000123", "")],
        "lookup_id long, selected_user string, typed_user string",
    )
    assert sorted(r.user_id for r in P.picked_users(lookups).collect()) == [7, 510000123]


def _nnls(a, b, x0, iters=150):
    # min 0.5 x'Ax - b'x subject to x >= 0, by accelerated projected gradient.
    step = 1.0 / np.linalg.eigvalsh(a)[-1]
    x = np.maximum(x0, 0)
    y, t = x.copy(), 1.0
    for _ in range(iters):
        nxt = np.maximum(y - step * (a @ y - b), 0)
        t_next = (1 + math.sqrt(1 + 4 * t * t)) / 2
        y = nxt + (t - 1) / t_next * (nxt - x)
        x, t = nxt, t_next
    return x


def numpy_implicit_als(counts, rank=32, alpha=20.0, reg=0.1, rounds=6, seed=0):
    """Non-negative implicit ALS in NumPy, started like MLlib: unit-norm Gaussian rows, products first."""
    rng = np.random.default_rng(seed)

    def start(n):
        v = rng.normal(size=(n, rank))
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    x, y = start(counts.shape[0]), start(counts.shape[1])

    def half(solve, fixed, r):
        gram = fixed.T @ fixed
        for row in range(solve.shape[0]):
            seen = r[row] > 0
            f, c = fixed[seen], 1 + alpha * r[row, seen]
            a = gram + (f.T * (c - 1)) @ f + reg * seen.sum() * np.eye(rank)
            solve[row] = _nnls(a, (f.T * c).sum(axis=1), solve[row])

    for _ in range(rounds):
        half(y, x, counts.T)
        half(x, y, counts)
    return x, y


def test_objective_within_five_percent_of_numpy_reference(spark):
    split = P.train_test_split(spark, sf_dir("sf0.001"))
    train = split.where(~F.col("is_test")).drop("is_test")
    rows = train.collect()
    users = sorted({r.user_id for r in rows})
    items = sorted({r.product_id for r in rows})
    ui, ii = {u: i for i, u in enumerate(users)}, {p: i for i, p in enumerate(items)}
    counts = np.zeros((len(users), len(items)))
    for r in rows:
        counts[ui[r.user_id], ii[r.product_id]] = r.rating
    x, y = numpy_implicit_als(counts)
    seen = counts > 0
    reference = ((1 + 20.0 * counts) * (seen - x @ y.T) ** 2).sum() + 0.1 * (
        (seen.sum(1) * (x**2).sum(1)).sum() + (seen.sum(0) * (y**2).sum(1)).sum()
    )
    ours = implicit_objective(M.fit_als(train), rows)
    assert abs(ours - reference) <= 0.05 * reference


def test_rmse_equals_regression_evaluator(spark, planted_fit):
    from pyspark.ml.evaluation import RegressionEvaluator

    data, model = planted_fit
    preds = M.predict(model, data.where("is_test").drop("is_test"))
    ours = M.rmse(preds).first()
    theirs = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(preds)
    assert ours.n == 80 and ours.rmse == pytest.approx(theirs, rel=1e-9)


def test_chunked_top_k_is_exact_and_stops_early_on_a_larger_catalogue(spark):
    # Made-up non-negative factors: 8,000 products, a few of them far stronger than the rest.
    rng = np.random.default_rng(3)
    items = rng.gamma(0.5, 1.0, size=(8000, 16)) * (1 + 20 * (rng.random((8000, 1)) < 0.01))
    users = rng.gamma(0.5, 1.0, size=(600, 16))
    tables = [
        spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(f)], "id int, features array<float>")
        for f in (users, items)
    ]
    got = A.chunked_top_k(*tables, k=10).collect()
    scores = users.astype(np.float32) @ items.astype(np.float32).T
    assert len(got) == 600 and min(r.scored for r in got) < 8000
    for r in got:
        assert np.allclose([i.rating for i in r.recommendations], np.sort(scores[r.user_id])[::-1][:10], rtol=1e-5)
        assert len({i.product_id for i in r.recommendations}) == 10


def test_work_on_a_large_catalogue_is_told_without_collecting_it(planted_fit, monkeypatch):
    _, model = planted_fit
    monkeypatch.setattr(A, "BROADCAST_PRODUCTS", 1)
    monkeypatch.setattr(A, "chunked_top_k", lambda *args: pytest.fail("collects all factors"))
    row = A.scoring_work(model).first()
    assert (row.users, row.products) == (model.userFactors.count(), model.itemFactors.count())
    assert (row.users_done_early, row.scored_share) == (0, 1.0)


def test_model_does_not_depend_on_the_partitions_it_is_fitted_from(spark):
    # Made-up ratings, dealt to few and to many partitions as clusters of different size would.
    rows = [(u, p, float(1 + (u * p) % 3)) for u in range(40) for p in range(30) if (u + p) % 4 == 0]
    train = spark.createDataFrame(rows, "user_id int, product_id int, rating double")
    fits = [M.fit_als(train.repartition(n), M.AlsSettings(rank=4)) for n in (1, 7)]
    one, two = ({(r.side, r.id): r.features for r in M.factors(f).collect()} for f in fits)
    assert one.keys() == two.keys()
    assert all(np.allclose(one[key], two[key], atol=1e-3) for key in one)


def test_hit_share_counts_listed_pairs(spark):
    # Made-up lists and held-out pairs.
    lists = spark.createDataFrame([(1, [(5, 0.9), (6, 0.8)]), (2, [(5, 0.7)])], "user_id int, recommendations array<struct<product_id:int,rating:float>>")
    pairs = spark.createDataFrame([(1, 6), (1, 7), (2, 5), (3, 5)], "user_id int, product_id int")
    assert tuple(M.hit_share(pairs, lists).first()) == (4, 2, 0.5)
    assert tuple(M.hit_share(pairs.where("false"), lists).first()) == (0, 0, None)
