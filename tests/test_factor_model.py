"""ALS invariants: shape, fit quality, normal equations, repeatability, storage round trip."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tastemap.operators import factor_model


@pytest.fixture(scope="module")
def fixture_ratings(spark):
    rng = np.random.default_rng(11)
    rows = [(u, i, float(rng.integers(1, 5))) for u in range(1, 41) for i in range(1, 31) if rng.random() < 0.4]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


@pytest.fixture(scope="module")
def fitted(fixture_ratings):
    return factor_model.train_als(fixture_ratings, num_user_blocks=2, num_item_blocks=2)


def test_every_rated_id_has_one_finite_vector(fixture_ratings, fitted):
    users, items = factor_model.model_factors(fitted)
    u = {r.id: r.features for r in users.collect()}
    i = {r.id: r.features for r in items.collect()}
    assert set(u) == {r.user_id for r in fixture_ratings.select("user_id").distinct().collect()}
    assert set(i) == {r.item_id for r in fixture_ratings.select("item_id").distinct().collect()}
    assert all(len(v) == 20 and np.isfinite(v).all() for v in list(u.values()) + list(i.values()))


def test_fit_and_normal_equations(fixture_ratings, fitted):
    users, items = factor_model.model_factors(fitted)
    u = {r.id: np.array(r.features, dtype=np.float64) for r in users.collect()}
    v = {r.id: np.array(r.features, dtype=np.float64) for r in items.collect()}
    data = fixture_ratings.toPandas()
    pred = np.array([u[a] @ v[b] for a, b in zip(data.user_id, data.item_id)])
    rmse = float(np.sqrt(np.mean((data.rating.to_numpy() - pred) ** 2)))
    assert rmse < 0.5 * float(data.rating.std())
    for uid, g in data.groupby("user_id"):
        vs = np.stack([v[i] for i in g.item_id])
        lhs = vs.T @ vs + factor_model.REG_PARAM * len(g) * np.eye(20)
        rhs = vs.T @ g.rating.to_numpy()
        residual = np.linalg.norm(lhs @ u[uid] - rhs) / np.linalg.norm(rhs)
        assert residual < 1e-3


def test_training_is_repeatable(fixture_ratings, fitted):
    again = factor_model.train_als(fixture_ratings, num_user_blocks=2, num_item_blocks=2)
    a = sorted((r.id, tuple(r.features)) for r in factor_model.model_factors(fitted)[0].collect())
    b = sorted((r.id, tuple(r.features)) for r in factor_model.model_factors(again)[0].collect())
    assert a == b


def test_save_and_load_keep_every_bit(spark, fitted, scratch):
    path = os.path.join(scratch, "model")
    factor_model.save_model(fitted, path)
    factor_model.save_model(fitted, path)
    users, items = factor_model.model_factors(fitted)
    lu, li = factor_model.load_factors(spark, path)
    for before, after in ((users, lu), (items, li)):
        assert sorted((r.id, tuple(r.features)) for r in before.collect()) == sorted((r.id, tuple(r.features)) for r in after.collect())


def test_more_ratings_do_not_mean_more_copies_of_each_vector():
    assert factor_model.default_blocks(500_000) == factor_model.default_blocks(35_000_000)
    assert factor_model.side_by_side_blocks(500_000) == factor_model.side_by_side_blocks(35_000_000) == (2, 1)


def test_blocks_stay_within_the_memory_of_a_task():
    for n in (45_000_000, 400_000_000, 3_000_000_000):
        assert n / factor_model.default_blocks(n) <= factor_model.MAX_RATINGS_PER_BLOCK
