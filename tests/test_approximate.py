"""Approximate top-k against brute force: recall, row counts, exact scores."""

from __future__ import annotations

import numpy as np
import pytest

from tastemap.operators import approximate, scoring

SCHEMA = "id long, features array<float>"


@pytest.fixture(scope="module")
def factors(spark):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 8))
    items = [(i, (centers[i % 12] + 0.3 * rng.normal(size=8)).tolist()) for i in range(600)]
    items.append((600, [0.0] * 8))
    users = [(u, rng.normal(size=8).tolist()) for u in range(150)]
    return spark.createDataFrame(users, SCHEMA), spark.createDataFrame(items, SCHEMA)


def _recall(approx, exact, key, score):
    tenth = exact[exact["rank"] == 10].set_index(key)[score]
    approx = approx.assign(th=approx[key].map(tenth))
    ok = approx[score] >= approx["th"] - 1e-9 * np.maximum(1.0, approx["th"].abs())
    return ok.groupby(approx[key]).sum().reindex(tenth.index, fill_value=0).mean() / 10


def test_approximate_recommendations_recall(factors):
    users, items = factors
    approx = approximate.approximate_recommend_for_users(users, items, 10, candidate_block_rows=64).toPandas()
    exact = scoring.recommend_for_users(users, items, 10).toPandas()
    assert _recall(approx, exact, "user_id", "score") >= 0.9
    assert approx.groupby("user_id").size().min() >= 5
    assert approx["user_id"].nunique() == 150
    u = {r.id: np.array(r.features, dtype=np.float64) for r in users.collect()}
    v = {r.id: np.array(r.features, dtype=np.float64) for r in items.collect()}
    for r in approx.head(50).itertuples():
        assert r.score == pytest.approx(u[r.user_id] @ v[r.item_id], rel=1e-12, abs=1e-12)


def test_approximate_neighbours_recall(factors):
    _, items = factors
    approx = approximate.approximate_similar_items(items, 10).toPandas()
    exact = scoring.similar_items(items, 10).toPandas()
    assert _recall(approx, exact, "item_id", "similarity") >= 0.9
    assert approx.groupby("item_id").size().min() >= 5
    ranks = approx.sort_values(["item_id", "rank"]).groupby("item_id")["similarity"].apply(lambda s: s.is_monotonic_decreasing)
    assert ranks.all()


def test_effort_counts_the_candidates_of_all_probed_clusters(factors):
    users, items = factors
    every = approximate.probe_statistics(users, items, 10, n_clusters=20, n_probe=20).toPandas()
    assert len(every) == 150 and (every["n_scored"] == 601).all() and (every["n_probes"] == 20).all()
    few = approximate.probe_statistics(users, items, 10, n_clusters=20, n_probe=3).toPandas()
    assert (few["n_probes"] >= 3).all() and few["n_scored"].between(10, 600).all()
    assert few["scored_share"].to_numpy() == pytest.approx(few["n_scored"].to_numpy() / 601)


def test_search_widens_until_small_clusters_hold_enough(factors):
    users, items = factors
    effort = approximate.probe_statistics(users, items, 10, n_clusters=300, n_probe=1).toPandas()
    assert (effort["n_scored"] >= 10).all() and effort["n_probes"].max() > 1
    found = approximate.approximate_recommend_for_users(users, items, 10, n_clusters=300, n_probe=1).toPandas()
    assert (found.groupby("user_id").size() == 10).all()


def test_effort_of_a_single_candidate(factors):
    users, items = factors
    effort = approximate.probe_statistics(users, items.where("id = 3"), 10).toPandas()
    assert len(effort) == 150 and (effort["n_scored"] == 1).all()


def test_sharded_search_finds_the_same(factors):
    users, items = factors
    whole = approximate.approximate_recommend_for_users(users, items, 10).toPandas()
    shards = approximate.approximate_recommend_for_users(users, items, 10, broadcast_limit_bytes=20_000).toPandas()
    order = ["user_id", "rank"]
    whole, shards = whole.sort_values(order).reset_index(drop=True), shards.sort_values(order).reset_index(drop=True)
    assert whole[["user_id", "item_id", "rank"]].equals(shards[["user_id", "item_id", "rank"]])
    assert shards["score"].to_numpy() == pytest.approx(whole["score"].to_numpy(), rel=1e-12)


def test_search_shuffles_each_query_once_and_nothing_else(factors):
    users, items = factors
    plan = approximate.approximate_recommend_for_users(users, items, 10)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan and "CoGroup" not in plan
