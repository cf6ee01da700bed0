"""Exact top-k scoring: hand cases for the tie and zero-vector rules, and brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tastemap.operators import scoring

USERS = [(1, [1.0, 0.0]), (2, [0.0, -1.0])]
ITEMS = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 4.0]), (4, [0.0, 1.0]), (5, [0.0, 0.0])]
SCHEMA = "id long, features array<float>"


def _top(df, key, cand, score, n=3):
    out: dict[int, list] = {}
    for r in df.orderBy(key, "rank").collect():
        out.setdefault(r[key], []).append((r[cand], round(r[score], 9)))
    return {k: v[:n] for k, v in out.items()}


def test_recommendations_reward_length_and_break_ties_by_id(spark):
    recs = scoring.recommend_for_users(spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(ITEMS, SCHEMA), 10)
    sharded = scoring.top_k(spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(ITEMS, SCHEMA), 10, broadcast_limit_bytes=60)
    assert sorted(tuple(r) for r in sharded.collect()) == sorted(tuple(r) for r in recs.collect())
    assert recs.count() == 10
    top = _top(recs, "user_id", "item_id", "score")
    assert top[1] == [(3, 3.0), (2, 2.0), (1, 1.0)]
    assert top[2] == [(1, 0.0), (2, 0.0), (5, 0.0)]


def test_similar_items_keep_self_eligible(spark):
    near = scoring.similar_items(spark.createDataFrame(ITEMS, SCHEMA), 10)
    assert near.count() == 25
    top = _top(near, "item_id", "neighbor_id", "similarity")
    assert top[2] == [(1, 1.0), (2, 1.0), (3, 0.6)]
    assert top[3] == [(3, 1.0), (4, 0.8), (1, 0.6)]
    assert top[5] == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_similar_items_without_self_drop_by_id(spark):
    near = scoring.similar_items(spark.createDataFrame(ITEMS, SCHEMA), 10, include_self=False)
    assert near.count() == 20
    assert near.where("item_id = neighbor_id").count() == 0
    assert _top(near, "item_id", "neighbor_id", "similarity")[2] == [(1, 1.0), (3, 0.6), (4, 0.0)]


@pytest.mark.parametrize("limit", [scoring.BROADCAST_LIMIT_BYTES, 100, 50])
def test_exclusions_remove_rated_items(spark, limit):
    # Repeated and unknown pairs are part of the made-up rated table on purpose.
    rated = spark.createDataFrame([(1, 3), (1, 2), (1, 2), (2, 1), (7, 1), (1, 42)], "user_id long, item_id long")
    exclusions = rated.selectExpr("user_id AS qid", "item_id AS cid")
    recs = scoring.top_k(
        spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(ITEMS, SCHEMA), 10, exclusions=exclusions,
        candidate_block_rows=2, broadcast_limit_bytes=limit,
    ).selectExpr("qid AS user_id", "cid AS item_id", "rank", "score")
    top = _top(recs, "user_id", "item_id", "score", 5)
    assert [i for i, _ in top[1]] == [1, 4, 5]
    assert [i for i, _ in top[2]] == [2, 5, 4, 3]


def _scores(users, items, cosine=False):
    u = np.array([v for _, v in users], dtype=np.float64)
    c = np.array([v for _, v in items], dtype=np.float64)
    if cosine:
        u = u / np.where(np.linalg.norm(u, axis=1) == 0, 1, np.linalg.norm(u, axis=1))[:, None]
        c = c / np.where(np.linalg.norm(c, axis=1) == 0, 1, np.linalg.norm(c, axis=1))[:, None]
    s = u @ c.T
    return {qid: {cid: s[i, j] for j, (cid, _) in enumerate(items)} for i, (qid, _) in enumerate(users)}


def _assert_top_k(got, users, items, k, cosine=False, exclude_self=False):
    """Each list holds k candidates whose true scores are the k best, in order; ties within 1e-9 may swap."""
    truth = _scores(users, items, cosine)
    lists = {qid: g.sort_values("rank") for qid, g in got.groupby("qid")}
    assert set(lists) == set(truth)
    for qid, g in lists.items():
        eligible = {c: v for c, v in truth[qid].items() if not (exclude_self and c == qid)}
        best = sorted(eligible.values(), reverse=True)[:k]
        assert len(g) == len(best)
        assert np.allclose([eligible[c] for c in g["cid"]], best, rtol=0, atol=1e-9)
        assert np.allclose(g["score"].to_numpy(), best, rtol=0, atol=1e-9)


@pytest.mark.parametrize("limit", [scoring.BROADCAST_LIMIT_BYTES, 700])
@pytest.mark.parametrize("blocks", [(1024, 4096), (7, 5), (3, 1)])
def test_top_k_does_not_depend_on_block_size(spark, blocks, limit):
    rng = np.random.default_rng(3)
    # Small integers make many exact ties, so the tie-break is exercised.
    users = [(int(i), rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(40)]
    items = [(int(i), rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(100, 160)]
    items.append((999, [0.0, 0.0, 0.0, 0.0]))
    q, c = spark.createDataFrame(users, SCHEMA), spark.createDataFrame(items, SCHEMA)
    got = scoring.top_k(q, c, 6, query_block_rows=blocks[0], candidate_block_rows=blocks[1], broadcast_limit_bytes=limit)
    got = got.toPandas()
    _assert_top_k(got, users, items, 6)
    # Integer dot products are exact, so ties must break by candidate id.
    for qid, g in got.groupby("qid"):
        g = g.sort_values("rank")
        assert list(zip(-g["score"], g["cid"])) == sorted(zip(-g["score"], g["cid"]))
    sims = scoring.top_k(
        c, c, 4, cosine=True, exclude_self=True, query_block_rows=blocks[0], candidate_block_rows=blocks[1], broadcast_limit_bytes=limit
    ).toPandas()
    _assert_top_k(sims, items, items, 4, cosine=True, exclude_self=True)


def test_full_score_matrix_has_every_pair(spark):
    scores = scoring.score_user_items(spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(ITEMS, SCHEMA))
    got = {(r.user_id, r.item_id): r.score for r in scores.collect()}
    for limit in (0, 60):
        other = scoring.all_scores(spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(ITEMS, SCHEMA), broadcast_limit_bytes=limit)
        assert {(r.qid, r.cid): r.score for r in other.collect()} == got
    assert len(got) == 10 and got[(1, 3)] == 3.0 and got[(2, 3)] == -4.0
    pairs = scoring.score_item_pairs(spark.createDataFrame(ITEMS, SCHEMA))
    sims = {(r.item_id, r.neighbor_id): r.similarity for r in pairs.collect()}
    assert len(sims) == 25 and sims[(5, 5)] == 0.0 and sims[(1, 2)] == pytest.approx(1.0)


def test_predictions_are_null_without_a_vector(spark):
    ratings = spark.createDataFrame([(1, 3, 2.0), (7, 3, 1.0)], "user_id long, item_id long, rating double")
    pred = scoring.predict_ratings(ratings, spark.createDataFrame(USERS, SCHEMA), spark.createDataFrame(ITEMS, SCHEMA))
    got = {r.user_id: r.prediction for r in pred.collect()}
    assert got == {1: 3.0, 7: None}
    err = scoring.training_rmse(pred).first()
    assert (err.n, err.n_unscored, err.rmse) == (1, 1, 1.0)


def test_large_candidate_sides_keep_one_broadcast_alive(spark, monkeypatch):
    rng = np.random.default_rng(9)
    users = spark.createDataFrame([(u, rng.normal(size=64).tolist()) for u in range(30)], SCHEMA)
    items = spark.createDataFrame([(i, rng.normal(size=64).tolist()) for i in range(100, 140)], SCHEMA)
    exact = sorted(tuple(r)[:3] for r in scoring.top_k(users, items, 3).collect())
    alive, seen, make = [], [], scoring._broadcast_candidates

    def counted(*args):
        shared = make(*args)
        destroy = shared.destroy
        shared.destroy = lambda: (alive.remove(1), destroy())
        alive.append(1)
        seen.append((len(alive), shared.value[1].nbytes))
        return shared

    monkeypatch.setattr(scoring, "_broadcast_candidates", counted)
    assert sorted(tuple(r)[:3] for r in scoring.top_k(users, items, 3, broadcast_limit_bytes=7000).collect()) == exact
    assert len(seen) > 2 and not alive
    assert all(n == 1 and size <= 7000 for n, size in seen)


def test_rows_of_one_candidate_id_beyond_the_limit_are_refused(spark):
    items = spark.createDataFrame([(1, [1.0, 2.0])] * 9, SCHEMA)
    with pytest.raises(ValueError):
        scoring.top_k(spark.createDataFrame(USERS, SCHEMA), items, 3, broadcast_limit_bytes=50)
