"""Jobs around saved models, on tables small enough to check by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.operators import factor_model, fold_in, scoring
from tastemap.plans import saved_models

FACTORS = "id long, features array<float>"


def solved(rated, width=2, reg=0.01):
    """The vector that minimises the squared error plus the penalty, from numbered ratings (rating, vector)."""
    v, r = np.array([x for _, x in rated], float), np.array([x for x, _ in rated])
    return np.linalg.solve(v.T @ v + reg * len(r) * np.eye(width), v.T @ r)


def test_member_vectors_solve_their_systems_over_batches(spark, monkeypatch):
    rng = np.random.default_rng(2)
    # One member has more ratings than an Arrow batch has rows, and products are summed a few at a time.
    members = ["hot"] * 500 + [f"m{i % 40}" for i in range(300)]
    rows = [(m, i, float(r), v.tolist()) for i, (m, r, v) in enumerate(zip(members, rng.random(800), rng.normal(size=(800, 2)).astype("f4")))]
    monkeypatch.setattr(fold_in, "PRODUCT_BYTES", 8 * 4 * 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        found = {r.uid: r.features for r in fold_in.member_vectors(spark.createDataFrame(rows, "uid string, item_id long, rating double, features array<float>")).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 41
    for name in found:
        assert found[name] == pytest.approx(solved([(r, v) for m, _, r, v in rows if m == name]))


def test_recommend_without_training(spark, scratch):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 2.0]), (4, [9.0, 9.0]), (5, [1.0, 1.0])], FACTORS)
    # Item 4 has no key, key d has no vector, and of the two items of key c the lower id counts.
    keys = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "c"), (6, "d"), (2**40, " ")], "id long, gid string")
    rated = spark.createDataFrame([("x", "a", 2.0), ("x", "b", 1.0), ("new", "c", 1.0), ("lost", "d", 1.0), (" ", "a", 1.0)], "uid string, gid string, rating double")
    job = saved_models.recommend_without_training_job(rated, items, keys, scratch, k=2)
    found = {(r.uid, r["rank"]): (r.gid, r.score) for r in job.result.collect()}
    x = solved([(2.0, [1, 0]), (1.0, [0, 1])])
    assert set(found) == {(m, r) for m in ("x", "new", " ") for r in (1, 2)}
    assert found["x", 1] == ("c", pytest.approx(2 * x.sum())) and found["x", 2] == ("a", pytest.approx(x[0]))
    alone = saved_models.recommend_without_training_job(rated.where("uid = 'x'"), items, keys, scratch, k=2).result.collect()
    assert {(r.uid, r["rank"]): (r.gid, r.score) for r in alone} == {k: v for k, v in found.items() if k[0] == "x"}


def test_evaluate_recommendations(spark, scratch):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0]), (4, [1.0, 0.0])], FACTORS)
    items = spark.createDataFrame([(i, [float(i), float(-i)]) for i in range(1, 7)], FACTORS)
    user_keys = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3"), (9, "u9")], "id long, uid string")
    item_keys = spark.createDataFrame([(i, f"g{i}") for i in range(1, 6)], "id long, gid string")
    bought = [("u1", "g5"), ("u1", "g5"), ("u1", "g1"), ("u1", "unknown"), ("u2", "g6"), ("u9", "g1"), ("u3", ""), (None, "g1"), ("nobody", "g2")]
    job = saved_models.evaluate_recommendations_job(
        users, items, user_keys, item_keys, spark.createDataFrame(bought, "uid string, gid string"), scratch, k=2
    )
    # u1 is offered items 6 (without a key) and 5; u2 items 1 and 2.
    assert sorted(tuple(r) for r in job.result.collect()) == [(1, "u1", 3, 1, 2, pytest.approx(1 / 3)), (2, "u2", 1, 0, None, 0.0)]
    assert tuple(job.tables["summary"].first()) == (2, 0.5, 0.25, pytest.approx(1 / 6))


def test_near_equal_scores_go_by_id(spark):
    best = spark.createDataFrame(
        [(1, 9, 1, 1.0 + 1e-12), (1, 3, 2, 1.0), (1, 2, 3, 0.9), (1, 1, 4, 0.9 - 1e-12), (2, 5, 1, 0.0), (2, 4, 2, -1.0)],
        "qid long, cid long, rank int, score double",
    )
    found = sorted((r.qid, r["rank"], r.cid) for r in scoring.settle_ties(best, 3).collect())
    assert found == [(1, 1, 3), (1, 2, 9), (1, 3, 1), (2, 1, 5), (2, 2, 4)]


def write_trainer_model(spark, folder, users, items):
    for side, rows in (("user", users), ("product", items)):
        spark.createDataFrame(rows, "id int, features array<double>").write.mode("overwrite").parquet(f"{folder}/data/{side}")


def test_import_keeps_every_vector_and_refuses_broken_models(spark, scratch):
    write_trainer_model(spark, f"{scratch}/theirs", [(1, [0.5, -1.0]), (7, [0.25, 3.0])], [(1, [1.0, 2.0])])
    expected = [("item", 1, [1.0, 2.0]), ("user", 1, [0.5, -1.0]), ("user", 7, [0.25, 3.0])]
    for _ in range(2):
        job = saved_models.import_model_job(spark, f"{scratch}/theirs", f"{scratch}/ours")
        assert sorted(tuple(r) for r in job.result.collect()) == expected
    for broken in ([(1, [1.0, 2.0]), (1, [1.0, 2.0])], [(1, None)], [(1, [1.0]), (2, [1.0, 2.0])]):
        write_trainer_model(spark, f"{scratch}/broken", [(1, [1.0, 2.0])], broken)
        with pytest.raises(ValueError, match="data/product"):
            saved_models.import_model_job(spark, f"{scratch}/broken", f"{scratch}/ours")
    stored = factor_model.factors_by_side(*factor_model.load_factors(spark, f"{scratch}/ours"))
    assert sorted(tuple(r) for r in stored.collect()) == expected


def test_coview_agreement(spark, scratch):
    # Two groups of products that are only seen together among themselves.
    groups = ["abcd", "wxyz"]
    rows = [(g, f"s{n}", "gop", "2026-04-02") for n in range(12) for g in groups[n % 2] for _ in range(3)]
    log = spark.createDataFrame(rows, "gid string, session_id string, page_type string, day string").withColumn("day", F.to_date("day"))
    found = saved_models.coview_agreement_job(log, scratch, "2026-04-01", "2026-04-30", k=4).result.collect()
    assert sorted(r.gid for r in found) == list("abcdwxyz")
    for r in found:
        group = next(g for g in groups if r.gid in g)
        assert r.n_neighbors == 3 and len(set(r.model_neighbors)) == 4
        assert r.n_shared == len((set(group) - {r.gid}) & set(r.model_neighbors))
        assert r.share == r.n_shared / 3


def test_decoding_keeps_rows_without_keys(spark):
    recs = spark.createDataFrame([(1, 5, 1, 0.5), (1, 6, 2, 0.4), (2, 5, 1, 0.1)], "user_id long, item_id long, rank int, score double")
    users = spark.createDataFrame([(1, "u "), (3, "other")], "id long, uid string")
    found = saved_models.decode_recommendations(recs, users, spark.createDataFrame([(5, "g")], "id long, gid string")).collect()
    assert sorted(found, key=lambda r: (r.user_id, r["rank"])) == [(1, "u ", 1, 5, "g", 0.5), (1, "u ", 2, 6, None, 0.4), (2, None, 1, 5, "g", 0.1)]
