"""Extended dictionaries, visit recommendations, explanations, earlier views and model checks on small tables."""

from __future__ import annotations

import pytest

from tastemap.operators import explanations, purchases, visits
from tastemap.operators.dictionary import extend_dictionary
from tastemap.operators.model_checks import validate_model
from tastemap.plans import serving
from tastemap.plans.schedule import PURCHASE_DAYS, VIEW_MONTH

from .conftest import duck, rows

FACTORS = "id long, features array<float>"


def test_extended_dictionaries_keep_old_ids_and_give_none_away_twice(spark):
    known = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, " ")], "id long, uid string")
    factors = spark.createDataFrame([(1, [1.0]), (9, [1.0])], FACTORS)
    rated = spark.createDataFrame([(k,) for k in ["a", "é", "z", "A", "a ", "z", " "]], "uid string")
    found = extend_dictionary(known, rated, "uid", factors)
    new = [(10, "A", True), (11, "a ", True), (12, "z", True), (13, "é", True)]
    assert sorted(tuple(r) for r in found.collect()) == [(1, "a", False), (2, "b", False), (3, "b", False), (4, " ", False), *new]
    assert extend_dictionary(found.select("id", "uid"), rated, "uid", factors).where("is_new").count() == 0
    first = extend_dictionary(known.limit(0), rated, "uid", factors.limit(0)).orderBy("id").collect()
    assert [(r.id, r.uid) for r in first] == list(enumerate([" ", "A", "a", "a ", "z", "é"], 1))


def test_visits_are_offered_what_goes_with_all_they_saw(spark):
    viewed = spark.createDataFrame([("s1", "a"), ("s1", "b"), ("s2", "b"), ("s2", "a"), ("s3", "c"), ("s4", "lonely")], "session_id string, gid string")
    pairs = {("a", "b"): 9, ("a", "c"): 3, ("b", "c"): 4, ("a", "d"): 7, ("c", "e"): 5}
    rated = spark.createDataFrame([(x, y, n) for (a, b), n in pairs.items() for x, y in ((a, b), (b, a))], "gid string, other_gid string, rating long")
    found = sorted(tuple(r) for r in visits.recommend_for_visits(viewed, rated, 2).collect())
    assert found == [("s1", 1, "c", 7), ("s1", 2, "d", 7), ("s2", 1, "c", 7), ("s2", 2, "d", 7), ("s3", 1, "e", 5), ("s3", 2, "b", 4)]


def test_candidates_of_visits_are_not_shuffled_or_kept_as_rows(spark):
    """200 visits with 147 candidates each: only the best of them leave a task."""
    rated = spark.range(150 * 150).selectExpr("printf('%03d', id div 150) AS gid", "printf('%03d', id % 150) AS other_gid", "3 + id % 7 AS rating").where("gid <> other_gid")
    viewed = spark.range(600).selectExpr("concat('s', id div 3) AS session_id", "printf('%03d', (id * 7) % 150) AS gid")
    found = visits.recommend_for_visits(viewed, rated, 4)
    blocks = visits.recommend_for_visits(viewed, rated, 4, viewed_per_block=100, pairs_per_block=5000)
    assert "HashAggregate" not in found._jdf.queryExecution().executedPlan().toString().split("FlatMapCoGroupsInPandas")[0]
    ratings, seen, scores = {}, {}, {}
    for r in rated.collect():
        ratings.setdefault(r.gid, []).append((r.other_gid, r.rating))
    for r in viewed.collect():
        seen.setdefault(r.session_id, set()).add(r.gid)
    for session, gids in seen.items():
        for other, n in (pair for gid in gids for pair in ratings[gid] if pair[0] not in gids):
            scores.setdefault(session, {}).setdefault(other, []).append(n)
    expected = [
        (session, rank, gid, -score) for session, own in scores.items()
        for rank, (score, gid) in enumerate(sorted((-sum(n), gid) for gid, n in own.items())[:4], 1)
    ]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, blocks.collect())) == sorted(expected)


def test_explanations_name_the_most_similar_rated_item(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [2.0, 0.1]), (4, [0.0, 0.0]), (5, [-1.0, 0.0])], FACTORS)
    offered = spark.createDataFrame([(7, 1, 3), (7, 2, 1), (8, 1, 4), (9, 1, 1), (6, 1, 1)], "user_id long, rank int, item_id long")
    rated = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (8, 1), (8, 5), (9, 1), (9, 77)], "user_id long, item_id long")
    found = {(r.user_id, r["rank"]): (r.item_id, r.because_item_id, r.similarity) for r in explanations.explain_recommendations(offered, rated, items).collect()}
    assert found[7, 1] == (3, 1, pytest.approx(2 / 4.01**0.5)) and found[7, 2] == (1, 2, 1.0)
    assert found[8, 1] == (4, 1, 0.0) and found[9, 1] == (1, None, None) and found[6, 1] == (1, None, None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_jobs_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    cases = [
        (serving.orders_with_earlier_views, purchases.ORDERS_WITH_VIEWS_SQL),
        (serving.visit_recommendations, visits.visit_recommendations_sql(VIEW_MONTH, PURCHASE_DAYS)),
    ]
    for job, sql in cases:
        found, expected = job(spark, tables).toPandas(), duck(tables).sql(sql).df()
        assert len(found) and list(found.columns) == list(expected.columns)
        assert rows(found) == rows(expected)


def test_model_checks_count_what_is_broken_or_missing(spark):
    users = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, [1.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0])], FACTORS)
    items = spark.createDataFrame([], FACTORS)
    user_keys = spark.createDataFrame([(1, "a"), (2, "b"), (8, "b"), (9, "c")], "id long, uid string")
    item_keys = spark.createDataFrame([], "id long, gid string")
    rated = spark.createDataFrame([(1, 5), (1, 5), (7, 6)], "user_id long, item_id long")
    found = {r.side: tuple(r)[1:] for r in validate_model(users, items, user_keys, item_keys, rated, rank=2).collect()}
    assert found == {"user": (5, 3, 1, 3, 4, 2, 2, 1), "item": (0, 0, 0, 0, 0, 0, 0, 2)}
