"""Co-view counting, banding, pairing and support on a hand-sized page log."""

from __future__ import annotations

from pyspark.sql import functions as F

from tastemap.operators import coview

# Events per (session, product); every event is an anonymous click on a product page.
COUNTS = {
    "s1": {"a": 3, "b": 3, "c": 3},
    "s2": {"a": 50, "b": 3, "c": 3},
    "s3": {"a": 3, "b": 4, "c": 2},
    "s4": {"a": 51, "b": 3},
    "s5": {"a": 1, "b": 1, "c": 1},
    "": {"a": 3, "b": 3},
    None: {"a": 3, "b": 3},
}


def _log(spark):
    rows = []
    for session, per_item in COUNTS.items():
        for gid, n in per_item.items():
            rows += [(None, gid, session, "click", "gop")] * n
    rows.append((None, "a", "s1", "click", "home"))
    return spark.createDataFrame(rows, "uid string, gid string, session_id string, action string, page_type string")


def test_band_bounds_one_product_in_one_session(spark):
    banded = coview.filter_view_band(coview.session_item_counts(_log(spark)))
    got = {(r.session_id, r.gid) for r in banded.collect()}
    assert len(got) == 9
    assert ("s2", "a") in got and ("s4", "a") not in got and ("s3", "c") not in got


def test_pairs_and_ratings(spark):
    pairs = coview.coview_pairs(coview.filter_view_band(coview.session_item_counts(_log(spark))))
    assert pairs.count() == 14
    assert pairs.where(F.col("gid") == F.col("other_gid")).count() == 0
    got = {(r.gid, r.other_gid, r.rating) for r in coview.filter_min_support(coview.coview_support(pairs)).collect()}
    assert got == {("a", "b", 3), ("b", "a", 3)}


def test_window_distinct_sessions_agrees_with_support(spark):
    pairs = coview.coview_pairs(coview.filter_view_band(coview.session_item_counts(_log(spark))))
    attached = coview.window_distinct_sessions(pairs)
    assert attached.count() == pairs.count()
    per_pair = {(r.gid, r.other_gid, r.rating) for r in attached.select("gid", "other_gid", "rating").distinct().collect()}
    support = {(r.gid, r.other_gid, r.rating) for r in coview.coview_support(pairs).collect()}
    assert per_pair == support


def test_fanout_predicts_pair_rows(spark):
    banded = coview.filter_view_band(coview.session_item_counts(_log(spark)))
    fanout = coview.coview_session_fanout(banded)
    assert fanout.agg(F.sum("n_pairs")).first()[0] == coview.coview_pairs(banded).count()


def test_top_neighbors_rank_by_rating_then_key(spark):
    ratings = spark.createDataFrame(
        [("a", "c", 5), ("a", "b", 5), ("a", "d", 7), ("a", "e", 1)], "gid string, other_gid string, rating long"
    )
    got = [(r.rank, r.other_gid) for r in coview.coview_top_neighbors(ratings, 3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "b"), (3, "c")]
