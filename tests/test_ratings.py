"""View and order ratings on hand-sized inputs that reach every rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tastemap.operators import ratings
from tastemap.sources.tables import scan_date_range

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _weblog(spark, rows):
    out = []
    for day, uid, gid, action, page, copies in rows:
        out += [(day, uid, gid, "s", action, page)] * copies
    return spark.createDataFrame(out, "day date, uid string, gid string, session_id string, action string, page_type string")


def test_view_ratings_are_damped_twice(spark):
    log = _weblog(
        spark,
        [
            (D1, "u1", "a", "pageload", "gop", 3),
            (D2, "u1", "a", "pageload", "gop", 1),
            (D1, "u1", "b", "pageload", "gop", 1),
            (D2, "u2", "a", "pageload", "gop", 7),
            (D1, " ", "a", "pageload", "gop", 1),
            (D3, "u1", "a", "pageload", "gop", 1),
            (D1, "u2", "b", "click", "gop", 1),
            (D1, "u2", "b", "pageload", "home", 1),
            (D1, "u2", "b", "PAGELOAD", "gop", 1),
            (D1, "u2", "b", "pageload", "GOP", 1),
            (D1, "", "a", "pageload", "gop", 1),
            (D1, None, "a", "pageload", "gop", 1),
            (D1, "u2", "", "pageload", "gop", 1),
            (D1, "u2", None, "pageload", "gop", 1),
        ],
    )
    got = {(r.uid, r.gid): r.rating for r in ratings.view_ratings(scan_date_range(log, D1, D2)).collect()}
    assert got == {(" ", "a"): 1.0, ("u1", "a"): 2.0, ("u1", "b"): 1.0, ("u2", "a"): 2.0}


def test_daily_scores_count_replays_on_their_delivery_day(spark):
    log = _weblog(spark, [(D1, "u", "a", "pageload", "gop", 3), (D2, "u", "a", "pageload", "gop", 7)])
    got = {r.day: r.score for r in ratings.daily_view_scores(log).collect()}
    assert got == {D1: 2.0, D2: 3.0}


def test_three_loads_on_one_day_weigh_less_than_one_on_each_of_three_days(spark):
    burst = _weblog(spark, [(D1, "u", "a", "pageload", "gop", 3)])
    steady = _weblog(spark, [(d, "u", "a", "pageload", "gop", 1) for d in (D1, D2, D3)])
    assert ratings.view_ratings(burst).first().rating == pytest.approx(math.log2(3))
    assert ratings.view_ratings(steady).first().rating == 2.0


def test_order_ratings_count_lines_with_a_quantity(spark):
    lines = spark.createDataFrame(
        [
            ("u1", "a", 5.0),
            ("u1", "a", 0.0),
            ("u1", "a", -1.0),
            ("u1", "b", 100.0),
            ("u1", "b", None),
            ("u2", "a", None),
            ("", "a", 1.0),
            ("u2", None, 1.0),
            ("u2 ", "a", 1.0),
        ],
        "uid string, gid string, qty double",
    )
    got = {(r.uid, r.gid): r.rating for r in ratings.order_ratings(lines).collect()}
    assert got == {("u1", "a"): 2.0, ("u1", "b"): 1.0, ("u2", "a"): 0.0, ("u2 ", "a"): 1.0}


def test_date_range_uses_the_shard_day_only(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 4, 1), dt.datetime(2026, 3, 31, 23, 0)), (dt.date(2026, 5, 1), dt.datetime(2026, 4, 30, 23, 0))],
        "day date, ts timestamp_ntz",
    )
    kept = scan_date_range(df, "2026-04-01", "2026-04-30").collect()
    assert [r.day for r in kept] == [dt.date(2026, 4, 1)]


def test_preview_takes_the_first_keys_in_binary_order(spark):
    df = spark.createDataFrame([("b", "x", 1.0), ("B", "x", 1.0), (" ", "z", 1.0), ("a", "y", 1.0)], "uid string, gid string, rating double")
    assert [r.uid for r in ratings.preview_ratings(df, 3).collect()] == [" ", "B", "a"]
