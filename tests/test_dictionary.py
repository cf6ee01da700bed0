"""Dense dictionaries: ids 1..N in binary key order, whatever the partitioning."""

from __future__ import annotations

import pytest

from tastemap.operators import dictionary

KEYS = ["b", "a", "B", " ", "ab ", "ab", "00123456 ", "00123456", "é", "Z", "a"]


@pytest.mark.parametrize("parts", [None, 1, 3, 7])
def test_ids_are_dense_and_ordered(spark, parts):
    keys = spark.createDataFrame([(k,) for k in KEYS] + [(None,)], "uid string").repartition(5)
    got = {r.uid: r.user_id for r in dictionary.dense_dictionary(keys, "uid", "user_id", parts).collect()}
    expected = sorted(set(KEYS), key=lambda s: s.encode("utf-8"))
    assert got == {k: i + 1 for i, k in enumerate(expected)}


def test_many_keys_across_many_ranges(spark):
    keys = spark.range(0, 5000).selectExpr("format_string('k%05d', id * 7919 % 5000) AS gid")
    got = dictionary.dense_dictionary(keys, "gid", "item_id", 13).toPandas()
    got = got.sort_values("gid").reset_index(drop=True)
    assert got["item_id"].tolist() == list(range(1, 5001))


def test_encoding_keeps_every_rating(spark):
    rated = spark.createDataFrame([("u1", "a", 1.0), ("u2", "a", 2.0), ("u1", "b", 3.0)], "uid string, gid string, rating double")
    enc = dictionary.encode_ratings(rated, dictionary.user_dictionary(rated), dictionary.item_dictionary(rated))
    assert sorted(tuple(r) for r in enc.collect()) == [(1, 1, 1.0), (1, 2, 3.0), (2, 1, 2.0)]


def test_shared_item_dictionary_covers_both_sides(spark):
    pairs = spark.createDataFrame([("x", "y", 3), ("y", "x", 3), ("y", "z", 4), ("z", "y", 4)], "gid string, other_gid string, rating long")
    items = dictionary.shared_item_dictionary(pairs)
    enc = dictionary.encode_item_pairs(pairs, items)
    assert {r.gid: r.item_id for r in items.collect()} == {"x": 1, "y": 2, "z": 3}
    assert sorted(tuple(r) for r in enc.collect()) == [(1, 2, 3), (2, 1, 3), (2, 3, 4), (3, 2, 4)]
