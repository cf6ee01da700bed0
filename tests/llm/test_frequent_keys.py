"""Joins with counted keys, frequent ones included."""

from __future__ import annotations

from tastemap.llm import frequent_keys


def test_join_keeps_rows_of_frequent_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "FREQUENT_KEYS", 4)
    keys = ["hot"] * 60 + ["a", "b", "b", None, "absent"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    table = spark.createDataFrame([("hot", 60), ("a", 1), ("b", 2)], "key string, n long")
    joined = frequent_keys.join_counted(rows, table, "key", "n")
    assert joined.columns == ["key", "id", "n"]
    assert sorted(r["id"] for r in joined.collect()) == list(range(63))
    assert frequent_keys.join_counted(rows, table.where("false"), "key", "n").count() == 0
    left = frequent_keys.leave_counted(rows, table, "key", "n")
    assert sorted(r["id"] for r in left.collect()) == [63, 64]
