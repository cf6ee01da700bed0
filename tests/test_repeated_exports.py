"""Shards that repeat others, beside shards that only look alike."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastemap.operators import repeated_exports
from tastemap.operators.repeated_exports import REPEATED_EXPORTS_SQL, find_repeated_exports
from tests.conftest import duck, rows

SHARDS = {
    "b": ["h", "1,2,3", ""], "a": ["h", "1,2,3", ""], "c": ["h", "1,2,3", ""],
    "swapped": ["1,2,3", "h", ""], "longer": ["h", "1,2,3", "", "x"], "shorter": ["h", "1,2,3"], "case": ["H", "1,2,3", ""],
    "é": ["only", "two"], "z": ["only", "two"],
}


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(s, i, t) for s, ts in SHARDS.items() for i, t in enumerate(ts, 1)], "shard string, line_no long, line string")


def test_each_repeat_names_its_original(lines):
    assert sorted(tuple(r) for r in find_repeated_exports(lines).collect()) == [("b", "a", 3), ("c", "a", 3), ("é", "z", 2)]


def test_equal_fingerprints_are_confirmed(lines, monkeypatch):
    """With a fingerprint that tells nothing but the number of lines, the comparison alone decides."""
    blank = lambda x: x.groupBy("shard").agg(F.count("*").alias("n_lines")).withColumn("print", F.struct(F.lit(0)))
    monkeypatch.setattr(repeated_exports, "shard_fingerprints", blank)
    assert sorted(tuple(r) for r in find_repeated_exports(lines).collect()) == [("b", "a", 3), ("c", "a", 3), ("é", "z", 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    found = find_repeated_exports(spark.read.parquet(f"{data_root}/{folder}/rating_lines.parquet")).toPandas()
    expected = duck(f"{data_root}/{folder}").sql(REPEATED_EXPORTS_SQL).df()
    assert len(found) and rows(found) == rows(expected[found.columns])
