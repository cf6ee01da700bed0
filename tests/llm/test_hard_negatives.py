"""Hard negatives against a brute-force search, with ties, odd rows and small blocks."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tastemap.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, rank int, score string"


def brute_force(rows, every):
    taking = {}
    for row_id, label, vector in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)):
        if None not in (row_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            taking.setdefault(row_id, (label, [math.floor(256 * x) for x in vector]))
    found = set()
    for anchor, (label, vector) in taking.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own == label) for i, (own, v) in taking.items() if i != anchor)
        for less, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(i, -s) for s, i, same in scored if not same and -50 * less <= -100 * s <= -95 * less]
            found |= {(anchor, positive, k, i, -less, s) for k, (i, s) in enumerate(fits[:3], 1)}
    return found


def mined(spark, rows, every, **settings):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % every == 0, **settings).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_equals_brute_force(spark, block_bytes):
    random.seed(5)
    # Few distinct values, so that many scores tie.
    rows = [(i, random.randrange(3), [random.randrange(-1, 4) / 4 for _ in range(4)]) for i in range(300)]
    expected = brute_force(rows, 7)
    assert len(expected) > 300
    assert mined(spark, rows, 7, block_bytes=block_bytes) == expected


def test_odd_rows_take_no_part_and_repeated_ids_count_once(spark):
    rows = [
        (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.6, 0.0]), (2, 2, [0.6, 0.0]), (3, 2, [0.7]), (4, 2, []),
        (5, None, [0.6, 0.0]), (6, 2, None), (7, 2, [None, 0.6]), (8, 2, [float("nan"), 0.6]), (9, 2, [float("inf"), 0.0]), (None, 2, [0.6, 0.0]),
    ]
    found = mined(spark, rows, 10)
    assert found == brute_force(rows, 10)
    assert {r[3] for r in found} == {2, 3}


def test_scores_of_zero_and_below(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.0, 1.0]), (2, 1, [-1.0, 0.0]), (3, 2, [0.0, 0.3]), (4, 2, [-0.6, 0.0])]
    assert mined(spark, rows, 10) == brute_force(rows, 10) == {(0, 1, 1, 3, 0, 0)}


def test_very_large_components_stay_exact(spark):
    rows = [(0, 1, [60000.0, 3.0]), (1, 1, [60000.0, 1.0]), (2, 2, [40000.0, 2.0]), (3, 2, [40000.0, 1.0])]
    assert mined(spark, rows, 10) == brute_force(rows, 10)


def test_no_rows(spark):
    assert mined(spark, [], 1) == set()
