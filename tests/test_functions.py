"""Column expressions against NumPy and Python on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.functions import factor_cosine, factor_dot, format_result_line, is_present, log_damping


def test_dot_and_cosine_match_numpy(spark):
    rows = [([1.0, 2.0, 3.0], [4.0, -5.0, 6.0]), ([0.0, 0.0], [1.0, 2.0]), ([3.0, 4.0], [6.0, 8.0])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    got = df.select(factor_dot("a", "b").alias("d"), factor_cosine("a", "b").alias("c")).collect()
    for (a, b), r in zip(rows, got):
        a, b = np.array(a), np.array(b)
        assert r.d == pytest.approx(float(a @ b))
        norms = np.linalg.norm(a) * np.linalg.norm(b)
        assert r.c == pytest.approx(0.0 if norms == 0 else float(a @ b / norms))


def test_log_damping_and_key_presence(spark):
    df = spark.createDataFrame([(0, "a"), (1, ""), (3, None), (7, " ")], "n int, k string")
    got = df.select(log_damping("n").alias("l"), is_present("k").alias("p")).collect()
    assert [r.l for r in got] == [0.0, 1.0, 2.0, 3.0]
    assert [r.p for r in got] == [True, False, False, True]


def test_result_line_round_trips_doubles(spark):
    values = [1 / 3, 2.321928094887362, 1e-17, -0.5]
    df = spark.createDataFrame([(7, 9, v) for v in values], "a long, b long, s double")
    lines = [r.line for r in df.select(format_result_line("a", "b", "s").alias("line")).collect()]
    assert [float(x.split(",")[2]) for x in lines] == values
    assert all(x.startswith("7,9,") for x in lines)
    assert not any(math.isnan(float(x.split(",")[2])) for x in lines)


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([([1.0], [2.0])], "a array<float>, b array<float>")
    plan = df.select(factor_cosine("a", "b"), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
