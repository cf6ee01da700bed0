"""Plan shape: pruning and pushdown reach the scan, rating jobs stay in the JVM."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from tastemap.operators import coview, dictionary, ratings
from tastemap.sources.tables import read_table, scan_date_range


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_date_range_and_filters_reach_the_parquet_scan(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "weblog")
    plan = _plan(ratings.view_ratings(scan_date_range(log, "2026-04-01", "2026-04-30")))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for predicate in ("GreaterThanOrEqual(day,2026-04-01)", "LessThanOrEqual(day,2026-04-30)",
                      "EqualTo(page_type,gop)", "EqualTo(action,pageload)", "Not(EqualTo(uid,))", "Not(EqualTo(gid,))"):
        assert predicate in pushed
    assert "ReadSchema: struct<day:date,uid:string,gid:string,action:string,page_type:string>" in plan


def test_rating_jobs_use_no_python(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    log = read_table(spark, tables, "weblog")
    for df in (ratings.view_ratings(log), ratings.order_ratings(read_table(spark, tables, "order_lines")), coview.coview_ratings(log)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dictionary_numbers_keys_by_range_not_in_one_partition(spark):
    keys = spark.range(0, 1000).selectExpr("format_string('%04d', id) AS gid")
    d = dictionary.dense_dictionary(keys, "gid", "item_id", 4)
    per_task = d.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"), F.min("item_id"), F.max("item_id"))
    spread = sorted(tuple(r)[1:] for r in per_task.collect())
    assert len(spread) == 4 and max(n for n, _, _ in spread) < 1000
    # Each task holds one contiguous run of ids: its own key range.
    assert all(hi - lo + 1 == n for n, lo, hi in spread)


def test_a_dominant_session_is_spread_over_tasks(spark):
    """One session of 3,000 products gives nine million pair rows, which no single task should make."""
    banded = spark.range(0, 3000).selectExpr("cast(id AS STRING) AS gid", "'hot' AS session_id")
    per_task = coview.coview_pairs(banded).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 3000 * 2999
    assert len(per_task) >= 4 and max(r["count"] for r in per_task) < 3000 * 2999 / 2


def test_shared_session_shuffle_is_reused(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        log = spark.range(0, 2000).selectExpr(
            "cast(id % 30 AS STRING) AS gid", "concat('s', cast(id % 100 AS STRING)) AS session_id", "'gop' AS page_type"
        )
        log = log.unionByName(log).unionByName(log)
        pairs = coview.coview_pairs(coview.filter_view_band(coview.session_item_counts(log)))
        pairs.collect()
        assert "ReusedExchange" in _plan(pairs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_date_range_prunes_day_partitions(spark, data_root, scratch):
    path = os.path.join(scratch, "weblog_by_day")
    read_table(spark, os.path.join(data_root, "sf0.001"), "weblog").write.partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    df = ratings.view_ratings(scan_date_range(stored, "2026-04-03", "2026-04-04"))
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 2026-04-03", plan)
    assert "day#" in plan and "2026-04-04" in plan
    full = ratings.view_ratings(scan_date_range(read_table(spark, os.path.join(data_root, "sf0.001"), "weblog"), "2026-04-03", "2026-04-04"))
    assert sorted(tuple(r) for r in df.collect()) == sorted(tuple(r) for r in full.collect())
