"""Jobs stay right when days empty, vectors are refreshed, batches are open and shards have odd names."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from tastemap.operators import approximate
from tastemap.plans import jobs
from tastemap.sources import rating_lines, sinks
from tastemap.streaming import jobs as streams
from tastemap.streaming.changelog import changelog_writer, compact, latest_rows


def test_a_rerun_day_without_rows_becomes_empty(spark, scratch):
    day = lambda text: spark.sql(f"SELECT DATE'{text}' AS day, 'u' AS uid, 1.0D AS score")
    sinks.replace_day_partition(day("2026-04-01"), scratch + "/t", "2026-04-01")
    sinks.replace_day_partition(day("2026-04-02"), scratch + "/t", "2026-04-02")
    sinks.replace_day_partition(day("2026-04-02").where("false"), scratch + "/t", "2026-04-02")
    assert [str(r["day"]) for r in sinks.read_current_days(spark, scratch + "/t").collect()] == ["2026-04-01"]


def test_readers_see_a_day_before_or_after_a_run_but_not_in_between(spark, scratch):
    rows = lambda n: spark.range(n).select(F.lit("2026-04-01").cast("date").alias("day"), "id")
    sinks.replace_day_partition(rows(3), scratch + "/t", "2026-04-01")
    reader = sinks.read_current_days(spark, scratch + "/t")
    # A run that has written some of its files, but isn't listed as finished.
    rows(5).drop("day").write.parquet(scratch + "/t/runs/day=2026-04-01/run=unfinished")
    assert sinks.read_current_days(spark, scratch + "/t").count() == 3
    sinks.replace_day_partition(rows(7), scratch + "/t", "2026-04-01")
    assert sinks.read_current_days(spark, scratch + "/t").count() == 7
    assert reader.count() == 3


def test_compaction_leaves_out_a_batch_that_is_still_being_written(spark, scratch):
    schema, write = "k string, n long", changelog_writer(scratch + "/log")
    write(spark.createDataFrame([("x", 1)], schema), 0)
    write(spark.createDataFrame([("x", 2), ("y", 2)], schema), 1)
    os.rename(scratch + "/log/batch_id=1/_SUCCESS", scratch + "/marker")
    assert compact(spark, scratch + "/log", schema, ["k"]) == 0
    assert {r.k: r.n for r in latest_rows(spark, scratch + "/log", schema, ["k"]).collect()} == {"x": 2, "y": 2}


def test_the_newest_vector_of_a_user_counts(spark, scratch):
    schema = "id long, features array<float>"
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    for vector in ([1.0, 0.0], [0.0, 1.0]):
        spark.createDataFrame([(u, vector) for u in range(20)], schema).coalesce(1).write.mode("append").parquet(scratch + "/in")
        time.sleep(1.1)
    streams.start_recommendations(spark, scratch + "/in", items, scratch + "/ck", scratch + "/out", k=1).awaitTermination()
    assert {r["item_id"] for r in streams.current_recommendations(spark, scratch + "/out").collect()} == {2}


def test_shards_keep_names_with_spaces_and_plus_signs(spark, scratch):
    root = scratch + "/a root"
    os.makedirs(root)
    with open(root + "/b c+d.csv", "w") as shard:
        shard.write("1,2,3.5\n1,2,1e999\n")
    lines = sinks.read_shard_lines(spark, root)
    assert {r["shard"] for r in lines.collect()} == {"b c+d.csv"}
    assert [r["rating"] for r in rating_lines.read_ratings(lines).collect()] == [3.5]


def test_the_number_of_exported_shards_follows_the_ratings(spark, scratch):
    rated = spark.range(100).select(F.col("id").alias("user_id"), F.col("id").alias("item_id"), F.lit(1.5).alias("rating"))
    for ratings_per_shard, shards in ((1000, 2), (30, 4), (10, 10)):
        sinks.export_ratings_csv(rated, scratch + "/out", ratings_per_shard)
        assert len([f for f in os.listdir(scratch + "/out") if f.endswith(".csv.gz")]) == shards
        assert sinks.read_ratings_csv(spark, scratch + "/out").count() == 100

def test_held_out_pairs_are_never_trained_on(spark, data_root):
    train, test = jobs._split(spark, os.path.join(data_root, "sf0.001"))
    assert test.count() > 0
    assert train.join(test, ["user_id", "item_id"], "left_semi").count() == 0


def test_probing_widens_until_k_candidates_are_covered(spark):
    items = spark.range(1, 401).select("id", F.array(F.sin("id"), F.cos("id")).cast("array<float>").alias("features"))
    counts = approximate.approximate_similar_items(items, 100, n_probe=1).groupBy("item_id").count()
    assert counts.where("count = 100").count() == 400
    assert approximate.approximate_similar_items(items.where("id = 1"), 5).count() == 1
