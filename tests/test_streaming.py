"""Streaming jobs: restarts, late rows, band retraction, replayed batches, exactly-once files."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from tastemap.operators import ratings
from tastemap.sources.tables import WEBLOG_SCHEMA
from tastemap.streaming import jobs as streams
from tastemap.streaming.changelog import changelog_writer, latest_rows

from .conftest import rows

D1, D2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)


def _events(spark, specs, start_id=0):
    out = []
    for i, (day, uid, gid, session, action, page, copies) in enumerate(specs):
        ts = dt.datetime.combine(day, dt.time(12, 0))
        out += [(start_id + i, day, ts, uid, gid, session, action, page, "u", None, "ua")] * copies
    return spark.createDataFrame(out, WEBLOG_SCHEMA)


def test_daily_counts_survive_restarts_and_late_rows(spark, scratch):
    landing, ck, table = (os.path.join(scratch, x) for x in ("landing", "ck", "table"))
    first = _events(spark, [(D2, "u1", "a", "s1", "pageload", "gop", 3), (D2, "u2", "b", "s2", "pageload", "gop", 1)])
    # A late row of the earlier day arrives after the later day, plus a replayed copy.
    late = _events(spark, [(D1, "u1", "a", "s1", "pageload", "gop", 2), (D2, "u1", "a", "s1", "pageload", "gop", 1)], 100)
    whole = first.unionByName(late)
    for wave in (first, late):
        wave.repartition(2).write.mode("append").parquet(landing)
        streams.start_daily_view_counts(spark, landing, ck, table, max_files=1).awaitTermination()
    streams.start_daily_view_counts(spark, landing, ck, table).awaitTermination()
    assert rows(streams.current_daily_view_scores(spark, table).toPandas()) == rows(ratings.daily_view_scores(whole).toPandas())
    assert rows(streams.current_view_ratings(spark, table).toPandas()) == rows(ratings.view_ratings(whole).toPandas())


def test_coview_pair_is_retracted_when_a_product_leaves_the_band(spark, scratch):
    landing, ck, table = (os.path.join(scratch, x) for x in ("landing", "ck", "table"))
    sessions = ("s1", "s2", "s3")
    inside = _events(spark, [(D1, None, g, s, "click", "gop", 3) for s in sessions for g in ("a", "b")])
    inside.write.mode("append").parquet(landing)
    streams.start_session_item_counts(spark, landing, ck, table).awaitTermination()
    assert {(r.gid, r.other_gid) for r in streams.current_coview_ratings(spark, table).collect()} == {("a", "b"), ("b", "a")}
    _events(spark, [(D1, None, "a", "s1", "click", "gop", 48)], 500).write.mode("append").parquet(landing)
    streams.start_session_item_counts(spark, landing, ck, table).awaitTermination()
    assert streams.current_coview_ratings(spark, table).count() == 0


def test_replayed_micro_batch_replaces_itself(spark, scratch):
    table = os.path.join(scratch, "log")
    write = changelog_writer(table)
    batch = spark.createDataFrame([("x", 1), ("y", 2)], "k string, n long")
    write(batch, 0)
    write(spark.createDataFrame([("x", 5)], "k string, n long"), 1)
    write(spark.createDataFrame([("x", 5)], "k string, n long"), 1)
    got = {r.k: r.n for r in latest_rows(spark, table, "k string, n long", ["k"]).collect()}
    assert got == {"x": 5, "y": 2}


def test_each_shard_file_loads_once(spark, scratch):
    landing, ck, out = (os.path.join(scratch, x) for x in ("landing", "ck", "out"))
    os.makedirs(os.path.join(landing, "exports"))
    # Made-up export shards; the second is the first exported again under another name.
    shards = {"exports/a.csv.gz": ["userId,itemId,rating", "1,2,1.5", "bad;line"], "exports/b.csv.gz": ["userId,itemId,rating", "1,2,1.5"]}
    for i, (name, lines) in enumerate(shards.items()):
        with gzip.open(os.path.join(landing, name), "wt") as fh:
            fh.write("\n".join(lines) + "\n")
        streams.start_rating_shard_ingest(spark, landing, ck, out).awaitTermination()
    streams.start_rating_shard_ingest(spark, landing, ck, out).awaitTermination()
    loaded = sorted(tuple(r) for r in streams.loaded_ratings(spark, out).collect())
    assert loaded == [("exports/a.csv.gz", 2, 1, 2, 1.5), ("exports/b.csv.gz", 2, 1, 2, 1.5)]
    assert [tuple(r) for r in streams.quarantined_lines(spark, out).collect()] == [("exports/a.csv.gz", 3, "bad;line")]


def test_compaction_keeps_the_current_rows(spark, scratch):
    from tastemap.streaming.changelog import compact

    table = os.path.join(scratch, "log")
    write = changelog_writer(table)
    schema = "k string, n long"
    write(spark.createDataFrame([("x", 1), ("y", 2)], schema), 0)
    write(spark.createDataFrame([("x", 3)], schema), 1)
    assert compact(spark, table, schema, ["k"]) == 1
    write(spark.createDataFrame([("y", 7), ("z", 1)], schema), 2)
    assert {r.k: r.n for r in latest_rows(spark, table, schema, ["k"]).collect()} == {"x": 3, "y": 7, "z": 1}
    assert compact(spark, table, schema, ["k"]) == 2
    write(spark.createDataFrame([("x", 9)], schema), 3)
    assert {r.k: r.n for r in latest_rows(spark, table, schema, ["k"]).collect()} == {"x": 9, "y": 7, "z": 1}
    assert {r.k: r.n for r in spark.read.parquet(os.path.join(table, "_snapshots", "through=2")).collect()} == {"x": 3, "y": 7, "z": 1}


def test_counts_with_rocksdb_state(spark, scratch):
    # A separate session keeps the state-store setting away from the other tests.
    other = spark.newSession()
    streams.use_rocksdb_state_store(other)
    landing, ck, table = (os.path.join(scratch, x) for x in ("landing", "ck", "table"))
    log = _events(other, [(D1, "u1", "a", "s1", "pageload", "gop", 4), (D2, "u1", "a", "s1", "pageload", "gop", 1)])
    log.write.parquet(landing)
    streams.start_daily_view_counts(other, landing, ck, table).awaitTermination()
    assert rows(streams.current_daily_view_scores(other, table).toPandas()) == rows(ratings.daily_view_scores(log).toPandas())
