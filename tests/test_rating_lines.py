"""Rating-line parsing, quarantine, and gzip shard round trips."""

from __future__ import annotations

import gzip
import os

import pytest

from tastemap.sources import rating_lines, sinks


def _lines(spark, texts, shard="s0"):
    return spark.createDataFrame([(shard, i + 1, t) for i, t in enumerate(texts)], "shard string, line_no long, line string")


def test_concatenated_headers_are_dropped_without_null_rows(spark):
    lines = _lines(spark, ["userId,itemId,rating", "1,1,2.0", "userId,itemId,rating", "2,1,2.0"])
    got = [(r.user_id, r.item_id, r.rating) for r in rating_lines.read_ratings(lines).orderBy("line_no").collect()]
    assert got == [(1, 1, 2.0), (2, 1, 2.0)]
    assert rating_lines.drop_repeated_headers(lines).count() == 2


def test_extra_fields_are_ignored_and_bad_lines_quarantined(spark):
    # Made-up malformed lines covering each rejection rule.
    texts = ["5,6,1.5,2026-04-02", "4860,1780", "x2293,1535,1.0", "", "4578,1655,NaN?", "10;440;1.0",
             "1,2,NaN", "1,2,Infinity", "99999999999999999999,1,1.0", "1,2,", "USERID,ITEMID,RATING", "-3,+4,1e2"]
    lines = _lines(spark, texts)
    good = [(r.user_id, r.item_id, r.rating) for r in rating_lines.read_ratings(lines).orderBy("line_no").collect()]
    assert good == [(5, 6, 1.5), (-3, 4, 100.0)]
    assert rating_lines.quarantine_lines(lines).count() == len(texts) - 2


def test_gzip_shards_read_back_with_line_numbers(spark, scratch):
    root = os.path.join(scratch, "exports")
    os.makedirs(os.path.join(root, "part"))
    shards = {"part/a.csv.gz": ["userId,itemId,rating", "1,1,2.0"], "part/b.csv.gz": ["userId,itemId,rating", "2,1,2.0", "3,4,0.5"]}
    for name, texts in shards.items():
        with gzip.open(os.path.join(root, name), "wt") as fh:
            fh.write("\n".join(texts) + "\n")
    got = sorted(tuple(r) for r in sinks.read_shard_lines(spark, root).collect())
    assert got == sorted((name, i + 1, t) for name, texts in shards.items() for i, t in enumerate(texts))
    typed = sorted((r.user_id, r.item_id, r.rating) for r in sinks.read_ratings_csv(spark, root).collect())
    assert typed == [(1, 1, 2.0), (2, 1, 2.0), (3, 4, 0.5)]


def test_line_numbers_survive_split_files(spark, scratch):
    path = os.path.join(scratch, "big")
    os.makedirs(path)
    with open(os.path.join(path, "one.csv"), "w") as fh:
        fh.write("\n".join(f"{i},{i},1.0" for i in range(200000)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        got = sinks.read_shard_lines(spark, path)
        assert got.rdd.getNumPartitions() >= 1
        bad = got.where("line <> concat(cast(line_no - 1 AS STRING), ',', cast(line_no - 1 AS STRING), ',1.0')")
        assert bad.count() == 0 and got.count() == 200000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_and_reload_round_trip(spark, scratch):
    enc = spark.createDataFrame([(1, 2, 0.1 + 0.2), (3, 4, 1e-17), (5, 6, 2.321928094887362)], "user_id int, item_id int, rating double")
    out = os.path.join(scratch, "export")
    sinks.export_ratings_csv(enc.repartition(2), out)
    back = sinks.read_ratings_csv(spark, out)
    assert sorted((r.user_id, r.item_id, r.rating) for r in back.collect()) == sorted(tuple(r) for r in enc.collect())


@pytest.mark.parametrize("kind", ["text", "csv"])
def test_result_lines_read_back_as_the_same_doubles(spark, scratch, kind):
    df = spark.createDataFrame([(1, 2, 1 / 3), (1, 3, -0.0), (2, 1, 123456789.123456789)], "a long, b long, s double")
    out = os.path.join(scratch, kind)
    if kind == "text":
        sinks.write_result_lines(df, ["a", "b", "s"], out)
    else:
        sinks.write_csv(df, ["a", "b", "s"], out)
    parsed = sorted((int(a), int(b), float(s)) for a, b, s in (r.line.split(",") for r in sinks.read_lines(spark, out).collect()))
    assert parsed == sorted(tuple(r) for r in df.collect())
