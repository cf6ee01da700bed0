"""Find rating shards that were exported or loaded twice under different names.

Each shard gets a fingerprint that doesn't depend on the order of its lines, which Spark sums up
while scanning.  Only shards that share one are compared line by line, so that a
chance agreement is never reported, and all other shards are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shard_fingerprints(lines: DataFrame) -> DataFrame:
    """``(shard, n_lines, print)`` of rating lines ``(shard, line_no, line)``; equal sets of lines have equal prints."""
    # Two seeds give 128 bits.  Exclusive or is free of order and overflow.
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (1, 2)]
    return lines.groupBy("shard").agg(F.count(F.lit(1)).alias("n_lines"), F.struct(*marks).alias("print"))


def find_repeated_exports(lines: DataFrame) -> DataFrame:
    """``(shard, original, n_lines)``: shards that hold the same numbered lines as another, which comes first by name.

    Lines compare exactly, headers and malformed ones included.  No shard holds a numbered line twice.
    """
    found, prints = None, shard_fingerprints(lines).checkpoint()
    while True:
        first = prints.groupBy("print", "n_lines").agg(F.min("shard").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
        suspects = prints.join(first, ["print", "n_lines"]).where("shard <> original").select("shard", "original", "n_lines")
        originals = first.select(F.col("original").alias("shard")).distinct()
        own = lines.join(suspects, "shard").select("shard", "original", "n_lines", "line_no", "line")
        theirs = lines.join(originals, "shard").select(F.col("shard").alias("original"), "line_no", "line")
        same = own.join(theirs, ["original", "line_no", "line"]).groupBy("shard", "original", "n_lines").agg(F.count(F.lit(1)).alias("n_same"))
        equal = same.where("n_same = n_lines").select("shard", "original", "n_lines").checkpoint()
        found = equal if found is None else found.unionByName(equal)
        # Shards that only share a fingerprint with the first one may still equal each other.
        prints = prints.join(suspects.select("shard"), "shard", "left_semi").join(equal, "shard", "left_anti").checkpoint()
        if prints.isEmpty():
            return found


REPEATED_EXPORTS_SQL = """
WITH shards AS (
    SELECT shard, count(*) AS n_lines, list(struct_pack(line_no, line) ORDER BY line_no) AS lines
    FROM rating_lines GROUP BY shard
)
SELECT shard, original, n_lines
FROM (SELECT shard, n_lines, min(shard) OVER (PARTITION BY lines) AS original FROM shards)
WHERE shard <> original
"""
