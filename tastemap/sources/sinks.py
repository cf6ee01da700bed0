"""Writers and their matching readers: stored tables, gzip CSV shards, text results.

Every writer replaces what was at its path (unless it is an append), so a
rerun after a stop converges to the same files.  Spark's output committer
publishes files only at job commit, and readers look for ``_SUCCESS``.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.columns import format_result_line
from tastemap.sources.rating_lines import HEADER, read_ratings

# Ratings per exported file: gzip files can't be split, so each is read by one task.
RATINGS_PER_SHARD = 2_000_000
MIN_SHARDS = 2


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing it, and return the stored table.

    Later stages scan the stored copy instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``, keeping every row, repeats included."""
    df.write.mode("append").parquet(path, partitionBy=partition_by)


def replace_day_partition(df: DataFrame, path: str, day: str, day_col: str = "day") -> None:
    """Replace the rows of one ``day`` by that day's rows of ``df``; other days stay untouched.

    Every run writes a folder of its own and, once that is complete, adds one row to the list of
    finished runs.  ``read_current_days`` follows that list, so readers see a day before or
    after a run, never in between.  A day without rows becomes empty.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    df.where(F.col(day_col) == F.lit(day).cast("date")).drop(day_col).write.parquet(f"{path}/runs/{day_col}={day}/run={run}")
    finished = spark.range(1).select(F.lit(day).alias("day"), F.lit(run).alias("run"), F.current_timestamp().alias("finished"))
    finished.coalesce(1).write.mode("append").parquet(f"{path}/finished")


def read_current_days(spark: SparkSession, path: str, day_col: str = "day") -> DataFrame:
    """The table kept by ``replace_day_partition``: for each day the rows of its last finished run."""
    finished = spark.read.schema("day string, run string, finished timestamp").parquet(f"{path}/finished")
    last = finished.groupBy("day").agg(F.max(F.struct("finished", "run"))["run"].alias("run")).collect()
    folders = [f"{path}/runs/{day_col}={r.day}/run={r.run}" for r in last]
    return spark.read.option("basePath", f"{path}/runs").parquet(*folders).drop("run")


def export_ratings_csv(encoded: DataFrame, path: str, ratings_per_shard: int = RATINGS_PER_SHARD) -> None:
    """Export ``(user_id, item_id, rating)`` as gzip CSV files, each with the header line.

    The number of files follows the number of ratings and is at least ``MIN_SHARDS``.
    """
    names = HEADER.split(",")
    shards = max(MIN_SHARDS, -(-encoded.count() // ratings_per_shard))
    (
        encoded.select(
            F.col("user_id").alias(names[0]), F.col("item_id").alias(names[1]), F.col("rating").alias(names[2])
        )
        .repartition(shards)
        .write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .csv(path)
    )


def shard_name(root: str) -> Column:
    """The path of column ``_file`` below ``root``."""
    root_path = re.sub(r"^[a-z]+:/*", "/", root.rstrip("/"))
    # Spark reports file paths URL-encoded, where a plus sign stands for itself.
    return F.regexp_extract(F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B"))), re.escape(root_path) + "/(.*)$", 1)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """``(shard, line_no, line)`` from text rows carrying their file path and split start.

    ``raw`` has ``_file``, ``_start`` and ``line``.  Each row's position inside
    its split comes from ``monotonically_increasing_id``; a small per-split
    table of counts, ordered by split start within each file, turns positions
    into 1-based line numbers, right whether or not a file was split.
    """
    raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(splits, ["_file", "_start"]).select(
        shard_name(root).alias("shard"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).alias("line_no"),
        "line",
    )


def with_file_columns(text: DataFrame) -> DataFrame:
    """Rows of a text source with the ``_file`` and ``_start`` columns ``number_lines`` needs."""
    return text.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
    )


def _shard_text(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{pattern}" if pattern else root
    return with_file_columns(spark.read.option("recursiveFileLookup", "true").text(path))


def read_shard_lines(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """``(shard, line_no, line)`` for every text line of the files under ``root``.

    ``shard`` is the file's path below ``root`` and ``line_no`` its 1-based
    line number.
    """
    return number_lines(_shard_text(spark, root, pattern), root)


def read_ratings_csv(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """``(shard, user_id, item_id, rating)`` of every CSV shard under ``root``: headers dropped wherever they occur.

    Typed ratings need no line numbers, so this is a single pass without a join.
    """
    lines = _shard_text(spark, root, pattern).select(shard_name(root).alias("shard"), F.lit(None).cast("long").alias("line_no"), "line")
    return read_ratings(lines).drop("line_no")


def write_result_lines(df: DataFrame, cols: list[str], path: str) -> None:
    """Write one headerless text line per row, ``cols`` joined by commas, replacing ``path``."""
    df.select(format_result_line(*cols).alias("value")).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, cols: list[str], path: str) -> None:
    """Write ``cols`` as headerless CSV part files, replacing ``path``."""
    df.select(*cols).write.mode("overwrite").option("header", False).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: every text line of the part files at ``path``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


__all__ = [
    "append_table",
    "export_ratings_csv",
    "read_lines",
    "read_ratings_csv",
    "number_lines",
    "read_shard_lines",
    "with_file_columns",
    "read_current_days",
    "replace_day_partition",
    "shard_name",
    "store_table",
    "write_csv",
    "write_result_lines",
]
