"""Dense integer ids for string keys, and rating encoding.

Factor training needs 32-bit integer ids.  A dictionary numbers the distinct
keys 1..N in ascending binary (code point) order, so ids are repeatable and do
not depend on how the input was split.

A global ``row_number()`` would pull every key into one partition.  Instead
the distinct keys are range-partitioned and sorted within each partition;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, row number
in the low bits), and a tiny per-partition table of row counts supplies the
offsets.  The range-partitioned keys are checkpointed first: range bounds are
sampled, and two evaluations must agree on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_dictionary(keys: DataFrame, key_col: str, id_col: str, num_partitions: int | None = None) -> DataFrame:
    """``(key_col, id_col)``: each distinct non-NULL key numbered 1..N in binary order.

    ``num_partitions`` fixes the number of key ranges; by default adaptive
    execution sizes them.  The result never depends on it.
    """
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    ranged = (
        distinct.repartitionByRange(num_partitions, key_col)
        if num_partitions
        else distinct.repartitionByRange(key_col)
    )
    positioned = (
        ranged.sortWithinPartitions(key_col)
        .select(
            key_col,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    # One row per key range: bounded by the partition count, so it is safe to broadcast.
    spans = positioned.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return positioned.join(F.broadcast(spans), "_range").select(
        key_col,
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int").alias(id_col),
    )


def user_dictionary(ratings: DataFrame, key_col: str = "uid", num_partitions: int | None = None) -> DataFrame:
    """``(uid, user_id)`` over the members that have a rating."""
    return dense_dictionary(ratings, key_col, "user_id", num_partitions)


def item_dictionary(ratings: DataFrame, key_col: str = "gid", num_partitions: int | None = None) -> DataFrame:
    """``(gid, item_id)`` over the products that have a rating."""
    return dense_dictionary(ratings, key_col, "item_id", num_partitions)


def shared_item_dictionary(pairs: DataFrame, left: str = "gid", right: str = "other_gid") -> DataFrame:
    """``(gid, item_id)`` over every key that appears on either side of item pairs."""
    keys = pairs.select(F.col(left).alias("gid")).unionByName(pairs.select(F.col(right).alias("gid")))
    return dense_dictionary(keys, "gid", "item_id")


def extend_dictionary(known: DataFrame, rated: DataFrame, key_col: str, factors: DataFrame) -> DataFrame:
    """``(id, key_col, is_new)``: a saved dictionary unchanged, plus the rated keys that it lacks.

    New ids follow the largest one of the dictionary or the model's ``factors``, in binary key order, so
    an id whose key was lost is never given to another key.
    """
    largest = known.select("id").unionByName(factors.select("id")).agg(F.max("id")).first()[0] or 0
    missing = rated.select(key_col).distinct().join(known.select(key_col).distinct(), key_col, "left_anti")
    new = dense_dictionary(missing, key_col, "id").select((F.col("id").cast("long") + largest).alias("id"), key_col, F.lit(True).alias("is_new"))
    return known.select("id", key_col, F.lit(False).alias("is_new")).unionByName(new)


def encode_ratings(
    ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    user_key: str = "uid",
    item_key: str = "gid",
) -> DataFrame:
    """``(user_id, item_id, rating)``: string keys replaced by dictionary ids.

    Two inner equi-joins.  Spark broadcasts a dictionary that it measures as small
    enough; a larger one is sort-merge joined, and adaptive execution splits a
    hot key's partition.
    """
    return (
        ratings.join(items, item_key)
        .join(users, user_key)
        .select("user_id", "item_id", "rating")
    )


def encode_item_pairs(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, other_item_id, rating)``: both sides of item pairs encoded by one dictionary."""
    left = items.select(F.col("gid"), F.col("item_id"))
    right = items.select(F.col("gid").alias("other_gid"), F.col("item_id").alias("other_item_id"))
    return pairs.join(left, "gid").join(right, "other_gid").select("item_id", "other_item_id", "rating")


def decode_pairs(df: DataFrame, users: DataFrame, items: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Replace integer ids of results by the original keys (the encoding run backwards)."""
    return df.join(users, user_col).join(items, item_col)


# Reference SQL (DuckDB): dictionaries as ranks in binary key order.
USER_DICTIONARY_SQL_TEMPLATE = """
SELECT uid, CAST(row_number() OVER (ORDER BY uid) AS INTEGER) AS user_id
FROM (SELECT DISTINCT uid FROM ({ratings}) AS r) AS k
"""

ITEM_DICTIONARY_SQL_TEMPLATE = """
SELECT gid, CAST(row_number() OVER (ORDER BY gid) AS INTEGER) AS item_id
FROM (SELECT DISTINCT gid FROM ({ratings}) AS r) AS k
"""

ENCODE_RATINGS_SQL_TEMPLATE = """
SELECT u.user_id, i.item_id, r.rating
FROM ({ratings}) AS r
JOIN ({users}) AS u ON r.uid = u.uid
JOIN ({items}) AS i ON r.gid = i.gid
"""
