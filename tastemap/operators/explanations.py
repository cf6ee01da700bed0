"""Say why an item is recommended: name the user's rated item that is most like it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.columns import factor_dot


def unit_vectors(item_factors: DataFrame) -> DataFrame:
    """``(id, unit)``: item vectors of length 1, so that dot products are cosines; zero vectors stay zero."""
    length = F.sqrt(factor_dot("features", "features"))
    scaled = F.transform("features", lambda x: F.when(F.col("length") > 0, x.cast("double") / F.col("length")).otherwise(F.lit(0.0)))
    return item_factors.withColumn("length", length).select("id", scaled.alias("unit"))


def explain_recommendations(recommended: DataFrame, rated: DataFrame, item_factors: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``(user_id, rank, item_id, because_item_id, similarity)`` for ``recommended (user_id, rank, item_id)``.

    ``rated`` holds ``(user_id, item_id)``; repeats and items without a vector don't count, nor does the
    recommended item itself.  Of rated items within ``tolerance`` of the highest cosine the lowest id is named.
    Rows without a rated item stay, with NULL.  A user's recommendations meet only that user's rated items.
    """
    units = unit_vectors(item_factors)
    theirs = rated.select("user_id", F.col("item_id").alias("because_item_id")).distinct().join(
        units.select(F.col("id").alias("because_item_id"), F.col("unit").alias("because_unit")), "because_item_id"
    )
    offered = recommended.select("user_id", "rank", "item_id").join(units.withColumnRenamed("id", "item_id"), "item_id")
    pairs = offered.join(theirs, "user_id").where("item_id <> because_item_id").select(
        "user_id", "rank", "because_item_id", factor_dot("unit", "because_unit").alias("similarity")
    )
    highest = F.max("similarity").over(Window.partitionBy("user_id", "rank"))
    best = (
        pairs.withColumn("highest", highest).where(F.col("similarity") >= F.col("highest") - tolerance)
        .groupBy("user_id", "rank").agg(F.min(F.struct("because_item_id", "similarity")).alias("best"))
    )
    return recommended.select("user_id", "rank", "item_id").join(best, ["user_id", "rank"], "left").select(
        "user_id", "rank", "item_id", "best.because_item_id", "best.similarity"
    )
