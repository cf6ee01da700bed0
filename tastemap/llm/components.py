"""Connected components of a link table, by rounds of star contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.workspace import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id, where the component is its smallest id.

    `links` has columns a and b.  Each round points every id's larger neighbours, then
    its smaller ones, at its smallest neighbour; rounds end when the links no longer
    change.  Minima are combined before shuffling, so a hub's links never meet in one task.
    """
    spark = links.sparkSession
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), None
    while True:
        folder = fresh_folder(spark, "links")
        edges.write.parquet(folder)
        edges = spark.read.schema("a long, b long").parquet(folder)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
