"""Join order lines with the page views that came before them.

The views of one member and product are counted by time: equal times are summed first, then a
running total gives, for every time, the views so far.  Orders are merged into the same order
of times and read off that total, so no order is paired with each of its views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.ratings import filter_product_views, filter_valid_keys


def match_orders_to_views(order_lines: DataFrame, weblog: DataFrame) -> DataFrame:
    """``(line_id, uid, gid, n_views, last_view_ts)``: the member's views of each ordered product up to the order.

    Copies of an order line or event count once.  Only the event time decides, never the
    shard day.  Lines without views stay, with 0 and NULL.
    """
    keys = ["uid", "gid"]
    lines = filter_valid_keys(order_lines.select("line_id", *keys, "ts")).dropDuplicates(["line_id"])
    views = filter_valid_keys(filter_product_views(weblog.select("event_id", *keys, "ts", "action", "page_type")))
    views = views.dropDuplicates(["event_id"]).groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("n"))
    # Views come before orders of the same time, as they count for them.
    both = views.select(*keys, "ts", "n", F.lit(None).cast("long").alias("line_id"), F.lit(False).alias("is_order")).unionByName(
        lines.select(*keys, "ts", F.lit(0).cast("long").alias("n"), "line_id", F.lit(True).alias("is_order"))
    )
    so_far = Window.partitionBy(*keys).orderBy("ts", "is_order").rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("n_views", F.sum("n").over(so_far)).withColumn(
        "last_view_ts", F.max(F.when(~F.col("is_order"), F.col("ts"))).over(so_far)
    )
    return seen.where("is_order").select("line_id", *keys, "n_views", "last_view_ts")


ORDERS_WITH_VIEWS_SQL = """
WITH lines AS (
    SELECT DISTINCT line_id, uid, gid, ts FROM order_lines WHERE uid <> '' AND gid <> ''
), views AS (
    SELECT DISTINCT event_id, uid, gid, ts FROM weblog
    WHERE action = 'pageload' AND page_type = 'gop' AND uid <> '' AND gid <> ''
)
SELECT l.line_id, l.uid, l.gid, count(v.event_id) AS n_views, max(v.ts) AS last_view_ts
FROM lines AS l LEFT JOIN views AS v ON v.uid = l.uid AND v.gid = l.gid AND v.ts <= l.ts
GROUP BY ALL
"""
