"""User-item ratings from page views and order lines.

View ratings are damped twice: each shard day contributes ``log2(1 + loads)``
and a pair's rating is ``log2(1 + sum of its daily scores)``, so a burst of
reloads on one day weighs less than steady interest over several days.
Order ratings count order lines that carry a quantity, not units.

All aggregations here are sums and counts, so Spark combines them map-side
before the shuffle and a hot product or member never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.columns import is_present, log_damping

PRODUCT_PAGE = "gop"
PAGE_LOAD = "pageload"


def filter_product_views(weblog: DataFrame, page_type: str = PRODUCT_PAGE, action: str | None = PAGE_LOAD) -> DataFrame:
    """Page-log rows on product pages; with ``action`` set, only that action.

    Values compare exactly: an upper-case ``'GOP'`` from an old client is not a
    product page.  Co-view counting passes ``action=None`` to keep every action.
    """
    cond = F.col("page_type") == F.lit(page_type)
    if action is not None:
        cond = cond & (F.col("action") == F.lit(action))
    return weblog.where(cond)


def filter_valid_keys(df: DataFrame, key_cols: tuple[str, ...] | list[str] = ("uid", "gid")) -> DataFrame:
    """Rows whose keys are all present (neither NULL nor ``''``); keys are not trimmed."""
    return df.where(reduce(and_, [is_present(c) for c in key_cols]))


def daily_view_scores(weblog: DataFrame, page_type: str = PRODUCT_PAGE, action: str = PAGE_LOAD) -> DataFrame:
    """``(day, uid, gid, score)``: ``log2(1 + product page loads)`` per shard day, member and product.

    Replayed copies count like any other row; a late row counts on the shard
    day it was delivered in.
    """
    views = filter_valid_keys(
        filter_product_views(weblog.select("day", "uid", "gid", "action", "page_type"), page_type, action)
    )
    return views.groupBy("day", "uid", "gid").agg(log_damping(F.count(F.lit(1))).alias("score"))


def ratings_from_daily_scores(daily: DataFrame) -> DataFrame:
    """``(uid, gid, rating)``: ``log2(1 + sum of daily scores)`` per member and product."""
    return daily.groupBy("uid", "gid").agg(log_damping(F.sum("score")).alias("rating"))


def view_ratings(weblog: DataFrame, page_type: str = PRODUCT_PAGE, action: str = PAGE_LOAD) -> DataFrame:
    """Doubly log-damped view ratings ``(uid, gid, rating)`` of a page log."""
    return ratings_from_daily_scores(daily_view_scores(weblog, page_type, action))


def order_ratings(order_lines: DataFrame) -> DataFrame:
    """``(uid, gid, rating)``: ``log2(1 + order lines with a non-NULL qty)``.

    A zero, negative or huge quantity still counts as one line; a pair whose
    lines all lack a quantity keeps rating 0.0.
    """
    valid = filter_valid_keys(order_lines.select("uid", "gid", "qty"))
    return valid.groupBy("uid", "gid").agg(log_damping(F.count("qty")).alias("rating"))


def distinct_keys(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Distinct combinations of ``cols`` (a GROUP BY with no aggregate)."""
    return df.select(*cols).distinct()


def preview_ratings(ratings: DataFrame, n: int = 3, order_by: tuple[str, ...] = ("uid", "gid")) -> DataFrame:
    """The first ``n`` ratings in key order; planned as a top-n, not a full sort."""
    return ratings.orderBy(*order_by).limit(n)


def project_rating_triples(df: DataFrame, user_col: str, item_col: str, rating_col: str) -> DataFrame:
    """Select and rename three columns into the ``(user_id, item_id, rating)`` triple."""
    return df.select(
        F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"), F.col(rating_col).alias("rating")
    )


# Reference SQL (DuckDB) for the rating operators, over views named like the tables.
DAILY_VIEW_SCORES_SQL = """
SELECT day, uid, gid, log2(1 + count(*)) AS score
FROM weblog
WHERE action = 'pageload' AND page_type = 'gop'
  AND uid IS NOT NULL AND uid <> '' AND gid IS NOT NULL AND gid <> ''
GROUP BY day, uid, gid
"""

VIEW_RATINGS_SQL = f"""
SELECT uid, gid, log2(1 + sum(score)) AS rating
FROM ({DAILY_VIEW_SCORES_SQL}) AS daily
GROUP BY uid, gid
"""

ORDER_RATINGS_SQL = """
SELECT uid, gid, log2(1 + count(qty)) AS rating
FROM order_lines
WHERE uid IS NOT NULL AND uid <> '' AND gid IS NOT NULL AND gid <> ''
GROUP BY uid, gid
"""

PRODUCT_VIEWS_SQL = "SELECT * FROM weblog WHERE page_type = 'gop' AND action = 'pageload'"

VALID_KEY_ROWS_SQL = "SELECT * FROM weblog WHERE uid IS NOT NULL AND uid <> '' AND gid IS NOT NULL AND gid <> ''"

ORDERING_MEMBERS_SQL = """
SELECT DISTINCT uid FROM order_lines
WHERE uid IS NOT NULL AND uid <> '' AND gid IS NOT NULL AND gid <> ''
"""

PREVIEW_VIEW_RATINGS_SQL = f"SELECT * FROM ({VIEW_RATINGS_SQL}) AS r ORDER BY uid, gid LIMIT 3"
