"""Item-item co-view ratings from sessions.

For each product and session, count product page events (any action, any
member, anonymous ones included).  A product takes part in a session's pairs
only when it was seen 3 to 50 times there: the band bounds one product's
events in one session, not the session's size.  Every ordered pair of
different banded products in a session is a pair row; a pair's rating is the
number of distinct sessions holding it, kept when at least 3.

Plan shape: the (product, session) counts are combined map-side, the band is
applied before the self-join (it is part of the meaning, and it also shrinks
the join), and pair rows are counted straight after the join.  A large session is
cut into parts that meet the whole session in different tasks, because its
pairs, not its rows, are what weighs.  Ratings count each unordered pair once and
mirror it last.  Nothing caps the number of products per session, since a cap
would change results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.columns import is_present
from tastemap.operators.ratings import PRODUCT_PAGE

MIN_VIEWS = 3
MAX_VIEWS = 50
MIN_SESSIONS = 3
# Products of one session that one task pairs with the whole session.
SESSION_PART = 200


def session_item_counts(weblog: DataFrame, page_type: str = PRODUCT_PAGE) -> DataFrame:
    """``(gid, session_id, n_views)``: product page events per product and session."""
    rows = weblog.select("gid", "session_id", "page_type").where(
        (F.col("page_type") == F.lit(page_type)) & is_present("gid") & is_present("session_id")
    )
    return rows.groupBy("gid", "session_id").agg(F.count(F.lit(1)).alias("n_views"))


def filter_view_band(counts: DataFrame, min_views: int = MIN_VIEWS, max_views: int = MAX_VIEWS) -> DataFrame:
    """(product, session) groups with ``min_views <= n_views <= max_views``."""
    return counts.where(F.col("n_views").between(min_views, max_views))


def coview_pairs(banded: DataFrame) -> DataFrame:
    """``(gid, session_id, other_gid)``: ordered pairs of different banded products per session.

    A session with m banded products gives m(m-1) rows; rows are distinct
    because the banded groups are.
    """
    return _pairs(banded, F.col("gid") != F.col("other_gid"))


def _pairs(banded: DataFrame, wanted: Column) -> DataFrame:
    size = F.count(F.lit(1)).over(Window.partitionBy("session_id"))
    sized = banded.select("gid", "session_id", F.ceil(size / SESSION_PART).cast("int").alias("parts"))
    left = sized.select("gid", "session_id", F.pmod(F.xxhash64("gid"), F.col("parts")).cast("int").alias("part"))
    right = sized.select(
        F.col("gid").alias("other_gid"), "session_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    # A fixed number of partitions, since adaptive execution would merge these small inputs again.
    tasks = int(banded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = lambda side: side.repartition(tasks, "session_id", "part")
    return spread(left).join(spread(right), ["session_id", "part"]).where(wanted).select("gid", "session_id", "other_gid")


def coview_support(pairs: DataFrame) -> DataFrame:
    """``(gid, other_gid, rating)``: distinct sessions per ordered pair.

    Pair rows are distinct per session by construction, so a plain count is
    the distinct-session count and combines map-side.
    """
    return pairs.groupBy("gid", "other_gid").agg(F.count(F.lit(1)).alias("rating"))


def filter_min_support(support: DataFrame, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Pairs seen in at least ``min_sessions`` sessions."""
    return support.where(F.col("rating") >= min_sessions)


def coview_ratings(
    weblog: DataFrame,
    min_views: int = MIN_VIEWS,
    max_views: int = MAX_VIEWS,
    min_sessions: int = MIN_SESSIONS,
) -> DataFrame:
    """``(gid, other_gid, rating)`` of a page log, all thresholds applied."""
    banded = filter_view_band(session_item_counts(weblog), min_views, max_views)
    once = filter_min_support(coview_support(_pairs(banded, F.col("gid") < F.col("other_gid"))), min_sessions)
    orders = F.array(F.struct("gid", "other_gid"), F.struct(F.col("other_gid").alias("gid"), F.col("gid").alias("other_gid")))
    return once.select(F.explode(orders).alias("pair"), "rating").select("pair.gid", "pair.other_gid", "rating")


def window_distinct_sessions(pairs: DataFrame) -> DataFrame:
    """Every pair row with its pair's distinct-session count attached.

    Computed as the pair counts joined back on the pair, rather than a window
    over each pair: a popular pair's rows then never need to sit in one task.
    The pair rows are stored first, so that sessions are joined once.
    """
    pairs = pairs.checkpoint()
    return pairs.join(coview_support(pairs), ["gid", "other_gid"]).select(
        "gid", "session_id", "other_gid", "rating"
    )


def coview_session_fanout(banded: DataFrame) -> DataFrame:
    """``(session_id, n_items, n_pairs)``: the self-join's output size per session."""
    per_session = banded.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_items"))
    return per_session.withColumn("n_pairs", F.col("n_items") * (F.col("n_items") - F.lit(1)))


def coview_top_neighbors(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(gid, rank, other_gid, rating)``: each product's k most co-viewed partners.

    Ranked by rating descending, then partner key in binary order.  The
    rank filter lets Spark keep only k rows per product before the shuffle.
    """
    w = Window.partitionBy("gid").orderBy(F.col("rating").desc(), F.col("other_gid").asc())
    return (
        ratings.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("gid", "rank", "other_gid", "rating")
    )


# Reference SQL (DuckDB) for co-view operators; {where} narrows the scanned shard days.
SESSION_ITEM_COUNTS_SQL_TEMPLATE = """
SELECT gid, session_id, count(*) AS n_views
FROM weblog
WHERE page_type = 'gop' AND gid IS NOT NULL AND gid <> ''
  AND session_id IS NOT NULL AND session_id <> '' {where}
GROUP BY gid, session_id
"""

BANDED_SQL_TEMPLATE = (
    "SELECT * FROM (" + SESSION_ITEM_COUNTS_SQL_TEMPLATE + ") AS c WHERE n_views BETWEEN 3 AND 50"
)

COVIEW_PAIRS_SQL_TEMPLATE = (
    "SELECT a.gid, a.session_id, b.gid AS other_gid FROM ("
    + BANDED_SQL_TEMPLATE
    + ") AS a JOIN ("
    + BANDED_SQL_TEMPLATE
    + ") AS b ON a.session_id = b.session_id WHERE a.gid <> b.gid"
)

COVIEW_SUPPORT_SQL_TEMPLATE = (
    "SELECT gid, other_gid, count(DISTINCT session_id) AS rating FROM ("
    + COVIEW_PAIRS_SQL_TEMPLATE
    + ") AS p GROUP BY gid, other_gid"
)

COVIEW_RATINGS_SQL_TEMPLATE = "SELECT * FROM (" + COVIEW_SUPPORT_SQL_TEMPLATE + ") AS s WHERE rating >= 3"

WINDOW_DISTINCT_SESSIONS_SQL_TEMPLATE = (
    "SELECT gid, session_id, other_gid, count(*) OVER (PARTITION BY gid, other_gid) AS rating FROM ("
    + COVIEW_PAIRS_SQL_TEMPLATE
    + ") AS p"
)

COVIEW_SESSION_FANOUT_SQL_TEMPLATE = (
    "SELECT session_id, count(*) AS n_items, count(*) * (count(*) - 1) AS n_pairs FROM ("
    + BANDED_SQL_TEMPLATE
    + ") AS b GROUP BY session_id"
)

COVIEW_TOP_NEIGHBORS_SQL_TEMPLATE = (
    "SELECT gid, CAST(rank AS INTEGER) AS rank, other_gid, rating FROM ("
    "SELECT *, row_number() OVER (PARTITION BY gid ORDER BY rating DESC, other_gid) AS rank FROM ("
    + COVIEW_RATINGS_SQL_TEMPLATE
    + ") AS r) AS t WHERE rank <= 10"
)


def coview_sql(template: str, begin: str | None = None, end: str | None = None) -> str:
    """Fill a co-view SQL template, optionally limited to shard days ``[begin, end]``."""
    where = f"AND day BETWEEN DATE '{begin}' AND DATE '{end}'" if begin else ""
    return template.replace("{where}", where)
