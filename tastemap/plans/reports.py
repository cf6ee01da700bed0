"""Batch reports: each reads the input tables and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import coview, dictionary, quality, ratings, repeated_exports, scoring
from tastemap.plans.schedule import ORDER_WEEK, VIEW_MONTH
from tastemap.sources import rating_lines
from tastemap.sources.tables import read_table, scan_date_range


def _weblog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weblog")


# ---- scans and filters -------------------------------------------------------------------------

def weblog_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-log rows of the scheduled month, by shard day."""
    return scan_date_range(_weblog(spark, tables_dir), *VIEW_MONTH)


def order_lines_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of the scheduled week, by shard day."""
    return scan_date_range(read_table(spark, tables_dir, "order_lines"), *ORDER_WEEK)


def product_page_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-log rows that are product page loads."""
    return ratings.filter_product_views(_weblog(spark, tables_dir))


def rows_with_valid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-log rows whose member and product keys are both present."""
    return ratings.filter_valid_keys(_weblog(spark, tables_dir), ["uid", "gid"])


# ---- ratings -----------------------------------------------------------------------------------

def daily_view_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily view scores over every shard day."""
    return ratings.daily_view_scores(_weblog(spark, tables_dir))


def view_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View ratings over every shard day."""
    return ratings.view_ratings(_weblog(spark, tables_dir))


def order_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ratings over every shard day."""
    return ratings.order_ratings(read_table(spark, tables_dir, "order_lines"))


def ordering_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members that have at least one order rating."""
    valid = ratings.filter_valid_keys(read_table(spark, tables_dir, "order_lines").select("uid", "gid"))
    return ratings.distinct_keys(valid, ["uid"])


def view_ratings_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three view ratings in key order."""
    return ratings.preview_ratings(view_ratings(spark, tables_dir), 3)


# ---- dictionaries ------------------------------------------------------------------------------

def view_user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids of the members that have a view rating."""
    return dictionary.user_dictionary(view_ratings(spark, tables_dir))


def view_item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids of the products that have a view rating."""
    return dictionary.item_dictionary(view_ratings(spark, tables_dir))


def encoded_view_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View ratings over every shard day with dense integer ids."""
    rated = view_ratings(spark, tables_dir).checkpoint(eager=True)
    return dictionary.encode_ratings(rated, dictionary.user_dictionary(rated), dictionary.item_dictionary(rated))


# ---- co-views ----------------------------------------------------------------------------------

def session_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product page events per product and session, every shard day."""
    return coview.session_item_counts(_weblog(spark, tables_dir))


def banded_session_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(product, session) groups inside the 3..50 view band."""
    return coview.filter_view_band(session_item_counts(spark, tables_dir))


def coview_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-level pair rows of every shard day."""
    return coview.coview_pairs(banded_session_items(spark, tables_dir))


def coview_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions per ordered product pair, before the support threshold."""
    return coview.coview_support(coview_pairs(spark, tables_dir))


def coview_min_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered product pairs seen in at least 3 sessions, every shard day."""
    return coview.filter_min_support(coview_support(spark, tables_dir))


def coview_pairs_with_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-level pair rows with the pair's distinct-session count attached."""
    return coview.window_distinct_sessions(coview_pairs(spark, tables_dir))


def coview_session_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banded products and pair rows per session."""
    return coview.coview_session_fanout(banded_session_items(spark, tables_dir))


def coview_top_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's 10 most co-viewed partners in the scheduled month."""
    month = scan_date_range(_weblog(spark, tables_dir), *VIEW_MONTH)
    return coview.coview_top_neighbors(coview.coview_ratings(month), 10)


# ---- rating lines ------------------------------------------------------------------------------

def repeated_exports_of_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating shards that repeat another one, and the shard that they repeat."""
    return repeated_exports.find_repeated_exports(read_table(spark, tables_dir, "rating_lines"))


def rating_lines_without_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rating lines with every header copy removed."""
    return rating_lines.drop_repeated_headers(read_table(spark, tables_dir, "rating_lines"))


def loaded_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings of every valid exported rating line."""
    return rating_lines.read_ratings(read_table(spark, tables_dir, "rating_lines"))


def malformed_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rating lines that are neither headers nor valid data."""
    return rating_lines.quarantine_lines(read_table(spark, tables_dir, "rating_lines"))


# ---- quality -----------------------------------------------------------------------------------

def weblog_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality report on the page log."""
    return quality.validate_weblog(_weblog(spark, tables_dir))


# ---- scoring -----------------------------------------------------------------------------------

def _factors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "user_factors"), read_table(spark, tables_dir, "item_factors")


def user_item_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user against every item by dot product."""
    return scoring.score_user_items(*_factors(spark, tables_dir))


def item_pair_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered item pair by cosine."""
    return scoring.score_item_pairs(read_table(spark, tables_dir, "item_factors"))


def top_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 10 best items by dot product; rated items stay eligible."""
    return scoring.recommend_for_users(*_factors(spark, tables_dir), k=10)


def top_unrated_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 10 best items by dot product among items the user has not rated."""
    rated = loaded_ratings(spark, tables_dir).select("user_id", "item_id")
    return scoring.recommend_for_users(*_factors(spark, tables_dir), k=10, rated=rated)


def nearest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's 10 nearest items by cosine, itself eligible."""
    return scoring.similar_items(read_table(spark, tables_dir, "item_factors"), 10, include_self=True)


def nearest_other_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's 9 nearest other items by cosine."""
    return scoring.similar_items(read_table(spark, tables_dir, "item_factors"), 9, include_self=False)


def predicted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded rating with the model's prediction."""
    return scoring.predict_ratings(loaded_ratings(spark, tables_dir), *_factors(spark, tables_dir)).select(
        "shard", "line_no", "user_id", "item_id", "rating", "prediction"
    )


def model_training_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the model over the loaded ratings."""
    return scoring.training_rmse(predicted_ratings(spark, tables_dir))


# ---- estimates ---------------------------------------------------------------------------------

def estimated_dictionary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct members and products behind view ratings.

    Uses mergeable DataSketches HLL sketches with 2^16 buckets (about 0.4%
    relative error): each task sketches its rows and only the fixed-size
    sketches are shuffled and merged.
    """
    rated = view_ratings(spark, tables_dir)
    return rated.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", 16)).cast("long").alias("n_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("gid", 16)).cast("long").alias("n_items"),
    )


def approximate_coview_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs co-viewed in at least 3 sessions, with HyperLogLog session counts.

    Each pair's sketch is merged map-side, so even a pair seen in most
    sessions costs a fixed-size sketch per task instead of its session list.
    """
    pairs = coview_pairs(spark, tables_dir)
    # DataSketches HLL: exact while a pair's sketch is still a short list,
    # about 1.6% relative error once it switches to 2^12 buckets.
    estimated = pairs.groupBy("gid", "other_gid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", 12)).cast("long").alias("rating")
    )
    return coview.filter_min_support(estimated)


# Reference SQL (DuckDB) for the reports that combine several operators.
def _month(sql: str, table: str = "weblog", days: tuple[str, str] = VIEW_MONTH) -> str:
    """Restrict every scan of ``table`` in ``sql`` to shard days ``days``."""
    return sql.replace(
        f"FROM {table}\n", f"FROM (SELECT * FROM {table} WHERE day BETWEEN DATE '{days[0]}' AND DATE '{days[1]}') AS {table}\n"
    )


WEBLOG_MONTH_SQL = f"SELECT * FROM weblog WHERE day BETWEEN DATE '{VIEW_MONTH[0]}' AND DATE '{VIEW_MONTH[1]}'"
ORDER_LINES_WEEK_SQL = f"SELECT * FROM order_lines WHERE day BETWEEN DATE '{ORDER_WEEK[0]}' AND DATE '{ORDER_WEEK[1]}'"


def _encoded_sql(ratings_sql: str) -> str:
    return dictionary.ENCODE_RATINGS_SQL_TEMPLATE.format(
        ratings=ratings_sql,
        users=dictionary.USER_DICTIONARY_SQL_TEMPLATE.format(ratings=ratings_sql),
        items=dictionary.ITEM_DICTIONARY_SQL_TEMPLATE.format(ratings=ratings_sql),
    )


VIEW_USER_DICTIONARY_SQL = dictionary.USER_DICTIONARY_SQL_TEMPLATE.format(ratings=ratings.VIEW_RATINGS_SQL)
VIEW_ITEM_DICTIONARY_SQL = dictionary.ITEM_DICTIONARY_SQL_TEMPLATE.format(ratings=ratings.VIEW_RATINGS_SQL)
ENCODED_VIEW_RATINGS_SQL = _encoded_sql(ratings.VIEW_RATINGS_SQL)
ENCODED_VIEW_RATINGS_MONTH_SQL = _encoded_sql(_month(ratings.VIEW_RATINGS_SQL))
ENCODED_ORDER_RATINGS_WEEK_SQL = _encoded_sql(_month(ratings.ORDER_RATINGS_SQL, "order_lines", ORDER_WEEK))

SESSION_ITEM_COUNTS_SQL = coview.coview_sql(coview.SESSION_ITEM_COUNTS_SQL_TEMPLATE)
BANDED_SESSION_ITEMS_SQL = coview.coview_sql(coview.BANDED_SQL_TEMPLATE)
COVIEW_PAIRS_SQL = coview.coview_sql(coview.COVIEW_PAIRS_SQL_TEMPLATE)
COVIEW_SUPPORT_SQL = coview.coview_sql(coview.COVIEW_SUPPORT_SQL_TEMPLATE)
COVIEW_MIN_SUPPORT_SQL = coview.coview_sql(coview.COVIEW_RATINGS_SQL_TEMPLATE)
COVIEW_PAIRS_WITH_SUPPORT_SQL = coview.coview_sql(coview.WINDOW_DISTINCT_SESSIONS_SQL_TEMPLATE)
COVIEW_SESSION_FANOUT_SQL = coview.coview_sql(coview.COVIEW_SESSION_FANOUT_SQL_TEMPLATE)
COVIEW_RATINGS_MONTH_SQL = coview.coview_sql(coview.COVIEW_RATINGS_SQL_TEMPLATE, *VIEW_MONTH)
COVIEW_TOP_NEIGHBORS_SQL = coview.coview_sql(coview.COVIEW_TOP_NEIGHBORS_SQL_TEMPLATE, *VIEW_MONTH)

ENCODED_COVIEW_RATINGS_MONTH_SQL = f"""
WITH r AS ({COVIEW_RATINGS_MONTH_SQL}),
d AS (SELECT gid, CAST(row_number() OVER (ORDER BY gid) AS INTEGER) AS item_id
      FROM (SELECT gid FROM r UNION SELECT other_gid FROM r) AS k)
SELECT a.item_id, b.item_id AS other_item_id, r.rating
FROM r JOIN d a ON r.gid = a.gid JOIN d b ON r.other_gid = b.gid
"""

TOP_UNRATED_ITEMS_PER_USER_SQL = f"""
SELECT user_id, item_id, CAST(rank AS INTEGER) AS rank, score FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.item_id) AS rank
  FROM ({scoring.USER_ITEM_SCORES_SQL}) AS s
  WHERE NOT EXISTS (SELECT 1 FROM ({rating_lines.READ_RATINGS_SQL}) AS r
                    WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
) AS t WHERE rank <= 10
"""

PREDICTED_RATINGS_SQL = f"""
SELECT r.shard, r.line_no, r.user_id, r.item_id, r.rating,
  CASE WHEN u.id IS NULL OR i.id IS NULL THEN NULL
       ELSE list_sum(list_transform(range(1, len(u.features) + 1),
                                    lambda p: u.features[p]::DOUBLE * i.features[p]::DOUBLE)) END AS prediction
FROM ({rating_lines.READ_RATINGS_SQL}) AS r
LEFT JOIN user_factors u ON u.id = r.user_id
LEFT JOIN item_factors i ON i.id = r.item_id
"""

MODEL_TRAINING_ERROR_SQL = f"""
SELECT count(prediction) AS n, count(*) - count(prediction) AS n_unscored,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM ({PREDICTED_RATINGS_SQL}) AS p
"""

RATING_JOB_ROW_COUNTS_SQL = f"""
SELECT 'view_ratings' AS stage, count(*) AS n_rows FROM ({_month(ratings.VIEW_RATINGS_SQL)}) AS t
UNION ALL SELECT 'view_users', count(DISTINCT uid) FROM ({_month(ratings.VIEW_RATINGS_SQL)}) AS t
UNION ALL SELECT 'view_items', count(DISTINCT gid) FROM ({_month(ratings.VIEW_RATINGS_SQL)}) AS t
UNION ALL SELECT 'view_encoded', count(*) FROM ({_month(ratings.VIEW_RATINGS_SQL)}) AS t
UNION ALL SELECT 'order_ratings', count(*) FROM ({_month(ratings.ORDER_RATINGS_SQL, "order_lines", ORDER_WEEK)}) AS t
UNION ALL SELECT 'order_users', count(DISTINCT uid) FROM ({_month(ratings.ORDER_RATINGS_SQL, "order_lines", ORDER_WEEK)}) AS t
UNION ALL SELECT 'order_items', count(DISTINCT gid) FROM ({_month(ratings.ORDER_RATINGS_SQL, "order_lines", ORDER_WEEK)}) AS t
UNION ALL SELECT 'order_encoded', count(*) FROM ({_month(ratings.ORDER_RATINGS_SQL, "order_lines", ORDER_WEEK)}) AS t
UNION ALL SELECT 'coview_pairs', count(*) FROM ({coview.coview_sql(coview.COVIEW_PAIRS_SQL_TEMPLATE, *VIEW_MONTH)}) AS t
UNION ALL SELECT 'coview_ratings', count(*) FROM ({COVIEW_RATINGS_MONTH_SQL}) AS t
"""

SAVED_FACTORS_SQL = """
SELECT 'user' AS side, id, features FROM user_factors
UNION ALL SELECT 'item' AS side, id, features FROM item_factors
"""

APPENDED_RATINGS_SQL = f"SELECT user_id, item_id, rating FROM ({rating_lines.READ_RATINGS_SQL}) AS r"
RELOADED_VIEW_RATINGS_SQL = ENCODED_VIEW_RATINGS_MONTH_SQL


def approximate_top_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 10 best items by dot product, searching only the nearest item clusters."""
    from tastemap.operators import approximate

    return approximate.approximate_recommend_for_users(*_factors(spark, tables_dir), 10)


def approximate_search_effort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many items the approximate search scores for each user, to choose how many clusters it probes."""
    from tastemap.operators import approximate

    return approximate.probe_statistics(*_factors(spark, tables_dir), 10).withColumnRenamed("qid", "user_id")


def approximate_nearest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's 10 nearest items by cosine, searching only the nearest item clusters."""
    from tastemap.operators import approximate

    return approximate.approximate_similar_items(read_table(spark, tables_dir, "item_factors"), 10)


def rating_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded ratings projected onto the ``(user_id, item_id, rating)`` training triple."""
    return ratings.project_rating_triples(loaded_ratings(spark, tables_dir), "user_id", "item_id", "rating")


def rating_cosines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every loaded rating, the cosine between the user's and the item's factor vectors.

    Shows how well each rated pair lines up in the model's direction space;
    NULL when either vector is missing, 0.0 against a zero vector.
    """
    from tastemap.functions.columns import factor_cosine

    users = read_table(spark, tables_dir, "user_factors").select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    items = read_table(spark, tables_dir, "item_factors").select(F.col("id").alias("item_id"), F.col("features").alias("_i"))
    rated = loaded_ratings(spark, tables_dir).join(users, "user_id", "left").join(items, "item_id", "left")
    return rated.select("shard", "line_no", "user_id", "item_id", factor_cosine("_u", "_i").alias("cosine"))


RATING_COSINES_SQL = f"""
SELECT r.shard, r.line_no, r.user_id, r.item_id,
  CASE WHEN u.id IS NULL OR i.id IS NULL THEN NULL
       WHEN {scoring._DOT.format(a="u.features", b="u.features")} = 0
         OR {scoring._DOT.format(a="i.features", b="i.features")} = 0 THEN 0.0
       ELSE {scoring._DOT.format(a="u.features", b="i.features")}
            / (sqrt({scoring._DOT.format(a="u.features", b="u.features")})
               * sqrt({scoring._DOT.format(a="i.features", b="i.features")})) END AS cosine
FROM ({rating_lines.READ_RATINGS_SQL}) AS r
LEFT JOIN user_factors u ON u.id = r.user_id
LEFT JOIN item_factors i ON i.id = r.item_id
"""
