"""Jobs around saved factor models: import, serve without training, judge by purchases, compare with co-views.

Like the jobs in ``jobs``, each takes DataFrames and an output folder, stores its tables with
overwrite and returns a ``JobResult``; the functions at the end run them over a folder of tables.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.columns import is_present
from tastemap.operators import coview, factor_model, fold_in, ratings, scoring
from tastemap.plans.jobs import JobResult, encoded_coview_ratings_job
from tastemap.plans.schedule import PURCHASE_DAYS, VIEW_MONTH
from tastemap.sources import sinks
from tastemap.sources.tables import read_table, scan_date_range
from tastemap.workspace import fresh_folder


def import_model_job(spark: SparkSession, trainer_folder: str, out: str) -> JobResult:
    """Store a model saved by the older RDD-based trainer in the form that the scoring jobs load.

    The folder holds ``data/user`` and ``data/product``.  A model whose ids repeat, or whose vectors are
    missing or differ in length, is refused before anything is replaced.
    """
    users, items = factor_model.load_factors(spark, trainer_folder)
    for side, factors in (("user", users), ("product", items)):
        n, ids, vectors, shortest, longest = factors.agg(
            F.count(F.lit(1)), F.count_distinct("id"), F.count("features"), F.min(F.size("features")), F.max(F.size("features"))
        ).first()
        if not n == ids == vectors or shortest != longest:
            raise ValueError(f"{trainer_folder}/data/{side}: {n} rows, {ids} ids, {vectors} vectors of {shortest} to {longest} values")
    factor_model.save_factors(users, items, out)
    users, items = factor_model.load_factors(spark, out)
    return JobResult(factor_model.factors_by_side(users, items), {"user_factors": users, "item_factors": items})


def recommend_without_training_job(rated: DataFrame, item_factors: DataFrame, item_keys: DataFrame, out: str, k: int = 10) -> JobResult:
    """The k best products of every member in ``rated (uid, gid, rating)``, newcomers included, by a model's item side."""
    items = sinks.store_table(fold_in.known_items(item_factors, item_keys), f"{out}/items")
    vectors = fold_in.member_vectors(rated.join(items.withColumnRenamed("id", "item_id"), "gid"))
    members = sinks.store_table(vectors.withColumn("id", F.monotonically_increasing_id()), f"{out}/members")
    best = scoring.top_k(members, items, k)
    named = best.join(members.select(F.col("id").alias("qid"), "uid"), "qid").join(items.select(F.col("id").alias("cid"), "gid"), "cid")
    found = sinks.store_table(named.select("uid", "rank", "gid", "score"), f"{out}/recommendations")
    return JobResult(found, {"recommendations": found})


def evaluate_recommendations_job(user_factors: DataFrame, item_factors: DataFrame, user_keys: DataFrame, item_keys: DataFrame,
                                 purchases: DataFrame, out: str, k: int = 10) -> JobResult:
    """How many of the products that each member bought (``purchases``: uid, gid) were among the k recommended.

    Only members with purchases are scored.  The second table, ``summary``, averages over them.
    """
    bought = purchases.where(is_present("uid") & is_present("gid")).select("uid", "gid").distinct()
    bought = sinks.store_table(bought, f"{out}/bought")
    buyers = user_keys.join(bought.groupBy("uid").agg(F.count(F.lit(1)).alias("n_bought")), "uid")
    buyers = sinks.store_table(user_factors.join(buyers, "id").select("id", "uid", "n_bought", "features"), f"{out}/buyers")
    best = scoring.top_k_with_settled_ties(buyers, item_factors, k)
    hits = (
        best.join(item_keys.select(F.col("id").alias("cid"), "gid"), "cid")
        .join(buyers.select(F.col("id").alias("qid"), "uid"), "qid")
        .join(bought, ["uid", "gid"])
        .groupBy(F.col("qid").alias("id"))
        .agg(F.count_distinct("gid").alias("n_hits"), F.min("rank").alias("first_hit_rank"))
    )
    judged = buyers.join(hits, "id", "left").select(
        F.col("id").alias("user_id"), "uid", "n_bought", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"),
        "first_hit_rank", (F.coalesce("n_hits", F.lit(0)) / F.col("n_bought")).alias("recall"),
    )
    judged = sinks.store_table(judged, f"{out}/members")
    summary = judged.agg(
        F.count(F.lit(1)).alias("n_members"), F.avg((F.col("n_hits") > 0).cast("double")).alias("share_with_hit"),
        F.avg(F.col("n_hits") / k).alias("mean_precision"), F.avg("recall").alias("mean_recall"),
    )
    return JobResult(judged, {"members": judged, "summary": sinks.store_table(summary, f"{out}/summary")})


def coview_agreement_job(weblog: DataFrame, out: str, begin: str, end: str, k: int = 10) -> JobResult:
    """How many of each product's k most co-viewed products are also nearest by a model of the co-views."""
    base = encoded_coview_ratings_job(weblog, out, begin, end)
    model = factor_model.train_als(base.result, user_col="item_id", item_col="other_item_id")
    near = scoring.similar_items(factor_model.model_factors(model)[1], k)
    keys = base.tables["coview_items"]
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("rank", "near_gid"))), lambda x: x["near_gid"])
    modelled = (
        near.join(keys.select("item_id", "gid"), "item_id")
        .join(keys.select(F.col("item_id").alias("neighbor_id"), F.col("gid").alias("near_gid")), "neighbor_id")
        .groupBy("gid").agg(in_order.alias("model_neighbors"))
    )
    counted = coview.coview_top_neighbors(base.tables["coview_ratings"], k).groupBy("gid").agg(F.collect_list("other_gid").alias("neighbors"))
    shared = F.size(F.array_intersect("neighbors", "model_neighbors")).cast("long")
    compared = counted.join(modelled, "gid").select(
        "gid", F.size("neighbors").cast("long").alias("n_neighbors"), "model_neighbors",
        shared.alias("n_shared"), (shared / F.size("neighbors")).alias("share"),
    )
    compared = sinks.store_table(compared, f"{out}/agreement")
    return JobResult(compared, {**base.tables, "agreement": compared})


def decode_recommendations(recommended: DataFrame, user_keys: DataFrame, item_keys: DataFrame) -> DataFrame:
    """Recommendations with the keys of members and products; an id without a key keeps its row and gets NULL."""
    users = user_keys.select(F.col("id").alias("user_id"), "uid")
    items = item_keys.select(F.col("id").alias("item_id"), "gid")
    return recommended.join(users, "user_id", "left").join(items, "item_id", "left").select("user_id", "uid", "rank", "item_id", "gid", "score")


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def recommendations_without_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every member with page views of known products, from the item side of a saved model."""
    weblog, *model = _tables(spark, tables_dir, "weblog", "item_factors", "item_keys")
    return recommend_without_training_job(ratings.view_ratings(weblog), *model, fresh_folder(spark, "fold-in")).report().result


def recommendations_judged_by_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits among the ten recommended products per member who bought something after the training month."""
    *model, order_lines = _tables(spark, tables_dir, "user_factors", "item_factors", "user_keys", "item_keys", "order_lines")
    job = evaluate_recommendations_job(*model, scan_date_range(order_lines, *PURCHASE_DAYS), fresh_folder(spark, "evaluation")).report()
    summary = job.tables["summary"].first()
    if summary["n_members"]:
        print("members with a hit: {share_with_hit:.4f}, mean precision: {mean_precision:.4f}, mean recall: {mean_recall:.4f}".format(**summary.asDict()), file=sys.stderr)
    return job.result


def coview_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement between counted and modelled neighbours in the scheduled month."""
    return coview_agreement_job(*_tables(spark, tables_dir, "weblog"), fresh_folder(spark, "agreement"), *VIEW_MONTH).report().result


def decoded_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's ten best items with their keys, ready to show."""
    users, items, *keys = _tables(spark, tables_dir, "user_factors", "item_factors", "user_keys", "item_keys")
    return decode_recommendations(scoring.recommend_for_users(users, items), *keys)
