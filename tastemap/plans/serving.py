"""Jobs that keep a saved model usable and put its results to work.

As in ``jobs``, each job stores its tables with overwrite and returns a ``JobResult``.  The functions at
the end run them over a folder of tables.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import coview, dictionary, explanations, model_checks, purchases, ratings, scoring, visits
from tastemap.plans.jobs import JobResult
from tastemap.plans.schedule import PURCHASE_DAYS, VIEW_MONTH
from tastemap.sources import rating_lines, sinks
from tastemap.sources.tables import read_table, scan_date_range
from tastemap.workspace import fresh_folder


def extend_dictionaries_job(rated: DataFrame, user_keys: DataFrame, item_keys: DataFrame, user_factors: DataFrame,
                            item_factors: DataFrame, out: str) -> JobResult:
    """Both dictionaries of a saved model, with ids of their own for the new keys of ``rated (uid, gid)``."""
    sides = {"user": (user_keys, "uid", user_factors), "item": (item_keys, "gid", item_factors)}
    tables = {
        f"{side}_keys": sinks.store_table(dictionary.extend_dictionary(known, rated, key, factors), f"{out}/{side}_keys")
        for side, (known, key, factors) in sides.items()
    }
    both = [
        tables[f"{side}_keys"].select(F.lit(side).alias("side"), "id", F.col(key).alias("key"), "is_new") for side, (_, key, _) in sides.items()
    ]
    return JobResult(both[0].unionByName(both[1]), tables)


def recommend_for_visits_job(weblog: DataFrame, out: str, month: tuple[str, str], days: tuple[str, str], k: int = 10) -> JobResult:
    """The k products most co-viewed, in ``month``, with what each visit of ``days`` saw."""
    rated = sinks.store_table(coview.coview_ratings(scan_date_range(weblog, *month)), f"{out}/coview")
    viewed = sinks.store_table(visits.viewed_products(scan_date_range(weblog, *days)), f"{out}/viewed")
    found = sinks.store_table(visits.recommend_for_visits(viewed, rated, k), f"{out}/recommendations")
    return JobResult(found, {"coview_ratings": rated, "viewed": viewed, "recommendations": found})


def explain_recommendations_job(user_factors: DataFrame, item_factors: DataFrame, rated: DataFrame, out: str, k: int = 10) -> JobResult:
    """Each user's k best items, each with the rated item that is most like it."""
    best = scoring.top_k_with_settled_ties(user_factors, item_factors, k)
    best = sinks.store_table(best.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("item_id")), f"{out}/recommendations")
    found = sinks.store_table(explanations.explain_recommendations(best, rated, item_factors), f"{out}/explained")
    return JobResult(found, {"explained": found})


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def dictionaries_with_new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved dictionaries, extended by the members and products that are new in the page log."""
    weblog, *model = _tables(spark, tables_dir, "weblog", "user_keys", "item_keys", "user_factors", "item_factors")
    return extend_dictionaries_job(ratings.view_ratings(weblog).checkpoint(), *model, fresh_folder(spark, "dictionaries")).report().result


def visit_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every visit after the scheduled month."""
    job = recommend_for_visits_job(*_tables(spark, tables_dir, "weblog"), fresh_folder(spark, "visits"), VIEW_MONTH, PURCHASE_DAYS)
    return job.report().result


def explained_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's ten best items and the rated items that explain them."""
    users, items, lines = _tables(spark, tables_dir, "user_factors", "item_factors", "rating_lines")
    return explain_recommendations_job(users, items, rating_lines.read_ratings(lines), fresh_folder(spark, "explained")).report().result


def orders_with_earlier_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with the member's earlier views of the product; reports the share of lines that have any."""
    found = sinks.store_table(purchases.match_orders_to_views(*_tables(spark, tables_dir, "order_lines", "weblog")), fresh_folder(spark, "orders-views"))
    share = found.agg(F.avg((F.col("n_views") > 0).cast("double"))).first()[0]
    print(f"order lines with an earlier view: {share or 0:.4f}", file=sys.stderr)
    return found


def model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is missing or broken in a saved model, one row for users and one for items."""
    *model, lines = _tables(spark, tables_dir, "user_factors", "item_factors", "user_keys", "item_keys", "rating_lines")
    return model_checks.validate_model(*model, rating_lines.read_ratings(lines))
