"""End-to-end jobs that store their tables, plus runnable wrappers.

A job takes its inputs as DataFrames and an output folder, stores every
intermediate table a later stage scans (so nothing is recomputed and lineage
is cut), exports what downstream tools read, and reports row counts.  Each
stored table is written with overwrite, so a rerun after a stop converges to
the same tables.

The wrappers at the bottom take ``(spark, tables_dir)``, run a job over the
input tables into a fresh folder below the shared checkpoint location, and
return its main result.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.operators import coview, dictionary, factor_model, ratings, scoring
from tastemap.plans.schedule import ORDER_WEEK, VIEW_MONTH
from tastemap.sources import rating_lines, sinks
from tastemap.sources.tables import read_table, scan_date_range
from tastemap.workspace import fresh_folder


@dataclass
class JobResult:
    """The main result of a job, its stored tables by name, and their row counts."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def row_counts(self) -> DataFrame:
        return stage_row_counts(self.tables)

    def report(self) -> "JobResult":
        """Print the row count of every stored table, and of each kind of line that was loaded; return self."""
        for row in self.row_counts().collect():
            print(f"stored {row.stage}: {row.n_rows} rows", file=sys.stderr)
        if "line_counts" in self.tables:
            for row in self.tables["line_counts"].orderBy("kind").collect():
                print(f"read {row.n_lines} {row.kind} lines", file=sys.stderr)
        return self


def stage_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(stage, n_rows)``: one row per named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- rating jobs -------------------------------------------------------------------------------

def encoded_rating_tables(raw: DataFrame, out: str, prefix: str) -> JobResult:
    """Store raw ratings, both dictionaries and encoded ratings; export the encoded ones as CSV.

    Dictionaries are stored beside their own ratings, so view and order jobs
    never overwrite each other's ids.
    """
    raw = sinks.store_table(raw, f"{out}/ratings")
    users = sinks.store_table(dictionary.user_dictionary(raw), f"{out}/users")
    items = sinks.store_table(dictionary.item_dictionary(raw), f"{out}/items")
    encoded = sinks.store_table(dictionary.encode_ratings(raw, users, items), f"{out}/encoded")
    sinks.export_ratings_csv(encoded, f"{out}/export")
    return JobResult(
        encoded,
        {f"{prefix}_ratings": raw, f"{prefix}_users": users, f"{prefix}_items": items, f"{prefix}_encoded": encoded},
    )


def view_ratings_job(weblog: DataFrame, out: str, begin: str, end: str) -> JobResult:
    """Page views of shard days ``[begin, end]`` into encoded view ratings and dictionaries."""
    return encoded_rating_tables(ratings.view_ratings(scan_date_range(weblog, begin, end)), out, "view")


def order_ratings_job(order_lines: DataFrame, out: str, begin: str, end: str) -> JobResult:
    """Order lines of shard days ``[begin, end]`` into encoded order ratings and dictionaries."""
    return encoded_rating_tables(ratings.order_ratings(scan_date_range(order_lines, begin, end)), out, "order")


def coview_ratings_job(weblog: DataFrame, out: str, begin: str, end: str) -> JobResult:
    """Co-view ratings of shard days ``[begin, end]``; stores pairs and ratings, exports raw keys."""
    month = scan_date_range(weblog, begin, end)
    pairs = sinks.store_table(
        coview.coview_pairs(coview.filter_view_band(coview.session_item_counts(month))), f"{out}/pairs"
    )
    rated = sinks.store_table(coview.filter_min_support(coview.coview_support(pairs)), f"{out}/ratings")
    rated.write.mode("overwrite").option("header", True).option("compression", "gzip").csv(f"{out}/export")
    return JobResult(rated, {"coview_pairs": pairs, "coview_ratings": rated})


def encoded_coview_ratings_job(weblog: DataFrame, out: str, begin: str, end: str) -> JobResult:
    """Co-view ratings with both products encoded by one shared item dictionary."""
    base = coview_ratings_job(weblog, f"{out}/coview", begin, end)
    items = sinks.store_table(dictionary.shared_item_dictionary(base.result), f"{out}/items")
    encoded = sinks.store_table(dictionary.encode_item_pairs(base.result, items), f"{out}/encoded")
    sinks.export_ratings_csv(
        encoded.select(F.col("item_id").alias("user_id"), F.col("other_item_id").alias("item_id"), "rating"),
        f"{out}/export",
    )
    tables = dict(base.tables)
    tables.update({"coview_items": items, "coview_encoded": encoded})
    return JobResult(encoded, tables)


# ---- loading, training, scoring jobs -----------------------------------------------------------

def load_rating_shards_job(lines: DataFrame, out: str) -> JobResult:
    """Typed ratings of every valid shard line, replacing an earlier load; bad lines set aside.

    Lines are read and classified once and stored by kind; the loaded,
    quarantine and count tables are all written from that table.
    """
    classified = rating_lines.classify_lines(lines)
    classified.write.mode("overwrite").parquet(f"{out}/lines", partitionBy="kind")
    classified = lines.sparkSession.read.schema(classified.schema).parquet(f"{out}/lines")
    loaded = sinks.store_table(rating_lines.typed_data_lines(classified), f"{out}/ratings")
    bad = sinks.store_table(
        classified.where(F.col("kind") == "malformed").select("shard", "line_no", "line"), f"{out}/quarantine"
    )
    kinds = sinks.store_table(
        classified.groupBy("kind").agg(F.count(F.lit(1)).alias("n_lines")), f"{out}/line_counts"
    )
    return JobResult(loaded, {"loaded": loaded, "quarantine": bad, "line_counts": kinds})


def train_model_job(lines: DataFrame, out: str, **als_params) -> JobResult:
    """Load rating shards, fit explicit ALS and save the model; returns its factors by side."""
    loaded = load_rating_shards_job(lines, f"{out}/load")
    model = factor_model.train_als(loaded.result, **als_params)
    factor_model.save_model(model, f"{out}/model")
    users, items = factor_model.load_factors(loaded.result.sparkSession, f"{out}/model")
    tables = dict(loaded.tables)
    tables.update({"user_factors": users, "item_factors": items})
    return JobResult(factor_model.factors_by_side(users, items), tables)


def recommend_job(user_factors: DataFrame, item_factors: DataFrame, out: str, k: int = 10) -> JobResult:
    """Each user's k best items, stored and written as text lines ``user_id,item_id,score``."""
    recs = sinks.store_table(scoring.recommend_for_users(user_factors, item_factors, k), f"{out}/table")
    sinks.write_result_lines(recs, ["user_id", "item_id", "score"], f"{out}/lines")
    return JobResult(recs, {"recommendations": recs})


def similar_items_job(item_factors: DataFrame, out: str, k: int = 10, include_self: bool = True) -> JobResult:
    """Each item's k nearest items, stored and written as CSV lines ``item_id,neighbor_id,similarity``."""
    near = sinks.store_table(scoring.similar_items(item_factors, k, include_self), f"{out}/table")
    sinks.write_csv(near, ["item_id", "neighbor_id", "similarity"], f"{out}/lines")
    return JobResult(near, {"neighbors": near})


def incremental_daily_scores_job(weblog: DataFrame, table: str, day: str) -> None:
    """Replace shard day ``day`` of the score table, which ``sinks.read_current_days`` reads; other days stay."""
    sinks.replace_day_partition(ratings.daily_view_scores(scan_date_range(weblog, day, day)), table, day)


def _recommend_from_ratings(base: JobResult, prefix: str, k: int = 10) -> DataFrame:
    model = factor_model.train_als(base.result)
    users, items = factor_model.model_factors(model)
    recs = scoring.recommend_for_users(users, items, k)
    return dictionary.decode_pairs(recs, base.tables[f"{prefix}_users"], base.tables[f"{prefix}_items"]).select(
        "uid", "gid", F.col("user_id").cast("int").alias("user_id"), F.col("item_id").cast("int").alias("item_id"), "rank", "score"
    )


# ---- (spark, tables_dir) wrappers --------------------------------------------------------------

def view_ratings_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded view ratings of the scheduled month."""
    return view_ratings_job(read_table(spark, tables_dir, "weblog"), fresh_folder(spark, "view-ratings"), *VIEW_MONTH).report().result


def order_ratings_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded order ratings of the scheduled week."""
    return order_ratings_job(read_table(spark, tables_dir, "order_lines"), fresh_folder(spark, "order-ratings"), *ORDER_WEEK).report().result


def coview_ratings_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-view ratings of the scheduled month."""
    return coview_ratings_job(read_table(spark, tables_dir, "weblog"), fresh_folder(spark, "coview-ratings"), *VIEW_MONTH).report().result


def encoded_coview_ratings_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-view ratings of the scheduled month, both products encoded."""
    return encoded_coview_ratings_job(
        read_table(spark, tables_dir, "weblog"), fresh_folder(spark, "coview-encoded"), *VIEW_MONTH
    ).report().result


def rating_job_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every table the three rating jobs store."""
    out = fresh_folder(spark, "stage-counts")
    weblog = read_table(spark, tables_dir, "weblog")
    tables: dict[str, DataFrame] = {}
    tables.update(view_ratings_job(weblog, f"{out}/view", *VIEW_MONTH).tables)
    tables.update(order_ratings_job(read_table(spark, tables_dir, "order_lines"), f"{out}/order", *ORDER_WEEK).tables)
    tables.update(coview_ratings_job(weblog, f"{out}/coview", *VIEW_MONTH).tables)
    return stage_row_counts(tables)


def view_ratings_stored_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View ratings written twice under one table name and read back: overwrite, not append."""
    path = f"{fresh_folder(spark, 'named-table')}/view_ratings"
    rated = ratings.view_ratings(read_table(spark, tables_dir, "weblog"))
    sinks.store_table(rated, path)
    return sinks.store_table(rated, path)


def ratings_appended_per_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating lines appended to one table that keeps each exported shard apart, repeats kept."""
    table = f"{fresh_folder(spark, 'appended')}/ratings"
    loaded = rating_lines.read_ratings(read_table(spark, tables_dir, "rating_lines"))
    sinks.append_table(loaded, table, "shard")
    return spark.read.schema(loaded.schema).parquet(table).select("user_id", "item_id", "rating")


def exported_view_ratings_reloaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month's encoded view ratings exported as gzip CSV shards and read back as typed ratings."""
    out = fresh_folder(spark, "export-reload")
    view_ratings_job(read_table(spark, tables_dir, "weblog"), out, *VIEW_MONTH)
    back = sinks.read_ratings_csv(spark, f"{out}/export")
    return back.select(
        F.col("user_id").cast("int").alias("user_id"), F.col("item_id").cast("int").alias("item_id"), "rating"
    )


def saved_and_loaded_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The given factor tables saved as a model folder and loaded back."""
    path = fresh_folder(spark, "model")
    factor_model.save_factors(read_table(spark, tables_dir, "user_factors"), read_table(spark, tables_dir, "item_factors"), path)
    return factor_model.factors_by_side(*factor_model.load_factors(spark, path))


def loaded_rating_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored typed rating table of a load of every exported shard."""
    return load_rating_shards_job(read_table(spark, tables_dir, "rating_lines"), fresh_folder(spark, "load")).report().result


def trained_model_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of the explicit rank-20 model fitted on every loaded rating line."""
    return train_model_job(read_table(spark, tables_dir, "rating_lines"), fresh_folder(spark, "train")).report().result


def recommendations_of_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 items for every user of the model whose factor tables lie in ``tables_dir``."""
    users, items = factor_model.load_factors(spark, tables_dir)
    return recommend_job(users, items, fresh_folder(spark, "recommend")).result


def neighbors_of_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 similar items, self eligible, for every item of the saved model."""
    _, items = factor_model.load_factors(spark, tables_dir)
    return similar_items_job(items, fresh_folder(spark, "similar")).result


def other_neighbors_of_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-9 similar other items for every item of the saved model."""
    _, items = factor_model.load_factors(spark, tables_dir)
    return similar_items_job(items, fresh_folder(spark, "similar-no-self"), 9, include_self=False).result


def recommendation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines written for each user's top-10 items, read back."""
    out = fresh_folder(spark, "recommend-lines")
    users, items = read_table(spark, tables_dir, "user_factors"), read_table(spark, tables_dir, "item_factors")
    recommend_job(users, items, out)
    return sinks.read_lines(spark, f"{out}/lines")


def neighbor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV lines written for each item's 10 nearest items, read back."""
    out = fresh_folder(spark, "neighbor-lines")
    similar_items_job(read_table(spark, tables_dir, "item_factors"), out)
    return sinks.read_lines(spark, f"{out}/lines")


def daily_scores_kept_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned score table after one run per shard day (the first day run twice)."""
    table = f"{fresh_folder(spark, 'daily-scores')}/scores"
    weblog = read_table(spark, tables_dir, "weblog")
    days = [r[0].isoformat() for r in weblog.select("day").distinct().orderBy(F.col("day").desc()).collect()]
    for day in days + days[-1:]:
        incremental_daily_scores_job(weblog, table, day)
    return sinks.read_current_days(spark, table).select("day", "uid", "gid", "score")


def views_to_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the month's page views: ratings, dictionaries, model, and the 10 best items per rated user."""
    base = view_ratings_job(read_table(spark, tables_dir, "weblog"), fresh_folder(spark, "views-to-recs"), *VIEW_MONTH)
    return _recommend_from_ratings(base, "view")


def orders_to_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the week's order lines: ratings, dictionaries, model, and the 10 best items per buyer."""
    base = order_ratings_job(
        read_table(spark, tables_dir, "order_lines"), fresh_folder(spark, "orders-to-recs"), *ORDER_WEEK
    )
    return _recommend_from_ratings(base, "order")


def coview_to_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the month's co-view ratings: encode, fit the model, list each product's 10 nearest products."""
    base = encoded_coview_ratings_job(
        read_table(spark, tables_dir, "weblog"), fresh_folder(spark, "coview-to-similar"), *VIEW_MONTH
    )
    model = factor_model.train_als(base.result, user_col="item_id", item_col="other_item_id")
    _, items = factor_model.model_factors(model)
    near = scoring.similar_items(items, 10)
    keys = base.tables["coview_items"]
    return (
        near.join(keys.select(F.col("item_id"), "gid"), "item_id")
        .join(keys.select(F.col("item_id").alias("neighbor_id"), F.col("gid").alias("neighbor_gid")), "neighbor_id")
        .select("item_id", "gid", "rank", "neighbor_id", "neighbor_gid", "similarity")
    )


def view_model_factors(spark: SparkSession, tables_dir: str, implicit: bool = False) -> DataFrame:
    """Factors of the rank-20 model fitted on encoded view ratings of every shard day."""
    from tastemap.plans.reports import encoded_view_ratings

    model = factor_model.train_als(encoded_view_ratings(spark, tables_dir).checkpoint(eager=True), implicit=implicit)
    return factor_model.factors_by_side(*factor_model.model_factors(model), id_type="int")


def implicit_view_model_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors of an implicit-feedback model: view ratings read as confidence, not values."""
    return view_model_factors(spark, tables_dir, implicit=True)


def _holdout_error(train: DataFrame, test: DataFrame, rank: int, reg_param: float, **als_params) -> DataFrame:
    model = factor_model.train_als(train, rank=rank, reg_param=reg_param, **als_params)
    users, items = factor_model.model_factors(model)
    return scoring.training_rmse(scoring.predict_ratings(test, users, items))


def _split(spark: SparkSession, tables_dir: str):
    loaded = rating_lines.read_ratings(read_table(spark, tables_dir, "rating_lines")).checkpoint(eager=True)
    # By pair, since exports loaded twice repeat their ratings.
    fold = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(5))
    return loaded.where(fold != 0), loaded.where(fold == 0)


def holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on 80% of the loaded ratings and measure error on the other 20%."""
    train, test = _split(spark, tables_dir)
    err = _holdout_error(train, test, factor_model.RANK, factor_model.REG_PARAM)
    n_train = train.count()
    return err.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test_scored"), "n_unscored", "rmse")


def tuned_model_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of each (rank, regularisation) setting; the lowest is marked chosen."""
    train, test = _split(spark, tables_dir)
    user_blocks, item_blocks = factor_model.side_by_side_blocks(train.count())

    def error(setting: tuple[int, float]) -> DataFrame:
        rank, reg = setting
        return _holdout_error(
            train, test, rank, reg, num_user_blocks=user_blocks, num_item_blocks=item_blocks
        ).select(F.lit(rank).alias("rank"), F.lit(reg).alias("reg_param"), "n", "rmse")

    settings = [(rank, reg) for rank in (10, 20) for reg in (0.01, 0.1)]
    with ThreadPool(len(settings)) as fits:
        rows = reduce(DataFrame.unionByName, fits.map(inheritable_thread_target(error), settings))
    # Four rows: a window over all of them is cheap.
    best = F.min("rmse").over(Window.partitionBy(F.lit(0)))
    return rows.select("rank", "reg_param", "n", "rmse", (F.col("rmse") == best).alias("chosen"))


def exported_view_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines of the gzip CSV shards exported for the month's encoded view ratings."""
    out = fresh_folder(spark, "export-lines")
    view_ratings_job(read_table(spark, tables_dir, "weblog"), out, *VIEW_MONTH)
    return sinks.read_shard_lines(spark, f"{out}/export").select("line")


def _trained_factors(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    trained = train_model_job(read_table(spark, tables_dir, "rating_lines"), fresh_folder(spark, f"train-{side}"))
    return trained.tables[f"{side}_factors"]


def trained_user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User side ``(id, features)`` of the model trained on every loaded rating line."""
    return _trained_factors(spark, tables_dir, "user")


def trained_item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item side ``(id, features)`` of the model trained on every loaded rating line."""
    return _trained_factors(spark, tables_dir, "item")
