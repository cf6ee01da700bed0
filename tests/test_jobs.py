"""End-to-end jobs: stored tables, reruns, day replacement, exports and model folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tastemap.operators import ratings
from tastemap.plans import jobs, reports
from tastemap.plans.schedule import ORDER_WEEK, VIEW_MONTH
from tastemap.sources import sinks
from tastemap.sources.tables import read_table

from .conftest import rows


def _tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_view_job_reruns_to_the_same_tables(spark, data_root, scratch):
    log = read_table(spark, _tables(data_root), "weblog")
    first = jobs.view_ratings_job(log, scratch, *VIEW_MONTH)
    before = {name: rows(df.toPandas()) for name, df in first.tables.items()}
    again = jobs.view_ratings_job(log, scratch, *VIEW_MONTH)
    after = {name: rows(df.toPandas()) for name, df in again.tables.items()}
    assert before == after
    counts = {r.stage: r.n_rows for r in again.row_counts().collect()}
    assert counts["view_ratings"] == counts["view_encoded"]
    encoded = again.result.toPandas()
    assert sorted(encoded.user_id.unique()) == list(range(1, counts["view_users"] + 1))
    assert sorted(encoded.item_id.unique()) == list(range(1, counts["view_items"] + 1))


def test_export_reads_back_exactly(spark, data_root, scratch):
    log = read_table(spark, _tables(data_root), "weblog")
    result = jobs.view_ratings_job(log, scratch, *VIEW_MONTH)
    files = [f for f in os.listdir(os.path.join(scratch, "export")) if f.endswith(".csv.gz")]
    assert files
    back = sinks.read_ratings_csv(spark, os.path.join(scratch, "export"))
    want = result.result.select(F.col("user_id").cast("long"), F.col("item_id").cast("long"), "rating")
    assert rows(back.select("user_id", "item_id", "rating").toPandas(), 17) == rows(want.toPandas(), 17)


def test_order_job_keeps_its_own_dictionaries(spark, data_root, scratch):
    lines = read_table(spark, _tables(data_root), "order_lines")
    result = jobs.order_ratings_job(lines, os.path.join(scratch, "orders"), *ORDER_WEEK)
    assert set(result.tables) == {"order_ratings", "order_users", "order_items", "order_encoded"}
    assert os.path.isdir(os.path.join(scratch, "orders", "users"))


def test_incremental_days_equal_the_whole_table(spark, data_root, scratch):
    log = read_table(spark, _tables(data_root), "weblog")
    table = os.path.join(scratch, "scores")
    days = [r.day.isoformat() for r in log.select("day").distinct().collect()]
    for day in days[::-1] + days[:2]:
        jobs.incremental_daily_scores_job(log, table, day)
    got = sinks.read_current_days(spark, table).select("day", "uid", "gid", "score")
    assert rows(got.toPandas()) == rows(ratings.daily_view_scores(log).toPandas())
    assert rows(ratings.ratings_from_daily_scores(got).toPandas()) == rows(ratings.view_ratings(log).toPandas())


def test_stage_counts_follow_their_laws(spark, data_root):
    counts = {r.stage: r.n_rows for r in jobs.rating_job_row_counts(spark, _tables(data_root)).collect()}
    assert counts["view_ratings"] == counts["view_encoded"]
    assert counts["order_ratings"] == counts["order_encoded"]
    assert len(counts) == 10


def test_named_table_is_replaced_not_appended(spark, data_root):
    twice = jobs.view_ratings_stored_twice(spark, _tables(data_root))
    assert twice.count() == reports.view_ratings(spark, _tables(data_root)).count()


def test_model_folder_round_trip_keeps_bits(spark, data_root):
    back = jobs.saved_and_loaded_factors(spark, _tables(data_root)).toPandas()
    users = read_table(spark, _tables(data_root), "user_factors").toPandas()
    items = read_table(spark, _tables(data_root), "item_factors").toPandas()
    want = sorted([("user", r.id, tuple(r.features)) for r in users.itertuples()] + [("item", r.id, tuple(r.features)) for r in items.itertuples()])
    assert sorted((r.side, r.id, tuple(r.features)) for r in back.itertuples()) == want


def test_recommendation_lines_parse_back_to_the_rows(spark, data_root):
    lines = jobs.recommendation_lines(spark, _tables(data_root)).collect()
    parsed = sorted((int(a), int(b), float(c)) for a, b, c in (r.line.split(",") for r in lines))
    recs = reports.top_items_per_user(spark, _tables(data_root)).collect()
    assert parsed == sorted((r.user_id, r.item_id, r.score) for r in recs)


def test_training_job_quarantines_and_fits(spark, data_root, scratch):
    lines = read_table(spark, _tables(data_root), "rating_lines")
    result = jobs.train_model_job(lines, scratch)
    factors = result.result.toPandas()
    assert set(factors.side) == {"user", "item"}
    assert all(len(f) == 20 for f in factors.features)
    kinds = {r.kind: r.n_lines for r in result.tables["line_counts"].collect()}
    assert kinds["data"] == result.tables["loaded"].count()
    assert kinds.get("malformed", 0) == result.tables["quarantine"].count()
