"""Every report with reference SQL agrees with DuckDB, on odd rows and on a generated scale."""

from __future__ import annotations

import os

import pytest

from tastemap.operators import coview, quality, ratings, scoring
from tastemap.plans import reports
from tastemap.sources import rating_lines

from .conftest import duck, rows

CASES = [
    (reports.daily_view_scores, ratings.DAILY_VIEW_SCORES_SQL),
    (reports.view_ratings, ratings.VIEW_RATINGS_SQL),
    (reports.order_ratings, ratings.ORDER_RATINGS_SQL),
    (reports.product_page_loads, ratings.PRODUCT_VIEWS_SQL),
    (reports.rows_with_valid_keys, ratings.VALID_KEY_ROWS_SQL),
    (reports.ordering_members, ratings.ORDERING_MEMBERS_SQL),
    (reports.view_ratings_preview, ratings.PREVIEW_VIEW_RATINGS_SQL),
    (reports.weblog_month, reports.WEBLOG_MONTH_SQL),
    (reports.order_lines_week, reports.ORDER_LINES_WEEK_SQL),
    (reports.session_item_counts, reports.SESSION_ITEM_COUNTS_SQL),
    (reports.banded_session_items, reports.BANDED_SESSION_ITEMS_SQL),
    (reports.coview_pairs, reports.COVIEW_PAIRS_SQL),
    (reports.coview_support, reports.COVIEW_SUPPORT_SQL),
    (reports.coview_min_support, reports.COVIEW_MIN_SUPPORT_SQL),
    (reports.coview_pairs_with_support, reports.COVIEW_PAIRS_WITH_SUPPORT_SQL),
    (reports.coview_session_fanout, reports.COVIEW_SESSION_FANOUT_SQL),
    (reports.coview_top_neighbors, reports.COVIEW_TOP_NEIGHBORS_SQL),
    (reports.view_user_dictionary, reports.VIEW_USER_DICTIONARY_SQL),
    (reports.view_item_dictionary, reports.VIEW_ITEM_DICTIONARY_SQL),
    (reports.encoded_view_ratings, reports.ENCODED_VIEW_RATINGS_SQL),
    (reports.rating_lines_without_headers, rating_lines.WITHOUT_HEADERS_SQL),
    (reports.loaded_ratings, rating_lines.READ_RATINGS_SQL),
    (reports.malformed_rating_lines, rating_lines.QUARANTINE_SQL),
    (reports.weblog_quality, quality.VALIDATE_WEBLOG_SQL),
    (reports.user_item_scores, scoring.USER_ITEM_SCORES_SQL),
    (reports.item_pair_scores, scoring.ITEM_PAIR_SCORES_SQL),
    (reports.top_items_per_user, scoring.TOP_ITEMS_PER_USER_SQL),
    (reports.nearest_items, scoring.NEAREST_ITEMS_SQL),
    (reports.nearest_other_items, scoring.NEAREST_OTHER_ITEMS_SQL),
    (reports.top_unrated_items_per_user, reports.TOP_UNRATED_ITEMS_PER_USER_SQL),
    (reports.predicted_ratings, reports.PREDICTED_RATINGS_SQL),
    (reports.model_training_error, reports.MODEL_TRAINING_ERROR_SQL),
    (reports.rating_triples, reports.APPENDED_RATINGS_SQL),
    (reports.rating_cosines, reports.RATING_COSINES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, report, sql):
    tables = os.path.join(data_root, folder)
    got = report(spark, tables).toPandas()
    want = duck(tables).sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)


def test_coview_sql_template_without_range_is_whole_log():
    assert "day BETWEEN" not in coview.coview_sql(coview.COVIEW_PAIRS_SQL_TEMPLATE)
