"""Properties that hold for any input, checked on generated page logs and keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tastemap.operators import coview, dictionary, ratings

KEYS = st.text(alphabet="aAbB 0é", min_size=0, max_size=3)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), KEYS), max_size=40), parts=st.integers(1, 6))
def test_dictionary_is_a_dense_bijection(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "gid string")
    got = {r.gid: r.item_id for r in dictionary.dense_dictionary(df, "gid", "item_id", parts).collect()}
    distinct = sorted({k for k in keys if k is not None}, key=lambda s: s.encode("utf-8"))
    assert got == {k: i + 1 for i, k in enumerate(distinct)}


EVENTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "", None]), st.sampled_from(["s1", "s2", "s3", "", None]), st.integers(1, 6)),
    max_size=25,
)


@SETTINGS
@given(events=EVENTS, min_sessions=st.integers(1, 3))
def test_coview_ratings_are_symmetric_without_self_pairs(spark, events, min_sessions):
    rows = [(g, s, "gop") for g, s, n in events for _ in range(n)]
    log = spark.createDataFrame(rows, "gid string, session_id string, page_type string")
    banded = coview.filter_view_band(coview.session_item_counts(log), 2, 5)
    rated = {(r.gid, r.other_gid): r.rating for r in coview.filter_min_support(coview.coview_support(coview.coview_pairs(banded)), min_sessions).collect()}
    assert all(a != b for a, b in rated)
    assert all(rated.get((b, a)) == n for (a, b), n in rated.items())
    # Brute force over the generated events.
    counts: dict = {}
    for g, s, n in events:
        if g and s:
            counts[(g, s)] = counts.get((g, s), 0) + n
    banded_set = {k for k, n in counts.items() if 2 <= n <= 5}
    expect: dict = {}
    for g, s in banded_set:
        for h, t in banded_set:
            if s == t and g != h:
                expect[(g, h)] = expect.get((g, h), 0) + 1
    assert rated == {k: n for k, n in expect.items() if n >= min_sessions}


@SETTINGS
@given(pairs=st.lists(st.tuples(KEYS, KEYS), max_size=30))
def test_encoding_keeps_every_rating(spark, pairs):
    df = spark.createDataFrame([(u, g, 1.0) for u, g in pairs], "uid string, gid string, rating double")
    rated = ratings.filter_valid_keys(df).groupBy("uid", "gid").agg({"rating": "sum"}).withColumnRenamed("sum(rating)", "rating")
    enc = dictionary.encode_ratings(rated, dictionary.user_dictionary(rated), dictionary.item_dictionary(rated))
    assert enc.count() == rated.count()
