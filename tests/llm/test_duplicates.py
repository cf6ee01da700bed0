"""Near duplicates, repeated passages and benchmark leaks against brute force on random texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tastemap.llm import near_duplicates, substring_dedup
from tastemap.llm.decontamination import edits_in_band, find_benchmark_leaks
from tastemap.llm.near_duplicates import group_near_duplicates, keep_one_of_each_group
from tastemap.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import ODD_TEXTS


def _copies(seed: int) -> list[str]:
    """Made-up word salad: texts, exact copies and copies with some words changed."""
    pick = random.Random(seed)
    texts = [" ".join(f"w{pick.randrange(500)}" for _ in range(120)) for _ in range(12)]
    for _ in range(40):
        words = pick.choice(texts).split()
        for _ in range(pick.randrange(6)):
            words[pick.randrange(len(words))] = f"n{pick.randrange(9999)}"
        texts.append(" ".join(words))
    return texts


def _shingles(text: str | None, width: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("width,percent,tile", [(3, 85, 5_000), (5, 80, 2)])
def test_groups_equal_brute_force(documents, monkeypatch, width, percent, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)  # bands of more documents are cut up
    texts = _copies(1) + ODD_TEXTS
    sets, group = [_shingles(t, width) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in group_near_duplicates(documents(texts), width, percent).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_pairs_are_found_in_the_band_where_they_meet(spark):
    rows = near_duplicates.band_rows(85)
    count = near_duplicates.COORDINATES // rows
    # The stored bytes agree everywhere, but only the keys of bands 3 and 5 do.
    first = list(range(count))
    second = [k if k in (3, 5) else k + 1000 for k in first]
    signature = bytearray(near_duplicates.COORDINATES)
    leaders = spark.createDataFrame(
        [(1, 4, first, signature), (2, 4, second, signature)], "doc_id long, n_shingles long, bands array<long>, signature binary"
    )
    groups = spark.createDataFrame([], "id long, component long")
    texts = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f")], "doc_id long, text string")
    found = near_duplicates._links_across_groups(leaders, groups, texts, rows, 3, 85).collect()
    assert [sorted(r) for r in found] == [[1, 2]]


@pytest.mark.parametrize("tiles", [1, 3])
def test_a_crowd_of_look_alikes_gives_fewer_links_than_members(tiles):
    """Members of a band are compared with each other, but only links that join two groups are reported."""
    pick = random.Random(5)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for _ in range(60):  # made-up copies, some of which are too different to be linked
        words = list(base)
        for _ in range(pick.randrange(12)):
            words[pick.randrange(200)] = f"n{pick.randrange(9999)}"
        texts.append(" ".join(words))
    sets, group = [_shingles(t, 3) for t in texts], list(range(60))
    for a in range(60):
        for b in range(60):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    rows = [(7, min(k % tiles, t), max(k % tiles, t), k % tiles, k, k, texts[k]) for k in range(60) for t in range(tiles)]
    columns = [pa.array(c) for c in zip(*sorted(rows))]
    batch = pa.record_batch(columns, names=["key", "near", "far", "tile", "doc_id", "group", "text"])
    links = [p for b in near_duplicates._links_of_tiles(3, 85)(iter([batch])) for p in zip(*(c.to_pylist() for c in b.columns))]
    assert len(links) < 60 * (tiles + 1)
    found = list(range(60))
    for a, b in links:
        found = [found[a] if g == found[b] else g for g in found]
    same = lambda g: [[x == y for x in g] for y in g]
    assert same(found) == same(group) and 1 < len(set(group)) < 60


def test_one_document_of_each_group_stays(documents):
    docs = documents(["a b c d e f g h"] * 3 + ["another text of a few words", None, ""])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]


@pytest.mark.parametrize("most_segments,frequent", [(50_000, 10**9), (1, 10**9), (50_000, 2), (1, 1)])
def test_passages_equal_brute_force(documents, monkeypatch, most_segments, frequent):
    monkeypatch.setattr(substring_dedup, "MOST_SEGMENTS", most_segments)  # anchors with more are not searched in one block
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)  # anchors found as often are gathered by content
    texts = _copies(2) + ODD_TEXTS + ["z" * 200, "é" * 60, "é" * 60]
    first: dict[bytes, int] = {}
    data = [(t or "").encode() for t in texts]
    for i, d in enumerate(data):
        for k in range(len(d) - 49):
            first.setdefault(d[k : k + 50], i)
    got = {r["doc_id"]: r for r in remove_repeated_passages(documents(texts)).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 49):
            if first[d[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        assert (bytes(got[i]["kept"]), got[i]["n_removed"], got[i]["n_spans"]) == (kept, int(gone.sum()), runs)


def test_no_bucket_gets_all_segments_of_a_passage_that_most_documents_hold(documents, monkeypatch):
    shared = "this passage stands in nearly every document of the table, always with other words around it; "
    docs = documents([f"{k * 7919} {shared * 3} {k * 104729}" for k in range(600)]).repartition(6)
    largest = {}
    for frequent in (10**9, 10):
        monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
        rows = substring_dedup._gather_segments(docs, 64).selectExpr("bucket", "length(anchor) div 4 AS n")
        sizes = [r["n"] for r in rows.groupBy("bucket").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()]
        largest[frequent] = (max(sizes), sum(sizes))
    assert largest[10][1] == largest[10**9][1]
    assert largest[10][0] < largest[10**9][0] / 4


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark, documents):
    pick = random.Random(3)
    item = " ".join(f"word{pick.randrange(900)}" for _ in range(25))
    edited = item[:40] + "X" + item[41:90] + item[91:150] + "yy" + item[150:]
    texts = [f"before {item} after", f"before {edited} after", item.upper().replace(" ", "\n"), item[: len(item) // 2], *ODD_TEXTS]
    items = spark.createDataFrame([(7, item), (8, None), (9, "tiny")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"] > 0) for r in find_benchmark_leaks(documents(texts), items).collect()}
    assert got == {(0, 7, False), (1, 7, True), (2, 7, False)}
    assert find_benchmark_leaks(documents(texts), items.where("false")).count() == 0


def test_short_items_are_found_with_evenly_spread_edits(spark, documents):
    pick = random.Random(4)
    items = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in range(4, 90)]
    texts = []
    for item in items:
        edits, copy = int(len(item) * 0.08), list(item)
        for k in range(edits):
            copy[(k + 1) * len(item) // (edits + 1)] = "#"
        texts.append("before " + "".join(copy) + " after")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_benchmark_leaks(documents(texts), table).collect()}
    assert got == {(i, i) for i in range(len(items))}


def test_banded_alignment_counts_edits():
    array = lambda s: np.frombuffer(s.encode(), np.uint8)
    assert edits_in_band(array("abcdefgh"), array("xxabcXefghxx"), 7, 9)[0] == 1
    assert edits_in_band(array("abcdefgh"), array("xabcefghx"), 7, 9)[0] == 1


def test_empty_tables(documents):
    empty = documents(["x"]).where("false")
    assert group_near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
