"""The manifest against a tree that is built node by node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tastemap.llm.manifest import manifest, number_in_groups

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path int, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    told = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return digest(*told)


def climb(level, proofs):
    """Hash runs of 16 until one is left; proofs maps a member of the level to its siblings so far."""
    while len(level) > 1:
        above = []
        for a in range(0, len(level), 16):
            run = level[a : a + 16]
            for i, (_, members) in enumerate(run):
                for m in members:
                    proofs[m].append(([d for d, _ in run[:i]], [d for d, _ in run[i + 1 :]]))
            above.append((digest(*(d for d, _ in run)), [m for _, members in run for m in members]))
        level = above
    return level[0]


def brute_force(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    proofs, subroots, own = {i: [] for i in range(len(rows))}, {}, {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        subroots[source] = climb([(leaf(r), [i]) for i, r in enumerate(rows) if r[1] == source], proofs)
    root = climb(list(subroots.values()), proofs)[0] if rows else None
    found = []
    for i, r in enumerate(rows):
        changed = r[4] is not None and r[0] is not None and r[0] % 5 == 0
        folded = leaf((*r[:4], r[4].lower())) if changed else leaf(r)
        for left, right in proofs[i]:
            folded = digest(*left, folded, *right)
        siblings = digest(*(d for pair in proofs[i] for side in pair for d in side))
        found.append((r[0], leaf(r), subroots[r[1]][0], root, siblings, folded, folded == root))
    return found


def rows_of(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return [tuple(r) for r in manifest(table, F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))).collect()]


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16], [17, 1], [300, 16, 1, 5], [1] * 40, [5000, 3]])
def test_equals_a_tree_built_node_by_node(spark, sizes):
    rows = [(i * 7 % 10007, f"s{k}" if k else None, "en", 3, f"Text {i}") for k, n in enumerate(sizes) for i in range(k * 6000, k * 6000 + n)]
    assert sorted(rows_of(spark, rows)) == sorted(brute_force(rows))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (1, "", "en", 0, ""), (2, "a", None, 1, "É A"), (2, "a", None, 1, "É A"), (5, "a", "x", 9, "UPPER" * 9000), (10, "s", None, None, "low"), (15, None, None, 1, None)]
    found = rows_of(spark, rows)
    assert sorted(found, key=repr) == sorted(brute_force(rows), key=repr)
    assert [r[0] for r in found if not r[6]] == [5]


def test_unchanged_documents_verify(spark):
    table = spark.createDataFrame([(i, "s", "en", 3, f"Text {i}", 1, "x") for i in range(40)], SCHEMA)
    assert [r["verified"] for r in manifest(table).collect()] == [True] * 40


def test_no_rows(spark):
    assert rows_of(spark, []) == []


def test_numbers_follow_the_order_over_many_ranges(spark):
    rows = spark.range(5000).select(F.pmod("id", F.lit(2)).cast("string").alias("g"), (-F.col("id")).alias("v"))
    found = number_in_groups(rows, "g", ["v"]).collect()
    for g in "01":
        assert [(r["at"], r["total"]) for r in sorted(found, key=lambda r: r["v"]) if r["g"] == g] == [(i, 2500) for i in range(2500)]
