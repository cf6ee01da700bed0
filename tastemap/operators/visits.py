"""Recommend products to visits from co-view ratings, so that visitors without a member key are served too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.columns import is_present
from tastemap.operators.coview import COVIEW_RATINGS_SQL_TEMPLATE, coview_sql
from tastemap.operators.dictionary import encode_item_pairs, shared_item_dictionary
from tastemap.operators.ratings import PRODUCT_PAGE

# Viewed products and co-view pairs that meet in one task.
VIEWED_PER_BLOCK = 200_000
PAIRS_PER_BLOCK = 4_000_000
# Pairs that a task adds up at a time.
PAIRS_AT_ONCE = 1_000_000


def viewed_products(weblog: DataFrame) -> DataFrame:
    """``(session_id, gid)``: the distinct products whose pages each visit saw, whatever it did there."""
    seen = (F.col("page_type") == F.lit(PRODUCT_PAGE)) & is_present("gid") & is_present("session_id")
    return weblog.select("session_id", "gid", "page_type").where(seen).select("session_id", "gid").distinct()


def _best_of_block(viewed: pd.DataFrame, pairs: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k best candidates of each visit, by the co-view pairs of one block of candidates."""
    pairs = pairs.sort_values("item_id")
    products, others, ratings = (pairs[c].to_numpy() for c in ("item_id", "other_item_id", "rating"))
    visit, sessions = pd.factorize(viewed["session_id"], use_na_sentinel=False)
    by_visit = np.argsort(visit, kind="stable")
    visit, seen = visit[by_visit], viewed["viewed_id"].to_numpy()[by_visit]
    begin = np.searchsorted(products, seen)
    length = np.searchsorted(products, seen, side="right") - begin
    n = 1 + max(others.max(initial=0), seen.max(initial=0))
    # Whole visits, as many at a time as have about PAIRS_AT_ONCE pairs.
    before = np.cumsum(length) - length
    first_of_visit = np.searchsorted(visit, visit)
    cuts = np.flatnonzero(np.diff(before[first_of_visit] // PAIRS_AT_ONCE, prepend=-1))
    for lo, hi in zip(cuts, [*cuts[1:], len(visit)]):
        row, size = visit[lo:hi] - visit[lo], length[lo:hi]
        at = np.arange(size.sum()) + np.repeat(begin[lo:hi] - np.cumsum(size) + size, size)
        cells, scores = _sum_by_cell(np.repeat(row, size) * n + others[at], ratings[at], (row[-1] + 1) * n)
        own = np.sort(row * n + seen[lo:hi])
        new = own[np.minimum(np.searchsorted(own, cells), len(own) - 1)] != cells
        cells, scores = cells[new], scores[new]
        # Cells ascend by visit and candidate, and the sort is stable, so ties keep the order of candidates.
        order = np.lexsort((-scores, cells // n))
        row = cells[order] // n
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        yield pd.DataFrame({
            "session_id": sessions.take(cells[order] // n + visit[lo]), "item_id": (cells[order] % n).astype("int32"), "score": scores[order]
        })


def _sum_by_cell(cells: np.ndarray, values: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``cells`` in ascending order, each with the sum of its positive ``values``."""
    if n_cells <= 4 * len(cells):
        sums = np.bincount(cells, values)
        found = np.flatnonzero(sums)
        return found, sums[found].astype("int64")
    found, where = np.unique(cells, return_inverse=True)
    return found, np.bincount(where, values).astype("int64")


def recommend_for_visits(viewed: DataFrame, coview_ratings: DataFrame, k: int = 10, viewed_per_block: int = VIEWED_PER_BLOCK,
                         pairs_per_block: int = PAIRS_PER_BLOCK) -> DataFrame:
    """``(session_id, rank, gid, score)``: the k products most co-viewed with what each visit saw.

    ``score`` sums the co-view ratings with all viewed products, which are not offered again.  Ties go by
    product key.  A visit can have most of the catalogue as candidates, so these never become rows: each
    block of visits meets each block of candidates in one task, which hands on the k best.
    """
    spark = viewed.sparkSession
    items = shared_item_dictionary(coview_ratings)
    visit_blocks = -(-viewed.count() // viewed_per_block) or 1
    pair_blocks = -(-coview_ratings.count() // pairs_per_block) or 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block_of = lambda key, blocks: F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    seen = viewed.join(items, "gid").select("session_id", F.col("item_id").alias("viewed_id"), block_of("session_id", visit_blocks).alias("visits"))
    pairs = encode_item_pairs(coview_ratings, items).withColumn("candidates", block_of("other_item_id", pair_blocks))
    # A fixed number of partitions, since adaptive execution would merge these small inputs again.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = lambda side: side.repartition(tasks, "visits", "candidates").groupBy("visits", "candidates")

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"session_id": [], "item_id": [], "score": []})
        return none if left.empty or right.empty else pd.concat(_best_of_block(left, right, k))

    best = (
        spread(seen.withColumn("candidates", every(pair_blocks)))
        .cogroup(spread(pairs.withColumn("visits", every(visit_blocks))))
        .applyInPandas(score, "session_id string, item_id int, score long")
    )
    best_first = Window.partitionBy("session_id").orderBy(F.col("score").desc(), "item_id")
    best = best.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return best.join(items, "item_id").select("session_id", "rank", "gid", "score")


def visit_recommendations_sql(month: tuple[str, str], visits: tuple[str, str]) -> str:
    """Reference SQL (DuckDB) for visits on some shard days, by the co-view ratings of others."""
    return f"""
WITH seen AS (
    SELECT DISTINCT session_id, gid FROM weblog
    WHERE day BETWEEN DATE '{visits[0]}' AND DATE '{visits[1]}' AND page_type = 'gop' AND gid <> '' AND session_id <> ''
), scored AS (
    SELECT s.session_id, r.other_gid AS gid, sum(r.rating)::BIGINT AS score
    FROM seen AS s JOIN ({coview_sql(COVIEW_RATINGS_SQL_TEMPLATE, *month)}) AS r ON r.gid = s.gid
    WHERE NOT EXISTS (SELECT 1 FROM seen AS o WHERE o.session_id = s.session_id AND o.gid = r.other_gid)
    GROUP BY ALL
)
SELECT session_id, rank::INTEGER AS rank, gid, score
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY score DESC, gid) AS rank FROM scored)
WHERE rank <= 10
"""
