"""Exact scoring of factor vectors: dot products, cosines and top-k lists.

Scoring every user against every item is a dense matrix product, run in
float64 from the stored floats, with ties broken by score descending, then
candidate id ascending.  For top-k the candidate side is measured first:

1. Within ``BROADCAST_LIMIT_BYTES`` the whole candidate matrix is broadcast
   once, and query partitions are scored where they lie with
   ``mapInPandas``: no shuffle of the queries, no merge step.
2. Beyond it the candidates are cut into hash shards that each fit the limit.
   One shard at a time is broadcast, scored in a pass over the queries and
   dropped again; the k best per query and shard are stored and merged at
   the end.

Inside a task, candidate blocks are merged into a running top-k, so memory
holds one query block, one candidate block, their 32 MB score matrix and
``rows x 2k`` best-so-far arrays, whatever the catalogue size.  Nothing is
collected to the driver except a candidate matrix (or shard) whose size was
checked first.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.workspace import fresh_folder

QUERY_BLOCK_ROWS = 1024
CANDIDATE_BLOCK_ROWS = 4096
# Largest candidate matrix (float64 values plus ids) that is broadcast whole.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

TOP_K_SCHEMA = "qid long, cid long, rank int, score double"
ALL_SCORES_SCHEMA = "qid long, cid long, score double"


def _n_blocks(n_rows: int, block_rows: int) -> int:
    return max(1, math.ceil(n_rows / block_rows))


def _block_of(id_col: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_blocks)).cast("int")


def _matrix(vectors: pd.Series, normalize: bool) -> np.ndarray:
    m = np.stack([np.asarray(v, dtype=np.float64) for v in vectors.to_numpy()])
    if normalize:
        norms = np.sqrt(np.einsum("ij,ij->i", m, m))
        safe = np.where(norms == 0.0, 1.0, norms)
        m = m / safe[:, None]
    return m


def _prepare_sides(queries, candidates, q_id, q_vec, c_id, c_vec, query_block_rows, candidate_block_rows):
    """Both sides with their block numbers, every block copied to each block of the other side."""
    nq = _n_blocks(queries.count(), query_block_rows)
    nc = _n_blocks(candidates.count(), candidate_block_rows)
    q = queries.select(F.col(q_id).cast("long").alias("qid"), F.col(q_vec).cast("array<double>").alias("qvec"))
    q = q.withColumn("qb", _block_of("qid", nq)).withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(nc - 1))))
    c = candidates.select(F.col(c_id).cast("long").alias("cid"), F.col(c_vec).cast("array<double>").alias("cvec"))
    c = c.withColumn("cb", _block_of("cid", nc)).withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(nq - 1))))
    return q, c


def block_scores(left: pd.DataFrame, right: pd.DataFrame, cosine: bool):
    """``(query ids, candidate ids, score matrix)`` of one block pair, or ``None`` if a side is empty."""
    if left.empty or right.empty:
        return None
    scores = _matrix(left["qvec"], cosine) @ _matrix(right["cvec"], cosine).T
    return left["qid"].to_numpy(dtype=np.int64), right["cid"].to_numpy(dtype=np.int64), scores


_NO_ID = np.iinfo(np.int64).max


def _top_cells(cids, scores, k):
    """``(row, candidate id, score, position)`` of the k best finite cells per row.

    Order within a row: score descending, then candidate id ascending.
    """
    n_c = scores.shape[1]
    if k < n_c:
        kth = np.partition(scores, n_c - k, axis=1)[:, n_c - k]
        keep = scores >= kth[:, None]
    else:
        keep = np.ones(scores.shape, dtype=bool)
    keep &= np.isfinite(scores)
    r, c = np.nonzero(keep)
    s = scores[r, c]
    cand = cids[c]
    order = np.lexsort((cand, -s, r))
    r, s, cand = r[order], s[order], cand[order]
    if len(r) == 0:
        return r, cand, s, r
    starts = np.flatnonzero(np.r_[True, r[1:] != r[:-1]])
    pos = np.arange(len(r)) - np.repeat(starts, np.diff(np.r_[starts, len(r)]))
    sel = pos < k
    return r[sel], cand[sel], s[sel], pos[sel]


def best_k_per_row(qids, cids, scores, k):
    """The k best finite cells per row as ``(qid, cid, rank, score)`` rows."""
    r, cand, s, pos = _top_cells(cids, scores, k)
    return pd.DataFrame(
        {
            "qid": np.asarray(qids, dtype=np.int64)[r],
            "cid": cand.astype(np.int64),
            "rank": (pos + 1).astype(np.int32),
            "score": s.astype(np.float64),
        }
    )


class RunningTopK:
    """The k best candidates per query row so far, merged block by block.

    Holds two ``rows x k`` arrays, so memory does not grow with the number
    of candidate blocks; ties keep the lower candidate id.
    """

    def __init__(self, n_rows: int, k: int):
        self.k = k
        self.scores = np.full((n_rows, k), -np.inf)
        self.ids = np.full((n_rows, k), _NO_ID, dtype=np.int64)

    def add(self, cids, scores, rows=None) -> None:
        """Merge the scores of all query rows, or of those at positions ``rows``."""
        rows = np.arange(len(self.scores)) if rows is None else rows
        # Most blocks hold nothing that reaches a row's k-th best so far.
        reached = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[reached], scores[reached]
        r, cand, s, pos = _top_cells(cids, scores, self.k)
        new_scores = np.full((len(rows), self.k), -np.inf)
        new_ids = np.full((len(rows), self.k), _NO_ID, dtype=np.int64)
        new_scores[r, pos] = s
        new_ids[r, pos] = cand
        both_scores = np.hstack([self.scores[rows], new_scores])
        both_ids = np.hstack([self.ids[rows], new_ids])
        order = np.lexsort((both_ids, -both_scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(both_scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(both_ids, order, axis=1)

    def rows(self, qids) -> pd.DataFrame:
        r, pos = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame(
            {
                "qid": np.asarray(qids, dtype=np.int64)[r],
                "cid": self.ids[r, pos],
                "rank": (pos + 1).astype(np.int32),
                "score": self.scores[r, pos],
            }
        )


def _candidate_shape(candidates: DataFrame, c_vec: str) -> tuple[int, int]:
    """``(rows, widest vector)`` of the candidate side, measured in one aggregate."""
    n, width = candidates.agg(F.count(F.lit(1)), F.max(F.size(F.col(c_vec)))).first()
    return int(n), int(width or 0)


def _matrix_bytes(n: int, width: int) -> int:
    """Broadcast size of ``n`` candidates: float64 values plus an id each."""
    return n * (8 * width + 8)


def _broadcast_candidates(candidates, c_id, c_vec, cosine):
    table = candidates.select(F.col(c_id).cast("long").alias("cid"), F.col(c_vec).alias("cvec")).toArrow().to_pandas()
    cids = table["cid"].to_numpy(dtype=np.int64)
    cmat = _matrix(table["cvec"], cosine) if len(table) else np.zeros((0, 0))
    return candidates.sparkSession.sparkContext.broadcast((cids, cmat))


def _broadcast_all_scores(queries, shared, cosine, q_id, q_vec, query_block_rows, candidate_block_rows):
    """Every (query, candidate) score with the candidate matrix broadcast, one block pair at a time."""

    def score(batches):
        ids, mat = shared.value
        for pdf in batches:
            for start in range(0, len(pdf), query_block_rows):
                chunk = pdf.iloc[start : start + query_block_rows]
                qids = chunk["qid"].to_numpy(dtype=np.int64)
                qmat = _matrix(chunk["qvec"], cosine)
                for c0 in range(0, len(ids), candidate_block_rows):
                    cids = ids[c0 : c0 + candidate_block_rows]
                    block = qmat @ mat[c0 : c0 + candidate_block_rows].T
                    yield pd.DataFrame(
                        {"qid": np.repeat(qids, len(cids)), "cid": np.tile(cids, len(qids)), "score": block.ravel()}
                    )

    q = queries.select(F.col(q_id).cast("long").alias("qid"), F.col(q_vec).cast("array<double>").alias("qvec"))
    return q.mapInPandas(score, ALL_SCORES_SCHEMA)


def broadcast_candidates(candidates: DataFrame, *, cosine: bool = False, c_id: str = "id", c_vec: str = "features",
                         limit_bytes: int = BROADCAST_LIMIT_BYTES):
    """Broadcast the candidate matrix if its measured size is within ``limit_bytes``, else ``None``.

    The result can be reused for many query sets, for example every
    micro-batch of a stream scored against fixed item factors.
    """
    if _matrix_bytes(*_candidate_shape(candidates, c_vec)) > limit_bytes:
        return None
    return _broadcast_candidates(candidates, c_id, c_vec, cosine)


def _with_exclusion_sets(queries: DataFrame, exclusions: DataFrame | None, q_id: str, q_vec: str) -> DataFrame:
    q = queries.select(F.col(q_id).cast("long").alias("qid"), F.col(q_vec).cast("array<double>").alias("qvec"))
    if exclusions is None:
        return q
    sets = exclusions.groupBy(F.col("qid").cast("long").alias("qid")).agg(
        F.collect_set(F.col("cid").cast("long")).alias("excluded")
    )
    return q.join(sets, "qid", "left")


def _score_against(q: DataFrame, shared, k, cosine, exclude_self, query_block_rows, candidate_block_rows) -> DataFrame:
    """Score prepared query rows (``qid, qvec`` and maybe ``excluded``) against one broadcast."""

    def score(batches):
        ids, mat = shared.value
        position = pd.Index(ids)
        for pdf in batches:
            for start in range(0, len(pdf), query_block_rows):
                chunk = pdf.iloc[start : start + query_block_rows]
                qids = chunk["qid"].to_numpy(dtype=np.int64)
                qmat = _matrix(chunk["qvec"], cosine)
                masked = None
                if "excluded" in chunk:
                    lists = [np.asarray(v if v is not None else [], dtype=np.int64) for v in chunk["excluded"].to_numpy()]
                    rows = np.repeat(np.arange(len(lists)), [len(v) for v in lists])
                    cols = position.get_indexer(np.concatenate(lists)) if len(rows) else np.zeros(0, np.int64)
                    masked = (rows[cols >= 0], cols[cols >= 0])
                best = RunningTopK(len(chunk), k)
                for c0 in range(0, len(ids), candidate_block_rows):
                    c1 = min(c0 + candidate_block_rows, len(ids))
                    sub_ids = ids[c0:c1]
                    block = qmat @ mat[c0:c1].T
                    if exclude_self:
                        block[qids[:, None] == sub_ids[None, :]] = -np.inf
                    if masked is not None:
                        inside = (masked[1] >= c0) & (masked[1] < c1)
                        block[masked[0][inside], masked[1][inside] - c0] = -np.inf
                    best.add(sub_ids, block)
                yield best.rows(qids)

    return q.mapInPandas(score, TOP_K_SCHEMA)


def top_k_against_broadcast(queries: DataFrame, shared, k: int, *, cosine: bool = False, exclude_self: bool = False,
                            exclusions: DataFrame | None = None, q_id: str = "id", q_vec: str = "features",
                            query_block_rows: int = QUERY_BLOCK_ROWS,
                            candidate_block_rows: int = CANDIDATE_BLOCK_ROWS) -> DataFrame:
    """``(qid, cid, rank, score)`` with broadcast candidates; query partitions are scored in place.

    ``exclusions`` (``qid, cid``) are gathered into one set per query and
    travel with the query row.  A set holds distinct candidate ids, so it is
    never larger than the candidate side.
    """
    q = _with_exclusion_sets(queries, exclusions, q_id, q_vec)
    return _score_against(q, shared, k, cosine, exclude_self, query_block_rows, candidate_block_rows)


def _merge_top_k(local: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("cid").asc())
    return (
        local.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("qid", "cid", F.col("rank").cast("int").alias("rank"), "score")
    )


def _shard_of(id_col: str, shards: int):
    return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(shards))


def _count_shards(candidates: DataFrame, c_id: str, c_vec: str, limit_bytes: int) -> int:
    """The number of hash shards to cut the candidates into so that each is within the limit, as measured."""
    n, width = _candidate_shape(candidates, c_vec)
    most = max(1, limit_bytes // _matrix_bytes(1, width))
    shards = max(2, math.ceil(2 * n / most))
    while candidates.groupBy(_shard_of(c_id, shards)).count().agg(F.max("count")).first()[0] > most:
        if shards > 1000 * n:
            raise ValueError("rows that repeat one candidate id are larger than the broadcast limit")
        shards *= 2
    return shards


def _sharded_top_k(queries, candidates, k, exclusions, c_id, c_vec, cosine, limit_bytes, **settings) -> DataFrame:
    """Top-k in one pass over the queries per candidate shard.

    Each pass is stored before the next shard is broadcast, so one shard is
    alive at a time, and reads only the exclusions of its own shard.
    """
    spark = candidates.sparkSession
    shards = _count_shards(candidates, c_id, c_vec, limit_bytes)
    run = fresh_folder(spark, "top-k")
    for shard in range(shards):
        shared = _broadcast_candidates(candidates.where(_shard_of(c_id, shards) == shard), c_id, c_vec, cosine)
        left_out = None if exclusions is None else exclusions.where(_shard_of("cid", shards) == shard)
        best = top_k_against_broadcast(queries, shared, k, cosine=cosine, exclusions=left_out, **settings)
        best.write.parquet(f"{run}/shard={shard}")
        shared.destroy()
    return _merge_top_k(spark.read.schema(TOP_K_SCHEMA).parquet(run), k)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    cosine: bool = False,
    exclude_self: bool = False,
    exclusions: DataFrame | None = None,
    q_id: str = "id",
    q_vec: str = "features",
    c_id: str = "id",
    c_vec: str = "features",
    query_block_rows: int = QUERY_BLOCK_ROWS,
    candidate_block_rows: int = CANDIDATE_BLOCK_ROWS,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """``(qid, cid, rank, score)``: exact top-k candidates per query.

    ``cosine`` scores by cosine (0.0 against a zero vector) instead of the dot
    product; ``exclude_self`` drops the candidate whose id equals the query's
    id; ``exclusions`` is an optional ``(qid, cid)`` table of pairs to leave
    out.  Each query gets min(k, eligible candidates) rows, rank 1..n.
    ``broadcast_limit_bytes`` bounds each broadcast candidate matrix: within
    it the whole side is broadcast, beyond it one shard after the other.
    """
    settings = dict(
        exclude_self=exclude_self, q_id=q_id, q_vec=q_vec, query_block_rows=query_block_rows, candidate_block_rows=candidate_block_rows
    )
    shared = broadcast_candidates(candidates, cosine=cosine, c_id=c_id, c_vec=c_vec, limit_bytes=broadcast_limit_bytes)
    if shared is not None:
        return top_k_against_broadcast(queries, shared, k, cosine=cosine, exclusions=exclusions, **settings)
    return _sharded_top_k(queries, candidates, k, exclusions, c_id, c_vec, cosine, broadcast_limit_bytes, **settings)


def settle_ties(best: DataFrame, k: int, tolerance: float = 1e-9) -> DataFrame:
    """The k first of each query's candidates, where scores that agree within a relative tolerance go by id.

    Equal vectors can differ in the last digits of their scores, depending on where they lie in a
    block.  ``best`` should hold more than k candidates per query, so that ties at the end are complete.
    """
    by_score = Window.partitionBy("qid").orderBy(F.col("score").desc(), "cid")
    before = F.lag("score").over(by_score)
    apart = before - F.col("score") > tolerance * F.greatest(F.abs(before), F.abs("score"))
    ranked = best.withColumn("_apart", apart).withColumn(
        "_level", F.sum(F.coalesce("_apart", F.lit(False)).cast("int")).over(by_score.rowsBetween(Window.unboundedPreceding, 0))
    )
    rank = F.row_number().over(Window.partitionBy("qid").orderBy("_level", "cid"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("qid", "cid", "rank", "score")


def top_k_with_settled_ties(queries: DataFrame, candidates: DataFrame, k: int, **settings) -> DataFrame:
    """As ``top_k``, with near-equal scores in the order of candidate ids."""
    return settle_ties(top_k(queries, candidates, 2 * k, **settings), k)


def all_scores(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    cosine: bool = False,
    q_id: str = "id",
    q_vec: str = "features",
    c_id: str = "id",
    c_vec: str = "features",
    query_block_rows: int = QUERY_BLOCK_ROWS,
    candidate_block_rows: int = CANDIDATE_BLOCK_ROWS,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """``(qid, cid, score)`` for every query and candidate: the full score matrix as rows.

    Candidates within the limit are broadcast.  Beyond it, queries and
    candidates are hashed into bounded blocks and each block pair is
    co-grouped; the copies are few beside the pairs that are output.
    """
    shared = broadcast_candidates(candidates, cosine=cosine, c_id=c_id, c_vec=c_vec, limit_bytes=broadcast_limit_bytes)
    if shared is not None:
        return _broadcast_all_scores(queries, shared, cosine, q_id, q_vec, query_block_rows, candidate_block_rows)
    q, c = _prepare_sides(queries, candidates, q_id, q_vec, c_id, c_vec, query_block_rows, candidate_block_rows)

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        block = block_scores(left, right, cosine)
        if block is None:
            return pd.DataFrame({"qid": [], "cid": [], "score": []}).astype(
                {"qid": "int64", "cid": "int64", "score": "float64"}
            )
        qids, cids, s = block
        return pd.DataFrame(
            {"qid": np.repeat(qids, len(cids)), "cid": np.tile(cids, len(qids)), "score": s.ravel()}
        )

    return q.groupBy("qb", "cb").cogroup(c.groupBy("qb", "cb")).applyInPandas(score, ALL_SCORES_SCHEMA)


def score_user_items(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``(user_id, item_id, score)``: every user against every item by dot product."""
    return all_scores(user_factors, item_factors).select(
        F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "score"
    )


def score_item_pairs(item_factors: DataFrame) -> DataFrame:
    """``(item_id, neighbor_id, similarity)``: every ordered item pair, self included, by cosine."""
    return all_scores(item_factors, item_factors, cosine=True).select(
        F.col("qid").alias("item_id"), F.col("cid").alias("neighbor_id"), F.col("score").alias("similarity")
    )


def recommend_for_users(user_factors: DataFrame, item_factors: DataFrame, k: int = 10, rated: DataFrame | None = None) -> DataFrame:
    """``(user_id, item_id, rank, score)``: each user's k best items by dot product.

    Rated items stay eligible unless ``rated``, a ``(user_id, item_id)`` table,
    is given; then those pairs are left out.
    """
    exclusions = None
    if rated is not None:
        exclusions = rated.select(F.col("user_id").alias("qid"), F.col("item_id").alias("cid"))
    return top_k(user_factors, item_factors, k, exclusions=exclusions).select(
        F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "rank", "score"
    )


def similar_items(item_factors: DataFrame, k: int = 10, include_self: bool = True) -> DataFrame:
    """``(item_id, neighbor_id, rank, similarity)``: each item's k nearest items by cosine.

    With ``include_self=False`` the item itself is removed by id before
    ranking, so an item with an equal or parallel vector can still rank first.
    """
    return top_k(item_factors, item_factors, k, cosine=True, exclude_self=not include_self).select(
        F.col("qid").alias("item_id"), F.col("cid").alias("neighbor_id"), "rank", F.col("score").alias("similarity")
    )


def predict_ratings(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Ratings with ``prediction``: the dot product of the user's and the item's vectors.

    Left joins keep every rating; the prediction is NULL when either vector is
    missing.  The dot product is a JVM array expression, no Python involved.
    """
    from tastemap.functions.columns import factor_dot

    users = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_u"))
    items = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_i"))
    joined = ratings.join(users, "user_id", "left").join(items, "item_id", "left")
    return joined.withColumn("prediction", factor_dot("_u", "_i")).drop("_u", "_i")


def training_rmse(predictions: DataFrame) -> DataFrame:
    """``(n, n_unscored, rmse)`` over rows with a prediction; rmse NULL when none."""
    err = F.col("rating") - F.col("prediction")
    scored = F.col("prediction").isNotNull()
    return predictions.agg(
        F.count(F.when(scored, F.lit(1))).alias("n"),
        F.count(F.when(~scored, F.lit(1))).alias("n_unscored"),
        F.sqrt(F.avg(F.when(scored, err * err))).alias("rmse"),
    )


# Reference SQL (DuckDB): the scoring definitions written as plain joins.
_DOT = "list_sum(list_transform(range(1, len({a}) + 1), lambda p: {a}[p]::DOUBLE * {b}[p]::DOUBLE))"

USER_ITEM_SCORES_SQL = (
    "SELECT u.id AS user_id, i.id AS item_id, "
    + _DOT.format(a="u.features", b="i.features")
    + " AS score FROM user_factors u CROSS JOIN item_factors i"
)

ITEM_PAIR_SCORES_SQL = (
    "SELECT a.id AS item_id, b.id AS neighbor_id, CASE WHEN n.na = 0 OR m.na = 0 THEN 0.0 ELSE "
    + _DOT.format(a="a.features", b="b.features")
    + " / (n.na * m.na) END AS similarity "
    "FROM item_factors a CROSS JOIN item_factors b "
    "JOIN (SELECT id, sqrt(" + _DOT.format(a="features", b="features") + ") AS na FROM item_factors) n ON n.id = a.id "
    "JOIN (SELECT id, sqrt(" + _DOT.format(a="features", b="features") + ") AS na FROM item_factors) m ON m.id = b.id"
)

TOP_ITEMS_PER_USER_SQL = (
    "SELECT user_id, item_id, CAST(rank AS INTEGER) AS rank, score FROM ("
    "SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM ("
    + USER_ITEM_SCORES_SQL
    + ") s) t WHERE rank <= 10"
)

NEAREST_ITEMS_SQL = (
    "SELECT item_id, neighbor_id, CAST(rank AS INTEGER) AS rank, similarity FROM ("
    "SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS rank FROM ("
    + ITEM_PAIR_SCORES_SQL
    + ") s) t WHERE rank <= 10"
)

NEAREST_OTHER_ITEMS_SQL = (
    "SELECT item_id, neighbor_id, CAST(rank AS INTEGER) AS rank, similarity FROM ("
    "SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS rank FROM ("
    + ITEM_PAIR_SCORES_SQL
    + ") s WHERE item_id <> neighbor_id) t WHERE rank <= 9"
)
