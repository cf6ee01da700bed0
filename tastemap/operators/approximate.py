"""Approximate top-k by probing clusters of candidates.

For catalogues too large to score every pair, candidates are clustered with
Spark ML's k-means and each query scores only the candidates of the few
clusters it is nearest to (an inverted-file search).  Scores of the pairs
that are compared are exact, in double, so only recall is traded.

Inner products are turned into distances first (Bachrach et al., "Speeding
up the Xbox recommender system using a Euclidean transformation for
inner-product spaces", RecSys 2014): candidates get one extra coordinate
``sqrt(M^2 - |y|^2)`` (M the largest candidate norm) and queries a zero, so
the nearest augmented candidates are those with the largest dot products.
For cosine, vectors are normalised instead.

The candidates, ordered by cluster, are broadcast as in ``scoring``: whole if
their measured size is within its limit, else one hash shard after the other.
Each task then ranks the centroids for a block of its queries and scores the
block against the clusters that it probes, so neither the probes nor copies of
vectors are ever rows of a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators import scoring
from tastemap.workspace import fresh_folder

# Share of clusters each query probes.  On 20-dimensional factor models these
# gave a recall at 10 of 0.94 or more; the scored share of all pairs falls as
# the catalogue grows (about 30% at 2,000 items).
PROBE_SHARE_DOT = 0.6
PROBE_SHARE_COSINE = 0.45
# Lloyd iterations of the clustering; probing tolerates rough clusters.
KMEANS_ITERATIONS = 10


def _augment(candidates: DataFrame, cosine: bool) -> DataFrame:
    """Candidates with ``point``: the vector k-means clusters on."""
    vec = F.col("features").cast("array<double>")
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    if cosine:
        point = F.when(norm == 0.0, vec).otherwise(F.transform(vec, lambda x: x / norm))
        return candidates.withColumn("point", point)
    m = candidates.select(F.max(norm)).first()[0] or 0.0
    extra = F.sqrt(F.greatest(F.lit(0.0), F.lit(m * m) - norm * norm))
    return candidates.withColumn("point", F.concat(vec, F.array(extra)))


def _query_vectors(queries: DataFrame, query_block_rows: int) -> DataFrame:
    """``(qid, qvec)``, spread over the tasks since scoring outweighs reading."""
    blocks = math.ceil(queries.count() / query_block_rows)
    tasks = max(1, min(blocks, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    q = queries.select(F.col("id").cast("long").alias("qid"), F.col("features").cast("array<double>").alias("qvec"))
    return q.repartition(tasks, "qid")


@dataclass
class Clusters:
    """Centroids, their numbers of candidates, and how many of them a query probes."""

    centers: np.ndarray
    sizes: np.ndarray
    probe: int
    k: int

    def probed(self, vectors: np.ndarray) -> np.ndarray:
        """Which clusters each vector searches, as rows x clusters.

        The nearest ``probe`` clusters, and further ones until they hold k candidates.
        """
        # x.c - |c|^2/2 ranks clusters by Euclidean distance to x; the extra coordinate of x is zero.
        near = vectors @ self.centers[:, : vectors.shape[1]].T - 0.5 * np.einsum("ij,ij->i", self.centers, self.centers)
        order = np.argsort(-near, axis=1, kind="stable")
        sizes = self.sizes[order]
        wanted = (np.arange(len(self.sizes)) < self.probe) | (np.cumsum(sizes, axis=1) - sizes < self.k)
        chosen = np.zeros(near.shape, dtype=bool)
        np.put_along_axis(chosen, order, wanted, axis=1)
        return chosen & np.isfinite(near)


def _cluster(candidates: DataFrame, k: int, cosine: bool, n_clusters: int | None, n_probe: int | None, seed: int) -> tuple[DataFrame, Clusters]:
    """The candidates as ``(id, features, cluster)``, and their clusters."""
    n_c = candidates.count()
    clusters = min(n_c, n_clusters or max(2, int(round(2 * math.sqrt(n_c)))))
    share = PROBE_SHARE_COSINE if cosine else PROBE_SHARE_DOT
    probe = min(clusters, n_probe or max(1, math.ceil(clusters * share)))

    points = _augment(candidates.select(F.col("id").cast("long").alias("id"), "features"), cosine)
    points = points.withColumn("v", array_to_vector("point"))
    model = KMeans(k=clusters, seed=seed, maxIter=KMEANS_ITERATIONS, featuresCol="v", predictionCol="cluster").fit(points)
    assigned = model.transform(points).select("id", "features", "cluster").checkpoint(eager=True)

    centers = np.array(model.clusterCenters(), dtype=np.float64)
    sizes = np.zeros(len(centers), dtype=np.int64)
    for row in assigned.groupBy("cluster").count().collect():  # one row per cluster
        sizes[row["cluster"]] = row["count"]
    return assigned, Clusters(centers, sizes, probe, k)


def _broadcast_by_cluster(assigned: DataFrame, cosine: bool, n_clusters: int):
    """Ids and vectors in the order of clusters, with the position at which each cluster begins."""
    table = assigned.toArrow().to_pandas().sort_values(["cluster", "id"])
    matrix = scoring._matrix(table["features"], cosine) if len(table) else np.zeros((0, 0))
    bounds = np.searchsorted(table["cluster"].to_numpy(), np.arange(n_clusters + 1))
    return assigned.sparkSession.sparkContext.broadcast((table["id"].to_numpy(dtype=np.int64), matrix, bounds))


def _search(q: DataFrame, shared, clusters: Clusters, cosine: bool, query_block_rows: int, candidate_block_rows: int) -> DataFrame:
    """Score prepared queries against the broadcast candidates of the clusters that they probe."""

    def search(batches):
        ids, mat, bounds = shared.value
        for pdf in batches:
            for start in range(0, len(pdf), query_block_rows):
                chunk = pdf.iloc[start : start + query_block_rows]
                qmat = scoring._matrix(chunk["qvec"], cosine)
                probed = clusters.probed(qmat)
                best = scoring.RunningTopK(len(chunk), clusters.k)
                for cluster in np.flatnonzero(probed.any(axis=0) & (np.diff(bounds) > 0)):
                    rows = np.flatnonzero(probed[:, cluster])
                    for c0 in range(bounds[cluster], bounds[cluster + 1], candidate_block_rows):
                        c1 = min(c0 + candidate_block_rows, bounds[cluster + 1])
                        best.add(ids[c0:c1], qmat[rows] @ mat[c0:c1].T, rows)
                yield best.rows(chunk["qid"])

    return q.mapInPandas(search, scoring.TOP_K_SCHEMA)


def probe_statistics(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    cosine: bool = False,
    n_clusters: int | None = None,
    n_probe: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """``(qid, n_probes, n_scored, n_candidates, scored_share)``: how much of the catalogue each query is scored against.

    Takes the settings of ``approximate_top_k`` and chooses the same clusters, but scores
    nothing, so settings can be compared before they are used.
    """
    n_c = candidates.count()
    if n_c < 2:  # not clustered: everything is scored
        searched = queries.select(F.col("id").cast("long").alias("qid"), F.lit(n_c).alias("n_probes"), F.lit(n_c).alias("n_scored"))
    else:
        _, clusters = _cluster(candidates, k, cosine, n_clusters, n_probe, seed)

        def effort(batches):
            for pdf in batches:
                for start in range(0, len(pdf), scoring.QUERY_BLOCK_ROWS):
                    chunk = pdf.iloc[start : start + scoring.QUERY_BLOCK_ROWS]
                    probed = clusters.probed(scoring._matrix(chunk["qvec"], cosine))
                    yield pd.DataFrame({"qid": chunk["qid"], "n_probes": probed.sum(axis=1), "n_scored": probed @ clusters.sizes})

        searched = _query_vectors(queries, scoring.QUERY_BLOCK_ROWS).mapInPandas(effort, "qid long, n_probes long, n_scored long")
    return searched.select(
        "qid", F.col("n_probes").cast("long").alias("n_probes"), F.col("n_scored").cast("long").alias("n_scored"),
        F.lit(n_c).cast("long").alias("n_candidates"), (F.col("n_scored") / F.lit(max(1, n_c))).alias("scored_share"),
    )


def approximate_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    cosine: bool = False,
    n_clusters: int | None = None,
    n_probe: int | None = None,
    seed: int = 17,
    query_block_rows: int = scoring.QUERY_BLOCK_ROWS,
    candidate_block_rows: int = scoring.CANDIDATE_BLOCK_ROWS,
    broadcast_limit_bytes: int = scoring.BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """``(qid, cid, rank, score)``: top-k among the candidates of each query's nearest clusters.

    Ties break by score descending, then candidate id ascending.  Defaults:
    about 2 sqrt(N) clusters, of which ``PROBE_SHARE_DOT`` (inner product)
    or ``PROBE_SHARE_COSINE`` are probed, widened per query until the probed
    clusters hold at least k candidates.
    """
    if candidates.count() < 2:  # clustering needs two points
        return scoring.top_k(queries, candidates, k, cosine=cosine)
    assigned, clusters = _cluster(candidates, k, cosine, n_clusters, n_probe, seed)
    q = _query_vectors(queries, query_block_rows)
    blocks = (query_block_rows, candidate_block_rows)
    if scoring._matrix_bytes(*scoring._candidate_shape(assigned, "features")) <= broadcast_limit_bytes:
        return _search(q, _broadcast_by_cluster(assigned, cosine, len(clusters.sizes)), clusters, cosine, *blocks)
    shards = scoring._count_shards(assigned, "id", "features", broadcast_limit_bytes)
    run = fresh_folder(candidates.sparkSession, "approximate-top-k")
    for shard in range(shards):
        shared = _broadcast_by_cluster(assigned.where(scoring._shard_of("id", shards) == shard), cosine, len(clusters.sizes))
        _search(q, shared, clusters, cosine, *blocks).write.parquet(f"{run}/shard={shard}")
        shared.destroy()
    return scoring._merge_top_k(candidates.sparkSession.read.schema(scoring.TOP_K_SCHEMA).parquet(run), k)


def approximate_recommend_for_users(user_factors: DataFrame, item_factors: DataFrame, k: int = 10, **kw) -> DataFrame:
    """``(user_id, item_id, rank, score)``: approximate top-k items per user by dot product."""
    return approximate_top_k(user_factors, item_factors, k, **kw).select(
        F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "rank", "score"
    )


def approximate_similar_items(item_factors: DataFrame, k: int = 10, **kw) -> DataFrame:
    """``(item_id, neighbor_id, rank, similarity)``: approximate top-k items per item by cosine, self eligible."""
    return approximate_top_k(item_factors, item_factors, k, cosine=True, **kw).select(
        F.col("qid").alias("item_id"), F.col("cid").alias("neighbor_id"), "rank", F.col("score").alias("similarity")
    )
