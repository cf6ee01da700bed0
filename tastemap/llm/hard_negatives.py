"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Scores are inner products of integer vectors, so they are exact and ties are real.  Anchors
are scored against all rows in blocks of bounded size.  A first pass finds each anchor's
positives; a second one, which knows the score window below each positive, keeps the best rows
of each window per task.  What the tasks kept is shuffled by anchor and sorted there by
(anchor, descending score, id).  A single walk over that order opens a window at each positive
and hands out negatives until the window is full, so no anchor's rows are ever held together.

Rows without an id, label or vector, or with null or non-finite components, take no part.  Rows
that repeat an id count once (the smallest label and vector).  Shorter vectors are
filled with zeros, and scaled components beyond 2**26 are set to that.  Other columns are
ignored; anchors without positives or fitting negatives give no rows, nor does an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.workspace import fresh_folder

POSITIVES = 5
NEGATIVES = 3
#: Anchor vectors that are broadcast at once, and anchors scored at once.
BLOCK_BYTES = 32 << 20
CHUNK = 128
LARGEST = 1 << 26

_NEGATIVES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_PAIRS_SCHEMA = "anchor_id long, score long, negative boolean, id long"


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(id, label, vector) with each component x as floor(scale * x), of the rows that take part."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limited = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & whole)
        .select("id", F.struct(F.col("label").cast("long").alias("label"), F.transform("vector", limited).alias("vector")).alias("row"))
        .repartition(tasks, "id").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    )


def _matrix(vectors: pa.ListArray, width: int, kind: type) -> np.ndarray:
    lengths = np.asarray(vectors.value_lengths())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), kind)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


class BestInWindows:
    """The k best scores in each of several windows per anchor, kept while blocks of rows pass by.

    Ties go to the smaller id.  The lower ends of full windows rise, so few later scores need a look.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low.copy(), high, k
        self.cells = np.zeros(0, np.int64)
        self.scores = np.zeros(0, low.dtype)
        self.ids = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        windows = self.low.shape[1]
        near = np.zeros(scores.shape, bool)
        for w in range(windows):
            near |= (scores >= self.low[:, w, None]) & (scores <= self.high[:, w, None])
        anchor, row = np.nonzero(near & allowed)
        if not len(anchor):
            return
        found = scores[anchor, row]
        fits = (found[:, None] >= self.low[anchor]) & (found[:, None] <= self.high[anchor])
        at, w = np.nonzero(fits)
        cells = np.concatenate([self.cells, anchor[at] * windows + w])
        both, ids = np.concatenate([self.scores, found[at]]), np.concatenate([self.ids, ids[row[at]]])
        order = np.lexsort((ids, -both, cells))
        cells, both, ids = cells[order], both[order], ids[order]
        place = np.arange(len(cells)) - np.searchsorted(cells, cells)
        keep = place < self.k
        full = place == self.k - 1
        self.low.reshape(-1)[cells[full]] = both[full]
        self.cells, self.scores, self.ids = cells[keep], both[keep], ids[keep]


def _search(rows: DataFrame, anchors: pa.Table, width: int, kind: type, low: np.ndarray, high: np.ndarray, k: int, negative: bool) -> DataFrame:
    """What each task finds in the windows of a block of anchors, which must be sorted by label."""
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast((ids, labels, _matrix(anchors["vector"].combine_chunks(), width, kind), low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high = shared.value
        starts = range(0, len(ids), CHUNK)
        best = [BestInWindows(low[a : a + CHUNK], high[a : a + CHUNK], k) for a in starts]
        for batch in batches:
            row_ids, row_labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.argsort(row_labels, kind="stable")
            row_ids, row_labels = row_ids[order], row_labels[order]
            matrix = _matrix(batch.column(2), width, kind)[order]
            for a, kept in zip(starts, best):
                own, own_labels = ids[a : a + CHUNK], labels[a : a + CHUNK]
                # Positives share a label, so only the rows with labels of this chunk matter.
                part = slice(None) if negative else slice(np.searchsorted(row_labels, own_labels[0]), np.searchsorted(row_labels, own_labels[-1], "right"))
                same = own_labels[:, None] == row_labels[part]
                allowed = ~same if negative else same & (own[:, None] != row_ids[part])
                kept.add(vectors[a : a + CHUNK] @ matrix[part].T, allowed, row_ids[part])
        for a, kept in zip(starts, best):
            found = np.unique(np.stack([ids[a + kept.cells // low.shape[1]], kept.scores.astype(np.int64), kept.ids], 1), axis=0)
            anchor, score, row = found.T
            yield pa.record_batch([pa.array(anchor), pa.array(score), pa.array(np.full(len(row), negative)), pa.array(row)], names=["anchor_id", "score", "negative", "id"])

    return rows.mapInArrow(search, _PAIRS_SCHEMA)


def _first_positives(found: DataFrame) -> DataFrame:
    """The best positives of each anchor among those that the tasks found."""
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, POSITIVES)
    return found.groupBy("anchor_id").agg(best.alias("best"))


def _hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over (anchor, descending score, id), opening windows at positives and filling them with negatives."""
    anchor, windows = None, []
    for batch in batches:
        rows = []
        for anchor_id, score, negative, row_id in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not negative:
                windows.append([row_id, score, 0])
                continue
            for window in windows:
                positive_id, positive, given = window
                if given < NEGATIVES and 50 * positive <= 100 * score <= 95 * positive:
                    window[2] += 1
                    rows.append((anchor_id, positive_id, given + 1, row_id, positive, score))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = 256, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each anchor's first 5 rows of its own label, the first 3 others that score 50 to 95 % as high.

    `rows` has id, label and vector, and `is_anchor` is a condition on them.  Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = rows.sparkSession
    folder = fresh_folder(spark, "hard-negatives")
    integer_vectors(rows, scale).write.parquet(f"{folder}/rows")
    rows = spark.read.schema("id long, label long, vector array<int>").parquet(f"{folder}/rows")
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
    n, width, peak = rows.agg(F.count(F.when(is_anchor, 1)), F.max(F.size("vector")), largest).first()
    width, bound = width or 0, (peak or 0) ** 2 * (width or 0)
    # Sums of integers are exact in floating point up to these bounds.
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    limits = (np.iinfo(kind).min, np.iinfo(kind).max) if kind is np.int64 else (-np.inf, np.inf)
    blocks = -(-n * (8 * width + 100) // block_bytes)
    pairs = spark.createDataFrame([], _PAIRS_SCHEMA)
    for block in range(blocks):
        chosen = rows.where(is_anchor & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        anchors = chosen.toArrow().sort_by([("label", "ascending"), ("id", "ascending")])
        if not len(anchors):
            continue
        whole = np.full((len(anchors), 1), limits[0], kind), np.full((len(anchors), 1), limits[1], kind)
        found = _first_positives(_search(rows, anchors, width, kind, *whole, POSITIVES, False))
        positives = {r["anchor_id"]: r["best"] for r in found.collect()}
        # Windows that don't exist hold nothing.
        low = np.full((len(anchors), POSITIVES), limits[1], kind)
        high = np.full((len(anchors), POSITIVES), limits[0], kind)
        opened = []
        for at, anchor_id in enumerate(anchors["id"].to_pylist()):
            for w, (less, row_id) in enumerate(positives.get(anchor_id, [])):
                low[at, w], high[at, w] = -(less // 2), -less * 19 // 20
                opened.append((anchor_id, -less, False, row_id))
        _search(rows, anchors, width, kind, low, high, NEGATIVES, True).write.parquet(f"{folder}/pairs/block={block}")
        spark.createDataFrame(opened, _PAIRS_SCHEMA).write.mode("append").parquet(f"{folder}/pairs/block={block}")
    if blocks:
        pairs = spark.read.schema(_PAIRS_SCHEMA).parquet(f"{folder}/pairs").select(pairs.columns)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["anchor_id", F.col("score").desc(), "negative", "id"]
    return pairs.repartition(tasks, "anchor_id").sortWithinPartitions(*order).mapInArrow(_hand_out, _NEGATIVES_SCHEMA)
