"""Member vectors from fixed item vectors, so that newcomers are served without training again.

With the item side of a factor model held fixed, a member's vector is the solution of
one small linear system: (sum of v v' + reg * n * I) u = sum of r v over the member's n ratings r of
items v.  This is the step that alternating least squares repeats for every user, with the
same regularisation.  Ratings are sorted by member and summed up while they pass by, so
memory holds one batch and one unfinished member, however many items someone has rated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.factor_model import REG_PARAM

# Bytes of the outer products that are summed at once.
PRODUCT_BYTES = 32 * 1024 * 1024


def known_items(item_factors: DataFrame, item_keys: DataFrame) -> DataFrame:
    """``(gid, id, features)`` of items with both a vector and a product key; of equal keys the lowest id counts."""
    both = item_factors.select("id", "features").join(item_keys.where(F.col("gid").isNotNull()).select("id", "gid"), "id")
    return both.groupBy("gid").agg(F.min(F.struct("id", "features")).alias("item")).select("gid", "item.id", "item.features")


def _solve(members: list[str], grams: np.ndarray, sides: np.ndarray, counts: np.ndarray, reg_param: float) -> pa.RecordBatch:
    width = sides.shape[1]
    systems = grams + (reg_param * counts)[:, None, None] * np.eye(width)
    vectors = np.linalg.solve(systems, sides[:, :, None])[:, :, 0]
    offsets = np.arange(len(members) + 1, dtype=np.int32) * width
    return pa.record_batch([pa.array(members, pa.string()), pa.ListArray.from_arrays(offsets, vectors.ravel())], names=["uid", "features"])


def member_vectors(rated: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """``(uid, features)``: the vector of every member of ``rated (uid, item_id, rating, features)``.

    ``features`` is the rated item's vector; all have the same length.  Members are independent of each other.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_member = None
        for batch in batches:
            vectors = batch.column(2).flatten().to_numpy().reshape(len(batch), -1)
            members, ratings = batch.column(0), batch.column(1).to_numpy()
            step = max(1, PRODUCT_BYTES // (8 * vectors.shape[1] ** 2)) if len(batch) else 1
            for a in range(0, len(batch), step):
                v, r = vectors[a : a + step], ratings[a : a + step]
                runs = members[a : a + step].dictionary_encode()
                codes = runs.indices.to_numpy()
                starts = np.flatnonzero(np.diff(codes, prepend=-1))
                names = runs.dictionary.to_pylist()
                grams = np.add.reduceat(v[:, :, None] * v[:, None, :], starts)
                sides = np.add.reduceat(v * r[:, None], starts)
                counts = np.diff(starts, append=len(v)).astype(np.float64)
                if open_member is not None:
                    name, gram, side, count = open_member
                    if name == names[0]:
                        grams[0] += gram
                        sides[0] += side
                        counts[0] += count
                    else:
                        yield _solve([name], gram[None], side[None], np.array([count]), reg_param)
                open_member = names[-1], grams[-1], sides[-1], counts[-1]
                if len(names) > 1:
                    yield _solve(names[:-1], grams[:-1], sides[:-1], counts[:-1], reg_param)
        if open_member is not None:
            name, gram, side, count = open_member
            yield _solve([name], gram[None], side[None], np.array([count]), reg_param)

    # Items are sorted too, so that sums, and with them the last digits, are the same in every run.
    return (
        rated.repartition("uid").sortWithinPartitions("uid", "item_id")
        .select("uid", F.col("rating").cast("double").alias("rating"), F.col("features").cast("array<double>").alias("features"))
        .mapInArrow(solve, "uid string, features array<double>")
    )
