"""Check a saved model against its dictionaries and ratings before it is used.

Each side is one full outer join of three tables that hold an id at most once: vectors,
dictionary entries and rated ids.  All counts are then conditional sums over that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.operators.factor_model import RANK


def is_valid_vector(features: Column | str, rank: int = RANK) -> Column:
    """True for ``rank`` finite values."""
    finite = F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(features) == rank) & finite, F.lit(False))


def check_side(side: str, factors: DataFrame, keys: DataFrame, key: str, rated_ids: DataFrame, rank: int = RANK) -> DataFrame:
    """One row of counts for the users or items of a model; ``key`` names the dictionary's key column.

    ``n_invalid``: vectors that are not ``rank`` finite values; ``n_zero``: valid ones of zeros only;
    ``n_shared_keys``: dictionary entries whose key also stands under another id.  The other names say what they count.
    """
    valid = is_valid_vector("features", rank)
    zero = valid & F.forall("features", lambda x: x == 0)
    entries = keys.groupBy(key).agg(F.collect_list("id").alias("ids")).select(F.explode("ids").alias("id"), (F.size("ids") > 1).alias("shared"))
    ids = (
        factors.select("id", F.lit(True).alias("has_vector"), valid.alias("valid"), F.coalesce(zero, F.lit(False)).alias("zero"))
        .join(entries, "id", "full")
        .join(rated_ids.select(F.col(rated_ids.columns[0]).alias("id")).distinct().withColumn("rated", F.lit(True)), "id", "full")
        .select(*[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_vector", "valid", "zero", "shared", "rated")], F.col("shared").isNotNull().alias("has_key"))
    )
    vector, has_key, rated = F.col("has_vector"), F.col("has_key"), F.col("rated")
    counts = {
        "n_vectors": vector,
        "n_invalid": vector & ~F.col("valid"),
        "n_zero": F.col("zero"),
        "n_without_key": vector & ~has_key,
        "n_unrated": vector & ~rated,
        "n_keys_without_vector": has_key & ~vector,
        "n_shared_keys": F.col("shared"),
        "n_rated_without_vector": rated & ~vector,
    }
    return ids.agg(*[F.count_if(c).alias(name) for name, c in counts.items()]).select(F.lit(side).alias("side"), *counts)


def validate_model(user_factors: DataFrame, item_factors: DataFrame, user_keys: DataFrame, item_keys: DataFrame,
                   rated: DataFrame, rank: int = RANK) -> DataFrame:
    """The counts of ``check_side`` for users and items; ``rated`` holds ``(user_id, item_id)``."""
    users = check_side("user", user_factors, user_keys, "uid", rated.select("user_id"), rank)
    return users.unionByName(check_side("item", item_factors, item_keys, "gid", rated.select("item_id"), rank))
