"""Alternating-least-squares factor models and their storage.

Training calls Spark ML's ALS, which solves each user's and item's normal
equations with the weighted-lambda regulariser ``lambda * n`` (n = that row's
number of ratings).  Runs are repeatable: the seed is fixed and both block
counts follow from the input's size alone, because other block counts give
other factors.  The session's shared
checkpoint folder cuts the lineage every ``checkpoint_interval`` iterations.

A saved model is a folder holding two factor tables, ``user_factors`` and
``item_factors`` (``id long, features array<float>``), in Parquet, which keeps
every float bit for bit.  Scoring reads these tables, so it also works on
factors produced elsewhere, including the ``data/user`` and ``data/product``
folders of models saved with the older RDD-based API.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK = 20
MAX_ITER = 25
REG_PARAM = 0.01
SEED = 42
# Each row's factors are sent to every block that holds ratings of it, so what an iteration
# shuffles grows with the rows times the blocks.
MIN_BLOCKS = 2
BLOCKS = 4
# Up to this many ratings, ``MIN_BLOCKS`` are enough.
FEW_RATINGS = 200_000
# More than this in a block would take too much of a task's memory.
MAX_RATINGS_PER_BLOCK = 10_000_000


def default_blocks(n_ratings: int) -> int:
    """Block count for ``n_ratings``: 2 for few, else 4, doubled only while a block would hold over 10 million.

    It depends on the input alone, so the same input always trains the same way, and it stays
    the same over a wide range of sizes, so that shuffled data grows with the ratings and no faster.
    """
    if n_ratings <= FEW_RATINGS:
        return MIN_BLOCKS
    blocks = BLOCKS
    while blocks * MAX_RATINGS_PER_BLOCK < n_ratings:
        blocks *= 2
    return blocks


def side_by_side_blocks(n_ratings: int) -> tuple[int, int]:
    """``(user blocks, item blocks)`` of each of several models that are fitted at the same time.

    The other fits keep the cores busy, so each gets fewer blocks.  Items get the fewest, because
    users, whose factors are sent to the item blocks, are usually the longer side.
    """
    user_blocks = max(MIN_BLOCKS, default_blocks(n_ratings) // 2)
    return user_blocks, user_blocks // 2


def train_als(
    ratings: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    implicit: bool = False,
    alpha: float = 1.0,
    seed: int = SEED,
    num_user_blocks: int | None = None,
    num_item_blocks: int | None = None,
    checkpoint_interval: int = 10,
    user_col: str = "user_id",
    item_col: str = "item_id",
    rating_col: str = "rating",
) -> ALSModel:
    """Fit ALS on ``(user_col, item_col, rating_col)``; explicit feedback unless ``implicit``.

    Ids must fit in 32 bits; every rating row counts, repeats included.
    Block counts default to ``default_blocks`` of the number of ratings.
    """
    if num_user_blocks is None or num_item_blocks is None:
        blocks = default_blocks(ratings.count())
        num_user_blocks = num_user_blocks or blocks
        num_item_blocks = num_item_blocks or blocks
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        implicitPrefs=implicit,
        alpha=alpha,
        seed=seed,
        numUserBlocks=num_user_blocks,
        numItemBlocks=num_item_blocks,
        checkpointInterval=checkpoint_interval,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        coldStartStrategy="nan",
        nonnegative=False,
    )
    data = ratings.select(
        F.col(user_col).cast("int").alias(user_col),
        F.col(item_col).cast("int").alias(item_col),
        F.col(rating_col).cast("float").alias(rating_col),
    )
    return als.fit(data)


def model_factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """The model's ``(user_factors, item_factors)`` as ``id long, features array<float>`` tables."""
    def side(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("long").alias("id"), F.col("features").cast("array<float>").alias("features"))

    return side(model.userFactors), side(model.itemFactors)


def factors_by_side(user_factors: DataFrame, item_factors: DataFrame, id_type: str = "long") -> DataFrame:
    """One table ``(side, id, features)`` with side ``'user'`` or ``'item'``."""
    def tag(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"),
            F.col("id").cast(id_type).alias("id"),
            F.col("features").cast("array<float>").alias("features"),
        )

    return tag(user_factors, "user").unionByName(tag(item_factors, "item"))


def save_factors(user_factors: DataFrame, item_factors: DataFrame, path: str) -> None:
    """Save a model folder, replacing an earlier save at ``path``."""
    user_factors.select("id", "features").write.mode("overwrite").parquet(f"{path}/user_factors")
    item_factors.select("id", "features").write.mode("overwrite").parquet(f"{path}/item_factors")


def save_model(model: ALSModel, path: str) -> None:
    """Save a fitted model: its factor tables, and the Spark ML model under ``als``."""
    users, items = model_factors(model)
    save_factors(users, items, path)
    model.write().overwrite().save(f"{path}/als")


# Folder layouts a saved model may have: this library's, the same with file
# suffixes, and the RDD-based API's.
FACTOR_LAYOUTS = (
    ("user_factors", "item_factors"),
    ("user_factors.parquet", "item_factors.parquet"),
    ("data/user", "data/product"),
)


def load_factors(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(user_factors, item_factors)`` of a saved model folder, in any of ``FACTOR_LAYOUTS``."""
    from pyspark.errors import AnalysisException

    cast = [F.col("id").cast("long").alias("id"), F.col("features").cast("array<float>").alias("features")]
    for user_dir, item_dir in FACTOR_LAYOUTS:
        try:
            users = spark.read.parquet(f"{path}/{user_dir}")
            items = spark.read.parquet(f"{path}/{item_dir}")
        except AnalysisException:
            continue
        return users.select(*cast), items.select(*cast)
    raise FileNotFoundError(f"no factor tables found in {path}")
