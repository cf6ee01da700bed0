"""An idempotent changelog sink for streaming results, and its reader.

A streaming aggregation in update mode emits, per micro-batch, only the keys
whose value changed.  ``changelog_writer`` stores each micro-batch under
``batch_id=N``, replacing that folder if the batch is replayed after a
failure, so the sink is exactly-once together with the query checkpoint.
``latest_rows`` reads the current table: for each key, the version from the
highest batch.  ``compact`` writes a snapshot of the current rows, after
which readers skip the batches it covers.  It is a combining aggregation (``max_by``), so a key that
changed in many batches never gathers its history in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every stored version with its ``batch_id``; empty before the first batch lands."""
    full = f"{schema}, batch_id long"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _newest_snapshot(spark: SparkSession, path: str, schema: str):
    """``(through, rows)`` of the newest snapshot, or ``(None, None)`` when there is none."""
    try:
        snaps = spark.read.schema(f"{schema}, through long").parquet(f"{path}/_snapshots")
        through = snaps.agg(F.max("through")).first()[0]
    except AnalysisException:
        return None, None
    if through is None:
        return None, None
    return through, snaps.where(F.col("through") == through).drop("through")


def _versions(spark: SparkSession, path: str, schema: str, through: int | None = None) -> DataFrame:
    """The newest snapshot (as its batch) plus the batches after it, up to ``through``."""
    log = read_changelog(spark, path, schema)
    if through is not None:
        log = log.where(F.col("batch_id") <= through)
    prior, snapshot = _newest_snapshot(spark, path, schema)
    if snapshot is not None:
        log = log.where(F.col("batch_id") > prior).unionByName(snapshot.withColumn("batch_id", F.lit(prior)))
    return log


def _newest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_rows(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in the changelog at ``path``.

    Starts from the newest snapshot written by ``compact`` (if any) and
    reads only the batches after it; partition pruning on ``batch_id`` skips
    the older folders.
    """
    return _newest_per_key(_versions(spark, path, schema), keys)


def _is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a batch's write has ended; Spark adds the marker file last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def compact(spark: SparkSession, path: str, schema: str, keys: list[str]) -> int | None:
    """Write the current rows as a snapshot through the newest batch; returns that batch id.

    Nothing is deleted: later reads start from the snapshot and skip the
    batches it covers.  Safe to run while the stream keeps writing, since a
    snapshot only covers batches whose write had ended; only the newest can be open.
    """
    batches = read_changelog(spark, path, schema).select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()
    through = next((b["batch_id"] for b in batches if _is_committed(spark, f"{path}/batch_id={b['batch_id']}")), None)
    if through is None:
        return None
    current = _newest_per_key(_versions(spark, path, schema, through), keys)
    current.write.mode("overwrite").parquet(f"{path}/_snapshots/through={through}")
    return through
