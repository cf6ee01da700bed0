"""Where jobs keep the tables and files they write.

Jobs that store intermediate tables, cut lineage or hold streaming progress
need a folder that every executor can reach.  A cluster names one in
``spark.checkpoint.dir``; this module reads that setting and hands out fresh,
uniquely named subfolders below it, so concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: a machine-local temporary folder would be
    invisible to other executors and lost with them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/tastemap/{purpose}-{uuid.uuid4().hex[:16]}"
