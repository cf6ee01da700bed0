"""Readers of the text corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a corpus folder."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluation items that must not appear in training text."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled vectors."""
    return spark.read.schema(EMBEDDINGS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def highest_hash(wanted: int, total: int) -> int:
    """The 64-bit hash up to which about `wanted` of `total` texts lie, however many there are."""
    return -(2**63) + 2**64 * min(wanted, max(1, total)) // max(1, total) - 1
