"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept.
Results are stored between stages, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm.corpus import read_benchmark, read_documents
from tastemap.llm.decontamination import find_benchmark_leaks
from tastemap.llm.line_dedup import drop_common_lines
from tastemap.llm.near_duplicates import keep_one_of_each_group
from tastemap.llm.packing import pack_documents
from tastemap.llm.quality_rules import keep_documents
from tastemap.llm.token_ids import default_tokenizer
from tastemap.workspace import fresh_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    return keep_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur in other documents."""
    return drop_common_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_leaks(docs, read_benchmark(spark, tables_dir))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences, with their token ids."""
    return pack_documents(docs, default_tokenizer(), end_id=2)


STAGES = [
    ("quality rules", filter_by_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
