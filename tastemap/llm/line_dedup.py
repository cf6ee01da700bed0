"""Remove lines that recur across many documents.

Lines are exploded, normalised and hashed; hashes found in enough distinct
documents lose their lines everywhere except in the document with the largest
id, and the other lines are put together again in their old order.

A null or empty text is one empty line.  Rows without doc_id belong to no document:
they are not counted and stay as they are.  Repeated rows of one doc_id count
once and lose the same lines.  All other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.text_columns import BLANKS, lower_ascii
from tastemap.llm.corpus import read_documents
from tastemap.llm.frequent_keys import join_counted
from tastemap.workspace import fresh_folder

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def _key(line: Column) -> Column:
    """128-bit hash of a line without outer blanks and with A-Z lower-cased."""
    return F.unhex(F.md5(lower_ascii(F.btrim(line, F.lit(BLANKS)))))


def lost_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, keys): the hashes of the lines that each affected document loses."""
    spark = docs.sparkSession
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    long_lines = lines.where(F.char_length(F.btrim("line", F.lit(BLANKS))) >= min_chars)
    folder = fresh_folder(spark, "line-hashes")
    long_lines.select("doc_id", _key(F.col("line")).alias("key")).write.parquet(folder)
    hashed = spark.read.parquet(folder)
    common = hashed.groupBy("key").agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
    folder = fresh_folder(spark, "common-lines")
    common.where(F.col("documents") >= min_documents).write.parquet(folder)
    found = join_counted(hashed, spark.read.parquet(folder), "key", "documents")
    return found.where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, counts: bool = False
) -> DataFrame:
    """The documents without their common lines; with `counts`, plus struct `line_counts` (lines, dropped)."""
    rows = docs.select("doc_id", F.struct("*").alias("document"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    rows = rows.join(lost_lines(docs, min_chars, min_documents), "doc_id", "left")
    stays = lambda line: (F.char_length(F.btrim(line, F.lit(BLANKS))) < min_chars) | ~F.array_contains("keys", _key(line))
    rows = rows.withColumn("kept", F.when(F.col("keys").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)))
    text = F.when(F.col("keys").isNull(), F.col("document.text")).otherwise(F.array_join("kept", "\n"))
    columns = [text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    if counts:
        lines, kept = F.size("lines").cast("long"), F.size("kept").cast("long")
        columns.append(F.struct(lines.alias("lines"), (lines - kept).alias("dropped")).alias("line_counts"))
    return rows.select(*columns)


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many recur across documents and go, and a digest of the text that stays."""
    cleaned = drop_common_lines(read_documents(spark, tables_dir), counts=True)
    return cleaned.select(
        "doc_id", F.col("line_counts.lines").alias("n_lines"), F.col("line_counts.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
