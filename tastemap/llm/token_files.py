"""Write token ids as Parquet files for training, and read them back.

A row holds one document: its id, its number of tokens and the list of ids.  Ids are
dictionary-encoded (delta-encoded where a row group has too many), row groups and
pages are small enough to read a few documents alone, and Parquet's page indexes let
readers skip by doc_id.  Counts and offsets are read without touching the ids.

Documents are stored in ascending doc_id order; rows without doc_id come first.  A
null or empty text gives the end id alone, repeated rows are stored again, an
empty table gives an empty data set, and columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.llm.corpus import read_documents
from tastemap.llm.token_ids import default_tokenizer, encoder
from tastemap.workspace import fresh_folder

FILE_SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}
_ROWS = 200


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every document, add the end id and write the ids to `folder` in doc_id order."""

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in (whole.slice(k, _ROWS) for k in range(0, whole.num_rows, _ROWS)):
                ids = [np.append(encode(t.as_py() or ""), np.uint32(end_id)).astype(np.int32) for t in batch.column(1)]
                counts = np.array([len(i) for i in ids], np.int64)
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.record_batch(
                    [pa.array(np.full(len(ids), part, np.int32)), batch.column(0), pa.array(start + ends - counts), pa.array(counts), lists],
                    names=["part", "doc_id", "part_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode_rows, FILE_SCHEMA).write.options(**FILE_OPTIONS).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids); `start` counts the tokens of all documents before this one."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(folder)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))  # one row per written partition
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(3)
        ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back, one row per document with a checksum of its ids."""
    folder = fresh_folder(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), folder, default_tokenizer(), end_id=1)
    return read_token_files(spark, folder).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
