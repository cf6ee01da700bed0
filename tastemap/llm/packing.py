"""Pack documents into training sequences of a fixed number of tokens.

Each partition keeps a fixed number of open sequences.  A document goes where it
leaves the least room; if it fits nowhere, the fullest sequence takes as much of
it as it can hold and is emitted.  What is open at the end of a partition is merged,
which leaves at most one unfilled sequence; those of all partitions are merged
again in groups until one is left.  It is cut at powers of two, so nothing is padded
but gaps of a few tokens.

A null or empty text is a document of its end id alone.  Repeated rows are packed
again, an empty table gives no sequences, and columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.corpus import read_documents
from tastemap.llm.token_ids import default_tokenizer, encoder
from tastemap.workspace import fresh_folder

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 64
SMALLEST_PIECE = 16
MERGED_TOGETHER = 256

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, unfilled boolean, ids binary"
)
_ARROW = pa.schema([
    *[(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")],
    ("unfilled", pa.bool_()), ("ids", pa.binary()),
])


class Packer:
    """Best-fit packing of pieces into at most `open_sequences` unfilled sequences."""

    def __init__(self, first_id: int, size: int, open_sequences: int, keep_ids: bool):
        self._next, self._size, self._limit, self._keep_ids = first_id, size, open_sequences, keep_ids
        self._open: list[tuple[int, list]] = []  # (free tokens, pieces)
        self._rows: list[tuple] = []

    def add(self, doc_id: int, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids):
            if len(ids) >= self._size:
                taken = self._size
                self._emit([(doc_id, start, ids[:taken], doc_tokens)])
            else:
                fitting = [k for k, (free, _) in enumerate(self._open) if free >= len(ids)]
                if fitting:
                    free, pieces = self._open.pop(min(fitting, key=lambda k: self._open[k][0]))
                    taken = len(ids)
                elif len(self._open) < self._limit:
                    free, pieces, taken = self._size, [], len(ids)
                else:
                    free, pieces = self._open.pop(min(range(len(self._open)), key=lambda k: self._open[k][0]))
                    taken = free if free >= SMALLEST_PIECE else 0
                if taken:
                    pieces.append((doc_id, start, ids[:taken], doc_tokens))
                if taken == free or not taken:
                    self._emit(pieces)
                else:
                    self._open.append((free - taken, pieces))
            start, ids = start + taken, ids[taken:]

    def finish(self, last: bool) -> None:
        """Lay what is open end to end.  The unfilled rest is marked, or cut at powers of two if it is the last."""
        rest = [p for _, pieces in sorted(self._open, key=lambda w: w[0]) for p in pieces]
        self._open = []
        tokens = sum(len(p[2]) for p in rest)
        while rest:
            room = self._size if tokens >= self._size or not last else 1 << (tokens.bit_length() - 1)
            unfilled, pieces = tokens < room, []
            tokens -= min(room, tokens)
            while rest and room:
                doc_id, start, ids, doc_tokens = rest.pop(0)
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                room -= len(pieces[-1][2])
            self._emit(pieces, unfilled)

    def _emit(self, pieces: list, unfilled: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            data = ids.astype("<u4").tobytes()
            kept = data if unfilled or self._keep_ids else None
            self._rows.append((doc_id, start, len(ids), zlib.crc32(data), doc_tokens, self._next, offset, unfilled, kept))
            offset += len(ids)
        self._next += 1

    def take(self, at_least: int = 1) -> Iterator[pa.RecordBatch]:
        """The rows emitted so far, once there are enough."""
        if len(self._rows) >= at_least:
            columns = zip(*self._rows)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _ARROW.types)], schema=_ARROW)
            self._rows = []


def _merged(pieces: DataFrame, level: int, tasks: int, size: int, open_sequences: int, keep_ids: bool) -> DataFrame:
    """Pack the pieces of unfilled sequences again, in `tasks` tasks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer((level << 56) + (TaskContext.get().partitionId() << 32), size, open_sequences, keep_ids)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"])
            yield from packer.take(2000)
        packer.finish(last=tasks == 1)
        yield from packer.take()

    spread = pieces.repartition(tasks, F.xxhash64("sequence_id")) if tasks > 1 else pieces.coalesce(1)
    return spread.mapInArrow(pack, PIECES_SCHEMA)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
    keep_ids: bool = True,
) -> DataFrame:
    """The pieces of all sequences: where each lies in its document and in its sequence.

    `ids` holds a piece's token ids as little-endian 32-bit integers; with `keep_ids`
    off it is left out and only the checksum remains.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 32, size, open_sequences, keep_ids)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                packer.add(doc_id, 0, ids, len(ids))
                yield from packer.take(2000)
        packer.finish(last=False)
        yield from packer.take()

    level, parts = 0, []
    packed = docs.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)
    while True:
        folder = fresh_folder(spark, f"sequences-{level}")
        packed.write.parquet(folder)
        stored = spark.read.schema(PIECES_SCHEMA).parquet(folder)
        parts.append(stored.where("NOT unfilled"))
        unfilled = stored.where("unfilled")
        left = unfilled.select("sequence_id").distinct().count()
        if not left:
            break
        level += 1
        packed = _merged(unfilled, level, -(-left // MERGED_TOGETHER), size, open_sequences, keep_ids)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.drop("unfilled", *([] if keep_ids else ["ids"]))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece with a checksum of its ids."""
    return pack_documents(read_documents(spark, tables_dir), default_tokenizer(), end_id=2, keep_ids=False)
