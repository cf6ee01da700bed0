"""Remove every passage of 50 bytes or more that an earlier document already holds.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller
doc_id.  Strings are judged on the input, and matches never cross documents.

1. Each text is cut at content-defined anchors (the smallest hash among the short
   strings of each window), so equal 50-byte strings always lie in segments with
   equal anchors.  Spark gathers segments by anchor; equal segments collapse to the
   one of the smallest doc_id, and their other owners lose them whole.  Segments of an
   anchor that very many documents share are gathered by content instead, after each
   task has reduced its own equal ones, so that no task gets all of them.
2. Segments that differ but share an anchor form a collection whose Burrows-Wheeler
   transform is built column by column: each round inserts one symbol of every segment.
   Blocks of bounded size take the place of external files, and segments are short, so
   the number of rounds is fixed.  Neighbouring suffixes with a common prefix of
   50 bytes show which strings repeat.
3. Where very many segments differ around one anchor, as at the edges of a passage that
   a large share of all documents hold, their 50-byte strings are grouped by Spark
   instead, so that no task gets all segments of such an anchor.

A null or empty text has no bytes.  Rows that repeat a doc_id must repeat its text, and
are cleaned alike.  Rows without doc_id count as no document and stay whole.  Columns
other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.corpus import highest_hash, read_documents
from tastemap.llm.frequent_keys import join_counted, leave_counted
from tastemap.llm.text_hashing import RangeHasher
from tastemap.workspace import fresh_folder

LENGTH = 50
ANCHOR = 20
_REACH = LENGTH - ANCHOR + 1  # anchor positions in a window, so also the most windows in a segment
_SLICE = 1 << 20
_PLACE = 21
_BLOCK_BYTES = 4 << 20
#: An anchor with more differing segments is not searched in one block.
MOST_SEGMENTS = 50_000
#: Anchors are counted in about so many documents; one found FREQUENT times there is gathered by content.
#: This decides where segments meet, never which strings are found.
COUNTED_DOCUMENTS = 5_000
FREQUENT = 10
#: Buckets of segments are compared together up to this size.
_COMPARED_BYTES = 64 << 20
#: A place is packed as start * 128 + number of windows.
_WIDTH = 128
_FIELDS = (("anchor", np.uint32), ("content", np.uint64), ("doc_id", np.int64), ("place", np.int64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    least, reach = values, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - reach : width - reach + n])


def _slices(texts: list[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into buffers of bounded size; long ones are cut so that each window stays whole once."""
    parts, size = [], 0
    for doc_id, text in texts:
        for a in range(0, max(1, len(text) - LENGTH + 1), _SLICE):
            part = text[a : a + _SLICE + LENGTH - 1]
            if size + len(part) > _SLICE + LENGTH and parts:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((doc_id, a, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) for _, _, p in parts])
    owners = np.array([(d, a, e - len(p), e) for (d, a, p), e in zip(parts, ends)], np.int64).reshape(-1, 4)
    return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), owners, ends


def segments(texts: list[tuple[int, bytes]]) -> Iterator[dict[str, np.ndarray]]:
    """The anchored segments of texts: anchor hash, content hash, doc_id and place."""
    for data, owners, ends in _slices(texts):
        if len(data) < LENGTH:
            continue
        ranges = RangeHasher(data)
        anchors = ranges.windows(ANCHOR)
        low = np.uint64((1 << _PLACE) - 1)
        at = _sliding_minimum((anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), _REACH) & low
        owner = np.repeat(np.arange(len(owners)), np.diff(ends, prepend=0))[: len(at)]
        whole = np.arange(len(at)) + LENGTH <= ends[owner]
        changes = (np.diff(at.astype(np.int64), prepend=-1) != 0) | np.append(True, ~whole[:-1])
        first = np.flatnonzero(changes & whole)
        after = np.append(np.flatnonzero(changes | ~whole), len(at))
        last = after[np.searchsorted(after, first, "right")] - 1
        start = owners[owner[first], 1] + first - owners[owner[first], 2]
        yield {
            "anchor": anchors[at[first]], "content": ranges(first, last + LENGTH),
            "doc_id": owners[owner[first], 0], "place": start * _WIDTH + last - first + 1,
        }


def repeated_windows(texts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, offset) of each 50-byte string that also lies in a text of a smaller owner.

    Builds the collection's Burrows-Wheeler transform: every round sorts the suffixes by
    the symbol before them, which yields the order of all suffixes one symbol longer.
    """
    gap = b"\xff"  # never part of UTF-8
    data = np.frombuffer(gap + gap.join(texts) + gap * 8, np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + 1).astype(np.int32)
    suffixes = ends
    for _ in range(int(lengths.max())):
        before = data[suffixes - 1]
        order = np.argsort(before, kind="stable")[: np.count_nonzero(before != 255)]
        suffixes = np.concatenate([ends, suffixes[order] - 1])
    text = np.searchsorted(ends, suffixes)
    long = ends[text] - suffixes >= LENGTH
    suffixes, text = suffixes[long], text[long]
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    same = np.ones(max(0, len(suffixes) - 1), bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = words[suffixes + k]
        same &= word[1:] == word[:-1]
    group = np.flatnonzero(np.append(True, ~same))
    least = np.minimum.reduceat(owners[text], group)
    later = owners[text] > np.repeat(least, np.diff(np.append(group, len(text))))
    return text[later], (suffixes - (ends - lengths)[text])[later]


def _texts(batch: pa.RecordBatch) -> list[tuple[int, bytes]]:
    return [(d, t.encode()) for d, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if t and d is not None]


def frequent_anchors(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the anchors that occur FREQUENT times or more among the counted documents."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in segments(_texts(batch)):
                anchor, n = np.unique(found["anchor"], return_counts=True)
                yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(n)], names=["anchor", "n"])

    counted = docs.where(F.xxhash64("doc_id") <= highest_hash(COUNTED_DOCUMENTS, docs.count()))
    often = counted.mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    return np.sort(often.select("anchor").toPandas()["anchor"].to_numpy(np.int64).view(np.uint64))  # bounded by the counted documents


def _bucket_by_content(found: dict[str, np.ndarray], bucket: np.ndarray, at: np.ndarray, least: dict[int, int], buckets: int) -> None:
    """Deal the segments `at` by content, and those that an earlier document of this task holds anywhere.

    `least` keeps the smallest doc_id that the task has met for each content.
    """
    content, doc_id = found["content"][at], found["doc_id"][at]
    order = np.lexsort((doc_id, content))
    first = order[np.append(True, np.diff(content[order]) != 0)]
    known = doc_id[first]
    for k, (c, d) in enumerate(zip(content[first].tolist(), known.tolist())):
        least[c] = known[k] = min(d, least.get(c, d))
    repeated = doc_id > known[np.searchsorted(content[first], content)]
    spread = np.where(repeated, found["place"][at].astype(np.uint64) + doc_id.astype(np.uint64), content) % np.uint64(buckets)
    bucket[at] = spread.astype(np.int32) + np.where(repeated, 2 * buckets, buckets).astype(np.int32)


def _gather_segments(docs: DataFrame, buckets: int) -> DataFrame:
    """Segments dealt into buckets, many to a row.

    The first `buckets` gather equal anchors.  As many more gather equal contents of frequent
    anchors, and the last ones take segments already known to be in an earlier document.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_anchors(docs))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, least = frequent.value, {}
        for batch in batches:
            for found in segments(_texts(batch)):
                bucket = ((found["anchor"] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                if len(often):
                    near = often[np.minimum(np.searchsorted(often, found["anchor"]), len(often) - 1)]
                    at = np.flatnonzero(near == found["anchor"])
                    if len(at):
                        _bucket_by_content(found, bucket, at, least, buckets)
                order = np.argsort(bucket, kind="stable")
                used, first = np.unique(bucket[order], return_index=True)
                columns = [found[name].astype(kind)[order] for name, kind in _FIELDS]
                cuts = np.append(first, len(order))
                rows = [[c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for c in columns]
                yield pa.record_batch([pa.array(used), *[pa.array(r, pa.binary()) for r in rows]], names=["bucket", *[n for n, _ in _FIELDS]])

    return docs.mapInArrow(deal, "bucket int, anchor binary, content binary, doc_id binary, place binary")


def _compare_segments(buckets: int):
    """Segments that an earlier document holds too (no key), and those that differ from others of their anchor.

    Reads rows sorted by bucket and holds a few buckets at a time.
    """

    def compared(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        numbers, *blobs = zip(*rows)
        anchor, content, doc_id, place = (np.frombuffer(b"".join(b), kind) for b, (_, kind) in zip(blobs, _FIELDS))
        bucket = np.repeat(np.array(numbers, np.int64), [len(b) // 4 for b in blobs[0]])
        # Frequent anchors are in many buckets, so their keys are made of the anchor alone.
        key = np.where(bucket < buckets, (bucket << 32) | anchor.astype(np.int64), -1 - anchor.astype(np.int64))
        order = np.lexsort((doc_id, content, key))
        key, content, doc_id, place, bucket = key[order], content[order], doc_id[order], place[order], bucket[order]
        known = bucket >= 2 * buckets
        new_key = np.append(True, key[1:] != key[:-1])
        new_content = new_key | np.append(True, content[1:] != content[:-1])
        first_of = np.flatnonzero(new_content)[np.cumsum(new_content) - 1]
        repeated = known | (doc_id > doc_id[first_of])
        group = np.cumsum(new_key) - 1
        several = (np.bincount(group, new_content) > 1)[group] | (key < 0)
        for chosen, keyed in ((repeated, False), (several & ~repeated, True)):
            at = np.flatnonzero(chosen)
            for a in range(0, len(at), 50_000):
                k = at[a : a + 50_000]
                keys = pa.array(key[k]) if keyed else pa.nulls(len(k), pa.int64())
                yield pa.record_batch([pa.array(doc_id[k]), pa.array(place[k]), keys], names=["doc_id", "place", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= _COMPARED_BYTES and row[0] != rows[-1][0]:
                    yield from compared(rows)
                    rows, size = [], 0
                rows.append(row)
                size += 6 * len(row[1])  # four of the 24 bytes of a segment are its anchor
        if rows:
            yield from compared(rows)

    return compare


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments asked for from each text."""
    for batch in batches:
        rows = []
        for doc_id, text, wanted in zip(*(c for c in batch.columns)):
            if wanted.is_valid:
                data, doc_id = text.as_py().encode(), doc_id.as_py()
                places = wanted.values.field("place").to_numpy()
                for place, key in zip(places.tolist(), wanted.values.field("key").to_numpy().tolist()):
                    start, windows = divmod(place, _WIDTH)
                    rows.append((key, doc_id, start, data[start : start + windows + LENGTH - 1]))
        columns = list(zip(*rows)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "doc_id", "start", "segment"])


def _search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the repeated strings among segments sorted by anchor, block by block."""

    def found(block: list[tuple]) -> pa.RecordBatch:
        _, doc_ids, starts, texts = zip(*block)
        doc_ids, starts = np.array(doc_ids, np.int64), np.array(starts, np.int64)
        text, offset = repeated_windows(list(texts), doc_ids)
        order = np.lexsort((offset, text))
        text, offset = text[order], offset[order]
        first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(offset) != 1))[: len(text)])
        windows = np.diff(np.append(first, len(text)))
        place = (starts[text[first]] + offset[first]) * _WIDTH + windows
        return pa.record_batch([pa.array(doc_ids[text[first]]), pa.array(place)], names=["doc_id", "place"])

    block, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= _BLOCK_BYTES and row[0] != block[-1][0]:
                yield found(block)
                block, size = [], 0
            block.append(row)
            size += len(row[3])
    if block:
        yield found(block)


def _drop_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the covered bytes out of each text."""
    for whole in batches:
        for batch in (whole.slice(k, 500) for k in range(0, whole.num_rows, 500)):
            rows = []
            for doc_id, text, places in zip(*(c for c in batch.columns)):
                data, spans = (text.as_py() or "").encode(), []
                if places.is_valid:
                    start, windows = np.divmod(np.sort(places.values.to_numpy()), _WIDTH)
                    reach = np.maximum.accumulate(start + windows + LENGTH - 1)
                    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                    spans = list(zip(start[first].tolist(), reach[np.append(first[1:] - 1, len(reach) - 1)].tolist()))
                edges = [0, *[e for span in spans for e in span], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), len(spans), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows from a stored table, so that they are computed once."""
    folder = fresh_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _cut(texts: DataFrame, keyed: DataFrame, how: str) -> DataFrame:
    """The segments at the keyed places."""
    wanted = keyed.groupBy("doc_id").agg(F.collect_list(F.struct("place", "key")).alias("wanted"))
    return texts.join(wanted.hint("shuffle_hash"), "doc_id", how).mapInArrow(
        _cut_segments, "key long, doc_id long, start long, segment binary"
    )


def _search_crowded(texts: DataFrame, keyed: DataFrame) -> DataFrame:
    """Places of the repeated strings among segments of anchors that have too many for one block."""
    cut = _stored(_cut(texts, keyed, "inner"), "crowded-segments")
    offsets = F.sequence(F.lit(0), F.octet_length("segment") - LENGTH)
    windows = cut.select("doc_id", "start", "segment", F.explode(offsets).alias("offset"))
    windows = windows.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), F.substring("segment", F.col("offset") + 1, LENGTH).alias("window")
    )
    least = windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    found = join_counted(windows, _stored(least, "repeated-windows"), "window", "n").where("doc_id > least")
    return found.select("doc_id", (F.col("start") * _WIDTH + 1).alias("place"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): `kept` holds the bytes that stay."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 8 * tasks
    dealt = _gather_segments(texts, buckets).repartition(tasks, "bucket").sortWithinPartitions("bucket")
    folder = fresh_folder(spark, "segments")
    dealt.mapInArrow(_compare_segments(buckets), "doc_id long, place long, key long").write.parquet(folder)
    compared = spark.read.schema("doc_id long, place long, key long").parquet(folder)

    # Both joins read the same shuffled texts.
    keyed = compared.where("key IS NOT NULL")
    crowded = _stored(keyed.groupBy("key").count().where(F.col("count") > MOST_SEGMENTS), "crowded-anchors")
    any_crowded = bool(crowded.head(1))
    usual = leave_counted(keyed, crowded, "key", "count") if any_crowded else keyed
    cut = _cut(texts, usual, "left")
    found = cut.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(_search_segments, "doc_id long, place long")
    if any_crowded:
        found = found.unionByName(_search_crowded(texts, join_counted(keyed, crowded, "key", "count").drop("count")))
    places = compared.where("key IS NULL").select("doc_id", "place").unionByName(found)
    places = places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return texts.join(places.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _drop_places, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many an earlier document holds, in how many runs, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
