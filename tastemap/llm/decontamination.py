"""Find benchmark items inside training documents, edits included.

Texts are compared in lower case with single spaces.  An item of m bytes with at
most k edits shares at least m + 1 - q - k*q of its q-grams with the place it was
copied to, all on diagonals that differ by at most k.  The k edits leave a run of at least
(m - k) / (k + 1) bytes whole, so short items use q-grams of that length.  Shared q-grams are counted in
overlapping bands of diagonals, and only bands that meet the bound are aligned.

Blanks, rulers and other runs with a short period match everywhere in a text full of them.  Their q-grams
are not counted; the bound is lowered by their number, and the item's q-grams are made as short as that takes.
Only items that consist of little else count them all.  Matches are summed up in slices, so memory
follows the number of bands, not of matches.

The items are searched in blocks of bounded size, each block against all documents,
without any shuffle.  Null and empty texts hold nothing, and empty items are not searched.  Repeated documents are reported again, and repeated items too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.corpus import read_benchmark, read_documents

#: The length of q-grams, except for items that are too short for it.
Q = 11
EDIT_SHARE = 0.08
BLOCK_BYTES = 16 << 20
MATCHES_SCHEMA = "doc_id long, item_id long, edits long, start long"
_BITS = 22
_SLICE = 1 << 16
_MATCHES = 1 << 21
#: The indexes of the block of items that a Python process searched last.
_indexes: dict[str, list["ItemIndex"]] = {}


def normalise(text: str | None) -> bytes:
    """UTF-8 with A-Z lower-cased and ASCII white space reduced to single spaces."""
    return b" ".join((text or "").encode().lower().split())


def qgram_length(size: int, edits: int) -> int:
    """The longest q-gram, up to Q, of which one survives any such number of edits to an item."""
    return max(1, min(Q, -(-(size - edits) // (edits + 1))))


def is_periodic(data: np.ndarray, q: int) -> np.ndarray:
    """For each q-gram, whether it repeats a piece of at most 4 bytes and half its length."""
    found = np.zeros(max(0, len(data) - q + 1), bool)
    for period in range(1, min(4, q // 2) + 1):
        same = np.concatenate([[0], np.cumsum(data[period:] == data[:-period])])
        found |= same[q - period :] - same[: len(found)] == q - period
    return found


def choose_qgrams(data: np.ndarray, edits: int) -> tuple[int, np.ndarray]:
    """The q-gram length of an item, and which of its q-grams are counted."""
    longest = qgram_length(len(data), edits)
    for q in range(longest, 3, -1):
        counted = ~is_periodic(data, q)
        if counted.sum() > edits * q:
            return q, counted
    return longest, np.ones(len(data) - longest + 1, bool)


def qgram_hashes(data: np.ndarray, q: int = Q) -> np.ndarray:
    """The hash of the q-gram at each position, from the one or two machine words that cover it."""
    n = len(data) - q + 1
    if q < 8:
        words = np.ndarray((n,), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
        return (words & np.uint64((1 << 8 * q) - 1)) * np.uint64(0x9E3779B97F4A7C15)
    words = np.ndarray((n + q - 8,), "<u8", np.ascontiguousarray(data), strides=(1,))
    return words[:n] * np.uint64(0x9E3779B97F4A7C15) + words[q - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)


def edits_in_band(item: np.ndarray, region: np.ndarray, diagonals: int, limit: int) -> tuple[int, int]:
    """Fewest edits that turn the item into a part of the region, and the diagonal on which that part ends.

    The alignment starts and ends on any of the given number of diagonals and stays among them.
    It is given up once more than `limit` edits are certain.
    """
    padded = np.zeros(len(item) + diagonals, np.int16)
    padded[: min(len(region), len(padded))] = region[: len(padded)]
    steps = np.arange(diagonals)
    cost = np.zeros(diagonals, np.int64)
    for i, symbol in enumerate(item):
        changed = cost + (padded[i : i + diagonals] != symbol)
        changed[:-1] = np.minimum(changed[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(changed - steps) + steps
        if i & 7 == 7 and cost.min() > limit:
            break
    return int(cost.min()), int(cost.argmin())


class ItemIndex:
    """The counted q-grams of items that share a q-gram length, with the places where each occurs."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], edit_share: float, q: int):
        self.q = q
        self.items = [(i, t) for i, t, _ in items]
        self.lengths = np.array([len(t) for _, t in self.items], np.int64)
        self.edits = (self.lengths * edit_share).astype(np.int64)
        self.needed = np.maximum(1, np.array([counted.sum() for _, _, counted in items]) - self.edits * q)
        places = [np.flatnonzero(counted) for _, _, counted in items]
        owners = np.repeat(np.arange(len(items)), [len(p) for p in places])
        hashes = np.concatenate([qgram_hashes(t, q)[p] for (_, t), p in zip(self.items, places)])
        order = np.argsort(hashes, kind="stable")
        self.places, self.owners = np.concatenate(places)[order], owners[order]
        self.hashes, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << _BITS, bool)
        self.present[self.hashes >> np.uint64(64 - _BITS)] = True

    def _count_by_cell(self, position: np.ndarray, entry: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """How many matches lie in each cell of neighbouring diagonals of an item; cells are numbered by owner * stride."""
        held, size, ends = [], 0, np.cumsum(self.count[entry])
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], _MATCHES)), len(entry)))
        for a, b in zip(cuts, cuts[1:]):
            n = self.count[entry[a:b]]
            listed = np.repeat(self.first[entry[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = self.owners[listed]
            cell = (np.repeat(position[a:b], n) - self.places[listed] + self.lengths[owner]) // (self.edits[owner] + 1)
            held.append(np.unique(owner * stride + cell, return_counts=True))
            size += len(held[-1][0])
            if size > 2 * _MATCHES or b == len(entry):
                cells, at = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
                held = [(cells, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64))]
                size = 0
        return held[0]

    def search(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(item, edits, start) for each item found in a text, at its best place."""
        data = np.frombuffer(text, np.uint8)
        positions, entries = [], []
        for a in range(0, max(0, len(data) - self.q + 1), _SLICE):
            hashes = qgram_hashes(data[a : a + _SLICE + self.q - 1], self.q)
            at = np.flatnonzero(self.present[hashes >> np.uint64(64 - _BITS)])
            entry = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            same = self.hashes[entry] == hashes[at]
            positions.append(at[same] + a)
            entries.append(entry[same])
        if not positions or not sum(map(len, positions)):
            return
        stride = len(data) + int(self.lengths.max()) + 1
        cells, counts = self._count_by_cell(np.concatenate(positions), np.concatenate(entries), stride)
        # A band is two neighbouring cells, so bands overlap by half.
        together = counts.copy()
        adjacent = np.flatnonzero(np.diff(cells) == 1)
        together[adjacent] += counts[adjacent + 1]
        owner, cell = np.divmod(cells, stride)
        best: dict[int, tuple[int, int]] = {}
        for k in np.flatnonzero(together >= self.needed[owner]):
            o, edits = int(owner[k]), int(self.edits[owner[k]])
            if best.get(o, (1,))[0] == 0:
                continue
            item_id, item = self.items[o]
            start = max(0, int(cell[k]) * (edits + 1) - len(item) - edits)
            diagonals = 4 * edits + 3
            region = data[start : start + len(item) + diagonals]
            exact = region.tobytes().find(item.tobytes())
            found, diagonal = (0, exact) if exact >= 0 else edits_in_band(item, region, diagonals, edits)
            if found <= edits and found < best.get(o, (edits + 1,))[0]:
                best[o] = (found, start + diagonal)
        for o, (found, start) in best.items():
            yield self.items[o][0], found, start


def item_indexes(items: list[tuple[int, bytes]], edit_share: float) -> list[ItemIndex]:
    """One index for each q-gram length that the items need."""
    by_length: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for item_id, text in items:
        if text:
            data = np.frombuffer(text, np.uint8)
            q, counted = choose_qgrams(data, int(len(data) * edit_share))
            by_length.setdefault(q, []).append((item_id, data, counted))
    return [ItemIndex(group, edit_share, q) for q, group in by_length.items()]


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, edits, start) for every item that a document holds with few enough edits.

    `start` is the place in the normalised text, exact if there are no edits.  Other columns are
    ignored, and an empty table on either side gives no rows.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    texts, result = docs.select("doc_id", "text").where("length(text) > 0"), None
    for block in range(blocks):
        chosen = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], normalise(r["text"])) for r in chosen.collect()])

        def search(batches: Iterator[pa.RecordBatch], shared=shared, key=uuid.uuid4().hex) -> Iterator[pa.RecordBatch]:
            if key not in _indexes:
                _indexes.clear()
                _indexes[key] = item_indexes(shared.value, edit_share)
            indexes = _indexes[key]
            for batch in batches:
                rows = [
                    (doc_id, *found)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for normal in (normalise(text.as_py()),)
                    for index in indexes
                    for found in index.search(normal)
                ]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits", "start"])

        found = texts.mapInArrow(search, MATCHES_SCHEMA)
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_benchmark_leaks(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))
