"""Score texts with an interpolated modified Kneser-Ney bigram model trained on the corpus itself.

Texts are lower-cased (A-Z) and split at ASCII white space; each ends with one end token and
begins after a start mark.  Spark counts words, then word pairs: every task sums what it
read, packs the sums into arrays sorted by hash, and sends each hash range to one task, which
merges it and writes it as plain arrays below the shared folder.  Scoring tasks map those files
into memory and look up the sorted, distinct words and pairs of many texts at once, so they
hold pages rather than a model.  Nothing is pruned: the model grows with the corpus.

A pair's probability is its discounted share after its first word, plus that word's left-over
mass times the second word's continuation probability, which itself leaves mass to unknown words.

The shared folder must be mounted on every worker, as files are mapped from it.  Word ids
take 32 bits.  Null and empty texts consist of the end token.  Repeated documents count
and are scored again, other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.corpus import read_documents
from tastemap.llm.text_hashing import RangeHasher, mix
from tastemap.workspace import fresh_folder

#: Text read at once, entries summed before they are sent, and text behind one part of the model.
BATCH_BYTES = 2 << 20
SENT_ENTRIES = 500_000
PART_BYTES = 16 << 20
#: Bytes that are hashed at once, which takes some 50 times as much memory.
HASHED_BYTES = 1 << 19
START, END = np.uint64(1), np.uint64(2)
PACKED_SCHEMA = "part int, keys binary, sums binary"
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of `mix`."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 2**64))
    x = (x ^ (x >> np.uint64(29)) ^ (x >> np.uint64(58))) * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 2**64))
    return x ^ (x >> np.uint64(33))


def _hashed_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes of words at ascending places, a stretch of the text at a time."""
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(data), HASHED_BYTES)), len(ends)))
    parts = [RangeHasher(data[starts[a] : ends[b - 1]])(starts[a:b] - starts[a], ends[a:b] - starts[a]) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased bytes of all texts, one after the other, and where each begins and the last ends."""
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32), ends.astype(np.int64) - ends[0]


def tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The start mark, words and end token of every text as hashes, and where each text begins."""
    data, cuts = _utf8(texts)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = ~(word[:-1] & word[1:])
    apart[cuts] = True
    starts, word_ends = np.flatnonzero(word & apart[:-1]), np.flatnonzero(word & apart[1:]) + 1
    words = _hashed_words(data, starts, word_ends)
    ends = np.searchsorted(starts, cuts[1:]) + 2 * np.arange(1, len(texts) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    hashes, inner = np.empty(len(words) + 2 * len(texts), np.uint64), np.ones(len(words) + 2 * len(texts), bool)
    inner[ends] = inner[begins] = False
    hashes[begins], hashes[ends], hashes[inner] = START, END, words
    return hashes, begins


def sum_by_key(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the column sums of their rows."""
    if not len(keys):
        return keys, sums
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(sums[order], first, axis=0)


def _pack(column: np.ndarray) -> bytes:
    """The bytes of all values by significance, without those that are zero in every value."""
    planes = np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T
    used = planes.any(axis=1)
    return np.array(planes.shape, np.int64).tobytes() + used.tobytes() + planes[used].tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width, rows = np.frombuffer(data, np.int64, 2)
    used = np.frombuffer(data, bool, width, 16)
    planes = np.zeros((width, rows), np.uint8)
    planes[used] = np.frombuffer(data, np.uint8, offset=16 + width).reshape(-1, rows)
    return np.ascontiguousarray(planes.T).view(kind)


def _range_ends(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def _packed_rows(keys: np.ndarray, sums: np.ndarray, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part of the key range that has keys; the keys must be sorted."""
    cuts = [0, *np.searchsorted(keys, ends), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            steps = np.diff(keys[a:b], prepend=np.uint64(0))
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([_pack(steps)]), pa.array([_pack(sums[a:b])])], names=["part", "keys", "sums"])


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some BATCH_BYTES of text, which is the second column."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
        full = np.arange(0, sizes[-1], BATCH_BYTES) if len(sizes) else []
        cuts = np.unique([0, *np.searchsorted(sizes, full), len(batch)])
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def _tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same work, after which an idle Python worker gives back the memory of the batches that it read."""

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return tidied


def _counted(texts: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray], parts: int) -> DataFrame:
    """Packed counts of the keys that a function finds in the tokens of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in _small_batches(batches):
            keys, counts = np.unique(keys_of(*tokens(batch.column(1))), return_counts=True)
            held.append((keys, counts[:, None]))
            n += len(keys)
            if n > SENT_ENTRIES:
                held = [sum_by_key(*map(np.concatenate, zip(*held)))]
                n = len(held[0][0])
                if n > SENT_ENTRIES // 2:
                    yield from _packed_rows(*held[0], _range_ends(parts))
                    held, n = [], 0
        if held:
            yield from _packed_rows(*sum_by_key(*map(np.concatenate, zip(*held))), _range_ends(parts))

    return texts.mapInArrow(_tidy(count), PACKED_SCHEMA)


def _merged(rows: DataFrame, parts: int, finish: Callable[[int, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Sum packed rows by key, and hand the sorted keys and sums of each part to `finish`."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = (row for batch in batches for row in zip(*(batch.column(i) for i in range(3))))
        for part, group in groupby(packed, lambda row: row[0].as_py()):
            held = []
            for _, keys, sums in group:
                steps = _unpack(keys.as_py(), np.uint64)[:, 0]
                held.append((np.cumsum(steps, dtype=np.uint64), _unpack(sums.as_py(), np.int64)))
            yield from finish(part, *sum_by_key(*map(np.concatenate, zip(*held))))

    return rows.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_tidy(merge), schema)


def _save(folder: str, name: str, part: int, values: np.ndarray) -> None:
    """Write one array; a repeated task replaces the file by an equal one."""
    os.makedirs(folder, exist_ok=True)
    unfinished = f"{folder}/{uuid.uuid4().hex}.npy"
    np.save(unfinished, values)
    os.replace(unfinished, f"{folder}/{name}-{part}.npy")


@dataclass
class SortedArrays:
    """Stored columns that are aligned with sorted hashes, cut into parts by hash range."""

    folder: str
    sizes: list[int]

    def __post_init__(self):
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        self._mapped: dict[str, np.ndarray] = {}

    def _array(self, name: str, part: int) -> np.ndarray:
        file = f"{self.folder}/{name}-{part}.npy"
        if file not in self._mapped:
            self._mapped[file] = np.load(file, mmap_mode="r")
        return self._mapped[file]

    def find(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """The positions of sorted keys, -1 if absent, and their values in the named columns, 0 if absent."""
        found = [np.full(len(keys), -1)] + [np.zeros(len(keys)) for _ in columns]
        cuts = [0, *np.searchsorted(keys, _range_ends(len(self.sizes))), len(keys)]
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b and self.sizes[part]:
                stored = self._array("keys", part)
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = np.flatnonzero(stored[at] == keys[a:b])
                found[0][a + hit] = at[hit] + self.offsets[part]
                for values, name in zip(found[1:], columns):
                    values[a + hit] = self._array(name, part)[at[hit]]
        return found


def discounts(n: list[int]) -> np.ndarray:
    """What to take from counts of 0, 1, 2, and 3 or more, given how many entries have counts 1 to 4.

    Corpora too small for the estimate get the usual stand-ins 0.5, 1 and 1.5.
    """
    if min(n):
        y = n[0] / (n[0] + 2 * n[1])
        found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        if all(0 < d <= k for k, d in enumerate(found, 1)):
            return np.array([0.0, *found])
    return np.array([0.0, 0.5, 1.0, 1.5])


def _reduced(counts: np.ndarray, taken: np.ndarray) -> np.ndarray:
    return counts - taken[np.minimum(counts, 3).astype(np.int64)]


def _how_many(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


@dataclass
class BigramModel:
    """Where the arrays lie, and the totals that scoring needs."""

    words: SortedArrays
    pairs: SortedArrays
    train_tokens: int
    vocabulary: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    distinct_pairs: int
    unknown_mass: float

    def score(self, texts: pa.StringArray) -> list[np.ndarray]:
        """For each text: tokens, known tokens, log10 by smoothed word shares, and log10 by the model."""
        hashes, begins = tokens(texts)
        words, word = np.unique(hashes, return_inverse=True)
        ids, count, total, spread, before = self.words.find(words, "count", "total", "spread", "before")
        base = np.log10((count + 1) / (self.train_tokens + self.vocabulary + 1))
        alone = np.full(len(words), 1 / (self.vocabulary + 1))
        if self.distinct_pairs:
            alone = (_reduced(before, self.word_discounts) + self.unknown_mass * alone) / self.distinct_pairs
        inner = np.ones(len(hashes), bool)
        inner[begins] = False
        pairs, pair = np.unique(word[:-1] * len(words) + word[1:], return_inverse=True)
        a, b = np.divmod(pairs, len(words))
        known = np.flatnonzero((ids[a] >= 0) & (ids[b] >= 0))
        keys = mix((ids[a[known]].astype(np.uint64) << np.uint64(32)) | ids[b[known]].astype(np.uint64))
        order = np.argsort(keys)
        seen = np.zeros(len(pairs))
        seen[known[order]] = self.pairs.find(keys[order], "count")[1]
        share = _reduced(seen, self.pair_discounts) / np.maximum(total[a], 1) + spread[a] * alone[b]
        chance = np.log10(np.where(total[a] > 0, share, alone[b]))
        per_text = lambda values: np.add.reduceat(np.where(inner, values, 0), begins)
        return [per_text(np.ones(len(word), np.int64)), per_text((count > 0)[word].astype(np.int64)),
                per_text(base[word]), per_text(np.concatenate([[0], chance[pair]]))]


def _mounted(folder: str) -> str:
    """The plain path of a folder that every worker has mounted."""
    path = folder.removeprefix("file:")
    if ":" in path.split("/")[0]:
        raise ValueError(f"{folder} can't be mapped into memory; give a folder that is mounted on every worker")
    return "/" + path.lstrip("/")


def train_bigram_model(texts: DataFrame, folder: str | None = None) -> BigramModel:
    """Count the words and word pairs of all texts (first column an id, second the text) and store the model."""
    spark = texts.sparkSession
    folder = _mounted(folder or fresh_folder(spark, "bigram-model"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def save_words(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts = np.where(keys == START, 0, counts[:, 0])
        _save(f"{folder}/words", "keys", part, keys)
        _save(f"{folder}/words", "count", part, counts)
        found = [part, len(keys), counts.sum(), (counts > 0).sum()]
        yield pa.record_batch([pa.array([int(x)], pa.int64()) for x in found], names=["part", "size", "tokens", "distinct"])

    stored = _merged(_counted(texts, lambda hashes, _: hashes, parts), parts, save_words, "part long, size long, tokens long, distinct long").collect()
    sizes = {r["part"]: r["size"] for r in stored}
    words = SortedArrays(f"{folder}/words", [sizes.get(p, 0) for p in range(parts)])
    vocabulary = sum(r["distinct"] for r in stored)

    def pair_keys(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(hashes, return_inverse=True)
        ids = words.find(distinct)[0].astype(np.uint64)[at]
        inner = np.ones(len(hashes), bool)
        inner[begins] = False
        return mix((ids[:-1] << np.uint64(32)) | ids[1:])[inner[1:]]

    def save_pairs(part: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts = counts[:, 0]
        _save(f"{folder}/pairs", "keys", part, keys)
        _save(f"{folder}/pairs", "count", part, counts.astype(np.min_scalar_type(int(counts.max()))))
        both = unmix(keys)
        # Every pair tells of its first word how it goes on, and of its second that one more word precedes it.
        first, at = np.unique(both >> np.uint64(32), return_inverse=True)
        after = [np.bincount(at, w) for w in (counts, counts == 1, counts == 2, counts >= 3)]
        second, times = np.unique(both & np.uint64(2**32 - 1), return_counts=True)
        ends = words.offsets[1:-1].astype(np.uint64)
        yield from _packed_rows(first, np.stack([*after, 0 * after[0]], 1).astype(np.int64), ends)
        yield from _packed_rows(second, np.pad(times[:, None], ((0, 0), (4, 0))), ends)
        summary = np.array([part, len(keys), *_how_many(counts)], np.int64)
        yield pa.record_batch([pa.array([-1], pa.int32()), pa.array([b""]), pa.array([summary.tobytes()])], names=["part", "keys", "sums"])

    told = fresh_folder(spark, "word-neighbours")
    _merged(_counted(texts, pair_keys, parts), parts, save_pairs, PACKED_SCHEMA).write.parquet(told)
    neighbours = spark.read.schema(PACKED_SCHEMA).parquet(told)
    summaries = [np.frombuffer(r["sums"], np.int64) for r in neighbours.where("part < 0").collect()]
    sizes = {int(s[0]): int(s[1]) for s in summaries}
    pairs = SortedArrays(f"{folder}/pairs", [sizes.get(p, 0) for p in range(parts)])
    taken = discounts([int(sum(s[k] for s in summaries)) for k in (2, 3, 4, 5)])

    def save_neighbours(part: int, ids: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Every word has a neighbour, so the rows are aligned with the stored words.
        _save(f"{folder}/words", "total", part, sums[:, 0])
        _save(f"{folder}/words", "spread", part, sums[:, 1:4] @ taken[1:] / np.maximum(sums[:, 0], 1))
        _save(f"{folder}/words", "before", part, sums[:, 4])
        found = [*_how_many(sums[:, 4]), (sums[:, 4] >= 3).sum()]
        yield pa.record_batch([pa.array([int(x)], pa.int64()) for x in found], names=["n1", "n2", "n3", "n4", "many"])

    rows = _merged(neighbours.where("part >= 0"), parts, save_neighbours, "n1 long, n2 long, n3 long, n4 long, many long").collect()
    n1, n2, n3, n4, many = (sum(r[k] for r in rows) for k in range(5))
    less = discounts([n1, n2, n3, n4])
    return BigramModel(words, pairs, sum(r["tokens"] for r in stored), vocabulary, taken, less,
                       int(pairs.offsets[-1]), float(less[1:] @ [n1, n2, many]))


def score_documents(docs: DataFrame, held_out: Column, folder: str | None = None) -> DataFrame:
    """Scores of all documents by a model of those that are not held out (a null condition counts as false).

    Columns: doc_id, held_out, n_tokens (end token included), n_known (tokens seen in training),
    train_tokens, base_score (log10 by smoothed word shares) and score (log10 by the model).
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train_bigram_model(texts.where("not held_out").select("doc_id", "text"), folder)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            n_tokens, n_known, base, chance = model.score(batch.column(1))
            trained = np.full(len(batch), model.train_tokens)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), *map(pa.array, (n_tokens, n_known, trained, base, chance))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return texts.mapInArrow(_tidy(score), SCORES_SCHEMA)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model that has not seen one document in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_documents(spark, tables_dir), held_out)
