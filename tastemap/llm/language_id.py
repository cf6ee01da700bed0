"""Identify languages by how well each one's context tree compresses a text.

For every language a variable-order model over bytes (prediction by partial
matching) is counted: up to three preceding bytes predict the next, and an unseen
byte escapes to the next shorter context.  The counts are then frozen, so the exact
code length of a text under each language is a sum of table entries, and the
language with the shortest code wins.

The trees are fitted on a bounded sample: distinct pieces of text in the order of their
hashes, until each language has `training_bytes`.  So every labelled language is learned,
however few, long or often copied its texts are.  A null text, or one without a letter, is `und` with
score 0, and so is every text if nothing could be learned.  Repeated rows are judged
one by one.  Columns other than doc_id and text are ignored in prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.llm.corpus import read_documents

TRAINING_BYTES = 2_000_000
ORDER = 3
#: Bytes that are told apart; rarer ones share one symbol.
SYMBOLS = 95
#: Full-length contexts seen less often are left to the shorter ones.
LEAST_SEEN = 4
_BLOCK = 1 << 20
#: Longer texts are sampled in pieces of so many characters.
PIECE = 10_000
#: Hashes are cut to so many leading bits when the bytes of a language are counted.
_HASH_BITS = 12


@dataclass
class ContextTrees:
    """Frozen statistics: bits[row * n_symbols + symbol, language] is the cost of a symbol after a context."""

    languages: list[str]
    symbol_of_byte: np.ndarray
    n_symbols: int
    row_of_context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes under each language."""
        total = np.zeros((len(texts), len(self.languages)))
        data = self.symbol_of_byte[np.frombuffer(b"".join(b" " * ORDER + t.lower() for t in texts), np.uint8)]
        ends = np.cumsum([len(t) + ORDER for t in texts])
        of_text = np.repeat(np.arange(len(texts)), [len(t) + ORDER for t in texts]) if len(texts) > 1 else None
        inside = np.ones(len(data), bool)
        for k in range(ORDER):
            inside[np.append(0, ends[:-1]) + k] = False
        for a in range(ORDER, len(data), _BLOCK):
            b = min(a + _BLOCK, len(data))
            s = data[a - ORDER : b].astype(np.int64)
            context = (s[:-3] * self.n_symbols + s[1:-2]) * self.n_symbols + s[2:-1]
            cost = self.bits[self.row_of_context[context] * self.n_symbols + s[3:]] * inside[a:b, None]
            for k in range(cost.shape[1]):
                if of_text is None:
                    total[0, k] += cost[:, k].sum(dtype=np.float64)
                else:
                    total[:, k] += np.bincount(of_text[a:b], cost[:, k], len(texts))
        return total


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every run of four bytes per language, runs packed into integers."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append(b" " * ORDER + text.encode().lower())
        for lang, parts in texts.items():
            data = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
            runs, counts = np.unique(((data[:-3] * 256 + data[1:-2]) * 256 + data[2:-1]) * 256 + data[3:], return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(runs)), pa.array(runs), pa.array(counts)], names=["lang", "run", "n"])


def training_sample(labelled: DataFrame, training_bytes: int) -> DataFrame:
    """(lang, text): distinct pieces of each language by ascending hash until the bytes are filled, at least one."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    pieces = F.when(F.char_length("text") > PIECE, cut).otherwise(F.array("text"))
    known = labelled.where("lang IS NOT NULL AND length(text) > 0").select("lang", F.explode(pieces).alias("text"))
    known = known.withColumn("hash", F.xxhash64("text")).withColumn("range", F.shiftright("hash", 64 - _HASH_BITS))

    def before(order: str, size: Column | str) -> Column:
        earlier = Window.partitionBy("lang").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(size).over(earlier), F.lit(0))

    # First the ranges of hashes that fill the budget, then the exact pieces among their few texts.
    distinct = known.groupBy("lang", "range", "hash").agg(F.max(F.octet_length("text")).alias("b"))
    ranges = distinct.groupBy("lang", "range").agg(F.sum("b").alias("b")).withColumn("before", before("range", "b"))
    last = ranges.where(F.col("before") < training_bytes).groupBy("lang").agg(F.max("range").alias("last"))
    near = known.join(F.broadcast(last), "lang").where("range <= last").dropDuplicates(["lang", "hash"])
    return near.withColumn("before", before("hash", F.octet_length("text"))).where(F.col("before") < training_bytes).select("lang", "text")


def fit_context_trees(labelled: DataFrame, training_bytes: int = TRAINING_BYTES) -> ContextTrees | None:
    """Fit one tree per value of `lang` on a sample of `text`; None if there is nothing to learn from."""
    sample = training_sample(labelled, training_bytes)
    counted = sample.mapInArrow(_count_contexts, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # bounded by the sample
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    lang = np.searchsorted(languages, found["lang"].to_numpy(str))
    run, n = found["run"].to_numpy(np.int64), found["n"].to_numpy(np.int64)

    seen = np.bincount(run & 255, n, 256)
    order = np.argsort(-seen, kind="stable")[:SYMBOLS]
    order = np.sort(order[seen[order] > 0])
    symbol_of_byte = np.full(256, len(order), np.uint8)
    symbol_of_byte[order] = np.arange(len(order))
    size, n_langs = len(order) + 1, len(languages)
    s = [symbol_of_byte[(run >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0)]

    def longer(context: np.ndarray, contexts: int, shorter: np.ndarray) -> np.ndarray:
        """Probabilities after each context, escaping to `shorter` (contexts x symbols x languages)."""
        counts = np.bincount((context * size + s[3]) * n_langs + lang, n, contexts * size * n_langs)
        counts = counts.reshape(contexts, size, n_langs)
        total, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
        return np.where(counts > 0, counts / np.maximum(total + distinct, 1), escape * shorter)

    none = np.zeros_like(run)
    p0 = longer(none, 1, np.full((1, size, n_langs), 1 / 256))
    p1 = longer(s[2], size, p0)
    p2 = longer(s[1] * size + s[2], size * size, np.tile(p1, (size, 1, 1)))
    full = (s[0] * size + s[1]) * size + s[2]
    often = np.flatnonzero(np.bincount(full, n, size**3) >= LEAST_SEEN)
    row = np.tile(np.arange(size * size, dtype=np.int32), size)
    place = np.full(size**3, len(often), np.int64)
    place[often] = np.arange(len(often))
    p3 = longer(place[full], len(often) + 1, np.append(p2[row[often]], p2[:1], axis=0))[:-1]
    row[often] = size * size + np.arange(len(often), dtype=np.int32)
    bits = -np.log2(np.concatenate([p2, p3])).astype(np.float32).reshape(-1, n_langs)
    return ContextTrees([str(x) for x in languages], symbol_of_byte, size, row, bits)


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """(doc_id, lang_pred, score): the language with the shortest code and its posterior probability."""
    rows = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("readable"))
    schema = "doc_id long, lang_pred string, score double"
    if trees is None:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the symbols and the training sample

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for whole in batches:
            for batch in (whole.slice(k, 200) for k in range(0, whole.num_rows, 200)):
                bits = trees.code_lengths([(t.as_py() or "").encode() for t in batch.column(1)])
                best = bits.argmin(1)
                odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                readable = batch.column(2).to_numpy(zero_copy_only=False)
                names = [trees.languages[k] if ok else "und" for k, ok in zip(best, readable)]
                yield pa.record_batch([batch.column(0), pa.array(names), pa.array(np.where(readable, 1 / odds, 0.0))], names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(judge, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; `held_out` marks the others."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, fit_context_trees(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
