"""The bigram model against one that is worked out with dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemap.llm import language_model
from tastemap.llm.language_model import discounts, score_documents, sum_by_key, train_bigram_model, unmix
from tastemap.llm.text_hashing import mix


class Expected:
    """Interpolated modified Kneser-Ney, one probability at a time."""

    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in self.split(t))
        self.pairs = Counter(p for t in texts for p in zip(["<s>", *self.split(t)], self.split(t)))
        self.before = Counter(w for _, w in self.pairs)
        self.after = defaultdict(list)
        for (v, _), n in self.pairs.items():
            self.after[v].append(n)
        taken = lambda counts: discounts([sum(c == k for c in counts) for k in (1, 2, 3, 4)])
        self.pair_less, self.word_less = taken(self.pairs.values()), taken(self.before.values())

    @staticmethod
    def split(text):
        return [*(text or "").encode().lower().split(), "</s>"]

    def alone(self, w):
        unknown = 1 / (len(self.words) + 1)
        if not self.pairs:
            return unknown
        left = sum(self.word_less[min(n, 3)] for n in self.before.values())
        return (self.before[w] - self.word_less[min(self.before[w], 3)] + left * unknown) / len(self.pairs)

    def chance(self, v, w):
        if v not in self.after:
            return self.alone(w)
        total, n = sum(self.after[v]), self.pairs[v, w]
        left = sum(self.pair_less[min(n, 3)] for n in self.after[v])
        return (n - self.pair_less[min(n, 3)] + left * self.alone(w)) / total

    def score(self, text):
        words = self.split(text)
        size = sum(self.words.values()) + len(self.words) + 1
        base = sum(math.log10((self.words[w] + 1) / size) for w in words)
        return len(words), sum(w in self.words for w in words), base, sum(math.log10(self.chance(v, w)) for v, w in zip(["<s>", *words], words))


def check(spark, texts, documents):
    docs = documents(texts)
    found = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") % 4 == 1).collect()}
    model = Expected([t for i, t in enumerate(texts) if i % 4 != 1])
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert r["held_out"] == (i % 4 == 1) and r["train_tokens"] == sum(model.words.values())
        assert (r["n_tokens"], r["n_known"], r["base_score"], r["score"]) == pytest.approx(model.score(text))
    return model


@pytest.mark.parametrize("part_bytes", [64 << 20, 500])
def test_equals_a_model_of_dictionaries(spark, documents, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    random.seed(3)
    words = [f"W{int(random.paretovariate(0.6))}" for _ in range(4000)]
    texts = [" ".join(words[i : i + 40]) for i in range(0, 4000, 40)]
    model = check(spark, texts, documents)
    assert list(model.pair_less) != [0, 0.5, 1, 1.5]
    # All words and an unknown one share the whole probability after any word.
    for v in ["<s>", b"w1", "never"]:
        assert sum(model.chance(v, w) for w in [*model.words, "unknown"]) == pytest.approx(1)


def test_odd_texts(spark, documents):
    check(spark, [None, "", " \n\t ", "x", "same same", "same same", "é ß 漢字 \U0001f600", "A\x00b\xa0c\x1fd", "a" * 300, "long text " * 200_000], documents)


def test_nothing_to_learn_from(spark, documents):
    docs = documents(["a b", None])
    rows = score_documents(docs, F.lit(True)).collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in rows] == [(0, 0, 0, 0)] * 2
    assert score_documents(docs.limit(0), F.lit(None).cast("boolean")).collect() == []


def test_familiar_text_is_more_likely(spark, documents):
    model = train_bigram_model(documents(["the cat sat on the mat", "the dog sat on the rug"] * 5).select("doc_id", "text"))
    likely, shuffled = model.score(pa.array(["the cat sat on the rug", "rug the on sat cat the"]))[3]
    assert likely > shuffled + 2


def test_a_remote_folder_is_refused(documents):
    with pytest.raises(ValueError, match="mounted"):
        train_bigram_model(documents(["a"]).select("doc_id", "text"), "hdfs://host/folder")


def test_helpers():
    x = np.random.default_rng(1).integers(0, 2**63, 1000, dtype=np.uint64)
    assert (unmix(mix(x)) == x).all()
    keys, sums = sum_by_key(np.array([3, 1, 3], np.uint64), np.array([[1, 2], [3, 4], [5, 6]]))
    assert keys.tolist() == [1, 3] and sums.tolist() == [[3, 4], [6, 8]]


@pytest.mark.parametrize("values", [[0], [0, 0], [1, 2**40], [255, 0, 256]])
def test_packed_values_come_back(values):
    column = np.array(values, np.uint64)
    assert language_model._unpack(language_model._pack(column), np.uint64)[:, 0].tolist() == values
