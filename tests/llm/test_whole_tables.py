"""Results for whole tables against plain Python, and the preparation pipeline from end to end."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from tastemap.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, read_documents
from tastemap.llm.license_scan import PHRASES, license_labels
from tastemap.llm.line_dedup import documents_without_common_lines
from tastemap.llm.personal_data import personal_data_spans

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    folder = os.path.join(data_root, request.param)
    return folder, {r["doc_id"]: r["text"] or "" for r in read_documents(spark, folder).collect()}


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _fixed_formats(text: str) -> list[tuple[int, int, int, str]]:
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found: all(int(part) <= 255 for part in found.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda found: 14 <= len(digits(found)) <= 19 and _passes_luhn(digits(found))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 10 <= len(digits(found)) <= 15),
    ]
    return sorted(
        (m.start(), rank, m.end(), kind) for rank, (kind, pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m[0])
    )


def test_fixed_formats_of_all_documents(spark, tables):
    folder, texts = tables
    got = {r["doc_id"]: r for r in personal_data_spans(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = _fixed_formats(text)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert got[doc_id]["base_sha256"] == _digest(",".join(listed)), doc_id
        assert set(listed) <= set(got[doc_id]["spans"].split(",")) | {""}
        for kind in ("email", "ip", "card", "phone"):
            assert got[doc_id][f"n_{kind}"] == sum(s[3] == kind for s in spans)


def test_common_lines_of_all_documents(spark, tables):
    folder, texts = tables
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders: dict[str, set] = {}
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    lost = lambda doc_id, k: len(k) >= 40 and len(holders[k]) >= 5 and doc_id != max(holders[k])
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in documents_without_common_lines(spark, folder).collect()}
    expected = {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not lost(doc_id, key(line))]
        expected[doc_id] = (len(lines), len(lines) - len(kept), _digest("\n".join(kept)))
    assert got == expected


def test_licence_mentions_of_all_documents(spark, tables):
    folder, texts = tables
    got = {r["doc_id"]: r for r in license_labels(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(k, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())] for k in range(len(words)) if words[k : k + n] == phrase.split()]
        starts, row = [k for k, _ in places], got[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def _table(spark, rows: list[dict], schema: str, path: str) -> None:
    columns = spark.createDataFrame([], schema).schema
    spark.createDataFrame([tuple(r.get(c) for c in columns.names) for r in rows], columns).write.parquet(path)


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, scratch):
    pick = random.Random(11)
    # Made-up texts of invented words.
    vocabulary = ["".join(pick.choices("abcdefghijklmnop", k=pick.randrange(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    clean, item = [prose(150) for _ in range(8)], prose(40)
    texts = [*clean, clean[0], clean[1] + " end", prose(60) + " " + item + " " + prose(60), "too short", None, ""]
    _table(spark, [{"doc_id": k, "text": t} for k, t in enumerate(texts)], DOCUMENTS_SCHEMA, f"{scratch}/documents.parquet")
    _table(spark, [{"item_id": 1, "text": item}], BENCHMARK_SCHEMA, f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == set(range(8))


def test_pipeline_of_an_empty_table(spark, scratch):
    _table(spark, [], DOCUMENTS_SCHEMA, f"{scratch}/documents.parquet")
    _table(spark, [], BENCHMARK_SCHEMA, f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
