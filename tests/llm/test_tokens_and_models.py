"""Token round trips, personal data formats and held-out language accuracy."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemap.llm.corpus import read_documents
from tastemap.llm.language_id import document_languages, fit_context_trees, identify_languages
from tastemap.llm.packing import pack_documents
from tastemap.llm.personal_data import find_personal_data, fit_span_model
from tastemap.llm.token_files import read_token_files, write_token_files
from tastemap.llm.token_ids import default_tokenizer, encoder
from tests.llm.conftest import ODD_TEXTS

TEXTS = [*ODD_TEXTS, "It's Here. NOW,now.. <|endoftext|> é  x\x1cy", "plain words, again. " * 400, "q" * 100 + " Z."]


def _direct_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_equals_the_tokenizer():
    encode = encoder(default_tokenizer())
    assert [encode(t or "").tolist() for t in TEXTS] == _direct_ids(TEXTS)


def test_marks_left_by_normalising_join_the_punctuation():
    texts = ["TAR\u0130H\u0130. \u0130, x", "\u0915\u0958. \u09a1\u09dc, end.", "\u00e9t\u00e9. caf\u00e9, \u00c9T\u00c9s."]
    encode = encoder(default_tokenizer())
    assert [encode(t).tolist() for t in texts] == _direct_ids(texts)


def test_pieces_cover_every_token_once(documents):
    rows = pack_documents(documents(TEXTS * 3), default_tokenizer(), end_id=2, size=256, open_sequences=4).collect()
    sequences, found = {}, {}
    for r in rows:
        found.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, ids in enumerate(_direct_ids(TEXTS * 3)):
        assert sum((found[i][start] for start in sorted(found[i])), []) == ids + [2]
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_token_files_round_trip(spark, documents, scratch):
    write_token_files(documents(TEXTS), f"{scratch}/ids", default_tokenizer(), end_id=1)
    rows, start = read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect(), 0
    for row, ids in zip(rows, _direct_ids(TEXTS), strict=True):
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids) + 1, ids + [1])
        start += len(ids) + 1


def test_fixed_formats_and_a_learned_secret(documents):
    # All personal data here is made up for the test.
    texts = [f'mail a{i}.b@mail.example.com, from 10.0.0.{i} call +1 (555) 555-{1000 + i} token = "{i:02d}ab34cd56ef78ab90cd12ef34ab56cd78"' for i in range(60)]
    texts += ["300.1.1.1 and 4111 1111 1111 1111 but not 4111 1111 1111 1112", "1 " * 20_000, *ODD_TEXTS]
    got = {r["doc_id"]: r for r in find_personal_data(documents(texts)).collect()}
    for i in range(60):
        kinds = [(s["kind"], texts[i][s["start"] : s["end"]]) for s in got[i]["fixed"]]
        assert [k for k, _ in kinds] == ["email", "ip", "phone"]
        assert kinds[0][1] == f"a{i}.b@mail.example.com"
        assert len(got[i]["spans"]) >= len(got[i]["fixed"])
    assert [(s["kind"], s["start"]) for s in got[60]["fixed"]] == [("card", 14)]
    assert sum(any(s["kind"] == "secret" for s in got[i]["spans"]) for i in range(60)) > 50
    assert all(not got[i]["spans"] for i in range(62, len(texts)))


def test_rare_secrets_of_a_large_corpus_are_learned(spark):
    # All secrets here are made up for the test.
    plain = spark.range(42_000).select(F.format_string("see item %d-0000-%d of the list", "id", "id").alias("text"))
    secret = spark.range(64).select(F.format_string("token=abcdefghij0123456789x%d", "id").alias("text")).where(F.xxhash64("text") > 2**61)
    assert fit_span_model(plain.unionByName(secret)) is not None


def test_held_out_languages(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    truth = {r["doc_id"]: r["lang"] for r in read_documents(spark, tables).collect()}
    judged = [r for r in document_languages(spark, tables).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in judged) >= 0.95 * len(judged) > 0


def test_languages_of_few_texts_are_learned(spark):
    copied = [("copied", f"text {k} " * 100) for k in range(10)] * 50
    rows = copied + [("long", " ".join(map(str, range(50_000))))] + [("plain", f"words of text {k}") for k in range(500)]
    trees = fit_context_trees(spark.createDataFrame(rows, "lang string, text string"), training_bytes=1_000)
    assert trees.languages == ["copied", "long", "plain"]


def test_unreadable_texts_have_no_language(documents):
    docs = documents(["some English text", "more of the same", *ODD_TEXTS, "123 !"])
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_context_trees(docs)).collect()}
    assert {i for i, lang in got.items() if lang == "und"} == {2, 3, 4, 10}
    unlabelled = identify_languages(docs, fit_context_trees(docs.where("false")))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}
