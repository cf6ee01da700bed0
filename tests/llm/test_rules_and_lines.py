"""Quality ledger, common lines and licence rules against plain Python on small texts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemap.llm.corpus import highest_hash
from tastemap.llm.license_scan import SENTENCES, scan_licenses, signature_rules
from tastemap.llm.line_dedup import drop_common_lines
from tastemap.llm.quality_rules import POLICIES, ablations, keep_documents, rule_ledger
from tests.llm.conftest import ODD_TEXTS

PHRASE = "one two three four five six seven eight "


def test_ledger_counts_repeated_windows(documents):
    texts = [*ODD_TEXTS, PHRASE * 3, PHRASE + "middle " + PHRASE, "w " * 9, "line a\nline a\n\nline b #$"]
    got = {r["doc_id"]: r for r in rule_ledger(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(covered)), text
    assert (got[len(texts) - 1]["n_dup_lines"], got[len(texts) - 1]["n_symbols"]) == (1, 2)


def test_policy_keeps_clean_documents_with_all_columns(documents):
    clean = " ".join(f"word{i}" for i in range(40))
    docs = documents([clean, "too short", PHRASE * 10, clean + " ###" * 10])
    kept = keep_documents(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_ablation_counts_documents_rejected_by_one_rule_alone(documents):
    ledger = rule_ledger(documents(["few", "few ###", PHRASE * 10]))
    rows = {r["rule"]: r for r in ablations(ledger, "strict-1").collect()}
    assert set(rows) == set(POLICIES["strict-1"])
    assert (rows["few_words"]["failing"], rows["few_words"]["rejected_by_it_alone"]) == (2, 0 if rows["short_words"]["failing"] else 1)
    assert rows["repeated_phrases"]["rejected_by_it_alone"] == 1


def test_common_line_stays_in_the_largest_document_only(documents):
    common = "This line of text recurs in many of the documents."
    texts = [f"{common.upper()} \nown {i}\n{common}" for i in range(5)] + ODD_TEXTS
    docs = documents(texts)
    got = {r["doc_id"]: r["text"] for r in drop_common_lines(docs).collect()}
    assert drop_common_lines(docs).columns == docs.columns
    assert [got[i] for i in range(4)] == [f"own {i}" for i in range(4)]
    assert got[4] == texts[4]
    assert [got[5 + i] for i in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_line_in_too_few_documents_stays(documents):
    docs = documents(["This line of text recurs in only four of the documents."] * 4)
    assert drop_common_lines(docs).where(F.length("text") > 0).count() == 4


def test_licences_by_rule_and_by_mention(documents):
    texts = ["Licensed under the Apache License, Version 2.0.", "see the CC-BY CC BY 4.0 terms, MIT license", *ODD_TEXTS]
    got = {r["doc_id"]: r for r in scan_licenses(documents(texts)).collect()}
    assert len(signature_rules()) > 200
    assert [d["label"] for d in got[0]["detections"]] == ["apache-2.0"]  # the bare name inside is suppressed
    assert (got[0]["n_mentions"], got[0]["first_word"], got[0]["last_word"]) == (1, 3, 3)
    assert (got[1]["n_mentions"], got[1]["first_word"], got[1]["last_word"]) == (3, 2, 9)
    assert [d["label"] for d in got[1]["detections"]] == ["cc-by-4.0", "mit"]
    assert all(got[i]["n_mentions"] == 0 and not got[i]["detections"] for i in range(2, len(texts)))


def test_licence_texts_are_found_without_their_titles(documents):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    advertising = "All advertising materials mentioning features or use of this software must display this. "
    names = "Neither the name of the holder nor the names of its contributors may be used."
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    texts = {
        "Released under BSD-3-Clause.": "bsd-3-clause", "The Expat License": "mit", bsd: "bsd-2-clause", bsd + names: "bsd-3-clause",
        bsd + advertising + names: "bsd-4-clause", "Permission is hereby granted, free of charge": "mit", mit + '"Software"), to deal': "mit",
        mit + '"Software"), to deal with the Software without restriction': "ncsa",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    }
    texts |= {sentence: label for label, sentence, pattern in SENTENCES if pattern is None}
    got = {r["doc_id"]: {d["label"] for d in r["detections"]} for r in scan_licenses(documents(list(texts))).collect()}
    assert {t: got[i] for i, t in enumerate(texts) if got[i] != {texts[t]}} == {}


def test_empty_tables(documents):
    empty = documents(["x"]).where("false")
    for result in (rule_ledger(empty), keep_documents(empty), drop_common_lines(empty), scan_licenses(empty)):
        assert result.count() == 0


@pytest.mark.parametrize("total", [0, 5, 20_000, 10**6, 10**11, 10**14])
def test_training_sample_keeps_its_size_for_any_number_of_texts(total):
    share = (highest_hash(20_000, total) + 2**63 + 1) / 2**64
    assert share == pytest.approx(min(1, 20_000 / max(total, 1)), rel=1e-4)
