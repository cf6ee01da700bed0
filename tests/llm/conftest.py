"""Helpers that build small document tables."""

from __future__ import annotations

import pytest

#: Odd rows that every operator must survive: nulls, empty, blank and repeated ones.
ODD_TEXTS = [None, "", " \n\t ", "x", "same same", "same same", "é ß 漢字 \U0001f600", "a" * 300]


@pytest.fixture
def documents(spark):
    """Build a documents table from texts; extra columns carry names that the operators use themselves."""

    def build(texts, first_id=0):
        rows = [(first_id + i, t, "en" if i % 2 else None, None, None, "k", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, key string, words int"
        )

    return build
