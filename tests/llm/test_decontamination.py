"""Benchmark items in documents, against a plain edit-distance search."""

import random
import tracemalloc

import pytest

from tastemap.llm.decontamination import EDIT_SHARE, choose_qgrams, find_benchmark_leaks, item_indexes, normalise


def fewest_edits(item, text):
    """The fewest edits that turn an item into some part of a text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at : at + 1] = rng.choice([[], [rng.choice("xyz_")], [text[at], rng.choice("xyz_")]])
    return "".join(text)


def test_equals_an_edit_search(spark, documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    items = [" ".join(word() for _ in range(n)) for n in (3, 5, 12, 20)]
    # Exam questions have blanks to fill in, and tables have rulers.
    items += [f"{items[2]} {'_' * 40} {items[1]}", f"{'-=' * 20} {items[3]}", "_" * 60, "ab", ""]
    texts = [None, "", "_" * 700, "-=" * 300, "_ " * 300]
    for item in items[:7]:
        for share in (0, 0.04, 0.08, 0.12):
            around = [" ".join(word() for _ in range(15)) for _ in range(2)]
            texts.append(f"{around[0]} {edited(rng, item, int(len(item) * share))} {around[1]} {'_' * rng.choice([0, 90])}")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_benchmark_leaks(documents(texts), benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            limit = int(len(normalise(item)) * EDIT_SHARE)
            if item and (edits := fewest_edits(normalise(item), normalise(text))) <= limit:
                expected[d, i] = edits
    assert set(found) == set(expected) and len(expected) > 20
    assert all(found[pair] >= expected[pair] for pair in found)


def test_long_runs_of_blanks_take_little_memory():
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    items = [(i, f"{words(18)} {'_' * 60} {words(14)}".encode()) for i in range(200)]
    indexes = item_indexes(items, EDIT_SHARE)
    tracemalloc.start()
    text = b"_" * 1_000_000 + b" " + items[7][1]
    found = [hit for index in indexes for hit in index.search(text)]
    assert found == [(7, 0, 1_000_001)]
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()


def test_no_documents_and_no_items(spark, documents):
    benchmark = spark.createDataFrame([(1, "some item text")], "item_id long, text string")
    assert find_benchmark_leaks(documents([]), benchmark).collect() == []
    assert find_benchmark_leaks(documents(["some item text"]), benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("text,expected", [(b"plain words without any blanks in them", 9), (b"_" * 50, 10), (b"Fill in the missing word: " + b"_" * 40 + b" is what they said", 7)])
def test_chosen_lengths(text, expected):
    import numpy as np

    assert choose_qgrams(np.frombuffer(text, np.uint8), int(len(text) * EDIT_SHARE))[0] == expected
