"""Passage search against a brute-force scan of word lists."""

import re

import pytest
from pyspark.sql import functions as F

from paysentry.llm.decontamination import contamination, find_passages, index_words, passage_windows


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=10):
    windows = []
    for item, text in items:
        w = words(text)
        windows += [(item, w[i:i + size]) for i in range(max(1, len(w) - size + 1)) if w]
    out = []
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for item, window in windows:
            for i in range(len(w) - len(window) + 1):
                if w[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
        out.append((key, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


NUMBERS = " ".join(f"w{i}" for i in range(30))
DOCS = [(1, None), (2, ""), (3, " .,! "), (4, NUMBERS), (5, f"Start, {NUMBERS.upper()}. end " * 3), (6, "w3 w4 w5 short Item été x"),
        (6, "w3 w4 w5 short Item été x"), (7, "a a a a a a a a a a a a a"), (None, "short\nitem\tÉté ÉTÉ"), (8, "w1 " * 5000 + NUMBERS),
        (9, " ".join(f"w{i}" for i in range(12, 21))), (10, " ".join(f"w{i}" for i in range(11, 21)))]
ITEMS = [(1, " ".join(f"w{i}" for i in range(8, 25))), (2, "short item"), (3, "a " * 11), (4, None), (5, "..."), (2, "short item"), (11, NUMBERS)]


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, shard string")
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string")


def test_same_as_brute_force(tables):
    rows = [tuple(r) for r in contamination(*tables).collect()]
    assert sorted(rows, key=str) == brute_force(DOCS, ITEMS)


def test_same_when_items_are_searched_in_many_passes(tables, monkeypatch):
    monkeypatch.setattr(passage_windows, "__defaults__", (10, "item_id", "text", 3))
    assert sorted([tuple(r) for r in contamination(*tables).collect()], key=str) == brute_force(DOCS, ITEMS)


def test_proximity_allows_moved_words(spark):
    docs = spark.createDataFrame([(1, "one two extra three four five"), (2, "five four three two one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    index = index_words(docs)
    assert find_passages(index, items, 5).count() == 0
    near = find_passages(index, items, 5, slop=1)
    assert [(r["item_id"], r["first"], r["last"]) for r in near.collect()] == [(1, 0, 4)]


def test_empty_tables(tables):
    docs, items = tables
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).where(F.col("n_hit") > 0).count() == 0
