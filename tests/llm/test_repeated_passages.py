"""Shared passages that the tests plant, and the chaining and alignment behind them."""

import random
from pathlib import Path

import numpy as np
import pytest

from paysentry.llm import repeated_passages as module
from paysentry.llm.repeated_passages import align, chain, repeated_passages

rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(4000)]


def text(size):
    return [rng.choice(WORDS) for _ in range(size)]


@pytest.fixture(scope="module")
def rows(spark):
    passage, near = text(60), text(80)
    changed = [*near[:20], "new", *near[21:45], *near[47:], ]
    whole = text(70)
    docs = [(1, text(100) + passage + text(50)), (2, passage + text(30)), (3, text(500) + passage), (4, text(10) + near + text(10)), (5, text(25) + changed + text(3)),
            (6, whole), (7, whole), (7, whole), (8, text(300)), (9, passage[:40] + text(200)), (10, text(30)), (11, text(30)), (12, []), (14, text(30000))]
    docs = [(k, "é  " + " ".join(w)) for k, w in docs] + [(13, None), (12, "")]
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs], "doc_id long, text string, source_id int")
    return dict(docs), [r.asDict() for r in repeated_passages(frame).collect()], " ".join(passage)


def test_planted_passages_are_found_and_nothing_else(rows):
    _, found, _ = rows
    linked = {frozenset((r["doc_id"], r["source_id"])) for r in found}
    assert frozenset((4, 5)) in linked and frozenset((6, 7)) in linked
    assert {1, 2, 3} == set().union(*(p for p in linked if p & {1, 2, 3}))
    assert {k for pair in linked for k in pair} == {1, 2, 3, 4, 5, 6, 7}
    assert sum(r["doc_id"] == 7 for r in found) == 2


def test_bounds_are_exact(rows):
    docs, found, passage = rows
    for r in found:
        if r["doc_id"] in (1, 2, 3):
            assert docs[r["doc_id"]][r["start"]:r["end"]].removeprefix("é  ") == passage
            assert docs[r["source_id"]][r["source_start"]:r["source_end"]].removeprefix("é  ") == passage


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_chain_leaves_out_matches_out_of_order():
    x, y = [0, 10, 12, 20, 30, 500], [100, 110, 5, 120, 130, 600]
    assert sorted(chain(x, y)) == [[0, 1, 3, 4], [2], [5]]


def test_align_counts_changed_words():
    x = np.arange(100)
    y = np.concatenate([x[:30], [1000], x[31:60], x[62:]])
    start, end, _, _, similar = align(x, y, np.array([10, 40, 80]), np.array([10, 40, 78]))
    assert (start, end) == (0, 100) and similar == 0.97


def edited(passage, share, kinds):
    """The passage with ``share`` of its words replaced, removed or given a new neighbour."""
    out = list(passage)
    for i in sorted(rng.sample(range(len(out)), int(share * len(out))), reverse=True):
        out[i:i + 1] = {"replace": ["changed"], "remove": [], "insert": [out[i], "added"]}[rng.choice(kinds)]
    return out


def common(x, y):
    row = [0] * (len(y) + 1)
    for a in x:
        last = 0
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], last + 1 if a == b else max(row[j], row[j - 1])
    return row[-1]


def test_changed_passages_are_found_at_every_similarity(spark):
    pairs, docs = {}, []
    for kinds in (["replace"], ["replace", "replace", "remove", "insert"]):
        for percent in (75, 80, 85, 90, 95):
            for _ in range(20):
                passage = text(70)
                other = edited(passage, 1 - percent / 100, kinds)
                if 100 * common(passage, other) >= 75 * max(len(passage), len(other)):
                    pairs[len(docs)] = percent, len(kinds)
                    docs += [text(20) + passage + text(20), text(30) + other + text(10)]
    for step in (4, 5, 10):  # changes at equal distances leave the shortest runs of equal words
        passage = text(60)
        pairs[len(docs)] = step, 0
        docs += [passage, [w if i % step else "changed" for i, w in enumerate(passage, 1)]]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    linked = {min(r["doc_id"], r["source_id"]) for r in repeated_passages(frame).collect()}
    missed = [pairs[i] for i in pairs if i not in linked]
    assert len(missed) <= 0.02 * len(pairs) and not [m for m in missed if m[1] == 0 or m[0] >= 80 ], missed


@pytest.mark.parametrize("ends", [(30, 30), (35, 20)])
def test_passage_of_lines_that_occur_first_in_other_texts(spark, ends):
    passage = text(60)
    lines = [passage[:ends[0]], passage[ends[1]:]]
    docs = [passage + text(40), text(40) + passage] + [text(20) + line + text(20) for line in lines for _ in range(20)]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = [r for r in repeated_passages(frame).collect() if {r["doc_id"], r["source_id"]} == {0, 1}]
    assert [r["n_words"] for r in found] == [60]


def test_changed_passages_of_lines_that_are_common_elsewhere(spark):
    docs, pairs = [], []
    for _ in range(20):
        lines = [text(12) for _ in range(6)]
        pairs.append({len(docs), len(docs) + 1})
        docs += [sum(lines, text(20)), sum((["changed", *line[1:-1], "too"] for line in lines), text(30))]
        docs += [text(20) + line + text(20) for line in lines for _ in range(20)]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = [{r["doc_id"], r["source_id"]} for r in repeated_passages(frame).collect()]
    assert sum(pair in found for pair in pairs) >= 18


def test_line_repeated_over_and_over(spark):
    line = text(8)
    docs = [text(20) + line * 30 + text(20), line * 20 + text(30), ["so"] * 90, text(9) + ["so"] * 70]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = repeated_passages(frame).collect()
    assert {frozenset((r["doc_id"], r["source_id"])) for r in found} == {frozenset((0, 1)), frozenset((2, 3))}
    assert len(found) == 2 and all(r["n_words"] >= 50 and r["similarity"] == 1 for r in found)


def test_unlike_words_between_two_passages_do_not_hide_them(spark):
    first, second = text(55), text(55)
    docs = [first + text(38) + second, first + text(38) + second]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    assert [r["n_words"] for r in repeated_passages(frame).collect()] == [55, 55]


def test_rounds_find_the_same_and_leave_no_seeds_behind(spark, monkeypatch):
    shared = " ".join(text(70))
    frame = spark.createDataFrame([(i, " ".join([*text(30), shared, *text(30)])) for i in range(6)] + [(9, shared), (10, shared)], "doc_id long, text string").cache()
    before = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("repeated-passages-*"))
    at_once = sorted(repeated_passages(frame).collect())
    monkeypatch.setattr(module, "ROUND_SEEDS", 50)
    assert sorted(repeated_passages(frame).collect()) == at_once
    assert {k for r in at_once for k in (r["doc_id"], r["source_id"])} == {*range(6), 9, 10}
    made = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("repeated-passages-*")) - before
    assert len(made) == 2 and not [f for folder in made for f in folder.rglob("*.parquet")]
