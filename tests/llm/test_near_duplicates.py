"""Near-duplicate groups against brute force over all pairs."""

import random
import re

import numpy as np
import pytest

from paysentry.llm import near_duplicates
from paysentry.operators.components import connected_components
from paysentry.llm.near_duplicates import near_duplicate_groups
from paysentry.llm.text import Texts


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(docs):
    sets = [shingle_set(t) for _, t in docs]
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(docs):
        if key is not None:
            least[root(i)] = min(key, least.get(root(i), key))
    return sorted([(k, len(s), c := least.get(root(i)), k is not None and k == c) for i, ((k, _), s) in enumerate(zip(docs, sets))], key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = [(None, "x y z"), (1, None), (2, ""), (3, " \n\t"), (4, "x y z"), (5, "X Y  z"), (6, "x y"), (7, "x y"), (7, "x y"), (8, "one")]
    for group in range(40):
        base = [word() for _ in range(rng.choice([8, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    rows.append((10**6, "long " + " ".join(word() for _ in range(30000))))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 1000])
def test_same_as_brute_force(spark, docs, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int")
    assert sorted([tuple(r) for r in near_duplicate_groups(frame).collect()], key=str) == brute_force(docs)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(1)
    for share in (0.0, 0.5, 0.8):
        common, a, b = (rng.integers(0, 2**64, n, dtype=np.uint64) for n in (int(2000 * share), int(2000 * (1 - share)), int(2000 * (1 - share))))
        sets = [np.append(common, a), np.append(common, b)]
        x, y = (near_duplicates.registers(s)[None] for s in sets)
        size = np.array([len(sets[0])])
        true = len(common) / (len(common) + len(a) + len(b))
        assert abs(near_duplicates.estimated_similarity(x, y, size, size)[0] - true) < 0.15


def test_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 101), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100}


def test_shingle_sets_ignore_case_and_space():
    import pyarrow as pa

    a, b, c = near_duplicates.shingle_sets(Texts(pa.array(["A b  c\nd e F", "a b c d e f", "a b c d e g"])), 5)
    assert a.tolist() == b.tolist() != c.tolist()
