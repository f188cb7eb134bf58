"""Spelling variants against a comparison of every two words. The words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from paysentry.llm import spelling
from paysentry.llm.spelling import spelling_variants, word_counts


def is_near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-words[v], v) for v in words if is_near(w, v)) for w in words}
    form = {w: v[0][1] if v and -v[0][0] >= 5 * words[w] else None for w, v in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_words(draw: random.Random) -> dict[str, int]:
    stems = ["".join(draw.choices("abcé", k=draw.randint(4, 9))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "aaaaaab", "x" * 3000]
    words = Counter()
    for stem in stems:
        words[stem] = draw.choice([5, 30, 200, 1500])
        for _ in range(8):
            i, kind = draw.randrange(len(stem)), draw.randrange(3)
            words[stem[:i] + draw.choice("abcé") * (kind > 0) + stem[i + (kind < 2):]] = draw.choice([4, 5, 6, 30, 40, 200])
    return dict(words)


@pytest.mark.parametrize("block", [4, 512])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    counts = made_up_words(random.Random(block))
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 9, 1)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, form int"))
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == plain_variants(counts)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_word_counts(spark, sf001):
    texts = [None, "", "ÀÉ Straße STRASSE ab1cd", "über-Maß ×÷ naïve_naïve", "Ā" * 5 + "tail", "word " * 50_000]
    texts += [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(50).collect()]
    plain = Counter()
    for t in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        plain.update(re.findall("[A-Za-zÀ-ÿ]+", lower))
    found = word_counts(spark.createDataFrame([(t, 0) for t in texts], "text string, word int").repartition(3))
    assert {r["word"]: r["n"] for r in found.collect()} == dict(plain)


def test_no_words(spark):
    none = word_counts(spark.createDataFrame([(None,), ("",)], "text string"))
    assert spelling_variants(none).count() == 0
