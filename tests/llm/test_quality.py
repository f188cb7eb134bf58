"""Quality rules against brute force, and held-out accuracy of the quality model."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysentry.llm.quality_model import STATISTICS, document_quality_job, fit_quality, isotonic_curve, text_statistics, with_statistics
from paysentry.llm.quality_rules import BUCKETS, apply_quality_rules, document_quality_rules_job, with_text_rules
from paysentry.llm.text import Texts

TEXTS = [None, "", " \t\r\n ", "one", "a b c", "a b c a b c", "a a a a a", "x\x0by\x0cz\r\nw  v\t", "same line\nsame line\n\n \nother\nsame line",
         "é ü 漢字 #$% <a> *&|", "p q r s p q r t p q", "w " * 3000 + "end", " ".join(str(i % 700) for i in range(5000)), "\xa0 a\xa0b \x85"]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    rows = with_text_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: brute_force(t) for i, t in enumerate(TEXTS)}


def test_rules_without_trusted_documents_or_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 10), (1, None), (None, " ".join(map(str, range(60))))], "doc_id long, text string")
    none = docs.limit(0)
    rows = apply_quality_rules(docs, none).select("doc_id", "base_failed", "kept", "log_ratio").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, True, False, 0.0), (1, True, False, 0.0), (None, False, True, 0.0)]
    assert apply_quality_rules(none, docs).count() == 0


def test_log_ratio_equals_brute_force(spark):
    texts = ["the cat sat on the mat", "a\tdog  sat\n on a log", "%%% ### %%% &&&", "", None, "the dog"]
    docs = spark.createDataFrame([(i, t, i, "kept") for i, t in enumerate(texts)], "doc_id long, text string, _hash long, _buckets string")
    trusted = spark.createDataFrame([(0,), (1,), (0,), (None,), (77,)], "doc_id long")
    hashed = spark.createDataFrame([(a, b) for a in {w for t in texts for w in (t or "").split()} for b in ["", *{w for t in texts for w in (t or "").split()}]], "w string, b string")
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS))
    of = {(r["w"], r["b"]): r[2:] for r in hashed.select("w", "b", bucket(F.right("w", F.lit(3))), bucket("w", "b")).collect()}
    grams = {i: [g for w, b in zip((t or "").split(), ["", *(t or "").split()]) for g in of[w, b]] for i, t in enumerate(texts)}
    corpus, target = Counter(g for gs in grams.values() for g in gs), Counter(grams[0] + grams[1])
    share = lambda counts, g: (counts[g] + 0.5) / (sum(counts.values()) + 0.5 * BUCKETS)
    rows = apply_quality_rules(docs, trusted).collect()
    assert {(r["_hash"], r["_buckets"]) for r in rows} == {(i, "kept") for i in range(len(texts))}
    for r in rows:
        ratios = [math.log(share(target, g) / share(corpus, g)) for g in grams[r["doc_id"]]]
        assert r["log_ratio"] == pytest.approx(np.mean(ratios) if ratios else 0, abs=1e-3)


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert apply_quality_rules(docs, docs).where("log_ratio <> 0").count() == 0


def test_rules_keep_good_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_quality_rules_job(spark, sf001).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = dict(map(tuple, rows.collect()))
    assert share[1] > 0.98 and share[0] < 0.2


def test_model_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_quality_job(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_model_without_both_labels(spark):
    described = with_statistics(spark.createDataFrame([("a b", 1), (None, 1), ("", None)], "text string, label int"))
    model = fit_quality(described)
    assert model.raw(np.zeros((2, STATISTICS))).tolist() == [0, 0]
    assert fit_quality(described.limit(0)).curve[1].tolist() == [0.5]


def test_statistics_do_not_depend_on_neighbours():
    together = text_statistics(Texts(pa.array(TEXTS, pa.string())))
    for i, text in enumerate(TEXTS):
        assert np.allclose(text_statistics(Texts(pa.array([text], pa.string()))), together[i])


@pytest.mark.parametrize("good", [[0, 5, 2, 9, 10], [9, 1, 0, 0, 0], [0, 0, 10, 10, 10]])
def test_isotonic_curve_rises(good):
    x, y = isotonic_curve(np.arange(5.0), np.array(good), np.full(5, 10))
    assert (np.diff(y) >= 0).all() and (np.diff(x) > 0).all()


def test_isotonic_curve_rises_over_steps_of_unequal_size():
    _, y = isotonic_curve(np.arange(5.0), np.array([0, 0, 900, 1, 50]), np.array([1, 1, 1000, 1, 50]))
    assert (np.diff(y) > 0).all() and y[0] < 0.2 and y[-1] > 0.98
