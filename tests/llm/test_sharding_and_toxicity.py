"""Shards are a permutation with equal counts; toxicity is judged on documents whose labels were held out."""

import numpy as np
from pyspark.sql import functions as F

from paysentry.llm.sharding import assign_shards, permuted
from paysentry.llm.toxicity import document_toxicity_job, fit_toxicity, score_toxicity


def test_permutation(spark):
    for count in (1, 2, 7, 100, 1009):
        rows = [r[0] for r in spark.range(count).select(permuted(spark, F.col("id"), count, seed=3)).collect()]
        assert sorted(rows) == list(range(count))
    assert sum(abs(a - b) == 1 for a, b in zip(rows, rows[1:])) < 20


def test_shards_are_equal_reproducible_and_gapless(spark):
    rows = [(i % 90 if i % 10 else None, f"t{i % 40}", 1) for i in range(500)]
    frame = spark.createDataFrame(rows, "id long, text string, slot int")
    first, again = ([tuple(r) for r in assign_shards(f, 7, ["id", "text"], seed=2).select("id", "text", "shard", "slot").collect()]
                    for f in (frame, frame.repartition(9)))
    assert sorted(first, key=str) == sorted(again, key=str)
    slots = {}
    for *_, shard, slot in first:
        slots.setdefault(shard, []).append(slot)
    sizes = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(frame.limit(0), 7, ["id"]).count() == 0


def test_toxicity_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001.removesuffix('01')}1/labels.parquet")
    rows = document_toxicity_job(spark, f"{sf001.removesuffix('01')}1").join(labels, "doc_id").where("held_out").collect()
    toxic = np.array([r["toxic"] for r in rows])
    predicted = np.array([r["predicted"] for r in rows])
    # Three hundred toxic documents to learn from, in four languages; with more, more are found.
    assert (predicted[toxic == 1] == 1).mean() > 0.75 and (predicted[toxic == 0] == 0).mean() > 0.98


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (3, "Fine. Words", None)], "doc_id long, text string, toxicity double")
    model = fit_toxicity(docs, spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int"))
    assert [r["toxicity"] < 1e-6 for r in score_toxicity(docs, model).collect()] == [True] * 3
