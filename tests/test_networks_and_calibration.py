"""Rings of users and calibrated probabilities against plain versions."""

import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from paysentry.operators import isotonic
from paysentry.operators.components import connected_components
from paysentry.plans import risk
from paysentry.plans.networks import fraud_rings


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_rings(spark):
    rows = [("T1", "b", "a", "User", 1.5, 1), ("T1", "b", "a", "User", 1.5, 1), ("T2", "a", "b", "User", 2.0, 1), ("T3", "c", "b", "User", 0.25, 1),
            ("T4", "d", "d", "User", 4.0, 1), ("T5", "d", "a", "User", 9.0, 0), ("T6", "d", "a", "Merchant", 9.0, 1)]
    payments = spark.createDataFrame(rows, "transaction_id string, user_id string, receiver_id string, receiver_type string, amount double, is_fraud int")
    assert {tuple(r) for r in fraud_rings(payments).collect()} == {
        *((u, "a", 3, 3, 3.75) for u in "abc"), ("d", "d", 1, 1, 4.0)}
    assert fraud_rings(payments.where("is_fraud = 0")).count() == 0


def plain_fit(rows: list[tuple[int, int]]) -> list[Fraction]:
    """By the formula of greatest and least means, for (number, sum) of each value in order."""
    def mean(i, k):
        return Fraction(sum(t for _, t in rows[i:k + 1]), sum(n for n, _ in rows[i:k + 1]))
    return [max(min(mean(i, k) for k in range(at, len(rows))) for i in range(at + 1)) for at in range(len(rows))]


@pytest.mark.parametrize("kind", ["mixed", "falling", "rising"])
def test_isotonic_fit(spark, monkeypatch, kind):
    monkeypatch.setattr(isotonic, "POOLS_PER_TASK", 5)
    draw = random.Random(kind)
    rows = []
    for i in range(60):
        n = draw.randint(1, 9)
        rows.append((n, {"mixed": draw.randint(0, n), "falling": n * (i < 20), "rising": n * (i >= 20)}[kind]))
    hist = spark.createDataFrame([(i / 64, n, t) for i, (n, t) in enumerate(rows)], "p double, n long, pos long")
    found = [r["fitted"] for r in isotonic.isotonic_fit(hist.repartition(4)).orderBy("p").collect()]
    assert found == pytest.approx([float(f) for f in plain_fit(rows)], abs=1e-12)


def test_calibrated_probabilities(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/odd"
    found = risk.calibrated_fraud_probability_job(spark, data_dir).toPandas().sort_values("p")
    labels = risk.feature_matrix_job(spark, data_dir).select("transaction_id", "is_fraud").toPandas().set_index("transaction_id")["is_fraud"]
    assert sorted(found["transaction_id"]) == sorted(labels.index)
    assert found["fraud_probability"].is_monotonic_increasing and found["fraud_probability"].between(0, 1).all()
    assert found.groupby("p")["fraud_probability"].nunique().max() == 1
    found["is_fraud"] = found["transaction_id"].map(labels)
    # In each step of the function, the mean of the labels is its value, and no later part of a step has a greater one.
    for value, step in found.groupby("fraud_probability"):
        by_p = step.groupby("p")["is_fraud"].agg(["sum", "count"]).cumsum()
        assert by_p["sum"].iloc[-1] / by_p["count"].iloc[-1] == pytest.approx(value)
        assert (by_p["sum"] / by_p["count"] >= value - 1e-12).all()


def test_no_scored_rows(spark):
    none = spark.createDataFrame([], "transaction_id string, p double, is_fraud int")
    assert risk.calibrated_fraud_probability(none).count() == 0
