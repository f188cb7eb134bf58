"""Merchant segments and categories on a small table worked out by hand."""

import pytest

from paysentry.plans import reports


@pytest.fixture(scope="module")
def tables(spark):
    paid = [("T1", "M1", 1), ("T1", "M1", 1), ("T2", "M1", 0), ("T3", "M2", 0), ("T4", "M3", 1), ("T5", "M3", 0), ("T6", "M3", 0), ("T7", "M9", 1), ("T8", None, 1)]
    payments = spark.createDataFrame(paid, "transaction_id string, receiver_id string, is_fraud int")
    merchants = [("M1", "Fuel", "Tier 1"), ("M2", "Fuel", "Tier 2"), ("M3", "Travel", "Tier 1"), ("M4", "Travel", "Tier 3")]
    return payments, spark.createDataFrame(merchants, "merchant_id string, merchant_category string, city_tier string")


def test_segments(tables):
    rows = [("Fuel", "Tier 1", 2, 1, 50.0), ("Travel", "Tier 1", 3, 1, 33.33), ("Fuel", "Tier 2", 1, 0, 0.0)]
    assert [tuple(r) for r in reports.top_merchant_segments(*tables).collect()] == rows
    assert [tuple(r) for r in reports.top_merchant_segments(*tables, limit=1).collect()] == rows[:1]
    assert {tuple(r) for r in reports.merchant_segment_rates(*tables, min_txns=2).collect()} == set(rows[:2])


def test_categories(tables):
    found = {r["merchant_category"]: (r["total_txns"], r["fraud_txns"], r["fraud_rate_pct"]) for r in reports.fraud_by_category(*tables).collect()}
    assert found == {"Fuel": (3, 1, 33.33), "Travel": (3, 1, 33.33)}


def test_merchants_with_most_frauds(tables):
    payments, merchants = tables
    named = merchants.selectExpr("*", "lower(merchant_id) AS merchant_name")
    rows = [("M1", "m1", "Fuel", 2, 1, 50.0), ("M3", "m3", "Travel", 3, 1, 33.33), ("M2", "m2", "Fuel", 1, 0, 0.0)]
    assert [tuple(r) for r in reports.merchant_fraud_leaders(payments, named).collect()] == rows
    assert [tuple(r) for r in reports.merchant_fraud_leaders(payments, named, limit=2).collect()] == rows[:2]
