"""Operator behaviour on small hand-built tables, checked by brute force."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.functions.columns import epoch_micros
from paysentry.operators import enrich, evaluation, ordering
from paysentry.operators.joins import lookup_join
from paysentry.operators.scoring import model_from_rows, reason_codes, score_ranks, top_positive
from paysentry.plans.approximate import approx_distinct_senders
from paysentry.schemas import PAYMENTS
from paysentry.sources.tables import read_table


def payments_frame(spark, rows):
    """Payment rows from (id, user, ts, amount, fraud) tuples; other columns null."""
    full = []
    for tid, user, ts, amount, fraud in rows:
        rec = {f.name: None for f in PAYMENTS.fields}
        rec.update(transaction_id=tid, user_id=user, timestamp=ts, amount=amount, is_fraud=fraud,
                   date=ts.date(), receiver_id="MRC000000001", receiver_type="Merchant",
                   transaction_type="P2M", user_avg_txn_value=100.0)
        full.append(tuple(rec[f.name] for f in PAYMENTS.fields))
    return spark.createDataFrame(full, PAYMENTS)


def test_running_totals_match_cumsum(spark):
    rng = random.Random(7)
    values = sorted({round(rng.random(), 6) for _ in range(500)})
    counts = [rng.randint(1, 5) for _ in values]
    hist = spark.createDataFrame(list(zip(values, counts)), "v double, n long")
    got = {r["v"]: (r["n_before"], r["n_total"]) for r in
           ordering.running_totals(hist, "v", ["n"], buckets=6).collect()}
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    for v, b in zip(values, before):
        assert got[v] == (b, sum(counts))


def test_linear_percentiles_match_numpy(spark):
    rng = random.Random(3)
    data = [rng.choice([1.5, 2.0, 2.5]) if rng.random() < 0.3 else rng.gauss(0, 1) for _ in range(997)]
    hist = spark.createDataFrame([(x,) for x in data], "v double").groupBy("v").agg(
        F.count(F.lit(1)).alias("n"))
    qs = [0.0, 0.01, 0.25, 0.5, 0.8, 0.95, 0.99, 1.0]
    got = ordering.linear_percentiles(hist, "v", "n", qs, buckets=5)
    for q in qs:
        assert math.isclose(got[q], float(np.percentile(data, q * 100)), rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_lookup_join_with_a_hot_key(spark, broadcast):
    fact = [(i, "HOT" if i % 3 else f"K{i % 7}") for i in range(300)] + [(1000, None), (1001, "MISSING")]
    attrs = {"HOT": "h"} | {f"K{i}": f"v{i}" for i in range(7)}
    expected = {"inner": [(i, k, attrs[k]) for i, k in fact if k in attrs], "left": [(i, k, attrs.get(k)) for i, k in fact],
                "left_semi": [r for r in fact if r[1] in attrs], "left_anti": [r for r in fact if r[1] not in attrs]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        left = spark.createDataFrame(fact, "id int, key string")
        dim = spark.createDataFrame(list(attrs.items()), "dk string, attr string")
        for how, rows in expected.items():
            assert sorted(map(tuple, lookup_join(left, dim, "key", "dk", how).collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_micros_do_not_depend_on_the_session_zone(spark):
    rows = "SELECT explode(array(timestamp_ntz'2024-03-10 01:59:59.5', timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-11-03 01:30:00')) t"
    seen = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append([r[0] for r in spark.sql(rows).select(epoch_micros(F.col("t"))).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen[0] == seen[1] == [1710035999500000, 1710037800000000, 1730597400000000]


def test_distinct_senders_are_within_five_percent(spark, sf001):
    payments = read_table(spark, sf001, "payments")
    exact = dict(payments.where("receiver_type = 'Merchant'").groupBy("receiver_id").agg(F.count_distinct("user_id")).collect())
    for merchant, senders in approx_distinct_senders(payments).collect():
        assert abs(senders - exact[merchant]) <= 0.05 * exact[merchant]


def _newton(x, y, w, reg=1.0):
    """Minimise 0.5*|beta|^2 + sum w*logloss with a free intercept."""
    n, d = x.shape
    xb = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1) / reg
    pen[0, 0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + pen @ beta
        hess = xb.T @ (xb * (w * p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_tiers_with_ties(spark):
    # Ten rows, three tied at the top: the tied rows rank (7 + 4/2) / 10 = 0.9.
    scores = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 9.5, 9.5, 9.5]
    df = spark.createDataFrame([(s,) for s in scores], "risk_score double")
    ranks = {r["risk_score"]: (r["pct_rank"], r["risk_tier"]) for r in score_ranks(df).collect()}
    assert ranks[9.5] == (0.9, "Medium")
    assert ranks[1.0] == (0.1, "Low")


def test_reason_codes_order_ties_and_fallback(spark):
    model = model_from_rows([
        {"feature": "intercept", "position": 0, "center": 0.0, "spread": 1.0, "coefficient": 0.0,
         "reason_phrase": None},
        {"feature": "amount", "position": 1, "center": 0.0, "spread": 1.0, "coefficient": 1.0,
         "reason_phrase": "big"},
        {"feature": "hour_of_day", "position": 2, "center": 0.0, "spread": 1.0, "coefficient": 1.0,
         "reason_phrase": "late"},
        {"feature": "is_weekend", "position": 3, "center": 0.0, "spread": 1.0, "coefficient": -1.0,
         "reason_phrase": "weekend"},
    ])
    df = spark.createDataFrame([(2.0, 2, 1), (-1.0, -1, 0), (None, 5, 0)],
                               "amount double, hour_of_day int, is_weekend int")
    got = [r[0] for r in df.select(reason_codes(model)).collect()]
    # Equal contributions put the later feature first; nothing positive gives the fallback.
    assert got == ["late; big", "No strong risk signal", "late"]
    tops = df.select(F.size(top_positive(model))).collect()
    assert [r[0] for r in tops] == [2, 0, 1]


def test_minutes_since_previous_and_velocity_boundaries(spark):
    t0 = dt.datetime(2024, 3, 1, 23, 30, 0)
    rows = [
        ("T1", "U1", t0, 10.0, 0),
        ("T2", "U1", t0 + dt.timedelta(minutes=60), 10.0, 0),      # exactly 60 min after T1
        ("T3", "U1", t0 + dt.timedelta(minutes=60), 10.0, 0),      # same instant as T2
        ("T4", "U1", t0 - dt.timedelta(days=3), 10.0, 0),          # late arrival, earliest
        ("T2", "U1", t0 + dt.timedelta(minutes=60), 10.0, 0),      # delivered twice
        ("T5", "U2", t0, 10.0, 1),
    ]
    df = payments_frame(spark, rows)
    mins = {r[0]: r[2] for r in enrich.minutes_since_previous(df, bucket_micros=3_600_000_000).collect()}
    assert mins == {"T4": None, "T1": 3 * 24 * 60.0, "T2": 60.0, "T3": 0.0, "T5": None}
    vel = {r[0]: r[1] for r in enrich.transaction_velocity(df).collect()}
    assert vel == {"T4": 0, "T1": 0, "T2": 1, "T3": 1, "T5": 0}


def test_catch_rate_counts_ties_at_cutoff(spark):
    ps = [0.1] * 5 + [0.9] * 5
    labels = [0, 0, 0, 0, 1, 1, 0, 1, 0, 1]
    df = spark.createDataFrame(list(zip(ps, labels)), "p double, is_fraud int")
    report = {r["top_pct"]: r for r in evaluation.catch_rate_report(
        evaluation.probability_histogram(df), [1, 20]).collect()}
    assert report[20]["flagged"] == 5 and report[20]["frauds_caught"] == 3
    assert report[20]["catch_rate_pct"] == 75.0


def test_classification_metrics_empty_denominators(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "p double, is_fraud int")
    r = evaluation.classification_metrics(df, 0.5).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (0, 0, 0, 2)
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
    auc = evaluation.roc_auc(evaluation.probability_histogram(df)).first()
    assert auc["roc_auc"] is None


@pytest.mark.parametrize("parts", [1, 5])
def test_pr_curve_is_partitioning_independent(spark, parts):
    rng = random.Random(1)
    rows = [(round(rng.random(), 3), int(rng.random() < 0.2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "p double, is_fraud int").repartition(parts)
    curve = {r["threshold"]: (r["flagged"], r["tp"]) for r in
             evaluation.pr_curve(evaluation.probability_histogram(df), buckets=parts).collect()}
    for t, (flagged, tp) in curve.items():
        assert flagged == sum(1 for p, _ in rows if p >= t)
        assert tp == sum(y for p, y in rows if p >= t)


def test_sender_velocity_profile_counts_gaps_across_bucket_edges(spark):
    t0 = dt.datetime(2024, 3, 1, 23, 30, 0)
    rows = [
        ("T1", "U1", t0, 10.0, 0),
        ("T2", "U1", t0 + dt.timedelta(minutes=60), 10.0, 1),      # next day, exactly 60 min later
        ("T2", "U1", t0 + dt.timedelta(minutes=60), 10.0, 1),      # delivered twice
        ("T3", "U1", t0 + dt.timedelta(minutes=60), 10.0, 0),      # same instant as T2
        ("T4", "U1", t0 + dt.timedelta(minutes=181), 10.0, 1),     # 121 min gap: not quick
        ("T5", "U2", t0, 10.0, 1),                                 # single payment, no gap
        ("T6", None, t0, 10.0, 1),                                 # no sender: left out
    ]
    df = payments_frame(spark, rows)
    got = {r["user_id"]: r.asDict() for r in enrich.sender_velocity_profile(df).collect()}
    assert set(got) == {"U1", "U2"}
    u1 = got["U1"]
    assert (u1["txns"], u1["repeat_txns"], u1["quick_repeats"]) == (4, 3, 2)
    assert u1["quick_repeat_share"] == pytest.approx(2 / 3)
    assert u1["avg_gap_minutes"] == pytest.approx((60 + 0 + 121) / 3)
    assert u1["min_gap_minutes"] == 0.0
    assert (u1["frauds"], u1["quick_repeat_frauds"]) == (2, 1)
    u2 = got["U2"]
    assert (u2["txns"], u2["repeat_txns"], u2["quick_repeats"], u2["frauds"]) == (1, 0, 0, 1)
    assert u2["quick_repeat_share"] is None and u2["avg_gap_minutes"] is None


def test_threshold_cost_curve_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "p double, is_fraud int")
    curve = evaluation.threshold_cost_curve(evaluation.probability_histogram(df)).collect()
    n, frauds = len(rows), sum(y for _, y in rows)
    assert len(curve) == len({p for p, _ in rows})
    for r in curve:
        flagged = sum(1 for p, _ in rows if p >= r["threshold"])
        caught = sum(y for p, y in rows if p >= r["threshold"])
        expected = 50000 * (frauds / n) * (caught / frauds) * 8000 - 50000 * (flagged / n) * 25
        assert (r["flagged"], r["frauds_caught"]) == (flagged, caught)
        assert r["net_savings"] == pytest.approx(expected)
    best = evaluation.cost_optimal_threshold(
        evaluation.threshold_cost_curve(evaluation.probability_histogram(df))).first()
    assert best["net_savings"] == pytest.approx(max(r["net_savings"] for r in curve))


def test_merchant_daily_baseline_window_edges(spark):
    from paysentry.plans import reports

    day = dt.datetime(2024, 5, 20, 12, 0, 0)
    rows = [("A1", "U1", day - dt.timedelta(days=8), 10.0, 1),    # outside the 7-day baseline
            ("A2", "U1", day - dt.timedelta(days=7), 10.0, 0),    # first baseline day
            ("A3", "U1", day - dt.timedelta(days=1), 10.0, 0)]    # last baseline day
    rows += [(f"B{i}", "U2", day, 10.0, 1 if i < 3 else 0) for i in range(4)]
    merchants = spark.createDataFrame([("MRC000000001",)], "merchant_id string")
    got = {r["date"]: r for r in
           reports.merchant_daily_fraud_counts(payments_frame(spark, rows), merchants).collect()}
    today = got[day.date()]
    assert (today["txns"], today["frauds"]) == (4, 3)
    assert (today["baseline_txns"], today["baseline_frauds"]) == (2, 0)
    assert today["alert"] is True
    first = got[(day - dt.timedelta(days=8)).date()]
    assert (first["baseline_txns"], first["alert"]) == (0, False)


def test_bounded_result_releases_cache_and_refuses_large_results(spark):
    from paysentry.operators.results import bounded_result

    base = spark.range(10).persist()
    base.count()
    out = bounded_result(base.selectExpr("id * 2 AS v"), base, max_rows=10)
    assert sorted(r["v"] for r in out.collect()) == list(range(0, 20, 2))
    assert not base.is_cached
    big = spark.range(11).persist()
    with pytest.raises(ValueError):
        bounded_result(big, big, max_rows=10)
    assert not big.is_cached
