"""Receiver histories and followed money against plain loops over small payment logs made up for the test."""

import datetime as dt
import random

import pytest

from paysentry.operators.history import receiver_history
from paysentry.plans.networks import follow_stolen_money

SCHEMA = ("transaction_id string, user_id string, receiver_id string, receiver_type string, amount double, "
          "timestamp timestamp_ntz, status string, is_fraud int")
START = dt.datetime(2024, 3, 1)


def log(seed: int, step: dt.timedelta, size: int = 400) -> list[tuple]:
    """Payments among few accounts; times are multiples of ``step``, so many are equal or a whole week apart."""
    draw = random.Random(seed)
    rows = [(f"T{draw.randrange(10**6)}-{i}", f"u{min(draw.randrange(12), draw.randrange(12))}", f"u{draw.randrange(12)}", draw.choice(["User", "User", "Merchant"]),
             float(i), START + step * draw.randrange(80), draw.choice(["Success"] * 5 + ["Failed"]), int(draw.random() < 0.05)) for i in range(size)]
    return rows + rows[:40]


def followed(rows: list[tuple]) -> dict:
    rows = [r for r in set(rows) if r[6] == "Success"]
    found = {r[0]: (0, None) for r in rows if r[7] and r[3] == "User"}
    last = [r for r in rows if r[0] in found]
    while last:
        new = {}
        for r in rows:
            sources = [s[0] for s in last if s[3] == "User" and s[2] == r[1] and dt.timedelta(0) < r[5] - s[5] <= dt.timedelta(hours=168)]
            if r[0] not in found and sources:
                new[r[0]] = (found[last[0][0]][0] + 1, min(sources))
        found.update(new)
        last = [r for r in rows if r[0] in new]
    return found


@pytest.mark.parametrize("seed, step", [
    (1, dt.timedelta(hours=24)), (2, dt.timedelta(hours=42)), (3, dt.timedelta(minutes=20)), (4, dt.timedelta(hours=56, microseconds=1))])
def test_followed_money(spark, seed, step):
    rows = log(seed, step)
    got = follow_stolen_money(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = followed(rows)
    assert len(got) == len(expected) and max(s for s, _ in expected.values()) > 1
    assert {r["transaction_id"]: (r["step"], r["source_id"]) for r in got} == expected
    assert {tuple(r)[:6] for r in got} == {r[:6] for r in rows if r[0] in expected}


@pytest.mark.parametrize("step", [dt.timedelta(seconds=7), dt.timedelta(hours=5)])
def test_receiver_history(spark, step):
    rows = log(5, step)
    expected = set()
    for r in set(rows):
        earlier = [e for e in set(rows) if e[2:4] == r[2:4] and e[5] < r[5]]
        expected.add((r[0], len(earlier), sum(e[7] for e in earlier), len({e[1] for e in earlier}), sum(e[1] == r[1] for e in earlier)))
    got = receiver_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_payments(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert receiver_history(none).count() == follow_stolen_money(none).count() == 0
