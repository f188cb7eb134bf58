"""Repaired chats against a search of all edits. The turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from paysentry.llm import conversations
from paysentry.llm.conversations import cheapest_edits, repair_edits, repair_reports

INSERTS = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]


def every_repair(turns):
    """(cost, edits) of each way to repair turns given as (initial, fault), with at most two inserts in a place."""
    actions = []
    for initial, fault in turns:
        cut = fault == "truncated"
        options = [("D", 3, "")]
        if fault in (None, "truncated"):
            options += [("K", cut, initial), ("R", 2 + cut, "u"), ("R", 2 + cut, "a")]
        actions.append(options)
    for way in itertools.product(*actions):
        for gaps in itertools.product(INSERTS, repeat=len(turns) + 1):
            roles, word, cost = "".join(gaps[0]), "I" * len(gaps[0]), 2 * len(gaps[0])
            for (letter, price, role), gap in zip(way, gaps[1:]):
                roles += role + "".join(gap)
                word += letter + "I" * len(gap)
                cost += price + 2 * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, word


def test_edits_equal_an_exhaustive_search():
    draw = random.Random(7)
    kinds = [(r, f) for r in "suax" for f in (None, None, "blank", "duplicate", "truncated")]
    for n in (0, 1, 2, 3):
        for _ in range(25 if n else 1):
            turns = [draw.choice(kinds) for _ in range(n)]
            assert cheapest_edits(turns) == min(every_repair(turns)), turns


def test_long_chats_are_joined_from_parts(monkeypatch):
    draw = random.Random(8)
    chats = [[(draw.choice("suax"), draw.choice([None, None, "blank", "truncated"])) for _ in range(40)] for _ in range(30)]
    whole = [cheapest_edits(c) for c in chats]
    monkeypatch.setattr(conversations, "PART", 3)
    assert [cheapest_edits(c) for c in chats] == whole


ROWS = [  # conv_id, turn, role, text
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
    (2, 0, "system", "Be kind."), (2, 3, "assistant", "Sure."),
    (3, 1, "user", "One."), (3, 1, "user", "One."), (3, 2, "user", "cut of"), (3, None, "user", " \n"),
    (4, 5, "assistant", None), (5, None, None, "Who?"), (None, 0, "user", "No id."), (None, 1, "assistant", "None.  \n"),
]


@pytest.fixture(scope="module")
def reports(spark):
    turns = spark.createDataFrame([(*r, "clash") for r in ROWS], "conv_id long, turn long, role string, text string, fault string")
    chats = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, 6, None)], "conv_id long")
    return {r["conv_id"]: r for r in repair_reports(repair_edits(turns.repartition(3)), chats).collect()}


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports(reports):
    found = {k: tuple(r)[1:] for k, r in reports.items()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.", "assistant:Hi!")),
        2: (2, 0, 0, 0, 1, 2, "KIK", sha("system:Be kind.", "user:", "assistant:Sure.")),
        3: (0, 1, 1, 1, 3, 9, "DKDR", sha("user:One.", "assistant:cut of")),
        4: (0, 1, 0, 0, 0, 3, "D", sha()),
        5: (0, 0, 0, 0, 0, 3, "D", sha()),
        6: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No id.", "assistant:None.  \n")),
    }


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_reports(repair_edits(none), none).count() == 0


def test_stored_conversations_equal_a_plain_version(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet")
    chats = {}
    for r in turns.collect():
        chats.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    found = {r["conv_id"]: r for r in repair_reports(repair_edits(turns)).collect()}
    assert set(found) == set(chats)
    for conv, rows in chats.items():
        rows.sort()
        seen, faults = set(), []
        for _, role, text in rows:
            end = text.rstrip(" \t\n\x0b\f\r")
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, word = cheapest_edits([(role[:1], f) for (_, role, _), f in zip(rows, faults)])
        lines, left = [], list(rows)
        for letter in word:
            role, text = (None, "") if letter == "I" else left.pop(0)[1:]
            if letter != "D":
                last = lines[-1].split(":")[0] if lines else ""
                lines.append(f"{role if letter == 'K' else 'assistant' if last == 'user' else 'user'}:{text}")
        r = found[conv]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, word, sha(*lines))
        assert (r["blank"], r["duplicate"], r["truncated"]) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
