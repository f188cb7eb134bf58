"""Personal data against the plain patterns; all numbers and addresses here are made up for the test."""

import hashlib
import re

import pytest

from paysentry.llm.personal_data import KINDS, fit_spans, personal_spans, redact_personal_data, with_spans

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]"]
CARDS = "4111111111111111 5500005555555559"
DOCS = [None, "", "é mail jo.do@mail.example.com, a@b.c+x@d.e @x.y a@@b.c a@b a@b.c.d@e.f", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.0004 1.2.3 9.9.9.9é",
        "ü 4111 1111 1111 1111, 4111-1111-1111-1112 12 4111111111111111", f"pay by card {CARDS} now", "+1 (017) 555-7713 10.0.0.7 and +49 30 1234567",
        'token = "4111111111111111aa"', "+12345678 +1234567890123456 +1-2", "7" * 3000 + "." + "x" * 3000 + "@", "call +1 (555) 555-0100\n10.1.2.3"]


def plain_spans(text):
    out = []
    for kind, pattern in zip(KINDS, PLAIN):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 13 <= len(digits) <= 19 and total % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(DOCS * 3)], "doc_id long, text string, found string")
    return with_spans(docs, keep=["doc_id"]).cache()


def test_pattern_matches_are_those_of_the_plain_patterns(found):
    for row in found.collect():
        got = [(KINDS[s["kind"]], s["start"], s["end"]) for s in row["found"] if s["base"]]
        assert got == plain_spans(DOCS[row["doc_id"] % len(DOCS)]), row["doc_id"]


def test_votes_add_spans_that_the_patterns_miss(found):
    rows = found.select("doc_id", personal_spans(fit_spans(found)).alias("spans")).where(f"doc_id < {len(DOCS)}").collect()
    texts = {r["doc_id"]: [DOCS[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]] for r in rows}
    assert texts[5] == CARDS.split()
    assert texts[6] == ["10.0.0.7", "+1 (017) 555-7713", "+49 30 1234567"]
    assert texts[7] == plain_texts(7)


#: Candidates that the patterns miss, because they run into their neighbours or are spelled out.
TRUE = ["4111111111111111", "5500005555555559", "4012888888881881", "jo (at) mail (dot) com", "+1 (017) 555-7713", "+49 30 1234567"]
FALSE = ["4111111111111112", "5500005555555551", "9999999999999999", "0000111122223333", "room (at) 3.50", "+12 34 56"]


def test_votes_tell_true_from_false_candidates(spark):
    texts = [f"pay by card {a} {b} now" for a in TRUE[:3] + FALSE[:4] for b in TRUE[:3] + FALSE[:4]]
    texts += [f"write to {m} today" for m in (TRUE[3], FALSE[4])] * 5 + [f"call {p} 10.0.0.7 or {FALSE[5]}" for p in TRUE[4:]] * 5
    texts += ["mail jo@example.com", "card 4111 1111 1111 1111", "phone +1 555 555 0100", "host 10.1.2.3"] * 50
    rows = with_spans(spark.createDataFrame([(t,) for t in texts], "text string"))
    wrong = missed = 0
    for r in rows.select("text", personal_spans(fit_spans(rows)).alias("spans"), "found").collect():
        spans = [r["text"][s["start"]:s["end"]] for s in r["spans"] if not s["base"]]
        wrong += sum(s not in TRUE for s in spans)
        base = [r["text"][s["start"]:s["end"]] for s in r["spans"] if s["base"]]
        missed += sum(t in r["text"] and t not in spans and not any(t in b for b in base) for t in TRUE)
    assert (wrong, missed) == (0, 0)


def test_added_cards_pass_their_check(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = with_spans(docs, keep=["doc_id", "text"])
    for r in rows.select("text", personal_spans(fit_spans(rows)).alias("spans")).collect():
        for s in r["spans"]:
            text = r["text"][s["start"]:s["end"]]
            assert s["base"] or KINDS[s["kind"]] != "card" or ("card", 0, len(text)) in plain_spans(text)


def plain_texts(i):
    return [DOCS[i][s:e] for _, s, e in plain_spans(DOCS[i])]


def test_redaction_keeps_all_else(spark):
    docs = spark.createDataFrame([(1, "é +1 (017) 555-7713 ok", "a"), (2, None, "b"), (3, "no data", None)], "id long, text string, lang string")
    assert [tuple(r) for r in redact_personal_data(docs).orderBy("id").collect()] == [(1, "é [phone] ok", "a"), (2, None, "b"), (3, "no data", None)]


def test_empty_table(spark):
    assert redact_personal_data(spark.createDataFrame([], "text string")).collect() == []


def test_digest(spark, sf001):
    from paysentry.llm.personal_data import document_personal_data_job

    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in document_personal_data_job(spark, sf001).collect():
        spans = plain_spans(texts[row["doc_id"]])
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        assert set(joined.split(",")) - {""} <= set(row["spans"].split(","))
