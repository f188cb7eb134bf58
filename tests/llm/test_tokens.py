"""Token counts and packed sequences against the tokenizer library itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paysentry.llm.packing import pack_documents
from paysentry.llm.text import Texts
from paysentry.llm import tokens
from paysentry.llm.token_counts import count_tokens, frequent_pieces

TEXTS = [None, "", " ", "  two  spaces \n\n\tand tabs\r\n", "ends with space ", "non breaking   wide 　space  x", "a<|endoftext|>b <|endoftext|>",
         "don't we'll I'M", "漢字 かな é é 🎉🎉", "\x00\x1f \x85 x  y", "x" * 5000, "word " * 9000, "1234567890 !!??... --", "​ zero ﻿"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark, sf001):
    stored = [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(200).collect()]
    texts = TEXTS + TEXTS[3:6] + stored
    return texts, spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")


def test_counts(docs):
    texts, frame = docs
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for r in count_tokens(frame, path("byte_bpe_50k.json")).collect():
        text = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False))), repr(text[:80])


def test_packed_ids_round_trip(docs):
    texts, frame = docs
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    pieces = pack_documents(frame.repartition(5), path("word_bpe_49k.json"), length=512, open_windows=8).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"]
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in parts]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2], repr((text or "")[:80])
        assert [p["start"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts[:-1])]).tolist()
        assert {p["doc_tokens"] for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == np.cumsum([0, *(p["length"] for p in parts[:-1])]).tolist()
        assert sum(p["length"] for p in parts) <= 512
    total = sum(p["length"] for p in pieces)
    assert total >= 0.9 * 512 * (len(by_sequence) - 1)


def test_empty_tables(docs):
    none = docs[1].limit(0)
    assert count_tokens(none, path("byte_bpe_50k.json")).count() == 0
    assert pack_documents(none, path("word_bpe_49k.json")).count() == 0


def test_hashes_depend_on_the_bytes_only():
    texts = Texts(pa.array(["ab", "xab", "AB", ""]))
    starts, ends = np.array([0, 3, 5]), np.array([2, 5, 7])
    a, b, c = texts.hashes(starts, ends)
    assert a == b != c
    assert len(set(texts.hashes(starts, ends, lower=True).tolist())) == 1


def test_frequent_pieces_are_short_and_in_order(spark):
    texts = ["a b b " + "x" * 5000] * 3 + ["c once " + "y" * 5000, " b b", None, ""]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    found = frequent_pieces(frame)
    assert found[0] == " b" and all(len(p) <= 64 for p in found) and " once" not in found
    assert frequent_pieces(frame, size=1) == [" b"]


def test_remembered_ids_are_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_IDS", 1000)
    own = tokens.Tokenizer(path("word_bpe_49k.json"), tokens.words)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for i in range(20):
        text = f"{i}" + "漢字かな" * 100 + f" word{i} again"
        ids, _ = own.ids(Texts(pa.array([text])))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.used <= 1000 + len(ids)
