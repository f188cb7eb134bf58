"""Exact token counts of whole texts without shuffling their words.

Two tiers answer for a piece of text: a broadcast table with the token counts of the pieces that
are most frequent in the corpus, and each worker's own cache, which asks the tokenizer only once
for a piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from paysentry.llm.text import Texts, text_chunks, with_text_columns
from paysentry.llm.tokens import PieceTable, load_tokenizer, spaced_words, worker_tokenizer
from paysentry.sources.tables import table_path

COUNT_FIELDS = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]


def frequent_pieces(docs: DataFrame, text: str = "text", size: int = 65_536, per_task: int = 8_192, longest: int = 64) -> list[str]:
    """At most ``size`` of the corpus's most frequent pieces, of those with up to ``longest`` bytes.

    Each task reads all its texts and reports its ``per_task`` most frequent pieces that occur twice or more. These
    short lists are added up in a tree of tasks. The result only decides which pieces are looked up fast, never a count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, names = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)
        for chunk in text_chunks(batches, text):
            texts = Texts(chunk.column(text))
            starts, ends = spaced_words(texts)
            short = ends - starts <= longest
            starts, ends = starts[short], ends[short]
            new, first, number = np.unique(texts.hashes(starts, ends), return_index=True, return_counts=True)
            top = np.argsort(-number, kind="stable")[:4 * per_task]
            raw = texts.data.tobytes()
            names = np.concatenate([names, np.array([raw[starts[i]:ends[i]] for i in first[top]], object)])
            keys, first, back = np.unique(np.concatenate([keys, new[top]]), return_index=True, return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, number[top]]), len(keys)).astype(np.int64)
            top = np.argsort(-counts, kind="stable")[:4 * per_task]
            keys, counts, names = keys[top], counts[top], names[first[top]]
        names = names[:per_task][counts[:per_task] > 1]
        yield pa.RecordBatch.from_pydict({"pieces": pa.array([[x.decode() for x in names]], pa.list_(pa.string())),
                                          "counts": pa.array([counts[:len(names)]], pa.list_(pa.int64()))})

    def add(total: dict[str, int], more: dict[str, int]) -> dict[str, int]:
        for piece, count in more.items():
            total[piece] = total.get(piece, 0) + count
        return dict(sorted(total.items(), key=lambda x: (-x[1], x[0]))[:size]) if len(total) > 2 * size else total

    found = docs.select(text).mapInArrow(run, "pieces array<string>, counts array<long>")
    total = found.rdd.map(lambda r: dict(zip(r["pieces"], r["counts"]))).treeAggregate({}, add, add)
    return sorted(total, key=lambda piece: (-total[piece], piece))[:size]


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens`` of a byte-level tokenizer's ``.json`` file.

    Tokens are those that the library gives without added ones: special strings inside a text are
    recognised as it does by default. A null text counts as empty and has none.
    """
    pieces = frequent_pieces(docs, text)
    column = Texts(pa.array(pieces, pa.string()))
    keys = column.hashes(column.offsets[:-1], column.offsets[1:])
    sizes = np.array([len(x) for x in load_tokenizer(tokenizer_path).encode_batch_fast(pieces, add_special_tokens=False)], np.int64)
    order = np.argsort(keys)
    shared = SparkSession.getActiveSession().sparkContext.broadcast((keys[order], sizes[order]))

    def compute(column: pa.Array) -> list[pa.Array]:
        frequent, tokenizer = PieceTable(*shared.value), worker_tokenizer(tokenizer_path, spaced_words)
        texts = Texts(column)
        starts, ends = spaced_words(texts)
        keys = texts.hashes(starts, ends)
        at, known = frequent.find(keys)
        size = frequent.values[0][at] if len(frequent.keys) else np.zeros(len(keys), np.int64)
        rest = np.flatnonzero(~known)
        size[rest] = tokenizer.lookup(texts, keys[rest], starts[rest], ends[rest], False)[0]
        total = np.concatenate(([0], np.cumsum(size)))[texts.bounds(starts)]
        return [pa.array(np.diff(texts.offsets)), pa.array(np.diff(total))]

    return with_text_columns(docs, COUNT_FIELDS, compute, text, keep)


def document_token_counts_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                              limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return count_tokens(docs, path, keep=["doc_id"]).withColumn("over_limit", F.col("n_tokens") > limit)
