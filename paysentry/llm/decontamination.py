"""Benchmark passages in training documents, found through a positional index of the documents' words.

The index holds, for each word of a shard of documents, the places where it stands. A passage is
looked up from its rarest word in the shard: that word's places, less its offset in the passage,
are the candidate beginnings, and the lists of the other words thin them out, the rarer ones first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from paysentry.llm.text import LETTER_OR_DIGIT, Texts, text_chunks
from paysentry.session import checkpoint_root
from paysentry.sources.tables import table_path

#: Windows of benchmark passages that are searched in one pass over the index, which bounds what is broadcast.
PASS_WINDOWS = 500_000
#: Candidate beginnings that a task holds at a time.
_CANDIDATES = 2_000_000
_PLACE_BITS = 32


class Windows(NamedTuple):
    """Passages of equal length: a row of word hashes for each, and the item it belongs to."""

    words: np.ndarray
    item: np.ndarray


def index_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A positional index with one row for each shard of some megabytes of text.

    ``keys`` and ``n_words`` list the shard's documents. Word places count through the whole shard:
    ``terms`` are the sorted word hashes, and the places of term i are ``places[starts[i]:starts[i+1]]``.
    A null text has no words. The result is stored, so that many searches can read it.
    """
    checkpoint_root(docs.sparkSession)
    schema = StructType([StructField("shard", LongType()), StructField("keys", ArrayType(docs.schema[key].dataType)),
                         StructField("n_words", ArrayType(LongType())),
                         *(StructField(n, BinaryType()) for n in ("terms", "starts", "places"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, chunk in enumerate(text_chunks(batches, text)):
            texts = Texts(chunk.column(text))
            starts, ends = texts.spans(LETTER_OR_DIGIT)
            hashes = texts.hashes(starts, ends, lower=True)
            places = np.argsort(hashes, kind="stable").astype(np.uint32)
            terms, first = np.unique(hashes[places], return_index=True)
            yield pa.RecordBatch.from_pydict({
                "shard": [task + number], "keys": pa.array([chunk.column(key).to_pylist()], pa.list_(chunk.column(key).type)),
                "n_words": [np.diff(texts.bounds(starts))], "terms": [terms.tobytes()],
                "starts": [np.append(first, len(places)).astype(np.uint32).tobytes()], "places": [places.tobytes()]})

    return docs.select(key, text).mapInArrow(run, schema).checkpoint()


def passage_windows(items: DataFrame, size: int = 10, key: str = "item_id", text: str = "text",
                    most: int = PASS_WINDOWS) -> Iterator[tuple[list[Windows], list]]:
    """The items' windows of ``size`` words, about ``most`` at a time, with the ids that their numbers stand for.

    An item with fewer words, but not none, is one window.
    """
    groups: dict[int, list[tuple[np.ndarray, int]]] = {}
    ids: list = []
    held = 0

    def done() -> tuple[list[Windows], list]:
        return [Windows(np.concatenate([w for w, _ in rows]), np.repeat([i for _, i in rows], [len(w) for w, _ in rows]))
                for rows in groups.values()], ids

    for row in items.where(F.col(text).isNotNull()).select(key, text).toLocalIterator():
        texts = Texts(pa.array([row[text]], pa.string()))
        words = texts.hashes(*texts.spans(LETTER_OR_DIGIT), lower=True)
        if len(words):
            windows = np.lib.stride_tricks.sliding_window_view(words, min(size, len(words)))
            groups.setdefault(windows.shape[1], []).append((windows, len(ids)))
            ids.append(row[key])
            held += len(windows)
        if held >= most:
            yield done()
            groups, ids, held = {}, [], 0
    if held:
        yield done()


def _find(windows: Windows, bounds: np.ndarray, terms: np.ndarray, starts: np.ndarray, places: np.ndarray,
          postings: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the windows that occur in a shard, and the places where they begin."""
    size = windows.words.shape[1]
    term = np.minimum(np.searchsorted(terms, windows.words), len(terms) - 1)
    alive = np.flatnonzero((terms[term] == windows.words).all(axis=1))
    term = term[alive].astype(np.int64)
    count = starts[term + 1] - starts[term]
    rarest = np.argsort(count, axis=1, kind="stable")
    row = np.arange(len(alive))
    least = count[row, rarest[:, 0]] if len(alive) else np.zeros(0, np.int64)
    group = np.cumsum(least) // _CANDIDATES
    for part in np.split(row, np.flatnonzero(np.diff(group)) + 1):
        number = least[part]
        of = np.repeat(part, number)  # the window of each candidate
        lead = rarest[of, 0]
        nth = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
        at = places[starts[term[of, lead]] + nth].astype(np.int64) - lead
        inside = at >= 0
        of, at = of[inside], at[inside]
        text = np.searchsorted(bounds, at, "right")
        inside = at + size <= bounds[np.minimum(text, len(bounds) - 1)]
        of, at = of[inside], at[inside]
        for k in range(1, size):
            offset = rarest[of, k]
            base = term[of, offset] << _PLACE_BITS
            place = at + offset
            found = np.searchsorted(postings, base | np.maximum(place - slop, 0))
            found = np.minimum(found, len(postings) - 1)
            hit = (postings[found] >= (base | np.maximum(place - slop, 0))) & (postings[found] <= (base | (place + slop)))
            of, at = of[hit], at[hit]
        yield alive[of], at


def find_passages(index: DataFrame, items: DataFrame, size: int = 10, slop: int = 0, key: str = "item_id",
                  text: str = "text") -> DataFrame:
    """Where windows of ``size`` words of the items occur: shard, doc (its number there), ``key``, first and last word.

    With ``slop``, a word may stand up to so many places from its place in the phrase (proximity).
    Occurrences of an item that overlap or touch are given as one. Items without words never occur.
    """
    spark = index.sparkSession
    schema = StructType([StructField("shard", LongType()), StructField("doc", LongType()),
                         StructField(key, items.schema[key].dataType), StructField("first", LongType()),
                         StructField("last", LongType())])

    def search(shared) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups, ids = shared.value
            for batch in batches:
                for shard in batch.to_pylist():
                    terms = np.frombuffer(shard["terms"], np.uint64)
                    if not len(terms):
                        continue
                    starts = np.frombuffer(shard["starts"], np.uint32).astype(np.int64)
                    places = np.frombuffer(shard["places"], np.uint32)
                    postings = np.repeat(np.arange(len(terms)) << _PLACE_BITS, np.diff(starts)) | places
                    bounds = np.concatenate(([0], np.cumsum(shard["n_words"])))
                    for windows in groups:
                        hits = list(_find(windows, bounds, terms, starts, places, postings, slop))
                        if not sum(len(at) for _, at in hits):
                            continue
                        item = windows.item[np.concatenate([w for w, _ in hits])]
                        at = np.concatenate([a for _, a in hits])
                        doc = np.searchsorted(bounds, at, "right") - 1
                        order = np.lexsort((at, doc, item))
                        item, doc, at = item[order], doc[order], at[order]
                        length = windows.words.shape[1]
                        new = np.ones(len(at), bool)
                        new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + length)
                        begin = np.flatnonzero(new)
                        end = np.append(begin[1:], len(at)) - 1
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(begin), shard["shard"])), pa.array(doc[begin]),
                            pa.array([ids[i] for i in item[begin]], to_type), pa.array(at[begin] - bounds[doc[begin]]),
                            pa.array(at[end] + length - 1 - bounds[doc[begin]])], schema.names)

        return index.drop("keys").mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    to_type = to_arrow_type(items.schema[key].dataType)
    found = spark.createDataFrame([], schema)
    for block in passage_windows(items, size, key, text):
        found = found.unionByName(search(spark.sparkContext.broadcast(block)))
    return found


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, slop: int = 0, key: str = "doc_id",
                  item_key: str = "item_id", text: str = "text") -> DataFrame:
    """For each document: key, n_words, n_hit (words inside an occurrence) and items (sorted ids as strings).

    Repeated rows and keys each keep a row of their own. A null or empty text has no words and no hits.
    """
    index = index_words(docs, key, text)
    listed = index.select("shard", F.posexplode(F.arrays_zip(F.col("keys").alias("key"), F.col("n_words").alias("n"))).alias("doc", "x"))
    cover = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first", "last"))), F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("end")),
        lambda s, x: F.struct((s["hit"] + F.greatest(x["last"] - F.greatest(x["first"] - 1, s["end"]), F.lit(0))).alias("hit"),
                              F.greatest(s["end"], x["last"]).alias("end")))["hit"]
    hits = (find_passages(index, items, size, slop, item_key, text).groupBy("shard", "doc")
            .agg(cover.alias("n_hit"), F.array_sort(F.collect_set(F.col(item_key).cast("string"))).alias("items")))
    return listed.join(hits, ["shard", "doc"], "left").select(
        F.col("x.key").alias(key), F.col("x.n").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of benchmark items, and in which items'."""
    found = contamination(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
