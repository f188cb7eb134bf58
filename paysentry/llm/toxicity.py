"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A sentence gets a logistic score from the words and word beginnings in it. A document is toxic if
any of its sentences is: its score is the noisy-or of theirs. The weights are fitted through that
rule, so no sentence needs a label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from paysentry.llm.text import LETTER, Texts, byte_table, text_chunks, with_text_columns
from paysentry.sources.tables import table_path

#: A word's features are itself and its beginnings of these many bytes.
PREFIX_BYTES = (6, 7, 8, 9)
FEATURE_BITS = 20
SENTENCE_END = byte_table(lambda b: chr(b) in ".!?\n")
SCORE_FIELDS = [
    StructField("toxicity", DoubleType()),
    StructField("toxic_sentences", ArrayType(StructType([
        StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())]))),
]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the hashed features (of fixed length) and the logit of a sentence that has none of them."""

    weights: np.ndarray
    bias: float


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each feature of each word: its number and the word's first byte."""
    starts, ends = texts.spans(LETTER)
    ids, at = [texts.hashes(starts, ends, lower=True)], [starts]
    for size in PREFIX_BYTES:
        longer = ends - starts > size
        ids.append(texts.hashes(starts[longer], starts[longer] + size, lower=True) + np.uint64(size))
        at.append(starts[longer])
    return (np.concatenate(ids) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(at)


def _sentences(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the sentences, and the number of sentences before each text."""
    starts, ends = texts.spans(~SENTENCE_END)
    return starts, ends, texts.bounds(starts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
                 sample_per_label: int = 5000, steps: int = 200) -> ToxicityModel:
    """Fit the weights on the texts of at most ``sample_per_label`` rows of ``labels`` for each label, 0 and 1.

    The sample is the rows with the smallest hash of ``key``, so it is the same on each run. Other
    labels don't count. Without documents of both labels, every document scores 0.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
    total = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    weights = np.zeros(1 << FEATURE_BITS)
    inside = {value: np.zeros(1 << FEATURE_BITS, np.int32) for value in (0, 1)}  # documents that have a feature
    pairs: list[tuple[np.ndarray, np.ndarray]] = []  # feature and sentence
    document, labelled, share = [], [], []
    sentences = 0
    for value in (0, 1):
        picked = known.where(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(sample_per_label)
        rows = docs.join(F.broadcast(picked), key).select(F.col(text).alias("text")).toArrow()
        for chunk in text_chunks(rows.to_batches(), "text"):
            texts = Texts(chunk.column("text"))
            starts, _, bounds = _sentences(texts)
            ids, at = _features(texts)
            own = np.searchsorted(starts, at, "right") - 1
            pair = np.unique((own << FEATURE_BITS) | ids)  # a feature counts once in a sentence
            ids, own = pair & ((1 << FEATURE_BITS) - 1), pair >> FEATURE_BITS
            text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
            once = np.unique((text_of[own] << FEATURE_BITS) | ids) & ((1 << FEATURE_BITS) - 1)
            inside[value] += np.bincount(once, minlength=1 << FEATURE_BITS).astype(np.int32)
            pairs.append((ids.astype(np.int32), (own + sentences).astype(np.int32)))
            document.append(text_of + len(labelled))
            sentences += len(starts)
            labelled += [value] * len(texts)
        share += [total.get(value, 0) / max(rows.num_rows, 1)] * rows.num_rows
    labelled, share = np.array(labelled), np.array(share)
    if len(set(labelled.tolist())) < 2:
        return ToxicityModel(weights, -50.0)
    document, share = np.concatenate(document), share / share.mean()

    # Only features that documents of label 1 have clearly more often can point to a sentence.
    lift = np.log((inside[1] + 0.5) / (labelled.sum() + 1)) - np.log((inside[0] + 0.5) / ((labelled == 0).sum() + 1))
    useful = (inside[1] >= 3) & (lift > 1)
    chosen = np.flatnonzero(useful)
    feature, sentence = (np.concatenate([x[k][useful[x[0]]] for x in pairs]) for k in (0, 1))
    feature = np.searchsorted(chosen, feature)

    w, bias = lift[chosen] * 0.5, -7.0
    moment, spread = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(sentence, w[feature], sentences) + bias, -30, 30)))
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(labelled)))
        pull = share * np.where(labelled == 1, clean / np.maximum(1 - clean, 1e-6), -1.0)
        slope = p * pull[document]
        gradient = np.append(np.bincount(feature, slope[sentence], len(w)) - 0.05 * w, slope.sum())
        moment += 0.1 * (gradient - moment)
        spread += 0.01 * (gradient**2 - spread)
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, bias = w + move[:-1], bias + move[-1]
    weights[chosen] = w
    return ToxicityModel(weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None,
                   sentence_limit: float = 0.5) -> DataFrame:
    """Append ``toxicity`` (0 to 1) and ``toxic_sentences``: start, end (in characters) and score of each offending one.

    A null or empty text has no sentence and scores 0. ``keep`` names the columns to return (all by default).
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    def compute(column: pa.Array) -> list[pa.Array]:
        weights, bias = shared.value
        texts = Texts(column)
        starts, ends, bounds = _sentences(texts)
        ids, at = _features(texts)
        own = np.searchsorted(starts, at, "right") - 1
        weight = weights[ids]
        hit = np.flatnonzero(weight)
        pair = np.unique((own[hit] << FEATURE_BITS) | ids[hit])
        logit = np.bincount(pair >> FEATURE_BITS, weights[pair & ((1 << FEATURE_BITS) - 1)], len(starts)) + bias
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        clean = np.concatenate(([0], np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-12)))))
        score = -np.expm1(clean[bounds[1:]] - clean[bounds[:-1]])
        bad, place = np.flatnonzero(p >= sentence_limit), texts.code_points()
        first = place[texts.offsets[np.searchsorted(bounds, bad, "right") - 1]]
        spans = pa.StructArray.from_arrays([place[starts[bad]] - first, place[ends[bad]] - first, p[bad]],
                                           ["start", "end", "score"])
        return [pa.array(np.clip(score, 0, 1)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(bad, bounds), pa.int32()), spans)]

    return with_text_columns(docs, SCORE_FIELDS, compute, text, keep)


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, from a model that has not seen the labels of a third of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_sentences")
