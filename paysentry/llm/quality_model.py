"""A quality score for documents, learned from labels: kernel ridge regression on text statistics.

Each text becomes a few statistics. Random Fourier features of them approximate a Gaussian kernel, so
ridge regression on the features acts like kernel regression while its normal equations have a fixed
size: each task sums its share of them, Spark adds the shares up, and only the total is solved. An
isotonic fit then turns raw scores into the share of good documents among those that score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from paysentry.llm.text import NOT_SPACE, Texts, byte_table, mix, with_text_columns
from paysentry.session import checkpoint_root
from paysentry.sources.tables import table_path

_CLASSES = [byte_table(test) for test in (
    lambda b: 65 <= b <= 90, lambda b: 48 <= b <= 57, lambda b: chr(b) in ".,;:?", lambda b: chr(b) in "#*$%&|<>", lambda b: chr(b) == "!",
    lambda b: chr(b) == "\n", lambda b: b >= 0x80, lambda b: chr(b) in "\"'()[]{}=/\\_@")]
#: Bytes, words, word length, distinct words, distinct word triples, distinct lines, and the share of each class of bytes.
STATISTICS = 6 + len(_CLASSES)
BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, the random features, their weights, and the isotonic curve."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.full(1, 0.5))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((statistics - self.mean) / self.spread, -5, 5)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights


def _distinct(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The number of distinct values of each owner."""
    _, first = np.unique(values ^ mix(owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[first], minlength=count)


def text_statistics(texts: Texts) -> np.ndarray:
    """A row of STATISTICS numbers for each text; all 0 for an empty one."""
    count, size = len(texts), np.diff(texts.offsets)
    starts, ends = texts.spans(NOT_SPACE)
    words, bounds = texts.hashes(starts, ends), texts.bounds(starts)
    number = np.diff(bounds)
    owner = np.repeat(np.arange(count), number)
    triple = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, int)
    triples = mix(mix(mix(words[triple]) + words[triple + 1]) + words[triple + 2])
    line_start, line_end = texts.spans(~_CLASSES[5])
    line_owner = np.repeat(np.arange(count), np.diff(texts.bounds(line_start)))
    share = lambda part, whole: part / np.maximum(whole, 1)
    columns = [np.log1p(size), np.log1p(number), share(np.bincount(owner, ends - starts, count), number),
               share(_distinct(words, owner, count), number), share(_distinct(triples, owner[triple], count), np.maximum(number - 2, 0)),
               share(_distinct(texts.hashes(line_start, line_end), line_owner, count), np.bincount(line_owner, minlength=count))]
    for members in _CLASSES:
        total = np.concatenate(([0], np.cumsum(members[texts.data], dtype=np.int64)))[texts.offsets]
        columns.append(np.sqrt(share(np.diff(total), size)))
    return np.stack(columns, axis=1)


def with_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``statistics``; null texts count as empty. ``keep`` names the columns to return (all by default)."""
    def compute(column: pa.Array) -> list[pa.Array]:
        rows = text_statistics(Texts(column))
        return [pa.ListArray.from_arrays(np.arange(0, rows.size + 1, STATISTICS, dtype=np.int32), rows.ravel())]

    return with_text_columns(docs, [StructField("statistics", ArrayType(DoubleType()))], compute, text, keep)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def isotonic_curve(score: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and values of the rising steps that fit the shares good / count best, in order of the score.

    A step's value is drawn a little towards one half, the more the fewer texts it has, so that no score is certain.
    Steps are joined until these values rise, too.
    """
    value = lambda step: (step[0] + 0.5) / (step[1] + 1)
    steps: list[list[float]] = []  # good, count, score times count
    for s, g, n in zip(score.tolist(), good.tolist(), count.tolist()):
        steps.append([g, n, s * n])
        while len(steps) > 1 and (steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1] or value(steps[-2]) >= value(steps[-1])):
            last = steps.pop()
            steps[-1] = [x + y for x, y in zip(steps[-1], last)]
    return np.array([s / n for _, n, s in steps]), np.array([value(step) for step in steps])


def fit_quality(described: DataFrame, label: str = "label", features: int = 256, width: float = 3.0, penalty: float = 1e-3,
                seed: int = 11) -> QualityModel:
    """Fit to all rows of ``described`` (columns statistics and ``label``) whose label is 0 or 1.

    Both labels weigh the same in the regression, whatever their numbers. With fewer than two
    labels, or without rows, every text scores 0.5. Repeated rows count as often as they occur.
    """
    spark = described.sparkSession
    checkpoint_root(spark)
    known = described.where(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("double").alias("y")).checkpoint()
    moments = known.select("y", F.posexplode("statistics").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread"), F.avg("y").alias("good")).orderBy("i").collect()
    random = np.random.default_rng(seed)
    model = QualityModel(np.array([r["mean"] for r in moments] or [0.0] * STATISTICS),
                         np.maximum([r["spread"] for r in moments] or [1.0] * STATISTICS, 1e-6),
                         random.normal(size=(STATISTICS, features)) / width, random.uniform(0, 2 * np.pi, features), np.zeros(features + 1))
    good = moments[0]["good"] if moments else 0.0
    if not 0 < good < 1:
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            rows, y = model.features(_matrix(batch.column("statistics"))), batch.column("y").to_numpy()
            weight = np.where(y == 1, 0.5 / good, 0.5 / (1 - good))
            total += (rows * weight[:, None]).T @ np.hstack([rows, y[:, None]])
        yield pa.RecordBatch.from_pydict({"i": np.arange(features + 1), "sums": list(total)})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": part["i"].iloc[:1], "sums": [np.sum(np.stack(part["sums"]), axis=0)]})

    schema = "i long, sums array<double>"
    rows = known.mapInArrow(equations, schema).groupBy("i").applyInPandas(add, schema).orderBy("i").collect()
    total = np.array([r["sums"] for r in rows])
    ridge = penalty * np.trace(total[:, :-1]) / (features + 1) * np.eye(features + 1)
    model = QualityModel(model.mean, model.spread, model.directions, model.phases, np.linalg.solve(total[:, :-1] + ridge, total[:, -1]))
    shared = spark.sparkContext.broadcast(model)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.clip((shared.value.raw(_matrix(batch.column("statistics"))) + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
            yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("y")], ["bin", "y"])

    table = (known.mapInArrow(bins, "bin long, y double").groupBy("bin").agg(F.sum("y").alias("good"), F.count("*").alias("n"))
             .orderBy("bin").toPandas())
    curve = isotonic_curve((table["bin"].to_numpy() + 0.5) / BINS * 2 - 0.5, table["good"].to_numpy(), table["n"].to_numpy())
    return QualityModel(model.mean, model.spread, model.directions, model.phases, model.weights, curve)


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``statistics`` by ``quality``: from 0 to 1, higher for texts like the good ones."""
    shared = described.sparkSession.sparkContext.broadcast(model)
    names = [c for c in described.columns if c not in ("statistics", "quality")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.interp(shared.value.raw(_matrix(batch.column("statistics"))), *shared.value.curve)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(score)], [*names, "quality"])

    schema = described.select(*names).schema.add("quality", "double")
    return described.select(*names, "statistics").mapInArrow(run, schema)


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that has not seen the labels of a fifth of them."""
    checkpoint_root(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    described = with_statistics(docs, keep=["doc_id"]).checkpoint()
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(described.join(labels, "doc_id"))
    return score_quality(described, model).select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                                                  (F.col("quality") >= 0.3).cast("int").alias("predicted"))
