"""Restart-safe micro-batch sinks.

Every micro-batch writes its rows to its own folder ``<sink>/batch_id=<n>``
with ``mode('overwrite')``. If a query fails after writing a batch but before
committing its offsets, the restarted query replays that batch with the same
input and rewrites the same folder, so nothing is lost or counted twice. The
streaming checkpoint (offsets and de-duplication state) decides where a
restart resumes.

Readers fold the folders back into one table: *additive* sinks sum each
key's per-batch deltas; *appended* sinks keep every batch's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{BATCH_COL}={batch_id}"


def batch_writer(sink: str, transform: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``transform(batch)`` to the batch's folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(batch_folder(sink, batch_id))
    return write


def read_additive(spark: SparkSession, sink: str, keys: list[str], measures: list[str]) -> DataFrame:
    """Sum the per-batch deltas of each key."""
    deltas = spark.read.parquet(sink)
    return deltas.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def read_appended(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(sink).select(*columns)
