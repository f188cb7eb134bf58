"""Structured Streaming jobs over the payment log.

Payments are read as a file stream. Repeated deliveries are dropped with a
stateful ``dropDuplicates`` on ``transaction_id`` held in the checkpoint (the
RocksDB state store keeps it off-heap at scale), so a repeat arriving in a
later batch is ignored. No watermark is used: late payments are never dropped
and always count in their own day, window or segment.

Each micro-batch is reduced to small deltas inside ``foreachBatch``, where the
full batch API (pre-aggregation before the merchant lookup, size-checked
broadcasts) is available, and written to a restart-safe sink
(:mod:`paysentry.streaming.sinks`).
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.columns import date_key, pct, round_half_up
from paysentry.operators.features import known_sender_payments
from paysentry.operators.joins import lookup_join
from paysentry.operators.scoring import StoredModel, load_model, score
from paysentry.plans.warehouse import fact_partition, read_fact
from paysentry.schemas import FACT_COLUMNS, PAYMENTS
from paysentry.session import checkpoint_root, warehouse_root
from paysentry.sources.tables import read_table, table_files, table_path
from paysentry.sources.warehouse import current_folders, merge_rows, read_warehouse_table, write_table
from paysentry.streaming import sinks

MONEY = "decimal(20,2)"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its sink."""
    checkpoint: str
    sink: str

    @classmethod
    def of_source(cls, spark: SparkSession, name: str, source: str, *lookups: str) -> "StreamPaths":
        """The same folders on each call for a source, so that a later call reads only what is new there.

        A stream never takes back what it has read. If a file that an earlier call found has been removed or
        replaced, or a table that the payments are looked up in (``lookups``) has changed, the folders are new
        ones and the source is read whole.
        """
        key = "\n".join([source, *lookups, *(f for path in lookups for f in table_files(spark, path))])
        own = f"{name}-{zlib.crc32(key.encode()):08x}"
        known = f"{checkpoint_root(spark).rstrip('/')}/{own}-files"
        files = set(table_files(spark, source))
        run = None
        if current_folders(spark, known):
            last = read_warehouse_table(spark, known).collect()
            run = last[0]["run"] if {r["file"] for r in last} <= files else None
        run = run or uuid.uuid4().hex[:8]
        write_table(spark.createDataFrame([(run, f) for f in sorted(files)], "run string, file string"), known)
        return cls(f"{checkpoint_root(spark).rstrip('/')}/{own}-{run}-checkpoint", f"{warehouse_root(spark).rstrip('/')}/{own}-{run}-sink")


def payment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments as a file stream with the fixed schema.

    ``path`` is a folder of Parquet files or a single Parquet file. It is read as a pattern that only
    it matches, since a stream's source must be a folder or a pattern.
    """
    reader = spark.readStream.schema(PAYMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(stream: DataFrame, paths: StreamPaths, transform) -> None:
    _run_batches(stream, paths, sinks.batch_writer(paths.sink, transform))


def _run_batches(stream: DataFrame, paths: StreamPaths, write) -> None:
    """Process everything available now, then stop (a restart resumes from the checkpoint).

    The state, one entry for each transaction, is kept on disk.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass",
                                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    (stream.writeStream.foreachBatch(write)
     .option("checkpointLocation", paths.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _deduped(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["transaction_id"])


# Daily counts ---------------------------------------------------------------------------

DAILY_MEASURES = ["txns", "fraud_txns", "amount_total"]


def daily_deltas(batch: DataFrame) -> DataFrame:
    return batch.groupBy("date").agg(F.count(F.lit(1)).alias("txns"),
                                     F.sum("is_fraud").cast("bigint").alias("fraud_txns"),
                                     F.sum(F.col("amount").cast(MONEY)).alias("amount_total"))


def run_daily_fraud_counts(spark: SparkSession, source: str, paths: StreamPaths,
                           files_per_batch: int | None = None) -> None:
    _run(_deduped(payment_stream(spark, source, files_per_batch)), paths, daily_deltas)


def read_daily_fraud_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    out = sinks.read_additive(spark, paths.sink, ["date"], DAILY_MEASURES)
    return out.select("date", F.col("txns").cast("bigint"), F.col("fraud_txns").cast("bigint"),
                      F.col("amount_total").cast("double"))


# Velocity alerts ------------------------------------------------------------------------


def window_deltas(batch: DataFrame, minutes: int = 10) -> DataFrame:
    w = F.window("timestamp", f"{minutes} minutes")
    return (batch.groupBy("user_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").cast("bigint").alias("frauds"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "txns", "frauds"))


def run_velocity_alerts(spark: SparkSession, source: str, paths: StreamPaths,
                        files_per_batch: int | None = None) -> None:
    _run(_deduped(payment_stream(spark, source, files_per_batch)), paths, window_deltas)


def read_velocity_alerts(spark: SparkSession, paths: StreamPaths, min_txns: int = 3) -> DataFrame:
    out = sinks.read_additive(spark, paths.sink, ["user_id", "window_start", "window_end"],
                              ["txns", "frauds"])
    return out.where(F.col("txns") >= min_txns).select(
        "user_id", "window_start", "window_end", F.col("txns").cast("bigint"),
        F.col("frauds").cast("bigint"))


# Segment rates --------------------------------------------------------------------------


def segment_deltas(merchants: DataFrame):
    lookup = merchants.select("merchant_id", "merchant_category", "city_tier")

    def deltas(batch: DataFrame) -> DataFrame:
        per_receiver = (batch.where(F.col("receiver_id").isNotNull()).groupBy("receiver_id")
                        .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("frauds")))
        joined = lookup_join(per_receiver, lookup, "receiver_id", "merchant_id", "inner")
        return joined.groupBy("merchant_category", "city_tier").agg(
            F.sum("txns").cast("bigint").alias("total_txns"),
            F.sum("frauds").cast("bigint").alias("fraud_txns"))
    return deltas


def run_segment_rates(spark: SparkSession, source: str, merchants: DataFrame, paths: StreamPaths,
                      files_per_batch: int | None = None) -> None:
    _run(_deduped(payment_stream(spark, source, files_per_batch)), paths, segment_deltas(merchants))


def read_segment_rates(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    out = sinks.read_additive(spark, paths.sink, ["merchant_category", "city_tier"],
                              ["total_txns", "fraud_txns"])
    return out.select("merchant_category", "city_tier", F.col("total_txns").cast("bigint"),
                      F.col("fraud_txns").cast("bigint"),
                      round_half_up(pct(F.col("fraud_txns"), F.col("total_txns")), 2)
                      .alias("fraud_rate_pct"))


# Risk scoring ---------------------------------------------------------------------------

SCORED_COLUMNS = ["transaction_id", "risk_score", "reason_codes"]


def scoring_batch(payers: DataFrame, model: StoredModel):
    def scored(batch: DataFrame) -> DataFrame:
        return score(known_sender_payments(batch, payers), model).select(*SCORED_COLUMNS)
    return scored


def run_risk_scoring(spark: SparkSession, source: str, payers: DataFrame, model: StoredModel,
                     paths: StreamPaths, files_per_batch: int | None = None) -> None:
    _run(_deduped(payment_stream(spark, source, files_per_batch)), paths,
         scoring_batch(payers, model))


def read_risk_scores(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return sinks.read_appended(spark, paths.sink, SCORED_COLUMNS)


# Fact-table merge -----------------------------------------------------------------------


def fact_rows(batch: DataFrame) -> DataFrame:
    """One fact row per transaction. Should its repeats differ, the greatest row counts, in whatever order they came."""
    rows = batch.withColumn("date_id", date_key(F.col("date"))).select(*FACT_COLUMNS)
    row = F.max(F.struct(*FACT_COLUMNS)).alias("row")
    return rows.groupBy("transaction_id").agg(row).select("row.*")


def run_fact_merge(spark: SparkSession, source: str, paths: StreamPaths,
                   files_per_batch: int | None = None) -> None:
    """Merge each arriving batch into the stored fact table ``paths.sink`` by ``transaction_id``.

    The table may be one that ``build_star_schema`` has stored, or a new one. A batch that is merged twice,
    as after a failure before the stream noted its end, changes nothing.
    """
    _run_batches(payment_stream(spark, source, files_per_batch), paths,
                 lambda batch, _: merge_rows(fact_rows(batch), paths.sink, "transaction_id", fact_partition()))


# Jobs over a folder of raw tables -------------------------------------------------------


def streaming_daily_fraud_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.of_source(spark, "daily_fraud_counts", table_path(data_dir, "payments"))
    run_daily_fraud_counts(spark, table_path(data_dir, "payments"), paths)
    return read_daily_fraud_counts(spark, paths)


def streaming_velocity_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.of_source(spark, "velocity_alerts", table_path(data_dir, "payments"))
    run_velocity_alerts(spark, table_path(data_dir, "payments"), paths)
    return read_velocity_alerts(spark, paths)


def streaming_segment_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.of_source(spark, "segment_rates", table_path(data_dir, "payments"), table_path(data_dir, "merchants"))
    run_segment_rates(spark, table_path(data_dir, "payments"), read_table(spark, data_dir, "merchants"),
                      paths)
    return read_segment_rates(spark, paths)


def streaming_risk_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.of_source(spark, "risk_scoring", *(table_path(data_dir, t) for t in ("payments", "payers", "risk_model")))
    model = load_model(read_table(spark, data_dir, "risk_model"))
    run_risk_scoring(spark, table_path(data_dir, "payments"), read_table(spark, data_dir, "payers"),
                     model, paths)
    return read_risk_scores(spark, paths)


def merge_payments_into_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = StreamPaths.of_source(spark, "fact_transactions", table_path(data_dir, "payments"))
    run_fact_merge(spark, table_path(data_dir, "payments"), paths)
    return read_fact(spark, paths.sink)
