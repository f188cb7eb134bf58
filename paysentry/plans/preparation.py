"""Jobs that prepare a payment log for the warehouse: derivations and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators import enrich, history, quality
from paysentry.session import warehouse_root
from paysentry.sources.tables import read_table
from paysentry.sources.warehouse import table_location, write_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def timestamp_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.timestamp_parts(*_t(spark, data_dir, "payments"))


def time_since_last_txn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.minutes_since_previous(*_t(spark, data_dir, "payments"))


def sender_velocity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.sender_velocity_profile(*_t(spark, data_dir, "payments"))


def transaction_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.transaction_velocity(*_t(spark, data_dir, "payments"))


def amount_deviation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.amount_deviation_scores(*_t(spark, data_dir, "payments"))


def recurring_and_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.recurring_and_frequency(*_t(spark, data_dir, "payments"))


def user_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.user_snapshot(*_t(spark, data_dir, "payments", "payers"))


def enrich_raw_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the derived columns and store them as the enriched payment table."""
    enriched = enrich.enrich_raw_payments(*_t(spark, data_dir, "payments", "payers"))
    path = write_table(enriched, table_location(warehouse_root(spark), "enriched_payments"))
    return spark.read.parquet(path)


def sender_profile_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.sender_profile_drift(*_t(spark, data_dir, "payments", "payers"))


def resolve_receiver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.resolve_receiver(*_t(spark, data_dir, "payments", "payers", "merchants"))


def receiver_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.receiver_history(*_t(spark, data_dir, "payments"))


def contract_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.contract_violations(
        *_t(spark, data_dir, "payments", "payers", "merchants", "fraud_labels"))


def quarantine_invalid_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and quarantined payment tables; return the quarantine."""
    root = warehouse_root(spark)
    return quality.quarantine_invalid_payments(
        *_t(spark, data_dir, "payments", "payers", "merchants"),
        valid_path=table_location(root, "valid_payments"),
        quarantine_path=table_location(root, "quarantined_payments"))
