"""Data-contract checks on the raw tables and quarantine of invalid payments.

Reference checks (does a sender or merchant exist?) aggregate the payment
log per key first, so the lookup joins see one row per key rather than one
row per payment and a hot key costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.operators.dedupe import distinct_payments
from paysentry.operators.joins import lookup_join

# Documented values of the categorical payment columns (exact, case-sensitive).
DOCUMENTED_VALUES = {
    "transaction_type": ["P2P", "P2M", "Bill Payment", "Recharge", "EMI", "Subscription"],
    "payment_app": ["GPay", "PhonePe", "Paytm", "BHIM", "Amazon Pay", "WhatsApp Pay"],
    "device_type": ["Android", "iOS", "Web"],
    "status": ["Success", "Failed", "Pending"],
    "receiver_type": ["Merchant", "User"],
}

MAX_AMOUNT = 100_000.0


def amount_out_of_range(amount: F.Column) -> F.Column:
    return (amount <= 0) | (amount > MAX_AMOUNT)


def bad_category(values: dict[str, list[str]] | None = None) -> F.Column:
    values = values or DOCUMENTED_VALUES
    checks = [F.col(c).isNotNull() & ~F.col(c).isin(*allowed) for c, allowed in values.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _rule(table: str, rule: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"))


def _unknown_key_rows(keyed_counts: DataFrame, dim: DataFrame, key: str, dim_key: str) -> DataFrame:
    missing = lookup_join(keyed_counts, dim.select(dim_key), key, dim_key, "left_anti")
    return missing.agg(F.sum("rows").alias("v"))


def contract_violations(payments: DataFrame, payers: DataFrame, merchants: DataFrame,
                        fraud_labels: DataFrame) -> DataFrame:
    """One row per rule with the number of raw rows breaking it (zero included)."""
    per_sender = payments.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    per_merchant = (payments.where(F.col("receiver_type") == "Merchant")
                    .groupBy("receiver_id").agg(F.count(F.lit(1)).alias("rows")))
    label_ids = fraud_labels.select("transaction_id").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"))
    payment_ids = payments.select("transaction_id").distinct()
    flags = payments.agg(
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("repeated_id"),
        F.count_if(amount_out_of_range(F.col("amount"))).alias("amount_range"),
        F.count_if(bad_category()).alias("bad_category"),
        F.count_if(F.col("user_kyc_status").isNull()).alias("missing_kyc"))
    rules = [
        _rule("payments", "repeated_id", flags.select(F.col("repeated_id").alias("v"))),
        _rule("payments", "unknown_sender",
              _unknown_key_rows(per_sender, payers, "user_id", "user_id")),
        _rule("payments", "unknown_merchant",
              _unknown_key_rows(per_merchant, merchants, "receiver_id", "merchant_id")),
        _rule("payments", "amount_range", flags.select(F.col("amount_range").alias("v"))),
        _rule("payments", "bad_category", flags.select(F.col("bad_category").alias("v"))),
        _rule("payments", "missing_kyc", flags.select(F.col("missing_kyc").alias("v"))),
        _rule("payers", "missing_kyc", payers.agg(F.count_if(F.col("kyc_status").isNull()).alias("v"))),
        _rule("fraud_labels", "unknown_transaction",
              label_ids.join(payment_ids, "transaction_id", "left_anti").agg(F.sum("rows").alias("v"))),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def classify_payments(payments: DataFrame, payers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct payments with ``reason``: the first failed rule, or null when valid.

    Rules in order: unknown sender, unknown merchant receiver, amount range.
    """
    pays = distinct_payments(payments)
    known_sender = lookup_join(pays, payers.select("user_id").withColumn("__sender", F.lit(True)),
                               "user_id", "user_id", "left")
    known_both = lookup_join(known_sender,
                             merchants.select("merchant_id").withColumn("__merchant", F.lit(True)),
                             "receiver_id", "merchant_id", "left")
    reason = (F.when(F.col("__sender").isNull(), F.lit("unknown_sender"))
              .when((F.col("receiver_type") == "Merchant") & F.col("__merchant").isNull(),
                    F.lit("unknown_merchant"))
              .when(amount_out_of_range(F.col("amount")), F.lit("amount_range")))
    return known_both.withColumn("reason", reason).drop("__sender", "__merchant")


def quarantine_invalid_payments(payments: DataFrame, payers: DataFrame, merchants: DataFrame,
                                valid_path: str | None = None,
                                quarantine_path: str | None = None) -> DataFrame:
    """Quarantined payments with their reason; optionally writes both tables.

    The classification is computed once and, when paths are given, written
    as a valid table (payment columns unchanged) and a quarantine table.
    """
    classified = classify_payments(payments, payers, merchants)
    quarantine = classified.where(F.col("reason").isNotNull()).select("transaction_id", "reason")
    if valid_path is None or quarantine_path is None:
        return quarantine
    spark = payments.sparkSession
    staged = classified.persist()
    staged.where(F.col("reason").isNull()).select(*payments.columns).write.mode(
        "overwrite").parquet(valid_path)
    staged.where(F.col("reason").isNotNull()).select("transaction_id", "reason").write.mode(
        "overwrite").parquet(quarantine_path)
    staged.unpersist()
    return spark.read.parquet(quarantine_path)
