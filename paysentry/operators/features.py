"""Model inputs: the thirteen numeric features and the label.

The rows are the distinct payments whose sender is a known payer. Feature
values are doubles; a null feature becomes 0 after the amount ratio is
computed. The KYC status becomes one dummy, ``kyc_Verified``, which is 1 only
for the exact text ``Verified`` (a null status gives 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.columns import amount_ratio
from paysentry.operators.dedupe import distinct_payments
from paysentry.operators.joins import lookup_join

# Model features, in model order.
MODEL_FEATURES = ["amount", "hour_of_day", "is_weekend", "is_night_transaction",
                  "new_device_flag", "ip_location_mismatch", "failed_attempts_last_24h",
                  "transaction_velocity", "amount_deviation_score", "user_loyalty_score",
                  "amount_ratio", "is_high_risk_user", "kyc_Verified"]

# Payment columns the features are computed from.
SOURCE_COLUMNS = ["transaction_id", "user_id", "receiver_id", "receiver_type", "amount", "date",
                  "is_fraud", "hour_of_day", "is_weekend", "is_night_transaction",
                  "new_device_flag", "ip_location_mismatch", "failed_attempts_last_24h",
                  "transaction_velocity", "amount_deviation_score", "user_loyalty_score",
                  "user_avg_txn_value", "user_kyc_status"]


def raw_feature(name: str) -> Column:
    """The unfilled value of one feature, as a double."""
    if name == "amount_ratio":
        return amount_ratio(F.col("amount"), F.col("user_avg_txn_value"))
    if name.startswith("kyc_"):
        level = name[len("kyc_"):]
        return F.coalesce(F.col("user_kyc_status") == F.lit(level), F.lit(False)).cast("double")
    return F.col(name).cast("double")


def feature(name: str) -> Column:
    """One feature with nulls filled by 0."""
    return F.coalesce(raw_feature(name), F.lit(0.0))


def known_sender_payments(payments: DataFrame, payers: DataFrame,
                          extra: list[str] | None = None) -> DataFrame:
    """Distinct payments of known payers, with the payer's ``is_high_risk_user``."""
    cols = list(dict.fromkeys(SOURCE_COLUMNS + (extra or [])))
    pays = distinct_payments(payments, cols).select(*cols)
    return lookup_join(pays, payers.select("user_id", "is_high_risk_user"), "user_id", "user_id",
                       "inner")


def feature_matrix(payments: DataFrame, payers: DataFrame,
                   features: list[str] | None = None) -> DataFrame:
    """``transaction_id``, the filled features and ``is_fraud``."""
    features = features or MODEL_FEATURES
    rows = known_sender_payments(payments, payers)
    return rows.select("transaction_id", *[feature(f).alias(f) for f in features], "is_fraud")
