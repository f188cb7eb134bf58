"""Fixed schemas of the raw tables and the published outputs.

Reading with a declared schema (never inference) keeps types stable across
files and lets Spark skip a pass over the data.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(spec: str) -> StructType:
    kinds = {"string": StringType(), "double": DoubleType(), "int": IntegerType(),
             "date": DateType(), "timestamp_ntz": TimestampNTZType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


PAYMENTS = _schema(
    "transaction_id string, user_id string, receiver_id string, receiver_type string,"
    " amount double, timestamp timestamp_ntz, date date, hour_of_day int, day_of_week string,"
    " is_weekend int, is_night_transaction int, time_since_last_txn_min double,"
    " transaction_type string, payment_app string, device_type string, status string,"
    " user_city_tier string, user_kyc_status string, user_avg_monthly_txn int,"
    " user_avg_txn_value double, user_loyalty_score double, new_device_flag int,"
    " ip_location_mismatch int, failed_attempts_last_24h int, transaction_velocity int,"
    " amount_deviation_score double, is_fraud int, recurring_payment_flag int,"
    " balance_after_transaction double, transaction_frequency_score double")

PAYERS = _schema(
    "user_id string, age_group string, city string, city_tier string, kyc_status string,"
    " account_age_days int, linked_bank_count int, avg_monthly_transactions int,"
    " avg_transaction_value double, preferred_app string, preferred_device string,"
    " user_loyalty_score double, is_high_risk_user int")

MERCHANTS = _schema(
    "merchant_id string, merchant_name string, merchant_category string, merchant_size string,"
    " city string, city_tier string, avg_daily_transactions int, is_registered int, rating double")

FRAUD_LABELS = _schema(
    "transaction_id string, user_id string, receiver_id string, amount double,"
    " timestamp timestamp_ntz, is_fraud int, new_device_flag int, ip_location_mismatch int,"
    " failed_attempts_last_24h int, transaction_velocity int, amount_deviation_score double")

RISK_MODEL = _schema(
    "feature string, position int, center double, spread double, coefficient double,"
    " reason_phrase string")

SCHEMAS = {"payments": PAYMENTS, "payers": PAYERS, "merchants": MERCHANTS,
           "fraud_labels": FRAUD_LABELS, "risk_model": RISK_MODEL}

# Columns of the slim fact table of the star schema, in published order.
FACT_COLUMNS = ["transaction_id", "user_id", "receiver_id", "date_id", "amount", "hour_of_day",
                "is_night_transaction", "new_device_flag", "ip_location_mismatch",
                "transaction_velocity", "amount_deviation_score", "is_fraud"]

FACT_SCHEMA = StructType([StructField("date_id", StringType()) if c == "date_id" else PAYMENTS[c] for c in FACT_COLUMNS])

# Columns of the published risk_scores table, in order.
RISK_SCORE_COLUMNS = ["transaction_id", "user_id", "receiver_id", "amount", "date", "is_fraud",
                      "risk_score", "risk_tier", "reason_codes"]

# Columns of the label extract, in order.
LABEL_COLUMNS = ["transaction_id", "user_id", "receiver_id", "amount", "timestamp", "is_fraud",
                 "new_device_flag", "ip_location_mismatch", "failed_attempts_last_24h",
                 "transaction_velocity", "amount_deviation_score"]
