"""Derived payment columns, rebuilt from a bare payment log.

A raw log carries only ids, time, amount and type. These operators rebuild
the calendar fields, the per-sender sequence features (minutes since the
previous payment, payments in the previous hour), the sender profile
snapshot and the amount and frequency scores.

Per-sender features never use a window partitioned by sender alone: a bulk
sender can hold a large share of all payments, which would put them all in
one task. Windows are partitioned by (sender, time bucket) instead, and the
small per-bucket summaries carry the state across bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import (amount_deviation, day_name, epoch_micros,
                                         frequency_score, night_flag, recurring_flag,
                                         weekend_flag)
from paysentry.operators.dedupe import distinct_payments
from paysentry.operators.joins import lookup_join

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def timestamp_parts(payments: DataFrame) -> DataFrame:
    """Date, hour, day name, weekend and night flags from each timestamp."""
    ts = F.col("timestamp")
    d = F.to_date(ts)
    return distinct_payments(payments, ["timestamp"]).select(
        "transaction_id", d.alias("date"), F.hour(ts).alias("hour_of_day"),
        day_name(d).alias("day_of_week"), weekend_flag(d).alias("is_weekend"),
        night_flag(F.hour(ts)).alias("is_night_transaction"))


def minutes_since_previous(payments: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Minutes since the same sender's previous payment (null for the first).

    Order is timestamp, then transaction_id, so late-arriving rows take their
    place by time. Within each (sender, day) a ``lag`` finds the previous
    payment; the first payment of a day takes the latest timestamp of the
    sender's previous active day from a per-(sender, day) summary.
    """
    return _minutes_since_previous(distinct_payments(payments, ["user_id", "timestamp"]),
                                   bucket_micros)


def _minutes_since_previous(distinct: DataFrame, bucket_micros: int,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    base = (distinct.select("transaction_id", "user_id", "timestamp", *keep)
            .withColumn("__us", epoch_micros(F.col("timestamp")))
            .withColumn("__b", F.floor(F.col("__us") / F.lit(bucket_micros))))
    inside = Window.partitionBy("user_id", "__b").orderBy("__us", "transaction_id")
    with_prev = base.withColumn("__prev", F.lag("__us").over(inside))
    per_bucket = base.groupBy("user_id", "__b").agg(F.max("__us").alias("__last"))
    # One row per active (sender, bucket): bounded per sender by the calendar span.
    by_sender = Window.partitionBy("user_id").orderBy("__b")
    carried = per_bucket.select("user_id", "__b", F.lag("__last").over(by_sender).alias("__carry"))
    joined = with_prev.join(carried, ["user_id", "__b"], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    return joined.select(
        "transaction_id", "user_id",
        ((F.col("__us") - prev).cast("double") / F.lit(float(MICROS_PER_MINUTE))).alias("minutes"),
        *keep)


def sender_velocity_profile(payments: DataFrame, quick_minutes: float = 60.0,
                            bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Per sender: how often a payment follows the previous one within ``quick_minutes``.

    Gaps come from :func:`minutes_since_previous` (same order and bucketing, so
    a bulk sender is spread over many tasks); the per-sender aggregate is then
    combined map-side before its shuffle. A repeat is a payment with an earlier
    one by the same sender; a quick repeat has a gap of at most
    ``quick_minutes``. Payments without a sender are left out.
    """
    distinct = distinct_payments(payments, ["user_id", "timestamp", "is_fraud"]).where(
        F.col("user_id").isNotNull())
    gaps = _minutes_since_previous(distinct, bucket_micros, keep=("is_fraud",))
    repeat = F.col("minutes").isNotNull()
    quick = repeat & (F.col("minutes") <= F.lit(float(quick_minutes)))
    per_sender = gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_if(repeat).alias("repeat_txns"),
        F.count_if(quick).alias("quick_repeats"),
        F.avg("minutes").alias("avg_gap_minutes"),
        F.min("minutes").alias("min_gap_minutes"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.count_if(quick & (F.col("is_fraud") == 1)).alias("quick_repeat_frauds"))
    return per_sender.select(
        "user_id", "txns", "repeat_txns", "quick_repeats",
        F.try_divide(F.col("quick_repeats").cast("double"), F.col("repeat_txns").cast("double"))
        .alias("quick_repeat_share"),
        "avg_gap_minutes", "min_gap_minutes", "frauds", "quick_repeat_frauds")


def transaction_velocity(payments: DataFrame, window_minutes: int = 60, cap: int = 4) -> DataFrame:
    """Sender's other payments in ``[t - window, t)``, capped.

    Time is cut into buckets one window long. Each payment is also copied
    into the next bucket, so a range window partitioned by (sender, bucket)
    sees every earlier payment that can fall inside the look-back span.
    """
    return _velocity(distinct_payments(payments, ["user_id", "timestamp"]), window_minutes, cap)


def _velocity(distinct: DataFrame, window_minutes: int, cap: int) -> DataFrame:
    span = window_minutes * MICROS_PER_MINUTE
    base = (distinct.select("transaction_id", "user_id", epoch_micros(F.col("timestamp")).alias("__us"))
            .withColumn("__b", F.floor(F.col("__us") / F.lit(span))))
    copies = base.select("transaction_id", "user_id", "__us", (F.col("__b") + 1).alias("__b"),
                         F.lit(False).alias("__own"))
    both = base.withColumn("__own", F.lit(True)).unionByName(copies)
    frame = Window.partitionBy("user_id", "__b").orderBy("__us").rangeBetween(-span, -1)
    counted = both.withColumn("__n", F.count(F.lit(1)).over(frame))
    return counted.where("__own").select(
        "transaction_id", F.least(F.col("__n"), F.lit(cap)).cast("int").alias("velocity"))


def amount_deviation_scores(payments: DataFrame) -> DataFrame:
    """Deviation of each amount from the sender's average value, capped at 10."""
    return distinct_payments(payments, ["amount", "user_avg_txn_value"]).select(
        "transaction_id",
        amount_deviation(F.col("amount"), F.col("user_avg_txn_value")).alias("deviation"))


def recurring_and_frequency(payments: DataFrame) -> DataFrame:
    """Recurring-payment flag and the sender's frequency score."""
    return distinct_payments(payments, ["transaction_type", "user_avg_monthly_txn"]).select(
        "transaction_id",
        recurring_flag(F.col("transaction_type")).alias("recurring_payment_flag"),
        frequency_score(F.col("user_avg_monthly_txn")).alias("transaction_frequency_score"))


SNAPSHOT_FIELDS = [("city_tier", "user_city_tier"), ("kyc_status", "user_kyc_status"),
                   ("avg_monthly_transactions", "user_avg_monthly_txn"),
                   ("avg_transaction_value", "user_avg_txn_value"),
                   ("user_loyalty_score", "user_loyalty_score")]


def _profile(payers: DataFrame) -> DataFrame:
    return payers.select("user_id", *[F.col(src).alias(dst) for src, dst in SNAPSHOT_FIELDS])


def user_snapshot(payments: DataFrame, payers: DataFrame) -> DataFrame:
    """The sender's current profile fields on each payment (null if unknown)."""
    ids = distinct_payments(payments, ["user_id"])
    joined = lookup_join(ids, _profile(payers), "user_id", "user_id", "left")
    return joined.select("transaction_id", *[dst for _, dst in SNAPSHOT_FIELDS])


def sender_sequence(payments: DataFrame, window_minutes: int = 60, cap: int = 4) -> DataFrame:
    """Add ``time_since_last_txn_min`` and ``transaction_velocity`` to distinct payments, in one pass.

    Both are as in :func:`minutes_since_previous` and :func:`transaction_velocity`. Payments are dealt by sender
    and day. The last hour of each day is also copied into the next one, whose first payments look back on it;
    the time of the payment before that comes from a summary of the sender's days.
    """
    span = window_minutes * MICROS_PER_MINUTE
    rows = (payments.withColumn("__us", epoch_micros(F.col("timestamp")))
            .withColumn("__day", F.floor(F.col("__us") / F.lit(MICROS_PER_DAY))))
    late = F.col("__us") >= (F.col("__day") + 1) * F.lit(MICROS_PER_DAY) - F.lit(span)
    days = F.when(late, F.array("__day", F.col("__day") + 1)).otherwise(F.array("__day"))
    dealt = rows.withColumn("__in", F.explode(days))
    by_time = Window.partitionBy("user_id", "__in").orderBy("__us")
    seen = (dealt.withColumn("__prev", F.lag("__us").over(Window.partitionBy("user_id", "__in").orderBy("__us", "transaction_id")))
            .withColumn("__n", F.count(F.lit(1)).over(by_time.rangeBetween(-span, -1)))
            .where("__in = __day").drop("__in"))
    last = payments.select("user_id", epoch_micros(F.col("timestamp")).alias("__us")).groupBy(
        "user_id", F.floor(F.col("__us") / F.lit(MICROS_PER_DAY)).alias("__day")).agg(F.max("__us").alias("__last"))
    # One row for each day on which a sender paid.
    carried = last.select("user_id", "__day", F.lag("__last").over(Window.partitionBy("user_id").orderBy("__day")).alias("__carry"))
    gap = (F.col("__us") - F.coalesce("__prev", "__carry")).cast("double") / F.lit(float(MICROS_PER_MINUTE))
    return (seen.join(carried, ["user_id", "__day"], "left").withColumn("time_since_last_txn_min", gap)
            .withColumn("transaction_velocity", F.least(F.col("__n"), F.lit(cap)).cast("int"))
            .select(*payments.columns, "time_since_last_txn_min", "transaction_velocity"))


ENRICHED_COLUMNS = ["transaction_id", "date", "hour_of_day", "day_of_week", "is_weekend", "is_night_transaction",
                    "time_since_last_txn_min", "transaction_velocity", *[dst for _, dst in SNAPSHOT_FIELDS],
                    "amount_deviation_score", "recurring_payment_flag", "transaction_frequency_score"]


def enrich_raw_payments(raw: DataFrame, payers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rebuild every derived payment column from a bare log and the payer profiles.

    Uses only ``transaction_id``, ``user_id``, ``timestamp``, ``amount`` and
    ``transaction_type`` of ``raw``. ``keep`` names columns of ``raw`` to return as well.
    """
    keep = [c for c in keep or [] if c != "transaction_id"]
    bare = distinct_payments(raw, ["user_id", "timestamp", "amount", "transaction_type", *keep])
    rows = lookup_join(sender_sequence(bare), _profile(payers), "user_id", "user_id", "left")
    ts = F.col("timestamp")
    d = F.to_date(ts)
    derived = {
        "date": d, "hour_of_day": F.hour(ts), "day_of_week": day_name(d), "is_weekend": weekend_flag(d),
        "is_night_transaction": night_flag(F.hour(ts)),
        "amount_deviation_score": amount_deviation(F.col("amount"), F.col("user_avg_txn_value")),
        "recurring_payment_flag": recurring_flag(F.col("transaction_type")),
        "transaction_frequency_score": frequency_score(F.col("user_avg_monthly_txn"))}
    return rows.select(*keep, *[derived[c].alias(c) if c in derived else F.col(c) for c in ENRICHED_COLUMNS])


def sender_profile_drift(payments: DataFrame, payers: DataFrame) -> DataFrame:
    """Payments whose stored sender snapshot differs from the current profile."""
    stored = distinct_payments(payments, ["user_id", "user_kyc_status", "user_city_tier"])
    joined = lookup_join(stored, payers.select("user_id", "kyc_status", "city_tier"),
                         "user_id", "user_id", "inner")
    kyc = ~F.col("user_kyc_status").eqNullSafe(F.col("kyc_status"))
    tier = ~F.col("user_city_tier").eqNullSafe(F.col("city_tier"))
    fields = F.concat_ws(",", F.when(kyc, F.lit("kyc")), F.when(tier, F.lit("tier")))
    return joined.where(kyc | tier).select(
        "transaction_id", "user_kyc_status", "kyc_status", "user_city_tier", "city_tier",
        fields.alias("fields"))


def resolve_receiver(payments: DataFrame, payers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Attach the paid merchant's or user's profile, following ``receiver_type``."""
    key = F.concat_ws("|", F.col("receiver_type"), F.col("receiver_id"))
    receivers = (merchants.select(F.concat_ws("|", F.lit("Merchant"), "merchant_id").alias("rkey"),
                                  F.col("merchant_name").alias("receiver_name"),
                                  F.col("merchant_category").alias("receiver_category"),
                                  F.col("city_tier").alias("receiver_city_tier"))
                 .unionByName(payers.select(F.concat_ws("|", F.lit("User"), "user_id").alias("rkey"),
                                            F.lit(None).cast("string").alias("receiver_name"),
                                            F.lit(None).cast("string").alias("receiver_category"),
                                            F.col("city_tier").alias("receiver_city_tier")))
                 .withColumn("found", F.lit(True)))
    pays = (distinct_payments(payments, ["receiver_type", "receiver_id"])
            .withColumn("__rkey", F.when(F.col("receiver_type").isin("Merchant", "User"), key)))
    joined = lookup_join(pays, receivers, "__rkey", "rkey", "left")
    return joined.select("transaction_id", "receiver_type", "receiver_id", "receiver_name",
                         "receiver_category", "receiver_city_tier",
                         F.coalesce(F.col("found"), F.lit(False)).alias("found"))
