"""Fraud-rate reports: segments, breakdowns, calendar patterns and senders.

All reports start from the de-duplicated payment log. Merchant reports first
aggregate payments per receiver (map-side partial aggregation collapses a hot
merchant to one row per task) and only then look up merchant attributes, so
the join sees one row per receiver instead of one per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import (day_name, pct, round_half_up, weekday_number)
from paysentry.operators.dedupe import distinct_payments
from paysentry.operators.joins import lookup_join
from paysentry.operators.ordering import grouped_linear_percentiles
from paysentry.operators.results import bounded_result
from paysentry.session import warehouse_root
from paysentry.sources.tables import read_table
from paysentry.sources.warehouse import table_location, write_table

MONEY = "decimal(20,2)"


def money_sum(col: str) -> F.Column:
    """Exact sum of 2-decimal money amounts, returned as a double."""
    return F.sum(F.col(col).cast(MONEY)).cast("double")


def _per_receiver(payments: DataFrame) -> DataFrame:
    return (distinct_payments(payments, ["receiver_id", "is_fraud"])
            .where(F.col("receiver_id").isNotNull())
            .groupBy("receiver_id")
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("frauds")))


def _rate_columns(total: str, frauds: str) -> list:
    return [F.col(total).cast("bigint").alias("total_txns"),
            F.col(frauds).cast("bigint").alias("fraud_txns"),
            round_half_up(pct(F.col(frauds), F.col(total)), 2).alias("fraud_rate_pct")]


def merchant_segment_rates(payments: DataFrame, merchants: DataFrame, min_txns: int = 1) -> DataFrame:
    """Fraud counts and rate per merchant category and merchant city tier."""
    per_merchant = lookup_join(_per_receiver(payments),
                               merchants.select("merchant_id", "merchant_category", "city_tier"),
                               "receiver_id", "merchant_id", "inner")
    grouped = (per_merchant.groupBy("merchant_category", "city_tier")
               .agg(F.sum("txns").alias("t"), F.sum("frauds").alias("f")))
    return (grouped.where(F.col("t") >= min_txns)
            .select("merchant_category", "city_tier", *_rate_columns("t", "f")))


def top_merchant_segments(payments: DataFrame, merchants: DataFrame, limit: int = 15) -> DataFrame:
    """The ``limit`` segments with the highest rounded fraud rate."""
    return (merchant_segment_rates(payments, merchants)
            .orderBy(F.desc("fraud_rate_pct"), "merchant_category", "city_tier")
            .limit(limit))


def merchant_daily_fraud_counts(payments: DataFrame, merchants: DataFrame, baseline_days: int = 7,
                                factor: float = 2.0, min_frauds: int = 3) -> DataFrame:
    """Per merchant and day: payments, frauds and the merchant's trailing baseline.

    The baseline is the ``baseline_days`` calendar days before each day (the
    day itself excluded). ``alert`` marks a day with at least ``min_frauds``
    frauds whose fraud rate exceeds ``factor`` times the baseline rate, or
    that has no baseline payments at all. Payments are counted per (receiver,
    day) before anything else, so a hot merchant collapses map-side, and the
    baseline window holds one row per active day of one merchant.
    """
    daily = (distinct_payments(payments, ["receiver_id", "date", "is_fraud"])
             .where(F.col("receiver_id").isNotNull() & F.col("date").isNotNull())
             .groupBy("receiver_id", "date")
             .agg(F.count(F.lit(1)).alias("txns"),
                  F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("frauds")))
    known = lookup_join(daily, merchants.select("merchant_id"), "receiver_id", "merchant_id",
                        "left_semi")
    before = (Window.partitionBy("receiver_id").orderBy(F.unix_date(F.col("date")))
              .rangeBetween(-baseline_days, -1))
    with_base = known.select(
        "receiver_id", "date", "txns", "frauds",
        F.coalesce(F.sum("txns").over(before), F.lit(0)).cast("bigint").alias("baseline_txns"),
        F.coalesce(F.sum("frauds").over(before), F.lit(0)).cast("bigint").alias("baseline_frauds"))
    jump = (F.col("frauds").cast("double") * F.col("baseline_txns")
            > F.lit(float(factor)) * F.col("baseline_frauds") * F.col("txns"))
    return with_base.select(
        F.col("receiver_id").alias("merchant_id"), "date", F.col("txns").cast("bigint").alias("txns"),
        "frauds", round_half_up(pct(F.col("frauds"), F.col("txns")), 2).alias("fraud_rate_pct"),
        "baseline_txns", "baseline_frauds",
        round_half_up(pct(F.col("baseline_frauds"), F.col("baseline_txns")), 2).alias("baseline_rate_pct"),
        ((F.col("frauds") >= F.lit(min_frauds)) & ((F.col("baseline_txns") == 0) | jump)).alias("alert"))


def fraud_by_category(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fraud rate per merchant category, with the counts behind it."""
    per_merchant = lookup_join(_per_receiver(payments),
                               merchants.select("merchant_id", "merchant_category"),
                               "receiver_id", "merchant_id", "inner")
    return (per_merchant.groupBy("merchant_category")
            .agg(F.sum("txns").alias("t"), F.sum("frauds").alias("f"))
            .select("merchant_category", *_rate_columns("t", "f")))


def merchant_fraud_leaders(payments: DataFrame, merchants: DataFrame, limit: int = 20) -> DataFrame:
    """The merchants receiving the most fraudulent payments."""
    per_merchant = lookup_join(
        _per_receiver(payments),
        merchants.select("merchant_id", "merchant_name", "merchant_category"),
        "receiver_id", "merchant_id", "inner")
    return (per_merchant
            .select(F.col("receiver_id").alias("merchant_id"), "merchant_name", "merchant_category",
                    *_rate_columns("txns", "frauds"))
            .orderBy(F.desc("fraud_txns"), "merchant_id")
            .limit(limit))


def label_distribution(payments: DataFrame) -> DataFrame:
    """Payments per fraud label, largest first."""
    return (distinct_payments(payments, ["is_fraud"]).where(F.col("is_fraud").isNotNull())
            .groupBy("is_fraud").agg(F.count(F.lit(1)).alias("txns"))
            .orderBy(F.desc("txns"), "is_fraud"))


def fraud_rate(payments: DataFrame) -> DataFrame:
    """Overall fraud rate of the de-duplicated payment log."""
    return (distinct_payments(payments, ["is_fraud"])
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.count_if(F.col("is_fraud") == 1).alias("frauds"))
            .select("txns", "frauds", pct(F.col("frauds"), F.col("txns")).alias("fraud_rate_pct")))


BREAKDOWNS = ["hour_of_day", "is_night_transaction", "new_device_flag", "user_kyc_status",
              "payment_app"]


def fraud_rate_breakdowns(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fraud rate per value of each breakdown column, in one pass.

    Each payment is expanded into one (breakdown, value) pair per column and
    aggregated once; null values are left out of their breakdown.
    """
    columns = columns or BREAKDOWNS
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("breakdown"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    expanded = distinct_payments(payments, columns + ["is_fraud"]).select(
        pairs.alias("kv"), "is_fraud")
    return (expanded.select("kv.breakdown", "kv.value", "is_fraud")
            .where(F.col("value").isNotNull())
            .groupBy("breakdown", "value")
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("f"))
            .select("breakdown", "value", "txns", pct(F.col("f"), F.col("txns")).alias("fraud_rate_pct")))


def app_ranking(payments: DataFrame) -> DataFrame:
    """Payment apps ranked by fraud rate, highest first (ties by name)."""
    rates = (distinct_payments(payments, ["payment_app", "is_fraud"])
             .where(F.col("payment_app").isNotNull())
             .groupBy("payment_app")
             .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("f"))
             .select("payment_app", "txns", pct(F.col("f"), F.col("txns")).alias("fraud_rate_pct")))
    # One row per app: a handful of rows, so a global window is cheap here.
    order = Window.orderBy(F.desc("fraud_rate_pct"), "payment_app")
    return rates.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


def _amount_histogram(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(amounts, hist): distinct (is_fraud, amount) payments and their per-label amount histogram."""
    amounts = distinct_payments(payments, ["is_fraud", "amount"]).where(
        F.col("amount").isNotNull() & F.col("is_fraud").isNotNull())
    return amounts, amounts.groupBy("is_fraud", "amount").agg(F.count(F.lit(1)).alias("n"))


def _fences(hist: DataFrame, whisker: float) -> DataFrame:
    """One row of quartiles and fences per label (a bounded table), from the amount histogram."""
    quartiles = grouped_linear_percentiles(hist, "is_fraud", "amount", "n", [0.25, 0.5, 0.75])
    bounds = []
    for label, q in sorted(quartiles.items()):
        iqr = q[0.75] - q[0.25]
        bounds.append((label, q[0.25], q[0.5], q[0.75], q[0.25] - whisker * iqr,
                       q[0.75] + whisker * iqr))
    return hist.sparkSession.createDataFrame(
        bounds, "is_fraud int, q1 double, median double, q3 double, lo double, hi double")


def amount_fences(payments: DataFrame, whisker: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """(amounts, fences): distinct (is_fraud, amount) rows and one row of quartiles and fences per label.

    Quartiles are exact and come from an amount histogram per label, ranked in
    parallel buckets. The fences table has one row per label, a bounded size.
    """
    amounts, hist = _amount_histogram(payments)
    hist = hist.persist()
    fences = _fences(hist, whisker)
    hist.unpersist()
    return amounts, fences


def amount_box_stats(payments: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of amount per fraud label.

    Everything comes from one amount histogram per label, so the payment log
    is de-duplicated once; the result has one row per label.
    """
    _, hist = _amount_histogram(payments)
    hist = hist.persist()
    joined = hist.join(F.broadcast(_fences(hist, whisker)), "is_fraud")
    outside = (F.col("amount") < F.col("lo")) | (F.col("amount") > F.col("hi"))
    stats = (joined.groupBy("is_fraud", "q1", "median", "q3")
             .agg(F.min(F.when(F.col("amount") >= F.col("lo"), F.col("amount"))).alias("lower_whisker"),
                  F.max(F.when(F.col("amount") <= F.col("hi"), F.col("amount"))).alias("upper_whisker"),
                  F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint")
                  .alias("outliers"))
             .select("is_fraud", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))
    return bounded_result(stats, hist)


def amount_outliers(payments: DataFrame, whisker: float = 1.5) -> DataFrame:
    """The payments a box plot would hide: amount beyond 1.5 IQR of its label's box."""
    amounts, fences = amount_fences(payments, whisker)
    joined = amounts.join(F.broadcast(fences), "is_fraud")
    return joined.where((F.col("amount") < F.col("lo")) | (F.col("amount") > F.col("hi"))).select(
        "transaction_id", "is_fraud", "amount", F.col("lo").alias("lower_fence"),
        F.col("hi").alias("upper_fence"))


def fraud_trend(payments: DataFrame) -> DataFrame:
    """Monthly payments, frauds and fraud rate, by each payment's own date."""
    return (distinct_payments(payments, ["date", "is_fraud"]).where(F.col("date").isNotNull())
            .groupBy(F.trunc("date", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").cast("bigint").alias("fraud_txns"))
            .select("month_start", "txns", "fraud_txns",
                    pct(F.col("fraud_txns"), F.col("txns")).alias("fraud_rate_pct"))
            .orderBy("month_start"))


def fraud_by_weekday(payments: DataFrame) -> DataFrame:
    """Fraud rate per weekday (1 = Monday) in calendar order, from the date."""
    return (distinct_payments(payments, ["date", "is_fraud"]).where(F.col("date").isNotNull())
            .groupBy(weekday_number(F.col("date")).alias("weekday_no"),
                     day_name(F.col("date")).alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").cast("bigint").alias("fraud_txns"))
            .select("weekday_no", "day_of_week", "txns", "fraud_txns",
                    pct(F.col("fraud_txns"), F.col("txns")).alias("fraud_rate_pct"))
            .orderBy("weekday_no"))


def fraud_by_weekday_hour(payments: DataFrame) -> DataFrame:
    """Fraud rate per weekday and hour of day: the heat-map table."""
    return (distinct_payments(payments, ["date", "hour_of_day", "is_fraud"])
            .where(F.col("date").isNotNull())
            .groupBy(weekday_number(F.col("date")).alias("weekday_no"), "hour_of_day")
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").cast("bigint").alias("fraud_txns"))
            .select("weekday_no", "hour_of_day", "txns", "fraud_txns",
                    pct(F.col("fraud_txns"), F.col("txns")).alias("fraud_rate_pct"))
            .orderBy("weekday_no", "hour_of_day"))


def sender_activity_summary(payments: DataFrame) -> DataFrame:
    """Per sender: payments, frauds, money sent, first and last payment, night payments."""
    return (distinct_payments(payments, ["user_id", "is_fraud", "amount", "timestamp",
                                         "is_night_transaction"])
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.sum("is_fraud").cast("bigint").alias("frauds"),
                 money_sum("amount").alias("amount_total"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"),
                 F.count_if(F.col("is_night_transaction") == 1).alias("night_txns")))


# Jobs over a folder of raw tables -------------------------------------------------------


def top_merchant_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_merchant_segments(read_table(spark, data_dir, "payments"),
                                 read_table(spark, data_dir, "merchants"))


def merchant_segment_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_segment_rates(read_table(spark, data_dir, "payments"),
                                  read_table(spark, data_dir, "merchants"))


def fraud_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_by_category(read_table(spark, data_dir, "payments"),
                             read_table(spark, data_dir, "merchants"))


def merchant_daily_fraud_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_daily_fraud_counts(read_table(spark, data_dir, "payments"),
                                       read_table(spark, data_dir, "merchants"))


def merchant_fraud_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_fraud_leaders(read_table(spark, data_dir, "payments"),
                                  read_table(spark, data_dir, "merchants"))


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_distribution(read_table(spark, data_dir, "payments"))


def fraud_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_rate(read_table(spark, data_dir, "payments"))


def fraud_rate_breakdowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The breakdowns; the box statistics of amounts, the report's other part, are stored as ``amount_box_stats``."""
    payments = read_table(spark, data_dir, "payments")
    write_table(amount_box_stats(payments), table_location(warehouse_root(spark), "amount_box_stats"))
    return fraud_rate_breakdowns(payments)


def app_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_ranking(read_table(spark, data_dir, "payments"))


def amount_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_box_stats(read_table(spark, data_dir, "payments"))


def amount_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_outliers(read_table(spark, data_dir, "payments"))


def fraud_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_trend(read_table(spark, data_dir, "payments"))


def fraud_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_by_weekday(read_table(spark, data_dir, "payments"))


def fraud_by_weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud_by_weekday_hour(read_table(spark, data_dir, "payments"))


def sender_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sender_activity_summary(read_table(spark, data_dir, "payments"))
