"""Approximate versions of heavy exact queries, for very large tables.

They use mergeable sketches (``percentile_approx``'s quantile summary,
HyperLogLog++ in ``approx_count_distinct``) or a fixed-width histogram, so
every aggregate combines map-side and never gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.operators.dedupe import distinct_payments
from paysentry.operators.evaluation import REVIEW_SHARES
from paysentry.operators.joins import lookup_join
from paysentry.plans.risk import _inputs
from paysentry.sources.tables import read_table

# percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def approx_score_cutoffs(scored: DataFrame, shares: list[int] | None = None,
                         accuracy: int = ACCURACY) -> DataFrame:
    """Cutoff per review share, each within ``n / accuracy`` ranks of the exact one."""
    shares = shares or REVIEW_SHARES
    fractions = [(100 - s) / 100 for s in shares]
    q = scored.agg(F.percentile_approx("p", fractions, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(s) for s in shares]).alias("top_pct"), F.col("q").alias("cutoff"))
    return q.select(F.explode(pairs).alias("c")).select(
        F.col("c.top_pct").cast("int").alias("top_pct"), F.col("c.cutoff").alias("cutoff"))


def approx_distinct_senders(payments: DataFrame, index_bits: int = 14) -> DataFrame:
    """Approximate distinct senders per merchant receiver (HyperLogLog sketches of 2**index_bits registers)."""
    return (payments.where(F.col("receiver_type") == "Merchant")
            .groupBy("receiver_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(index_bits))).cast("bigint").alias("senders")))


def approx_amount_quantiles(payments: DataFrame, merchants: DataFrame,
                            accuracy: int = ACCURACY) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of amount per merchant category."""
    pays = distinct_payments(payments, ["receiver_id", "amount"])
    joined = lookup_join(pays, merchants.select("merchant_id", "merchant_category"),
                         "receiver_id", "merchant_id", "inner")
    agg = joined.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("txns"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("merchant_category", "txns", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_roc_auc(scored: DataFrame, bins: int = 100_000) -> DataFrame:
    """ROC-AUC from a fixed-width probability histogram; pairs in one bin count half.

    The histogram has at most ``bins`` rows whatever the data size, so its
    running sums are a bounded single-task window.
    """
    b = F.least(F.floor(F.col("p") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(b.alias("bin")).agg(F.count_if(F.col("is_fraud") == 1).alias("pos"),
                                              F.count_if(F.col("is_fraud") != 1).alias("neg"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    term = (F.col("pos").cast("decimal(38,0)")
            * (F.lit(2) * F.col("neg_below") + F.col("neg")).cast("decimal(38,0)"))
    agg = cum.agg(F.sum("pos").cast("bigint").alias("positives"),
                  F.sum("neg").cast("bigint").alias("negatives"), F.sum(term).alias("num"))
    den = F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select("positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("num").cast("double") / den).alias("roc_auc"))


# Jobs over a folder of raw tables -------------------------------------------------------


def approx_score_cutoffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return approx_score_cutoffs(scored)


def approx_distinct_senders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_senders(read_table(spark, data_dir, "payments"))


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles(read_table(spark, data_dir, "payments"),
                                   read_table(spark, data_dir, "merchants"))


def approx_roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return approx_roc_auc(scored)
