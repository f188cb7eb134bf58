"""Risk reports under a stored scoring model.

The scored population is the distinct payments of known payers. Each job
reads the stored model table (a few rows), scores the population as one
projection and then aggregates: threshold curve, metrics, cutoffs, review
workloads, tiers, reasons and the analyst views built on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import pct
from paysentry.operators import evaluation as ev
from paysentry.operators.enrich import enrich_raw_payments
from paysentry.operators.features import (MODEL_FEATURES, feature, feature_matrix,
                                          known_sender_payments, raw_feature)
from paysentry.operators.isotonic import isotonic_fit
from paysentry.operators.joins import lookup_join
from paysentry.operators.results import bounded_result
from paysentry.operators.scoring import (StoredModel, load_model, score, score_ranks,
                                         standardized, contribution, top_positive, with_tiers)
from paysentry.plans.reports import money_sum
from paysentry.schemas import RISK_SCORE_COLUMNS
from paysentry.session import checkpoint_root, warehouse_root
from paysentry.sources.tables import read_table
from paysentry.sources.warehouse import table_location, write_table


def scored_payments(payments: DataFrame, payers: DataFrame, model: StoredModel,
                    with_reasons: bool = True) -> DataFrame:
    """Known-sender payments with ``p``, ``risk_score`` and ``reason_codes``."""
    return score(known_sender_payments(payments, payers), model, with_reasons)


def _inputs(spark: SparkSession, data_dir: str, with_reasons: bool = False):
    payments, payers, risk_model = (read_table(spark, data_dir, n)
                                    for n in ("payments", "payers", "risk_model"))
    model = load_model(risk_model)
    return scored_payments(payments, payers, model, with_reasons), model


def _histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return ev.probability_histogram(scored)


def feature_contributions(scored_rows: DataFrame, model: StoredModel) -> DataFrame:
    """One row per payment and model feature: standardized value and contribution."""
    items = F.array(*[F.struct(F.lit(t.feature).alias("feature"), F.lit(t.position).alias("position"),
                               standardized(t).alias("z"), contribution(t).alias("contribution"))
                      for t in model.terms])
    return scored_rows.select("transaction_id", F.explode(items).alias("c")).select(
        "transaction_id", "c.feature", "c.position", "c.z", "c.contribution")


def top_contributions(scored_rows: DataFrame, model: StoredModel, k: int = 3) -> DataFrame:
    """Up to ``k`` largest positive contributions per payment, ranked from 1."""
    return scored_rows.select("transaction_id", F.posexplode(top_positive(model, k)).alias("i", "c")).select(
        "transaction_id", (F.col("i") + 1).cast("int").alias("rank"), "c.feature", "c.contribution")


def tier_split(scored: DataFrame) -> DataFrame:
    """Rows and share of the population per risk tier."""
    ranks = score_ranks(scored)
    hist = scored.groupBy("risk_score").agg(F.count(F.lit(1)).alias("k"))
    # Both sides have at most 1,001 rows (one per rounded score).
    per_tier = hist.join(F.broadcast(ranks), "risk_score").groupBy("risk_tier").agg(
        F.sum("k").alias("txns"))
    everything = Window.partitionBy(F.lit(1))
    return per_tier.select("risk_tier", F.col("txns").cast("bigint").alias("txns"),
                           pct(F.col("txns"), F.sum("txns").over(everything)).alias("share_pct"))


def executive_kpis(scored: DataFrame) -> DataFrame:
    """Overview figures: volume, value, fraud rate, High count and catch rate."""
    tiered = with_tiers(scored)
    high = F.col("risk_tier") == "High"
    fraud = F.col("is_fraud") == 1
    agg = tiered.agg(F.count(F.lit(1)).alias("txns"), money_sum("amount").alias("total_amount"),
                     F.count_if(fraud).alias("frauds"), F.count_if(high).alias("high_risk_txns"),
                     F.count_if(high & fraud).alias("high_frauds"))
    return agg.select("txns", "total_amount", pct(F.col("frauds"), F.col("txns")).alias("fraud_rate_pct"),
                      "high_risk_txns",
                      pct(F.col("high_frauds"), F.col("frauds")).alias("catch_rate_pct"))


def investigation_view(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every scored payment with tier and merchant category, riskiest first."""
    tiered = with_tiers(scored)
    joined = lookup_join(tiered, merchants.select("merchant_id", "merchant_category"),
                         "receiver_id", "merchant_id", "left")
    return joined.select("transaction_id", "user_id", "receiver_id", "receiver_type",
                         "merchant_category", "amount", "date", "is_fraud", "risk_score",
                         "risk_tier").orderBy(F.desc("risk_score"), "transaction_id")


def category_drill_through(scored: DataFrame, merchants: DataFrame, category: str = "Shopping",
                           tiers: tuple[str, ...] = ("High",)) -> DataFrame:
    """Scored payments to merchants of one category, in the chosen tiers."""
    tiered = with_tiers(scored).where(F.col("risk_tier").isin(*tiers))
    in_category = merchants.where(F.col("merchant_category") == category).select("merchant_id")
    joined = lookup_join(tiered, in_category, "receiver_id", "merchant_id", "left_semi")
    return joined.select("transaction_id", "user_id", "receiver_id", "receiver_type", "amount",
                         "date", "is_fraud", "risk_score", "risk_tier")


def category_catch_rates(scored: DataFrame, merchants: DataFrame, cutoff: float | None) -> DataFrame:
    """Per merchant category: frauds, and how many the global review queue catches."""
    flagged = F.col("p") >= F.lit(cutoff) if cutoff is not None else F.lit(False)
    fraud = F.col("is_fraud") == 1
    per_receiver = scored.groupBy("receiver_id").agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(fraud).alias("frauds"),
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & fraud).alias("frauds_caught"))
    joined = lookup_join(per_receiver, merchants.select("merchant_id", "merchant_category"),
                         "receiver_id", "merchant_id", "inner")
    grouped = joined.groupBy("merchant_category").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("txns", "frauds", "flagged", "frauds_caught")])
    return grouped.withColumn("catch_rate_pct", pct(F.col("frauds_caught"), F.col("frauds")))


def tier_by_category(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """Risk-tier mix per merchant category (tiers ranked over all scored rows)."""
    per_receiver = with_tiers(scored).groupBy("receiver_id", "risk_tier").agg(
        F.count(F.lit(1)).alias("n"))
    joined = lookup_join(per_receiver, merchants.select("merchant_id", "merchant_category"),
                         "receiver_id", "merchant_id", "inner")
    return joined.groupBy("merchant_category", "risk_tier").agg(F.sum("n").cast("bigint").alias("txns"))


def risk_scores_table(scored: DataFrame) -> DataFrame:
    """The published nine-column risk score table."""
    return with_tiers(scored).select(*RISK_SCORE_COLUMNS)


def class_balance(rows: DataFrame) -> DataFrame:
    """Negatives, positives and their ratio (null without positives)."""
    agg = rows.agg(F.count_if(F.col("is_fraud") == 0).alias("negatives"),
                   F.count_if(F.col("is_fraud") == 1).alias("positives"))
    return agg.select("negatives", "positives",
                      F.try_divide(F.col("negatives").cast("double"),
                                   F.col("positives").cast("double")).alias("ratio"))


def class_weights(rows: DataFrame) -> DataFrame:
    """Balanced weights ``n / (2 * rows)`` per label."""
    per_label = rows.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value: a bounded window.
    everything = Window.partitionBy(F.lit(1))
    return per_label.select("is_fraud", "rows",
                            (F.sum("rows").over(everything).cast("double")
                             / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def model_input_drift(payments: DataFrame, payers: DataFrame, risk_model: DataFrame) -> DataFrame:
    """How far each model feature's monthly mean lies from the data the stored model was fitted to, in its spreads.

    ``missing`` counts payments without a value, which the model takes as 0.
    """
    rows = known_sender_payments(payments, payers)
    figures = []
    for name in MODEL_FEATURES:
        source = F.col("user_kyc_status") if name == "kyc_Verified" else raw_feature(name)
        figures.append(F.struct(F.lit(name).alias("feature"), F.count_if(source.isNull()).alias("missing"), F.avg(feature(name)).alias("mean_value")))
    monthly = (rows.groupBy(F.trunc("date", "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("txns"), F.array(*figures).alias("figures"))
               .select("month_start", "txns", F.inline("figures")))
    shift = F.try_divide(F.col("mean_value") - F.col("center"), F.col("spread")).alias("shift")
    return (monthly.join(risk_model.select("feature", "center", "spread"), "feature")
            .select("month_start", "feature", "txns", "missing", "mean_value", shift))


#: What a bare payment log must hold to be scored.
RAW_LOG_COLUMNS = ["transaction_id", "user_id", "receiver_id", "amount", "timestamp", "transaction_type", "new_device_flag",
                   "ip_location_mismatch", "failed_attempts_last_24h", "is_fraud"]


def score_raw_log(log: DataFrame, payers: DataFrame, model: StoredModel, enriched_path: str, scores_path: str) -> DataFrame:
    """Derive every model feature of a bare payment log, and publish the risk scores of its known senders.

    Of ``log``, only ``RAW_LOG_COLUMNS`` are read. The enriched payments and the scores are stored, each in
    place of its earlier table.
    """
    spark = log.sparkSession
    enriched = spark.read.parquet(write_table(enrich_raw_payments(log.select(*RAW_LOG_COLUMNS), payers, RAW_LOG_COLUMNS), enriched_path))
    known = lookup_join(enriched, payers.select("user_id", "is_high_risk_user"), "user_id", "user_id", "inner")
    return spark.read.parquet(write_table(risk_scores_table(score(known, model)), scores_path))


# Jobs over a folder of raw tables -------------------------------------------------------


def _checkpointed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability histogram written once to the shared checkpoint folder.

    Curves have one row per distinct probability, so their result is as
    large as the histogram: rather than hold a cache for as long as the
    caller keeps the result, the histogram is stored as a reliable
    checkpoint, which also cuts the scoring lineage.
    """
    checkpoint_root(spark)
    return _histogram(spark, data_dir).checkpoint(eager=True)


def pr_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(_checkpointed_histogram(spark, data_dir))


def best_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _histogram(spark, data_dir).persist()
    return bounded_result(ev.best_threshold(ev.pr_curve(hist)), hist)


def classification_metrics_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return ev.classification_metrics(scored, threshold)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _histogram(spark, data_dir).persist()
    return bounded_result(ev.roc_auc(hist), hist)


def score_cutoffs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _histogram(spark, data_dir).persist()
    out = ev.cutoff_table(spark, ev.cutoffs(hist))
    hist.unpersist()
    return out


def catch_rate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _histogram(spark, data_dir).persist()
    return bounded_result(ev.catch_rate_report(hist), hist)


def lift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _histogram(spark, data_dir).persist()
    return bounded_result(ev.lift_report(hist), hist)


def cost_benefit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _histogram(spark, data_dir).persist()
    return bounded_result(ev.cost_benefit(hist), hist)


def threshold_cost_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_cost_curve(_checkpointed_histogram(spark, data_dir))


def cost_optimal_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _histogram(spark, data_dir).persist()
    return bounded_result(ev.cost_optimal_threshold(ev.threshold_cost_curve(hist)), hist)


def threshold_predict_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return ev.threshold_predict(scored, threshold)


def review_queue_job(spark: SparkSession, data_dir: str, top_pct: int = 5) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    hist = ev.probability_histogram(scored).persist()
    cut = ev.cutoffs(hist, [top_pct])[top_pct]
    hist.unpersist()
    flagged = F.col("p") >= F.lit(cut) if cut is not None else F.lit(False)
    return scored.where(flagged).select("transaction_id", "p", "is_fraud")


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_matrix(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "payers"))


def feature_contributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, model = _inputs(spark, data_dir)
    return feature_contributions(scored, model)


def top_contributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, model = _inputs(spark, data_dir)
    return top_contributions(scored, model)


def reason_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir, with_reasons=True)
    return scored.select("transaction_id", "reason_codes")


def score_pct_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return with_tiers(scored).select("transaction_id", "risk_score", "pct_rank")


def tier_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return tier_split(scored)


def high_risk_sample_job(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    scored, _ = _inputs(spark, data_dir, with_reasons=True)
    return (with_tiers(scored).where(F.col("risk_tier") == "High")
            .select("transaction_id", "risk_score", "reason_codes")
            .orderBy("transaction_id").limit(rows))


def executive_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return executive_kpis(scored)


def investigation_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return investigation_view(scored, read_table(spark, data_dir, "merchants"))


def category_drill_through_job(spark: SparkSession, data_dir: str, category: str = "Shopping",
                               tiers: tuple[str, ...] = ("High",)) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return category_drill_through(scored, read_table(spark, data_dir, "merchants"), category, tiers)


def category_catch_rates_job(spark: SparkSession, data_dir: str, top_pct: int = 5) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    hist = ev.probability_histogram(scored).persist()
    cut = ev.cutoffs(hist, [top_pct])[top_pct]
    hist.unpersist()
    return category_catch_rates(scored, read_table(spark, data_dir, "merchants"), cut)


def tier_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir)
    return tier_by_category(scored, read_table(spark, data_dir, "merchants"))


def score_with_stored_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = _inputs(spark, data_dir, with_reasons=True)
    path = write_table(risk_scores_table(scored), table_location(warehouse_root(spark), "risk_scores"))
    return spark.read.parquet(path)


def calibrated_fraud_probability(scored: DataFrame) -> DataFrame:
    """The share of frauds at each stored-model probability ``p``, as a function that never falls.

    Class weights make ``p`` far greater than the chance of fraud. The function is the isotonic regression of
    the labels on ``p`` over all scored rows, so its mean is the share of frauds.
    """
    checkpoint_root(scored.sparkSession)
    scored = scored.select("transaction_id", "p", "is_fraud").checkpoint()
    fitted = isotonic_fit(ev.probability_histogram(scored).checkpoint())
    return scored.join(fitted.select("p", F.col("fitted").alias("fraud_probability")), "p").select("transaction_id", "p", "fraud_probability")


def calibrated_fraud_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrated_fraud_probability(_inputs(spark, data_dir)[0])


def model_input_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_input_drift(*(read_table(spark, data_dir, n) for n in ("payments", "payers", "risk_model")))


def score_raw_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = table_location(warehouse_root(spark), "raw_log")
    log, payers, risk_model = (read_table(spark, data_dir, n) for n in ("payments", "payers", "risk_model"))
    return score_raw_log(log, payers, load_model(risk_model), f"{root}/enriched_payments", f"{root}/risk_scores")


def imbalance_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = known_sender_payments(read_table(spark, data_dir, "payments"),
                                 read_table(spark, data_dir, "payers"))
    return class_balance(rows)


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = known_sender_payments(read_table(spark, data_dir, "payments"),
                                 read_table(spark, data_dir, "payers"))
    return class_weights(rows)
