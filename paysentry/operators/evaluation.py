"""Threshold curves, metrics, cutoffs and review-workload reports.

Everything starts from a probability histogram: one row per distinct
probability with its row and fraud counts. Curves and ROC-AUC need running
sums in probability order, which :mod:`paysentry.operators.ordering` computes
in parallel buckets. Cutoffs are exact linear-interpolation percentiles;
only the five cutoff values reach the driver, and the workload counts are
then one conditional aggregate over the histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.columns import round_half_even
from paysentry.operators.ordering import grouped_linear_percentiles, linear_percentiles, running_totals

REVIEW_SHARES = [1, 3, 5, 10, 20]
F1_EPSILON = 1e-9


def probability_histogram(scored: DataFrame, p_col: str = "p", label_col: str = "is_fraud") -> DataFrame:
    """One row per distinct probability: ``p``, rows ``n`` and frauds ``pos``."""
    return (scored.groupBy(F.col(p_col).alias("p"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col(label_col) == 1).alias("pos")))


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def pr_curve(hist: DataFrame, buckets: int | None = None) -> DataFrame:
    """Precision, recall and F1 when flagging ``p >= threshold``, per distinct ``p``."""
    cum = running_totals(hist, "p", ["n", "pos"], buckets)
    flagged = F.col("n_total") - F.col("n_before")
    tp = F.col("pos_total") - F.col("pos_before")
    precision = _ratio(tp, flagged)
    recall = _ratio(tp, F.col("pos_total"))
    out = cum.select(F.col("p").alias("threshold"), flagged.cast("bigint").alias("flagged"),
                     tp.cast("bigint").alias("tp"), precision.alias("precision"),
                     recall.alias("recall"))
    return out.withColumn(
        "f1", F.lit(2.0) * F.col("precision") * F.col("recall")
        / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON)))


def best_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the greatest F1; ties go to the lowest threshold."""
    return (curve.orderBy(F.desc("f1"), F.asc("threshold")).limit(1)
            .select("threshold", "precision", "recall", "f1"))


def classification_metrics(scored: DataFrame, threshold: float, p_col: str = "p",
                           label_col: str = "is_fraud") -> DataFrame:
    """Confusion counts, precision, recall and F1 of the fraud class at ``p >= threshold``."""
    pred = F.col(p_col) >= F.lit(threshold)
    fraud = F.col(label_col) == 1
    counts = scored.agg(F.count_if(pred & fraud).alias("tp"), F.count_if(pred & ~fraud).alias("fp"),
                        F.count_if(~pred & fraud).alias("fn"), F.count_if(~pred & ~fraud).alias("tn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def roc_auc(hist: DataFrame, buckets: int | None = None) -> DataFrame:
    """Exact ROC-AUC with ties counted one half; null if a class is empty.

    Numerator ``sum(pos * (2 * neg_below + neg))`` is summed as an exact
    decimal, so the result does not depend on partitioning.
    """
    with_neg = hist.withColumn("neg", F.col("n") - F.col("pos"))
    cum = running_totals(with_neg, "p", ["neg"], buckets)
    term = (F.col("pos").cast("decimal(38,0)")
            * (F.lit(2) * F.col("neg_before") + F.col("neg")).cast("decimal(38,0)"))
    agg = cum.agg(F.sum("pos").cast("bigint").alias("positives"),
                  F.sum("neg").cast("bigint").alias("negatives"),
                  F.sum(term).alias("num"))
    den = F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select("positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("num").cast("double") / den).alias("roc_auc"))


def grouped_roc_auc(hist: DataFrame, group: str) -> DataFrame:
    """``roc_auc`` for each group of a histogram with a row per group and probability; null if a class is empty."""
    cum = running_totals(hist.withColumn("neg", F.col("n") - F.col("pos")), "p", ["neg"], group_col=group)
    pairs = F.sum(F.col("pos").cast("decimal(38,0)") * (2 * F.col("neg_before") + F.col("neg")).cast("decimal(38,0)"))
    sums = cum.groupBy(group).agg(pairs.cast("double").alias("pairs"), (2.0 * F.sum("pos") * F.sum("neg")).alias("all"))
    return sums.select(group, F.try_divide("pairs", "all").alias("roc_auc"))


def grouped_catch_rates(hist: DataFrame, group: str, quantile: float) -> DataFrame:
    """The share of each group's frauds, in percent, at or above that quantile of its probabilities; null without frauds."""
    cut = F.lit(None).cast("double")
    for name, values in grouped_linear_percentiles(hist, group, "p", "n", [quantile]).items():
        cut = F.when(F.col(group) == F.lit(name), F.lit(values[quantile])).otherwise(cut)
    caught = F.sum(F.when(F.col("p") >= cut, F.col("pos")).otherwise(0))
    return hist.groupBy(group).agg(F.try_divide(100.0 * caught, F.sum("pos")).alias("catch_rate_pct"))


def cutoffs(hist: DataFrame, shares: list[int] | None = None,
            buckets: int | None = None) -> dict[int, float | None]:
    """Exact cutoff per review share: percentile ``100 - share`` of ``p``."""
    shares = shares or REVIEW_SHARES
    values = linear_percentiles(hist, "p", "n", [(100 - s) / 100 for s in shares],
                                buckets=buckets)
    return {s: values[(100 - s) / 100] for s in shares}


def cutoff_table(spark, cuts: dict[int, float | None]) -> DataFrame:
    return spark.createDataFrame([(int(s), c) for s, c in cuts.items()], "top_pct int, cutoff double")


def workload_counts(hist: DataFrame, cuts: dict[int, float | None]) -> DataFrame:
    """Flagged rows and frauds caught per review share, in one pass over the histogram."""
    aggs = [F.sum("n").alias("rows"), F.sum("pos").alias("frauds")]
    for s, c in cuts.items():
        hit = F.col("p") >= F.lit(c) if c is not None else F.lit(False)
        aggs += [F.sum(F.when(hit, F.col("n")).otherwise(0)).alias(f"f{s}"),
                 F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias(f"c{s}")]
    wide = hist.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(int(s)).alias("top_pct"), F.col(f"f{s}").alias("flagged"),
                 F.col(f"c{s}").alias("frauds_caught")) for s in cuts]))
    return wide.select(rows.alias("w"), F.col("rows").cast("bigint").alias("rows"),
                       F.col("frauds").cast("bigint").alias("total_frauds")).select(
        "w.top_pct", F.coalesce(F.col("w.flagged"), F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce(F.col("w.frauds_caught"), F.lit(0)).cast("bigint").alias("frauds_caught"),
        F.coalesce(F.col("total_frauds"), F.lit(0)).cast("bigint").alias("total_frauds"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def catch_rate_report(hist: DataFrame, shares: list[int] | None = None) -> DataFrame:
    """Flagged rows, frauds caught, total frauds and catch rate (1 decimal) per share."""
    counts = workload_counts(hist, cutoffs(hist, shares))
    rate = F.try_divide(F.lit(100.0) * F.col("frauds_caught"), F.col("total_frauds").cast("double"))
    return counts.select("top_pct", "flagged", "frauds_caught", "total_frauds",
                         round_half_even(rate, 1).alias("catch_rate_pct")).orderBy("top_pct")


def lift_report(hist: DataFrame, shares: list[int] | None = None) -> DataFrame:
    """Unrounded catch rate and lift over random review (1 decimal) per share."""
    counts = workload_counts(hist, cutoffs(hist, shares))
    rate = F.try_divide(F.lit(100.0) * F.col("frauds_caught"), F.col("total_frauds").cast("double"))
    return counts.select("top_pct", rate.alias("catch_rate_pct")).select(
        "top_pct", "catch_rate_pct",
        round_half_even(F.col("catch_rate_pct") / F.col("top_pct"), 1).alias("lift")).orderBy("top_pct")


def cost_benefit(hist: DataFrame, shares: list[int] | None = None, loss_per_fraud: float = 8000.0,
                 review_cost: float = 25.0, volume: float = 50000.0) -> DataFrame:
    """Estimated monthly net savings of reviewing each top-scored share.

    prevented = volume * fraud_rate * catch_rate * loss; cost = volume * share * review cost.
    """
    counts = workload_counts(hist, cutoffs(hist, shares))
    catch = F.try_divide(F.col("frauds_caught").cast("double"), F.col("total_frauds").cast("double"))
    rate = F.try_divide(F.col("total_frauds").cast("double"), F.col("rows").cast("double"))
    out = counts.select("top_pct", catch.alias("catch_rate"), rate.alias("fraud_rate"))
    out = out.withColumn("prevented_loss", F.lit(volume) * F.col("fraud_rate") * F.col("catch_rate")
                         * F.lit(loss_per_fraud))
    out = out.withColumn("review_cost", F.lit(volume) * F.col("top_pct") / F.lit(100.0)
                         * F.lit(review_cost))
    return out.withColumn("net_savings", F.col("prevented_loss") - F.col("review_cost")).orderBy("top_pct")


def threshold_cost_curve(hist: DataFrame, loss_per_fraud: float = 8000.0, review_cost: float = 25.0,
                         volume: float = 50000.0) -> DataFrame:
    """Net savings of flagging ``p >= threshold``, for every distinct ``p``.

    The economics of :func:`cost_benefit`, with the review share taken from
    the rows each threshold flags instead of five fixed shares:
    prevented = volume * fraud_rate * catch_rate * loss and
    cost = volume * flagged share * review cost.
    """
    cum = running_totals(hist, "p", ["n", "pos"])
    flagged = F.col("n_total") - F.col("n_before")
    caught = F.col("pos_total") - F.col("pos_before")
    share = F.try_divide(flagged.cast("double"), F.col("n_total").cast("double"))
    catch = F.try_divide(caught.cast("double"), F.col("pos_total").cast("double"))
    rate = F.try_divide(F.col("pos_total").cast("double"), F.col("n_total").cast("double"))
    prevented = F.lit(volume) * rate * catch * F.lit(loss_per_fraud)
    cost = F.lit(volume) * share * F.lit(review_cost)
    return cum.select(F.col("p").alias("threshold"), flagged.cast("bigint").alias("flagged"),
                      caught.cast("bigint").alias("frauds_caught"), share.alias("review_share"),
                      catch.alias("catch_rate"), prevented.alias("prevented_loss"),
                      cost.alias("review_cost"), (prevented - cost).alias("net_savings"))


def cost_optimal_threshold(curve: DataFrame) -> DataFrame:
    """The curve row with the greatest net savings; ties go to the highest threshold (less review)."""
    return curve.where(F.col("net_savings").isNotNull()).orderBy(
        F.desc("net_savings"), F.desc("threshold")).limit(1)


def threshold_predict(scored: DataFrame, threshold: float = 0.5, p_col: str = "p") -> DataFrame:
    """Prediction 1 when ``p >= threshold`` (the threshold itself predicts 1)."""
    return scored.select("transaction_id", F.col(p_col).alias("p"),
                         (F.col(p_col) >= F.lit(threshold)).cast("int").alias("predicted"))
