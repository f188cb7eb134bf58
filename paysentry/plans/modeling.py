"""Model training jobs: split, scaler, three classifiers, holdout figures,
comparison, production refit and the published risk scores.

All jobs share one feature table (distinct payments of known payers, the 13
features and the label) and one stratified split with seed 42.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.columns import round_half_even
from paysentry.operators import evaluation as ev
from paysentry.operators import models as md
from paysentry.operators.features import MODEL_FEATURES, feature, feature_matrix, known_sender_payments
from paysentry.operators.results import bounded_result
from paysentry.operators.scoring import StoredModel, Term, load_model, probability, score
from paysentry.operators.tree_reasons import contribution_reasons, contributions, tree_leaves
from paysentry.plans.risk import risk_scores_table
from paysentry.session import checkpoint_root, warehouse_root
from paysentry.sources.tables import read_table
from paysentry.sources.warehouse import table_location, write_table

MODEL_NAMES = ["logistic_regression", "random_forest", "boosted_trees"]


def split_features(payments: DataFrame, payers: DataFrame) -> DataFrame:
    """Feature rows with their ``split``, stored once as a reliable checkpoint.

    Scaler statistics, class counts, the learners and the holdout predictions
    all read these rows. The checkpoint in the shared checkpoint folder cuts
    the de-duplication and feature lineage, so a lost executor costs a
    re-read rather than a recomputation, and no cache outlives the job.
    """
    checkpoint_root(payments.sparkSession)
    return md.assign_split(feature_matrix(payments, payers)).checkpoint(eager=True)


def logistic_probabilities(model: StoredModel, rows: DataFrame) -> DataFrame:
    return rows.select("transaction_id", probability(model, precomputed=True).alias("probability"),
                       "is_fraud")


def holdout_figures(holdout: DataFrame, p_col: str = "probability") -> dict:
    """Best threshold, precision, recall, F1 and ROC-AUC on holdout probabilities."""
    hist = ev.probability_histogram(holdout, p_col).persist()
    best = ev.best_threshold(ev.pr_curve(hist)).first()
    t = float(best["threshold"])
    metrics = ev.classification_metrics(holdout, t, p_col).first()
    auc = ev.roc_auc(hist).first()["roc_auc"]
    hist.unpersist()
    return {"threshold": t, "precision": metrics["precision"], "recall": metrics["recall"],
            "f1": metrics["f1"], "roc_auc": auc}


def holdout_probabilities(features: DataFrame) -> DataFrame:
    """Logistic-model probabilities of the holdout rows (scaler and model from training rows)."""
    model, _ = md.fit_logistic(features.where(F.col("split") == "train"))
    return logistic_probabilities(model, features.where(F.col("split") == "test"))


def holdout_evaluation(features: DataFrame, holdout: DataFrame | None = None) -> DataFrame:
    """Honest holdout figures of the logistic model (scaler and model from training rows)."""
    holdout = holdout if holdout is not None else holdout_probabilities(features)
    figures = holdout_figures(holdout)
    return features.sparkSession.createDataFrame(
        [(figures["threshold"], figures["precision"], figures["recall"], figures["f1"],
          figures["roc_auc"])],
        "threshold double, precision double, recall double, f1 double, roc_auc double")


def holdout_catch_rates(features: DataFrame, holdout: DataFrame | None = None) -> DataFrame:
    """Catch rate per review share over the logistic model's holdout probabilities (five rows)."""
    holdout = holdout if holdout is not None else holdout_probabilities(features)
    hist = ev.probability_histogram(holdout, "probability").persist()
    return bounded_result(ev.catch_rate_report(hist), hist)


def model_comparison(features: DataFrame) -> DataFrame:
    """Threshold, precision, recall, F1 and ROC-AUC of three models on one holdout (3 decimals)."""
    train = features.where(F.col("split") == "train")
    test = features.where(F.col("split") == "test")
    logistic, _ = md.fit_logistic(train)
    holdouts = {
        "logistic_regression": logistic_probabilities(logistic, test),
        "random_forest": md.tree_probabilities(md.fit_forest(train), test),
        "boosted_trees": md.tree_probabilities(md.fit_boosted(train), test),
    }
    rows = []
    for name in MODEL_NAMES:
        f = holdout_figures(holdouts[name])
        rows.append((name, f["threshold"], f["precision"], f["recall"], f["f1"], f["roc_auc"]))
    table = features.sparkSession.createDataFrame(
        rows, "model string, best_threshold double, precision double, recall double, f1 double,"
              " roc_auc double")
    return table.select("model", *[round_half_even(F.col(c), 3).alias(c) for c in
                                   ("best_threshold", "precision", "recall", "f1", "roc_auc")])


def best_model(comparison: DataFrame) -> DataFrame:
    """The model with the highest rounded holdout ROC-AUC (ties: name order)."""
    return comparison.orderBy(F.desc("roc_auc"), "model").limit(1).select("model", "roc_auc")


def model_table(model: StoredModel, phrases: dict[str, str | None], spark: SparkSession) -> DataFrame:
    """A fitted model in stored-model layout: intercept row, then one row per feature."""
    rows = [("intercept", 0, 0.0, 1.0, model.intercept, None)]
    rows += [(t.feature, t.position, t.center, t.spread, t.coefficient, phrases.get(t.feature))
             for t in model.terms]
    return spark.createDataFrame(rows, "feature string, position int, center double, spread double,"
                                       " coefficient double, reason_phrase string")


def with_phrases(model: StoredModel, phrases: dict[str, str | None]) -> StoredModel:
    return StoredModel(model.intercept, tuple(
        Term(t.feature, t.position, t.center, t.spread, t.coefficient, phrases.get(t.feature))
        for t in model.terms))


def stored_phrases(risk_model: DataFrame) -> dict[str, str | None]:
    return {t.feature: t.phrase for t in load_model(risk_model).terms}


def production_model_export(features: DataFrame, risk_model: DataFrame, path: str) -> DataFrame:
    """Refit scaler and logistic model on all rows and write them in stored-model layout."""
    model, _ = md.fit_logistic(features)
    spark = features.sparkSession
    return spark.read.parquet(write_table(model_table(model, stored_phrases(risk_model), spark), path))


def risk_scoring(payments: DataFrame, payers: DataFrame, risk_model: DataFrame, path: str) -> dict:
    """Holdout evaluation, catch-rate table, refit on all rows and publish risk scores.

    Returns the four outputs: holdout figures, catch rates, the stored
    ``risk_scores`` table and a five-row sample of High-tier payments.
    The others are stored beside it, as ``<path>_holdout``, ``_catch_rates`` and ``_sample``.
    """
    features = split_features(payments, payers)
    probs = holdout_probabilities(features).persist()
    holdout = holdout_evaluation(features, probs)
    catch = holdout_catch_rates(features, probs)
    probs.unpersist()
    production, _ = md.fit_logistic(features)
    model = with_phrases(production, stored_phrases(risk_model))
    scored = score(known_sender_payments(payments, payers), model)
    published = payments.sparkSession.read.parquet(write_table(risk_scores_table(scored), path))
    sample = (published.where(F.col("risk_tier") == "High")
              .select("transaction_id", "risk_score", "reason_codes").orderBy("transaction_id").limit(5))
    out = {"holdout": holdout, "catch_rates": catch, "sample": sample}
    spark = payments.sparkSession
    stored = {name: spark.read.parquet(write_table(table, f"{path}_{name}")) for name, table in out.items()}
    return stored | {"risk_scores": published}


def tree_reason_codes(features: DataFrame, risk_model: DataFrame) -> DataFrame:
    """Boosted trees fitted to all rows, and each row's score taken apart by feature.

    ``margin`` is the log-odds of fraud, ``base_value`` its mean with no feature known, and the
    ``contributions``, in the stored model's order, make up the difference. The reasons use its phrases.
    """
    spark = features.sparkSession
    stored = load_model(risk_model)
    model = md.fit_boosted(features, stored.features)
    leaves = tree_leaves(spark, model)
    scored = model.transform(md.assemble(features, stored.features))
    explained = scored.select("transaction_id", (2 * vector_to_array("rawPrediction")[1]).alias("margin"),
                              F.lit(sum(leaf.expected for leaf in leaves)).alias("base_value"),
                              contributions(leaves, stored.features).alias("contributions"))
    return explained.withColumn("reason_codes", contribution_reasons(F.col("contributions"), stored))


def monthly_backtest(features: DataFrame) -> DataFrame:
    """The logistic model as it would have run: fitted to all earlier months, tested on the next.

    ``features`` has the model's features, ``is_fraud`` and ``month``. One row per month but the first. Figures
    that a month's labels can't give are null, and so are both if the earlier months lack a label.
    """
    spark = features.sparkSession
    counts = {}
    for r in features.groupBy("month").pivot(md.LABEL, [0, 1]).count().na.fill(0).orderBy("month").collect():
        counts[r["month"]] = (r["0"], r["1"])
    months = list(counts)
    p, rows = F.lit(None).cast("double"), []
    for i, month in enumerate(months[1:], 1):
        genuine, frauds = (sum(counts[m][k] for m in months[:i]) for k in (0, 1))
        rows.append((month, genuine + frauds, sum(counts[month]), counts[month][1]))
        if genuine and frauds:
            model, _ = md.fit_logistic(features.where(F.col("month") < F.lit(month)))
            p = F.when(F.col("month") == F.lit(month), probability(model, precomputed=True)).otherwise(p)
    months_table = spark.createDataFrame(rows, "month_start date, train_rows long, test_rows long, frauds long")
    scored = features.select("month", p.alias("p"), md.LABEL).where("p IS NOT NULL")
    hist = scored.groupBy("month", "p").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(md.LABEL) == 1).alias("pos")).checkpoint()
    figures = ev.grouped_roc_auc(hist, "month").join(ev.grouped_catch_rates(hist, "month", 0.95), "month", "left")
    return (months_table.join(figures, F.col("month") == F.col("month_start"), "left")
            .select("month_start", "train_rows", "test_rows", "frauds", "roc_auc", "catch_rate_pct"))


def assign_three_parts(rows: DataFrame) -> DataFrame:
    """Add ``part``: ``holdout`` (a fifth), ``validation`` (a fifth of the rest) or ``train``, stratified by label."""
    checkpoint_root(rows.sparkSession)
    first = md.assign_split(rows).checkpoint()
    rest = md.assign_split(first.where("split = 'train'").drop("split"), seed=f"{md.SPLIT_SEED}-validation")
    return (first.where("split = 'test'").withColumn("split", F.lit("holdout"))
            .unionByName(rest.withColumn("split", F.when(F.col("split") == "test", "validation").otherwise("train")))
            .withColumnRenamed("split", "part"))


def three_way_evaluation(parts: DataFrame) -> DataFrame:
    """The threshold that is best on validation rows, and what it achieves on the holdout.

    The holdout has no influence on the model or the threshold, so its figures are not flattered.
    """
    sizes = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    model, _ = md.fit_logistic(parts.where("part = 'train'"))
    validation, holdout = (logistic_probabilities(model, parts.where(F.col("part") == part)).checkpoint() for part in ("validation", "holdout"))
    best = ev.best_threshold(ev.pr_curve(ev.probability_histogram(validation, "probability").checkpoint())).first()
    on_holdout = ev.classification_metrics(holdout, best["threshold"], "probability").first()
    auc = ev.roc_auc(ev.probability_histogram(holdout, "probability")).first()["roc_auc"]
    row = (*(sizes.get(part, 0) for part in ("train", "validation", "holdout")), best["threshold"], best["f1"],
           on_holdout["precision"], on_holdout["recall"], on_holdout["f1"], auc)
    return parts.sparkSession.createDataFrame([row], "train_rows long, validation_rows long, holdout_rows long, threshold double,"
                                                     " validation_f1 double, precision double, recall double, f1 double, roc_auc double")


# Jobs over a folder of raw tables -------------------------------------------------------


def _pay(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "payers")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.assign_split(feature_matrix(*_pay(spark, data_dir))).select(
        "transaction_id", "is_fraud", "split")


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = md.scaler_stats(feature_matrix(*_pay(spark, data_dir)))
    return spark.createDataFrame([(f, i + 1, m, s) for i, (f, m, s) in enumerate(stats)],
                                 "feature string, position int, center double, spread double")


def train_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = md.fit_logistic(feature_matrix(*_pay(spark, data_dir)))
    rows = [("intercept", 0, model.intercept)] + [(t.feature, t.position, t.coefficient)
                                                  for t in model.terms]
    return spark.createDataFrame(rows, "feature string, position int, coefficient double")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = split_features(*_pay(spark, data_dir))
    model = md.fit_forest(features.where(F.col("split") == "train"))
    return md.tree_probabilities(model, features.where(F.col("split") == "test"))


def train_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    features = split_features(*_pay(spark, data_dir))
    model = md.fit_boosted(features.where(F.col("split") == "train"))
    return md.tree_probabilities(model, features.where(F.col("split") == "test"))


def holdout_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_evaluation(split_features(*_pay(spark, data_dir)))


def holdout_catch_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_catch_rates(split_features(*_pay(spark, data_dir)))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return model_comparison(split_features(*_pay(spark, data_dir)))


def best_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return best_model(model_comparison(split_features(*_pay(spark, data_dir))))


def production_model_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_model_export(feature_matrix(*_pay(spark, data_dir)),
                                   read_table(spark, data_dir, "risk_model"),
                                   table_location(warehouse_root(spark), "risk_model_export"))


def risk_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    payments, payers = _pay(spark, data_dir)
    out = risk_scoring(payments, payers, read_table(spark, data_dir, "risk_model"),
                       table_location(warehouse_root(spark), "risk_scores_refit"))
    return out["risk_scores"]


def tree_reason_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return tree_reason_codes(feature_matrix(*_pay(spark, data_dir)).checkpoint(), read_table(spark, data_dir, "risk_model"))


def monthly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    month = F.trunc("date", "month").alias("month")
    rows = known_sender_payments(*_pay(spark, data_dir)).select(month, *[feature(f).alias(f) for f in MODEL_FEATURES], "is_fraud")
    return monthly_backtest(rows.checkpoint())


def three_way_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return three_way_evaluation(assign_three_parts(feature_matrix(*_pay(spark, data_dir))).checkpoint())
