"""Evaluation without looking ahead, tree explanations by brute force, and the exported model."""

import datetime as dt
import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from paysentry.operators.features import feature_matrix
from paysentry.operators.scoring import StoredModel, Term, reason_codes
from paysentry.operators.tree_reasons import explain
from paysentry.plans import modeling
from paysentry.session import checkpoint_root
from paysentry.sources.tables import read_table


@pytest.fixture(scope="module")
def features(spark):
    checkpoint_root(spark)
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    return feature_matrix(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "payers")).checkpoint()


def plain_auc(p, y):
    frauds, genuine = p[y == 1], p[y == 0]
    return np.mean([(f > genuine).mean() + (f == genuine).mean() / 2 for f in frauds])


# Tree explanations ----------------------------------------------------------------------


def expected(nodes, node, row, known):
    """The mean prediction below a node if only some features of the row are known."""
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    feature = node["split"]["featureIndex"]
    if feature in known:
        return expected(nodes, left if row[feature] <= node["split"]["leftCategoriesOrThreshold"][0] else right, row, known)
    a, b = left["impurityStats"][0], right["impurityStats"][0]
    return (a * expected(nodes, left, row, known) + b * expected(nodes, right, row, known)) / (a + b)


# Learners -------------------------------------------------------------------------------


# Evaluation -----------------------------------------------------------------------------


def test_holdout_has_no_influence_on_the_threshold(spark, features):
    parts = modeling.assign_three_parts(features).checkpoint()
    sizes = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    n = features.count()
    holdout = math.ceil(n / 5)
    assert sizes == {"holdout": holdout, "validation": math.ceil((n - holdout) / 5), "train": n - holdout - math.ceil((n - holdout) / 5)}
    assert parts.select("transaction_id").distinct().count() == n
    share = features.agg(F.avg("is_fraud")).first()[0]
    for r in parts.groupBy("part").agg(F.sum("is_fraud").alias("frauds"), F.count("*").alias("n")).collect():
        assert abs(r["frauds"] - share * r["n"]) <= 2
    found = modeling.three_way_evaluation(parts).first()
    flipped = parts.withColumn("is_fraud", F.when(F.col("part") == "holdout", 1 - F.col("is_fraud")).otherwise(F.col("is_fraud")))
    other = modeling.three_way_evaluation(flipped).first()
    assert (found["threshold"], found["validation_f1"]) == (other["threshold"], other["validation_f1"])
    assert found["roc_auc"] == pytest.approx(1 - other["roc_auc"])


def test_best_model_of_a_tie(spark):
    rows = spark.createDataFrame([("random_forest", 0.7), ("boosted_trees", 0.7), ("logistic_regression", 0.6)], "model string, roc_auc double")
    assert tuple(modeling.best_model(rows).first()) == ("boosted_trees", 0.7)


def test_reasons_are_ranked_once(spark):
    model = StoredModel(0.0, (Term("amount", 1, 0.0, 1.0, 1.0, "Large amount"),))
    rows = spark.createDataFrame([(2.0,), (-2.0,)], "amount double").select(reason_codes(model).alias("reasons"))
    assert [r["reasons"] for r in rows.collect()] == ["Large amount", "No strong risk signal"]
    assert rows._jdf.queryExecution().analyzed().toString().count("sort_array(") == 1
