"""Exact contributions of features to the scores of boosted trees.

A feature's contribution is its Shapley value: the mean change of the expected score when the feature becomes
known, over all orders in which features can become known. At a split on an unknown feature, both branches
count by their share of the training weight.

A leaf adds its value times a factor for each feature on its path: whether the row passes the feature's splits,
or the share of the weight that does, while the feature is unknown. A path has few features, so all answers are
worked out beforehand: a table for each leaf has the contributions for every set of passed features. The splits cut
each feature into a few ranges, and leaves that share features are added up in one table by range, so that
explaining a row takes about one look for each tree.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paysentry.operators.scoring import NO_SIGNAL, StoredModel
from paysentry.session import checkpoint_root, fresh_dir


@dataclass
class Leaf:
    """A leaf's value and, for each feature on its path, the bounds that a row must lie in and the share that does."""
    value: float
    path: dict[int, tuple[float, float, float]]
    features: list[int] = field(init=False)
    table: np.ndarray = field(init=False)

    def __post_init__(self):
        self.features = list(self.path)
        shares = [share for *_, share in self.path.values()]
        n = len(shares)
        self.table = np.zeros((2**n, n))
        for passed, i in itertools.product(range(2**n), range(n)):
            others = [j for j in range(n) if j != i]
            mean = 0.0
            for size in range(n):
                for known in itertools.combinations(others, size):
                    factors = (passed >> j & 1 if j in known else shares[j] for j in others)
                    mean += math.prod(factors) / (n * math.comb(n - 1, size))
            self.table[passed, i] = self.value * mean * ((passed >> i & 1) - shares[i])

    @property
    def expected(self) -> float:
        return self.value * math.prod(share for *_, share in self.path.values())


def tree_leaves(spark: SparkSession, model) -> list[Leaf]:
    """The leaves of a boosted-tree classifier, whose values add up to the log-odds of class 1.

    The model is stored and read back as a table with a row for each node; their number is bounded by the
    rounds and depth of its training.
    """
    path = fresh_dir(checkpoint_root(spark), "boosted-trees")
    model.write().save(path)
    trees: dict[int, dict[int, dict]] = {}
    for r in spark.read.parquet(f"{path}/data").selectExpr("treeID", "nodeData.*").collect():
        trees.setdefault(r["treeID"], {})[r["id"]] = r
    leaves = []

    def walk(nodes: dict, node, scale: float, bounds: dict) -> None:
        if node["leftChild"] < 0:
            leaves.append(Leaf(scale * node["prediction"], bounds))
            return
        feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
        low, high, share = bounds.get(feature, (-math.inf, math.inf, 1.0))
        left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
        # The first of a node's statistics is its weight.
        part = left["impurityStats"][0] / (left["impurityStats"][0] + right["impurityStats"][0])
        walk(nodes, left, scale, bounds | {feature: (low, min(high, cut), share * part)})
        walk(nodes, right, scale, bounds | {feature: (max(low, cut), high, share * (1 - part))})

    for tree, weight in enumerate(model.treeWeights):
        # The classifier's probability is that of twice its sum as log-odds.
        walk(trees[tree], trees[tree][0], 2 * weight, {})
    return leaves


def explain(rows: np.ndarray, leaves: list[Leaf]) -> np.ndarray:
    """The contribution of each feature (columns) to each row's score."""
    out = np.zeros(rows.shape[::-1])
    columns = np.ascontiguousarray(rows.T)
    for leaf in leaves:
        passed = np.zeros(len(rows), np.int64)
        for k, (feature, (low, high, _)) in enumerate(leaf.path.items()):
            passed |= ((columns[feature] > low) & (columns[feature] <= high)).astype(np.int64) << k
        for k, feature in enumerate(leaf.features):
            out[feature] += leaf.table[passed, k]
    return out.T


class RangeTables:
    """The sums of :func:`explain` for every combination of ranges, in tables of at most ``most`` rows."""

    def __init__(self, leaves: list[Leaf], features: int, most: int = 1024):
        cuts = lambda some: [sorted({v for leaf in some for v in leaf.path.get(i, ())[:2] if math.isfinite(v)}) for i in range(features)]
        groups: list[list[Leaf]] = [[]]
        for leaf in leaves:
            if groups[-1] and math.prod(len(c) + 1 for c in cuts([*groups[-1], leaf])) > most:
                groups.append([])
            groups[-1].append(leaf)
        self.cuts = [np.array(c) for c in cuts(leaves)]
        self.tables = []
        for group in groups:
            own, steps, size = cuts(group), {}, 1
            for i in range(features):
                if own[i]:  # the row of the table moves on by this much for each range of the whole model
                    steps[i] = size * np.searchsorted(own[i], np.append(self.cuts[i], math.inf))
                    size *= len(own[i]) + 1
            grid = np.zeros((size, features))
            row, step = np.arange(size), 1
            for i in steps:
                grid[:, i] = np.append(own[i], math.inf)[row // step % (len(own[i]) + 1)]
                step *= len(own[i]) + 1
            self.tables.append((steps, explain(grid, group)))

    def explain(self, rows: np.ndarray) -> np.ndarray:
        ranges = [np.searchsorted(c, column) for c, column in zip(self.cuts, np.ascontiguousarray(rows.T))]
        out = np.zeros(rows.shape)
        for steps, table in self.tables:
            out += table[sum((step[ranges[i]] for i, step in steps.items()), np.zeros(len(rows), np.int64))]
        return out


def contributions(leaves: list[Leaf], features: list[str]) -> Column:
    """An array with the contribution of each of the feature columns."""
    tables = RangeTables(leaves, len(features))

    @F.arrow_udf("array<double>")
    def explained(rows: pa.Array) -> pa.Array:
        found = tables.explain(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(features)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(features)), pa.array(found.reshape(-1)))

    return explained(F.array(*features))


def contribution_reasons(values: Column, model: StoredModel, k: int = 3) -> Column:
    """The phrases of the ``k`` largest contributions above zero (equal ones: higher position first)."""
    ranked = F.array(*[F.struct(values[i].alias("value"), F.lit(t.position).alias("position"), F.lit(t.phrase or t.feature).alias("phrase"))
                       for i, t in enumerate(model.terms)])
    phrases = F.transform(F.filter(F.slice(F.sort_array(ranked, asc=False), 1, k), lambda s: s["value"] > 0), lambda s: s["phrase"])
    return F.when(F.size(phrases) > 0, F.array_join(phrases, "; ")).otherwise(NO_SIGNAL)
