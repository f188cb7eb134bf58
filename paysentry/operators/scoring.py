"""Scoring with a stored logistic model: probability, score, tier and reasons.

A stored model is a small table (one row per term: intercept plus one row
per feature with its scaler centre and spread, coefficient and a reason
phrase). It is read once on the driver and turned into column expressions,
so scoring is a plain projection inside whole-stage code generation, with no
join and no Python per row. It works the same on a stream.

Tiers rank the rounded score over the whole population. The rounded score
has at most 1,001 distinct values (0.0 to 100.0), so the rank is computed on
that histogram and broadcast back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import round_half_even
from paysentry.operators.features import feature

NO_SIGNAL = "No strong risk signal"
TIER_EDGES = (0.80, 0.95)


@dataclass(frozen=True)
class Term:
    feature: str
    position: int
    center: float
    spread: float
    coefficient: float
    phrase: str | None


@dataclass(frozen=True)
class StoredModel:
    intercept: float
    terms: tuple[Term, ...]

    @property
    def features(self) -> list[str]:
        return [t.feature for t in self.terms]


MAX_MODEL_ROWS = 10_000


def load_model(risk_model: DataFrame) -> StoredModel:
    """Read a model table (one row per term, a few rows) into a :class:`StoredModel`.

    The table is checked against ``MAX_MODEL_ROWS`` before it reaches the
    driver; a larger table is refused rather than cut.
    """
    rows = risk_model.select("feature", "position", "center", "spread", "coefficient",
                             "reason_phrase").limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"the model table has more than {MAX_MODEL_ROWS} rows")
    return model_from_rows([r.asDict() for r in rows])


def model_from_rows(rows: list[dict]) -> StoredModel:
    intercept = 0.0
    terms = []
    for r in sorted(rows, key=lambda r: r["position"]):
        if r["feature"] == "intercept":
            intercept = float(r["coefficient"])
            continue
        if not r["spread"]:
            raise ValueError(f"feature {r['feature']!r} has a zero spread")
        terms.append(Term(r["feature"], int(r["position"]), float(r["center"]),
                          float(r["spread"]), float(r["coefficient"]), r["reason_phrase"]))
    if not terms:
        raise ValueError("the model table has no feature terms")
    return StoredModel(intercept, tuple(terms))


def _value(name: str, precomputed: bool) -> Column:
    """A feature from payment columns, or an already-built feature column."""
    return F.col(name) if precomputed else feature(name)


def standardized(term: Term, precomputed: bool = False) -> Column:
    return (_value(term.feature, precomputed) - F.lit(term.center)) / F.lit(term.spread)


def contribution(term: Term, precomputed: bool = False) -> Column:
    return standardized(term, precomputed) * F.lit(term.coefficient)


def logit(model: StoredModel, precomputed: bool = False) -> Column:
    out = F.lit(model.intercept)
    for t in model.terms:
        out = out + contribution(t, precomputed)
    return out


def probability(model: StoredModel, precomputed: bool = False) -> Column:
    """Fraud probability; ``precomputed`` reads feature columns of a feature table."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit(model, precomputed)))


def risk_score(p: Column) -> Column:
    """0-100 score with one decimal, rounded half to even."""
    return round_half_even(p * F.lit(100.0), 1)


def ranked_contributions(model: StoredModel) -> Column:
    """All contributions as structs, largest first (equal values: higher position first)."""
    items = [F.struct(contribution(t).alias("contribution"), F.lit(t.position).alias("position"),
                      F.lit(t.feature).alias("feature"),
                      F.lit(t.phrase if t.phrase is not None else t.feature).alias("phrase"))
             for t in model.terms]
    return F.sort_array(F.array(*items), asc=False)


def top_positive(model: StoredModel, k: int = 3) -> Column:
    """The first ``k`` ranked contributions, keeping those above zero."""
    return F.filter(F.slice(ranked_contributions(model), 1, k), lambda s: s["contribution"] > 0)


def reason_codes(model: StoredModel, k: int = 3) -> Column:
    phrases = F.transform(top_positive(model, k), lambda s: s["phrase"])
    # As the element of an array the phrases are ranked once, not again for each mention.
    joined = F.transform(F.array(phrases), lambda p: F.when(F.size(p) > 0, F.array_join(p, "; ")).otherwise(F.lit(NO_SIGNAL)))
    return joined[0]


def score(rows: DataFrame, model: StoredModel, with_reasons: bool = True) -> DataFrame:
    """Add ``p``, ``risk_score`` and (optionally) ``reason_codes``."""
    out = rows.withColumn("p", probability(model)).withColumn("risk_score", risk_score(F.col("p")))
    if with_reasons:
        out = out.withColumn("reason_codes", reason_codes(model))
    return out


def tier_of(rank: Column) -> Column:
    low, mid = TIER_EDGES
    return (F.when(rank <= low, F.lit("Low")).when(rank <= mid, F.lit("Medium"))
            .otherwise(F.lit("High")))


def score_ranks(scored: DataFrame, score_col: str = "risk_score") -> DataFrame:
    """Per distinct score: average-rank percentile and tier (at most 1,001 rows)."""
    hist = scored.groupBy(score_col).agg(F.count(F.lit(1)).alias("__k"))
    below = Window.orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    ranked = hist.select(
        score_col,
        ((F.coalesce(F.sum("__k").over(below), F.lit(0)) + (F.col("__k") + 1) / 2.0)
         / F.sum("__k").over(everything)).alias("pct_rank"))
    return ranked.withColumn("risk_tier", tier_of(F.col("pct_rank")))


def with_tiers(scored: DataFrame, score_col: str = "risk_score") -> DataFrame:
    """Add ``pct_rank`` and ``risk_tier`` from the score histogram, broadcast back."""
    return scored.join(F.broadcast(score_ranks(scored, score_col)), score_col)
