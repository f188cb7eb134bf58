"""Exact global order without a single task.

Running totals, ranks and order statistics over a whole table normally need
an un-partitioned window, which Spark runs in one task. Here the ordering
column is cut into ``buckets`` ranges at approximate-quantile edges (edges
only choose where to cut; results stay exact). Each bucket takes its own
running sums in parallel, and a broadcast table of bucket totals (one row per
bucket, a bounded size) adds the offsets of all earlier buckets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition of the session."""
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def assign_buckets(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    """Add an order-preserving ``__bucket`` column (0 .. buckets-1)."""
    if buckets <= 1:
        return df.withColumn(BUCKET, F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    edges = df.approxQuantile(order_col, probs, 1.0 / (4 * buckets))
    cuts = sorted({float(e) for e in edges if e is not None and not math.isnan(e)})
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0.0))
    splits = [-math.inf] + cuts + [math.inf]
    cast = df.withColumn("__order_double", F.col(order_col).cast("double"))
    return (Bucketizer(splits=splits, inputCol="__order_double", outputCol=BUCKET,
                       handleInvalid="keep")
            .transform(cast).drop("__order_double"))


def running_totals(df: DataFrame, order_col: str, sum_cols: list[str],
                   buckets: int | None = None, tiebreak: list[str] | None = None,
                   group_col: str | None = None) -> DataFrame:
    """Add ``<c>_before`` (sum over rows earlier in the order) and ``<c>_total``.

    The order is ``order_col`` ascending, then ``tiebreak`` columns, separately
    within each value of ``group_col`` when it is given. Callers normally pass
    one row per distinct value (a histogram), which also removes any skew from
    repeated values.
    """
    tiebreak = tiebreak or []
    groups = [group_col] if group_col else []
    nb = default_buckets(df) if buckets is None else buckets
    with_bucket = assign_buckets(df, order_col, nb)
    totals = with_bucket.groupBy(*groups, BUCKET).agg(
        *[F.sum(c).alias(f"__bt_{c}") for c in sum_cols])
    # At most `buckets` rows per group: this window and the broadcast below are bounded.
    ordered = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*(groups or [F.lit(1)]))
    offsets = totals.select(
        *groups, BUCKET,
        *[F.coalesce(F.sum(f"__bt_{c}").over(ordered), F.lit(0)).alias(f"__off_{c}")
          for c in sum_cols],
        *[F.sum(f"__bt_{c}").over(everything).alias(f"{c}_total") for c in sum_cols])
    inside = (Window.partitionBy(*groups, BUCKET).orderBy(order_col, *tiebreak)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = with_bucket.select(
        "*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"__in_{c}") for c in sum_cols])
    joined = local.join(F.broadcast(offsets), [*groups, BUCKET])
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__off_{c}") + F.col(f"__in_{c}")).alias(f"{c}_before") for c in sum_cols],
        *[F.col(f"{c}_total") for c in sum_cols])


def values_at_positions(hist: DataFrame, value_col: str, count_col: str,
                        positions: list[int] | dict, buckets: int | None = None,
                        group_col: str | None = None) -> dict:
    """Exact order statistics: the value at each 0-based position (ascending).

    ``hist`` has one row per distinct value (per group) and its row count.
    ``positions`` is a list, or with ``group_col`` a dict of group -> list.
    Each histogram row checks the few requested positions against its own
    range, so no join is needed; only one value per position reaches the
    driver. Returns {position: value}, or {(group, position): value}.
    """
    wanted = positions if group_col else {None: positions}
    if not any(wanted.values()):
        return {}
    cum = running_totals(hist, value_col, [count_col], buckets, group_col=group_col)
    pos = F.array(F.lit(-1))
    for g, ps in wanted.items():
        arr = F.array(*[F.lit(int(p)) for p in sorted(set(ps))] or [F.lit(-1)])
        pos = arr if group_col is None else F.when(F.col(group_col) == F.lit(g), arr).otherwise(pos)
    start = F.col(f"{count_col}_before")
    hits = cum.select(
        *([F.col(group_col).alias("__g")] if group_col else [F.lit(None).alias("__g")]),
        F.col(value_col),
        F.explode(F.filter(pos, lambda k: (start <= k) & (k < start + F.col(count_col))))
        .alias("position"))
    rows = hits.collect()
    if group_col:
        return {(r["__g"], int(r["position"])): float(r[value_col]) for r in rows}
    return {int(r["position"]): float(r[value_col]) for r in rows}


def _interpolation_points(total: int, q: float) -> tuple[int, int, float]:
    exact = Fraction(q).limit_denominator(1_000_000) * (total - 1)
    lo = math.floor(exact)
    return lo, min(lo + 1, total - 1), float(exact - lo)


def linear_percentiles(hist: DataFrame, value_col: str, count_col: str,
                       fractions: list[float], total: int | None = None,
                       buckets: int | None = None) -> dict[float, float | None]:
    """Percentiles interpolated linearly between order statistics.

    For ``n`` values the fraction ``q`` sits at position ``(n - 1) * q`` of the
    ascending order, as in the common "linear" definition.
    """
    if total is None:
        total = hist.agg(F.sum(count_col).alias("n")).first()["n"] or 0
    if total == 0:
        return {q: None for q in fractions}
    wanted = {q: _interpolation_points(total, q) for q in fractions}
    values = values_at_positions(hist, value_col, count_col,
                                 [p for lo, hi, _ in wanted.values() for p in (lo, hi)], buckets)
    return {q: _lerp(values[lo], values[hi], frac) for q, (lo, hi, frac) in wanted.items()}


def grouped_linear_percentiles(hist: DataFrame, group_col: str, value_col: str, count_col: str,
                               fractions: list[float], buckets: int | None = None) -> dict:
    """:func:`linear_percentiles` for every group at once: {group: {q: value}}."""
    sizes = hist.groupBy(group_col).agg(F.sum(count_col).alias("n")).collect()
    totals = {r[group_col]: r["n"] for r in sizes if r["n"]}
    points = {g: {q: _interpolation_points(n, q) for q in fractions} for g, n in totals.items()}
    positions = {g: [p for lo, hi, _ in pts.values() for p in (lo, hi)] for g, pts in points.items()}
    values = values_at_positions(hist, value_col, count_col, positions, buckets, group_col)
    return {g: {q: _lerp(values[(g, lo)], values[(g, hi)], frac) for q, (lo, hi, frac) in pts.items()}
            for g, pts in points.items()}


def _lerp(a: float, b: float, frac: float) -> float:
    return a + (b - a) * frac if frac > 0 else a
