"""Isotonic regression over any number of distinct values.

The fit is the function that never falls and is nearest to the observed means in squared distance. It is found
by pooling neighbours whose means fall, in any order. Ranges of values are therefore pooled in tasks of their
own, which leaves few pools. These are dealt into ranges anew, with other edges, until no mean falls from one range
to the next.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.operators.ordering import BUCKET, assign_buckets, default_buckets
from paysentry.session import checkpoint_root

#: Pools that one task takes at a time.
POOLS_PER_TASK = 500_000


def isotonic_fit(hist: DataFrame, x: str = "p", rows: str = "n", total: str = "pos") -> DataFrame:
    """Add ``fitted`` to a table with one row per distinct ``x``, its number of rows and the sum of their (whole) values.

    The table is read several times and should be a stored one.
    """
    checkpoint_root(hist.sparkSession)
    pools = hist.select(F.col(x).cast("double").alias("low"), F.col(rows).cast("long").alias("n"), F.col(total).cast("long").alias("total"))
    tasks = max(default_buckets(hist), math.ceil(pools.count() / POOLS_PER_TASK))
    while True:
        dealt = assign_buckets(pools, "low", tasks)
        pools = dealt.groupBy(BUCKET).applyInPandas(_pool_neighbours, f"{BUCKET} double, low double, n long, total long").checkpoint()
        # The first and last pool of each range.
        pool = F.struct("n", "total")
        edges = pools.groupBy(BUCKET).agg(F.min_by(pool, "low").alias("first"), F.max_by(pool, "low").alias("last"), F.count(F.lit(1)).alias("size")).orderBy(BUCKET).collect()
        if all(a["last"]["total"] * b["first"]["n"] < b["first"]["total"] * a["last"]["n"] for a, b in zip(edges, edges[1:])):
            break
        pools = pools.drop(BUCKET)
        fewer = math.ceil(sum(e["size"] for e in edges) / POOLS_PER_TASK)
        tasks = fewer if fewer != tasks else tasks + 1
    starts = pools.select(F.col("low").alias("__low"), (F.col("total") / F.col("n")).alias("__mean"))
    marked = hist.join(starts, F.col(x) == F.col("__low"), "left")
    return _running_maximum(marked, x, "__mean", "fitted").drop("__low", "__mean")


def _running_maximum(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """The greatest ``value`` up to each row, with ranges of rows in parallel and a row per range to carry over."""
    dealt = assign_buckets(df, order, default_buckets(df))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(BUCKET).agg(F.max(value).alias("__most")).select(BUCKET, F.max("__most").over(before).alias("__carried"))
    inside = Window.partitionBy(BUCKET).orderBy(order)
    return (dealt.withColumn(name, F.max(value).over(inside)).join(F.broadcast(carried), BUCKET)
            .withColumn(name, F.greatest(name, "__carried")).drop(BUCKET, "__carried"))


def _pool_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbours until the means rise. Whole numbers keep the comparison exact."""
    rows = rows.sort_values("low")
    pools: list[tuple[float, int, int]] = []
    for low, n, total in zip(rows["low"].tolist(), rows["n"].tolist(), rows["total"].tolist()):
        while pools and pools[-1][2] * n >= total * pools[-1][1]:
            low, before, value = pools.pop()
            n, total = n + before, total + value
        pools.append((low, n, total))
    return pd.DataFrame([(rows[BUCKET].iloc[0], *pool) for pool in pools], columns=[BUCKET, "low", "n", "total"])
