"""Small final results that no longer need their cached inputs.

Reports such as a five-row catch-rate table are computed from a persisted
histogram. Returning the lazy plan would keep that cache alive for as long as
the caller holds the result. For results with a proven row bound the job
computes them once, keeps the rows as a local DataFrame and releases the
caches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def bounded_result(df: DataFrame, *cached: DataFrame, max_rows: int = 1000) -> DataFrame:
    """``df`` computed once (at most ``max_rows`` rows), with ``cached`` released."""
    try:
        rows = df.limit(max_rows + 1).collect()
    finally:
        for c in cached:
            c.unpersist()
    if len(rows) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows")
    return df.sparkSession.createDataFrame(rows, df.schema)
