"""Delivery-repeat removal.

Payment records delivered twice are identical rows with the same
``transaction_id``. Projecting the columns a query needs (always with
``transaction_id``) and then taking DISTINCT therefore keeps exactly one row
per transaction: it runs as a hash aggregate keyed by the projected columns,
lets the Parquet scan read only those columns, and shuffles on a key that is
never skewed. (Keeping "the first row per id" instead would need ``first()``
buffers over strings, which Spark can only evaluate with a sort-based
aggregate.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_payments(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``transaction_id``, with ``columns`` (default: all columns)."""
    if columns is None:
        return payments.distinct()
    wanted = ["transaction_id"] + [c for c in dict.fromkeys(columns) if c != "transaction_id"]
    return payments.select(*wanted).distinct()
