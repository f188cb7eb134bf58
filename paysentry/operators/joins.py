"""Fact-to-dimension lookups.

There is one plan for every size: an equi-join that Spark broadcasts when the dimension is small in
bytes and shuffles otherwise. A shuffled join of a hot key, such as one merchant with a tenth of all
payments, is split over several tasks by adaptive execution, on the fact side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Join ``fact`` to a dimension keyed by a unique ``dim_key``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The
    dimension key column is dropped from the output; the fact key stays.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    alias = "__dim_key"
    right = dim.withColumnRenamed(dim_key, alias)
    joined = fact.join(right, F.col(fact_key) == F.col(alias), how)
    return joined.drop(alias) if how in ("inner", "left") else joined
