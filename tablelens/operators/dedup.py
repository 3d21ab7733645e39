"""Keeping the current version of re-delivered records.

``latest_per_key`` is a grouped ``max_by`` over a struct of the row: a hash aggregation with a
map-side partial step, so exact repeats delivered in the same task collapse before the shuffle
and no sort of the whole table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per non-null-or-null ``key``: the row with the greatest ``version`` (ties: any)."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[col(c) for c in others])
    return (df.groupBy(col(key))
            .agg(F.max_by(packed, col(version)).alias("__row"))
            .select(col(key), *[F.col("__row")[c].alias(c) for c in others])
            .select(*df.columns))
