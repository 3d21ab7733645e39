"""The difference of two versions of a table as signed row counts, and its application to a copy.

Rows are compared as a whole by one aggregation over both versions; null equals null and NaN equals NaN.
Repeated rows count, so a row held three times before and once after has the change -2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col


def table_changes(before: DataFrame, after: DataFrame, change: str = "change") -> DataFrame:
    """Every distinct row that the two versions hold in different numbers, with ``change``: its copies in
    ``after`` less its copies in ``before``. Both must have the same columns."""
    signed = before.withColumn(change, F.lit(-1)).unionByName(after.withColumn(change, F.lit(1)))
    return signed.groupBy(*[col(c) for c in before.columns]).agg(F.sum(change).alias(change)).where(col(change) != 0)


def apply_changes(copy: DataFrame, changes: DataFrame, change: str = "change") -> DataFrame:
    """The rows of ``copy`` after adding and removing as many copies of each row as ``changes`` says."""
    counts = copy.withColumn(change, F.lit(1).cast("long")).unionByName(changes)
    held = counts.groupBy(*[col(c) for c in copy.columns]).agg(F.sum(change).alias(change)).where(col(change) > 0)
    return held.withColumn(change, F.explode(F.sequence(F.lit(1), col(change).cast("int")))).drop(change)
