"""Bounded training samples that do not depend on the order or the partitions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: times the sample size that is ranked; all rows beyond are left out by their hash alone
RANKED = 4


def sample_keys(df: DataFrame, key: str, size: int, by: str | None = None) -> list:
    """Keys of ``size`` rows, or of ``size`` rows for each value of ``by``: those whose keys hash lowest,
    so the sample is spread over the whole table. Null keys are never drawn."""
    keys = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.xxhash64(F.col(key)).alias("h"), (F.col(by) if by else F.lit(0)).alias("by"))
    # the lowest hashes of each group, so few that one task can rank them
    sizes = keys.groupBy(F.col("by").alias("of")).agg(F.approx_count_distinct("key").alias("size"))
    place = F.col("h") / F.lit(2.0 ** 64) + 0.5
    low = keys.join(sizes, F.col("by").eqNullSafe(F.col("of"))).where(place * F.col("size") <= RANKED * size)
    lowest = Window.partitionBy("by").orderBy("h", "key")
    return [r.key for r in low.withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= size).collect()]
