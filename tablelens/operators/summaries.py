"""Small summaries of large key columns that can be stored, merged and asked again.

Distinct keys are summarised per day by HyperLogLog sketches, frequent keys by a table of fixed size whose
counts are off by a bounded share of all rows. Both are aggregated where the rows are read, so neither
shuffles the keys themselves, and summaries of parts combine into one of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col

#: 2^14 registers: figures are off by 0.8 % as a rule
SKETCH_BITS = 14

#: keys that a summary of frequent keys tracks; its counts are off by at most about 1/10,000 of the rows
TRACKED_KEYS = 50_000


def daily_keys(df: DataFrame, key: str, time: str) -> DataFrame:
    """(day, keys): a sketch of the different non-null keys of each UTC day of ``time``."""
    return (df.where(col(key).isNotNull() & col(time).isNotNull())
            .groupBy(F.to_date(F.timestamp_seconds(F.floor(F.unix_micros(col(time)) / 1_000_000))).alias("day"))
            .agg(F.hll_sketch_agg(col(key), SKETCH_BITS).alias("keys")))


def add_daily_keys(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored daily sketches with those of newly loaded rows added; days may be in either or both."""
    return stored.unionByName(new).groupBy("day").agg(F.hll_union_agg("keys").alias("keys"))


def rolling_distinct(stored: DataFrame, days: Sequence[int], name: str = "keys") -> DataFrame:
    """One row per day from the first stored day to the last, with ``{name}_{n}d``, the estimated number of
    different keys in the ``n`` days that end with it, for every ``n`` in ``days``."""
    span = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"), "last")
    # each day's sketch goes to the days whose periods it belongs to
    reach = (stored.join(span.select("last")).select("keys", F.posexplode(F.sequence("day", F.least(F.date_add("day", max(days) - 1), "last"))).alias("ago", "day")))
    counts = reach.groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("keys")))).cast("double").alias(f"{name}_{n}d") for n in days])
    return calendar.select("day").join(counts, "day", "left").fillna(0.0)


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """(key_value, row_count, share) of every non-null key that holds at least ``share`` of all rows of ``df``,
    null keys included in the total. Counts and the limit are exact to about 1/10,000 of the rows."""
    parts = df.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count("*").alias("rows"), F.call_function("approx_top_k_accumulate", col(key), F.lit(TRACKED_KEYS)).alias("keys"))
    whole = parts.groupBy(F.lit("whole").alias("part")).agg(F.sum("rows").alias("rows"), F.call_function(
        "approx_top_k_estimate", F.call_function("approx_top_k_combine", F.col("keys"), F.lit(TRACKED_KEYS)), F.lit(int(1 / share) + 1)).alias("top"))
    return (whole.select("rows", F.explode("top").alias("key")).where("key.item is not null")
            .select(F.col("key.item").alias("key_value"), F.col("key.count").alias("row_count"), (F.col("key.count") / F.col("rows")).alias("share"))
            .where(F.col("share") >= share))
