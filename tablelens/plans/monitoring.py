"""Jobs that watch the sales data as it grows: active customers, hot keys, what changed since the last
closing, and how far deliveries differ from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import month_label
from tablelens.operators.changes import apply_changes, table_changes
from tablelens.operators.drift import period_drift
from tablelens.operators.summaries import add_daily_keys, daily_keys, hot_keys, rolling_distinct
from tablelens.session import read_table, scratch_path, use_utc

#: keys are listed from halfway between what must be and what must not be listed
HOT_SHARE = 0.0045

#: when the last closing was made
CLOSING = "2025-12-01 00:00:00"


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers on each day, in its week and in its four weeks, from stored daily summaries. Sales
    loaded since the last closing are added to the summaries written then."""
    use_utc(spark)
    txns = read_table(spark, data_dir, "retail_txns")
    closed = F.col("loaded_at") < F.lit(CLOSING).cast("timestamp")
    stored, updated = scratch_path(spark, "daily-customers"), scratch_path(spark, "daily-customers")
    daily_keys(txns.where(closed), "customer_id", "sold_at").write.parquet(stored)
    new = daily_keys(txns.where(~closed), "customer_id", "sold_at")
    add_daily_keys(spark.read.parquet(stored), new).write.parquet(updated)
    return rolling_distinct(spark.read.parquet(updated), (1, 7, 28), "customers")


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and product ids so frequent in sales or orders that a join on them would overload a task."""
    reports = [hot_keys(read_table(spark, data_dir, table), column, HOT_SHARE).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "key_value", "row_count", "share")
        for table in ("retail_txns", "purchase_orders") for column in ("customer_id", "product_id")]
    return reduce(DataFrame.unionByName, reports)


def snapshot(txns: DataFrame, covered: Column) -> DataFrame:
    """The latest delivery of every transaction among the ``covered`` rows, repeated rows kept."""
    rows = txns.where(covered)
    latest = rows.groupBy(F.col("txn_id").alias("__id")).agg(F.max("loaded_at").alias("__at"))
    return rows.join(latest, (F.col("txn_id") == F.col("__id")) & (F.col("loaded_at") == F.col("__at"))).drop("__id", "__at")


def changes_left(before: DataFrame, changes: DataFrame, now: DataFrame) -> DataFrame:
    """What still tells a copy of ``before`` from ``now`` once the ``changes`` are applied to it.

    The changes are dealt out by the columns that :func:`snapshot` joins on. All rows that can be equal then lie
    together, and the snapshots need not be shuffled again to be compared."""
    return table_changes(apply_changes(before, changes.repartition("txn_id", "loaded_at")), now)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales rows that changed since the last closing, written as a table. Applying them to a copy of the
    closing must give today's snapshot, else the job fails."""
    use_utc(spark)
    txns = read_table(spark, data_dir, "retail_txns")
    before = snapshot(txns, F.col("loaded_at") < F.lit(CLOSING).cast("timestamp"))
    now = snapshot(txns, F.lit(True))
    path = scratch_path(spark, "sales-changes")
    table_changes(before, now).write.parquet(path)
    changes = spark.read.parquet(path)
    if not changes_left(before, changes, now).isEmpty():
        raise RuntimeError("the changes do not lead from the closing to today's sales")
    return changes


SNAPSHOT_CHANGES_SQL = """
WITH a AS (SELECT * FROM retail_txns WHERE loaded_at < TIMESTAMPTZ '2025-12-01 00:00:00+00' QUALIFY rank() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1),
 b AS (SELECT * FROM retail_txns QUALIFY rank() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1)
SELECT txn_id, sold_at, loaded_at, store_region, product_category, product_id, customer_id, sales_amount, quantity, discount_percent,
       payment_method, profit_margin, receipt_note, CAST(sum(n) AS BIGINT) AS change
FROM (SELECT *, -1 AS n FROM a UNION ALL SELECT *, 1 AS n FROM b) GROUP BY ALL HAVING sum(n) <> 0
"""

DRIFT_NUMBERS = ("sales_amount", "quantity", "discount_percent", "profit_margin")
DRIFT_TEXTS = ("store_region", "product_category", "payment_method")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's delivered sales differ, column by column, from those of the month before."""
    use_utc(spark)
    delivered = read_table(spark, data_dir, "retail_txns").select(
        "txn_id", "loaded_at", *DRIFT_NUMBERS, *DRIFT_TEXTS).distinct()
    return period_drift(delivered, month_label(F.col("loaded_at")), DRIFT_NUMBERS, DRIFT_TEXTS).select(
        "column_name", F.col("period").alias("month"), "row_count", "missing_share", "distance")


_DRIFT_COLUMNS_SQL = " UNION ALL ".join(
    [f"SELECT m, '{c}' AS c, CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x, NULL AS t FROM d" for c in DRIFT_NUMBERS]
    + [f"SELECT m, '{c}', NULL, {c} FROM d" for c in DRIFT_TEXTS])

DELIVERY_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT *, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS m FROM retail_txns),
 v AS ({_DRIFT_COLUMNS_SQL}),
 s AS (SELECT c, m, count(*) AS n, count(x) + count(t) AS p, lag(m) OVER (PARTITION BY c ORDER BY m) AS pm,
         lag(count(x) + count(t)) OVER (PARTITION BY c ORDER BY m) AS pp FROM v GROUP BY c, m),
 e AS (SELECT s.c, s.m, x, t, 1.0::DOUBLE / p AS w FROM v JOIN s ON v.c = s.c AND v.m = s.m
       UNION ALL SELECT s.c, s.m, x, t, -1.0::DOUBLE / pp FROM v JOIN s ON v.c = s.c AND v.m = s.pm),
 g AS (SELECT c, m, x, t, sum(w) AS w FROM e WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
 r AS (SELECT c, m, t, w, abs(sum(w) OVER (PARTITION BY c, m ORDER BY x)) AS gap FROM g),
 k AS (SELECT c, m, CASE WHEN any_value(t) IS NULL THEN max(gap) ELSE sum(abs(w)) / 2 END AS distance FROM r GROUP BY c, m)
SELECT s.c AS column_name, s.m AS month, n AS row_count, (n - p) / n AS missing_share,
  CASE WHEN p > 0 AND pp > 0 THEN distance END AS distance
FROM s LEFT JOIN k ON k.c = s.c AND k.m = s.m
"""
