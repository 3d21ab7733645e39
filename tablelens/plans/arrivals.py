"""Arrival-delay and cohort jobs: how late data arrives, and how customer cohorts keep buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import hour_start, month_label, seconds_between
from tablelens.plans.retail import current_transactions
from tablelens.session import read_table, use_utc

LATE_AFTER_SECONDS = 3600


def _delays(df: DataFrame, source: str, happened: str, arrived: str) -> DataFrame:
    delay = seconds_between(F.col(happened), F.col(arrived))
    return (df.where(F.col(happened).isNotNull() & F.col(arrived).isNotNull())
            .groupBy(F.to_date(happened).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > LATE_AFTER_SECONDS).alias("late_rows"),
                 F.max(delay).alias("max_delay_seconds"))
            .select(F.lit(source).alias("source"), "day", "rows", "late_rows", "max_delay_seconds"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table and UTC day of the event: rows, rows that arrived more than an hour after
    they happened, and the largest delay in seconds (sales: sold_at to loaded_at; readings: read_at
    to ingested_at). Every delivery counts, repeats included. Streams that keep hourly totals must
    accept data this late."""
    use_utc(spark)
    txns = read_table(spark, data_dir, "retail_txns").select("sold_at", "loaded_at")
    readings = read_table(spark, data_dir, "sensor_readings").select("read_at", "ingested_at")
    return (_delays(txns, "retail_txns", "sold_at", "loaded_at")
            .unionByName(_delays(readings, "sensor_readings", "read_at", "ingested_at")))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT 'retail_txns' AS source, CAST(sold_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(sold_at)) / 1e6 > 3600) AS late_rows,
  max((epoch_us(loaded_at) - epoch_us(sold_at)) / 1e6) AS max_delay_seconds
FROM retail_txns WHERE sold_at IS NOT NULL AND loaded_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sensor_readings', CAST(read_at AT TIME ZONE 'UTC' AS DATE), count(*),
  count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(read_at)) / 1e6 > 3600),
  max((epoch_us(ingested_at) - epoch_us(read_at)) / 1e6)
FROM sensor_readings WHERE read_at IS NOT NULL AND ingested_at IS NOT NULL GROUP BY 2
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration-month cohort and purchase month: customers of the cohort who bought in that
    month (current transactions), the cohort size and their share. Customers without a
    registration date or without a shopper row are left out.

    Purchases are reduced to distinct (customer, month) pairs before the join, so the house
    account is one row per month; the shopper side is one row per customer."""
    use_utc(spark)
    cur = current_transactions(read_table(spark, data_dir, "retail_txns"), ["customer_id", "sold_at"])
    active = (cur.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_label(F.col("sold_at")).alias("month")).distinct())
    shoppers = (read_table(spark, data_dir, "shoppers").where(F.col("registration_date").isNotNull())
                .select("customer_id", F.date_format("registration_date", "yyyy-MM").alias("cohort_month")))
    sizes = shoppers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    bought = (active.join(shoppers, "customer_id").groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (bought.join(sizes, "cohort_month")
            .select("cohort_month", "month", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("share")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS rn
                            FROM retail_txns) WHERE rn = 1),
 active AS (SELECT DISTINCT customer_id, strftime(sold_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM cur
            WHERE customer_id IS NOT NULL),
 s AS (SELECT customer_id, strftime(registration_date, '%Y-%m') AS cohort_month FROM shoppers
       WHERE registration_date IS NOT NULL),
 sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM s GROUP BY 1)
SELECT s.cohort_month, a.month, count(*) AS active_customers, sizes.cohort_size,
  count(*) / sizes.cohort_size AS share
FROM active a JOIN s ON a.customer_id = s.customer_id JOIN sizes ON sizes.cohort_month = s.cohort_month
GROUP BY s.cohort_month, a.month, sizes.cohort_size
"""


def sensor_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: first and last UTC hour with a reading, hours with at least one reading, hours
    missing in between, and the longest run of missing hours. Readings are first reduced to
    distinct (sensor, hour) pairs, so the ordered window runs over hours of the time span (at most
    8,784 per sensor and year) whatever the number of readings."""
    use_utc(spark)
    hours = (read_table(spark, data_dir, "sensor_readings")
             .select("sensor_id", hour_start(F.col("read_at")).alias("hour")).distinct())
    w = Window.partitionBy("sensor_id").orderBy("hour")
    gaps = hours.withColumn(
        "__gap", (F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(w))) / 3600 - 1)
    return (gaps.groupBy("sensor_id")
            .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
                 F.count(F.lit(1)).alias("hours_covered"),
                 F.coalesce(F.max("__gap"), F.lit(0.0)).cast("long").alias("longest_gap_hours"))
            .select("sensor_id", "first_hour", "last_hour", "hours_covered",
                    ((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1
                     - F.col("hours_covered")).cast("long").alias("hours_missing"),
                    "longest_gap_hours"))


SENSOR_GAP_REPORT_SQL = """
WITH h AS (SELECT DISTINCT sensor_id, date_trunc('hour', read_at AT TIME ZONE 'UTC') AS hour FROM sensor_readings),
 g AS (SELECT *, (epoch(hour) - epoch(lag(hour) OVER (PARTITION BY sensor_id ORDER BY hour))) / 3600 - 1 AS gap FROM h)
SELECT sensor_id, min(hour) AT TIME ZONE 'UTC' AS first_hour, max(hour) AT TIME ZONE 'UTC' AS last_hour,
  count(*) AS hours_covered,
  CAST((epoch(max(hour)) - epoch(min(hour))) / 3600 + 1 - count(*) AS BIGINT) AS hours_missing,
  CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_hours
FROM g GROUP BY sensor_id
"""
