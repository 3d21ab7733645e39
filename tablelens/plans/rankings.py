"""Window, ordering and sampling jobs over the sales and sensor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import ordering, sampling, windows
from tablelens.session import read_table, use_utc

RANK_COLUMNS = ["txn_id", "store_region", "loaded_at", "sales_amount"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _amount_desc():
    return [F.col("sales_amount").desc_nulls_last(), F.col("txn_id").asc(), F.col("loaded_at").asc()]


def region_amount_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each transaction's amount within its store region, highest first."""
    df = _table(spark, data_dir, "retail_txns").select(*RANK_COLUMNS)
    return windows.window_rank(df, "store_region", "sales_amount").select(*RANK_COLUMNS, "rank")


REGION_AMOUNT_RANK_SQL = """
SELECT txn_id, store_region, loaded_at, sales_amount,
  CAST(rank() OVER (PARTITION BY store_region ORDER BY sales_amount DESC NULLS LAST) AS INTEGER) AS rank
FROM retail_txns
"""


def region_amount_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each transaction within its region by amount, ties broken by id and load time."""
    df = _table(spark, data_dir, "retail_txns").select(*RANK_COLUMNS)
    return windows.window_row_number(df, "store_region", _amount_desc()).select(*RANK_COLUMNS, "row_num")


REGION_AMOUNT_ROW_NUMBER_SQL = """
SELECT txn_id, store_region, loaded_at, sales_amount,
  CAST(row_number() OVER (PARTITION BY store_region
       ORDER BY sales_amount DESC NULLS LAST, txn_id, loaded_at) AS INTEGER) AS row_num
FROM retail_txns
"""


def region_amount_cumsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative sales from the highest amount down within each region, ties sharing a total."""
    df = _table(spark, data_dir, "retail_txns").select(*RANK_COLUMNS)
    return windows.window_cumsum(df, "store_region", "sales_amount").select(*RANK_COLUMNS, "cumsum")


REGION_AMOUNT_CUMSUM_SQL = """
SELECT txn_id, store_region, loaded_at, sales_amount,
  sum(sales_amount) OVER (PARTITION BY store_region ORDER BY sales_amount DESC NULLS LAST
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumsum
FROM retail_txns
"""


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each customer's sales in time order."""
    df = _table(spark, data_dir, "retail_txns").select("txn_id", "customer_id", "sold_at", "loaded_at",
                                                          "sales_amount")
    order = [F.col("sold_at").asc(), F.col("txn_id").asc(), F.col("loaded_at").asc()]
    return windows.running_total(df, "customer_id", order, "sales_amount").select(
        "txn_id", "customer_id", "sold_at", "loaded_at", "sales_amount", "sales_amount_running_total")


CUSTOMER_RUNNING_SPEND_SQL = """
SELECT txn_id, customer_id, sold_at, loaded_at, sales_amount,
  sum(sales_amount) OVER (PARTITION BY customer_id ORDER BY sold_at, txn_id, loaded_at
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sales_amount_running_total
FROM retail_txns
"""


def sensor_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3-reading moving average of each sensor's temperature."""
    df = _table(spark, data_dir, "sensor_readings").select("reading_id", "sensor_id", "read_at", "temperature")
    return windows.moving_avg(df, "sensor_id", [F.col("read_at"), F.col("reading_id")], "temperature", 3)


SENSOR_MOVING_AVG_SQL = """
SELECT reading_id, sensor_id, read_at, temperature,
  avg(temperature) OVER (PARTITION BY sensor_id ORDER BY read_at, reading_id
                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_temperature
FROM sensor_readings
"""


def sensor_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, daily seasonal and residual parts of each sensor's temperature series."""
    df = (_table(spark, data_dir, "sensor_readings")
          .where(F.col("temperature").isNotNull() & (F.col("temperature") != -999))
          .dropDuplicates(["reading_id"])
          .select("sensor_id", "reading_id", "read_at", "temperature"))
    out = windows.seasonal_decompose(df, ["sensor_id"], [F.col("read_at"), F.col("reading_id")], "temperature", 24)
    return out.select("sensor_id", "reading_id", "read_at", "temperature", "trend", "detrended", "seasonal",
                      "residual")


SENSOR_SEASONAL_DECOMPOSE_SQL = """
WITH r AS (SELECT DISTINCT reading_id, sensor_id, read_at, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL AND temperature <> -999),
 p AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY read_at, reading_id) - 1 AS i FROM r),
 t AS (SELECT *, avg(temperature) OVER (PARTITION BY sensor_id ORDER BY i ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
              AS trend FROM p),
 d AS (SELECT *, temperature - trend AS detrended FROM t),
 s AS (SELECT *, avg(detrended) OVER (PARTITION BY sensor_id, i % 24) AS seasonal FROM d)
SELECT sensor_id, reading_id, read_at, temperature, trend, detrended, seasonal, detrended - seasonal AS residual FROM s
"""


def category_top_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest transactions of each product category."""
    df = _table(spark, data_dir, "retail_txns")
    return ordering.top_n_by_group(df, "product_category", _amount_desc(), 10)


CATEGORY_TOP_AMOUNTS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_category
  ORDER BY sales_amount DESC NULLS LAST, txn_id, loaded_at) AS rn FROM retail_txns) WHERE rn <= 10
"""


def top_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest transactions of the table, in order."""
    return ordering.sort_top_k(_table(spark, data_dir, "retail_txns"), _amount_desc(), 100)


TOP_AMOUNTS_SQL = """
SELECT * FROM retail_txns ORDER BY sales_amount DESC NULLS LAST, txn_id, loaded_at LIMIT 100
"""


def txn_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bounded preview of the transaction table with its row count and truncation flag."""
    df = _table(spark, data_dir, "retail_txns")
    return ordering.bounded_preview(df, [F.col("txn_id").asc(), F.col("loaded_at").asc()])


TXN_PREVIEW_SQL = """
WITH n AS (SELECT count(*) AS row_count FROM retail_txns)
SELECT t.*, n.row_count, n.row_count > 5000 AS truncated FROM
  (SELECT *, row_number() OVER (ORDER BY txn_id, loaded_at) AS rn FROM retail_txns) t, n
WHERE n.row_count <= 5000 OR t.rn <= 500
"""

TXN_PREVIEW_SQL = TXN_PREVIEW_SQL.replace("SELECT t.*,", "SELECT t.* EXCLUDE (rn),")


def txn_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10 % Bernoulli sample of the transactions (seed 42)."""
    return sampling.sample_random(_table(spark, data_dir, "retail_txns"), 0.1, 42, identity=sampling.PARQUET_ROW)


def txn_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10 % sample of every store region stratum (seed 42)."""
    return sampling.sample_stratified(_table(spark, data_dir, "retail_txns"), "store_region", 0.1, 42,
                                      identity=sampling.PARQUET_ROW)


def txn_systematic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenth transaction in (txn_id, loaded_at, sales_amount) order."""
    order = [F.col("txn_id").asc(), F.col("loaded_at").asc(), F.col("sales_amount").asc_nulls_first()]
    return sampling.sample_systematic(_table(spark, data_dir, "retail_txns"), 0.1, order)


TXN_SYSTEMATIC_SAMPLE_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (ORDER BY txn_id, loaded_at, sales_amount NULLS FIRST) - 1 AS rn
  FROM retail_txns) WHERE rn % 10 = 0
"""
