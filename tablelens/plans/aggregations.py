"""Aggregation jobs over the sales transaction table.

Each job takes a session and the folder holding the tables and returns a lazy DataFrame. The
``*_SQL`` constants state the same result in plain SQL over the tables registered as views; the
tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import aggregate as agg
from tablelens.session import read_table, use_utc


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "retail_txns")


def sales_by_region_and_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales amount and profit margin statistics per (store_region, payment_method)."""
    return agg.multi_level_agg(_txns(spark, data_dir), ["store_region", "payment_method"],
                               ["sales_amount", "profit_margin"])


SALES_BY_REGION_AND_METHOD_SQL = """
SELECT store_region, payment_method,
  sum(sales_amount) AS sales_amount_sum, avg(sales_amount) AS sales_amount_avg,
  min(sales_amount) AS sales_amount_min, max(sales_amount) AS sales_amount_max,
  stddev_samp(sales_amount) AS sales_amount_stddev, count(sales_amount) AS sales_amount_count,
  sum(profit_margin) AS profit_margin_sum, avg(profit_margin) AS profit_margin_avg,
  min(profit_margin) AS profit_margin_min, max(profit_margin) AS profit_margin_max,
  stddev_samp(profit_margin) AS profit_margin_stddev, count(profit_margin) AS profit_margin_count
FROM retail_txns GROUP BY store_region, payment_method
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube of sales over store_region x payment_method with subtotals and grand total."""
    return agg.cube_agg(_txns(spark, data_dir), ["store_region", "payment_method"],
                        {"sales_amount": ["sum", "avg"], "quantity": "count"})


SALES_CUBE_SQL = """
SELECT store_region, payment_method, CAST(grouping(store_region, payment_method) AS INTEGER) AS grouping_id,
  sum(sales_amount) AS sales_amount_sum, avg(sales_amount) AS sales_amount_avg, count(quantity) AS quantity_count
FROM retail_txns GROUP BY CUBE (store_region, payment_method)
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup of sales along product_category > store_region > payment_method."""
    return agg.rollup_agg(_txns(spark, data_dir), ["product_category", "store_region", "payment_method"],
                          "sales_amount")


SALES_ROLLUP_SQL = """
SELECT product_category, store_region, payment_method,
  CAST(grouping(product_category, store_region, payment_method) AS INTEGER) AS grouping_id,
  sum(sales_amount) AS sales_amount_sum, avg(sales_amount) AS sales_amount_avg, count(*) AS count
FROM retail_txns GROUP BY ROLLUP (product_category, store_region, payment_method)
"""

PAYMENT_METHODS = ["Credit", "Debit", "Cash", "Mobile"]


def sales_pivot_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store_region with one column per payment method."""
    return agg.pivot_agg(_txns(spark, data_dir), "store_region", "payment_method", "sales_amount", "sum",
                         values=PAYMENT_METHODS)


SALES_PIVOT_BY_METHOD_SQL = """
SELECT store_region,
  sum(sales_amount) FILTER (WHERE payment_method = 'Credit') AS "Credit",
  sum(sales_amount) FILTER (WHERE payment_method = 'Debit') AS "Debit",
  sum(sales_amount) FILTER (WHERE payment_method = 'Cash') AS "Cash",
  sum(sales_amount) FILTER (WHERE payment_method = 'Mobile') AS "Mobile"
FROM retail_txns GROUP BY store_region
"""


def hourly_sales_buckets(spark: SparkSession, data_dir: str, interval: str = "1 hour") -> DataFrame:
    """Sales statistics per epoch-aligned time bucket of sold_at."""
    return agg.time_bucket_agg(_txns(spark, data_dir), "sold_at", "sales_amount", interval)


HOURLY_SALES_BUCKETS_SQL = """
SELECT (date_trunc('hour', sold_at AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS period_start,
  (date_trunc('hour', sold_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS period_end,
  sum(sales_amount) AS sales_amount_sum, avg(sales_amount) AS sales_amount_avg,
  min(sales_amount) AS sales_amount_min, max(sales_amount) AS sales_amount_max, count(*) AS count
FROM retail_txns WHERE sold_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


def category_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 25/50/75/95th percentiles of sales amount per product category."""
    return agg.group_percentiles(_txns(spark, data_dir), "product_category", "sales_amount")


def region_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity-weighted mean sales amount per store region."""
    return agg.weighted_avg(_txns(spark, data_dir), "store_region", "sales_amount", "quantity")


REGION_WEIGHTED_PRICE_SQL = """
SELECT store_region,
  CASE WHEN sum(quantity) = 0 THEN NULL ELSE sum(sales_amount * quantity) / sum(quantity) END
    AS sales_amount_weighted_avg,
  CAST(sum(quantity) AS BIGINT) AS total_weight, count(*) AS count
FROM retail_txns GROUP BY store_region
"""


def humidity_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table moments of sensor humidity plus Σ sin(humidity)²."""
    use_utc(spark)
    return agg.global_moments(read_table(spark, data_dir, "sensor_readings"), "humidity")


HUMIDITY_MOMENTS_SQL = """
SELECT count(h) AS count, sum(h) AS sum, avg(h) AS mean, min(h) AS min, max(h) AS max,
  stddev_pop(h) AS stddev, sum(pow(sin(h), 2)) AS transformed_sum
FROM (SELECT CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS h FROM sensor_readings)
"""


def monthly_median_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median sales amount per UTC calendar month of sold_at, via the grouped-apply API."""
    df = _txns(spark, data_dir)
    out = agg.grouped_apply(df, F.date_format("sold_at", "yyyy-MM"), "month", agg.median_of("sales_amount"))
    return out.select("month", "median_sales_amount", "rows")


MONTHLY_MEDIAN_SALES_SQL = """
SELECT strftime(sold_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
  median(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END) AS median_sales_amount,
  count(*) AS rows
FROM retail_txns GROUP BY 1
"""


def amount_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales amount and rows per product category, largest first."""
    return agg.group_sum(_txns(spark, data_dir), "product_category", "sales_amount")


AMOUNT_GROUP_SUM_SQL = """
SELECT product_category, sum(sales_amount) AS total_sales_amount, count(*) AS count
FROM retail_txns GROUP BY product_category ORDER BY total_sales_amount DESC NULLS LAST
"""


def payment_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per payment method."""
    return agg.group_count(_txns(spark, data_dir), "payment_method")


PAYMENT_METHOD_COUNTS_SQL = "SELECT payment_method, count(*) AS count FROM retail_txns GROUP BY payment_method"


def region_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct store_region values as stored, null counted once."""
    return agg.distinct_count(_txns(spark, data_dir), "store_region")


REGION_DISTINCT_COUNT_SQL = "SELECT count(*) AS distinct_count FROM (SELECT DISTINCT store_region FROM retail_txns)"


def daily_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered quantity per UTC day, from order dates as received: text, some of it unreadable."""
    use_utc(spark)
    return agg.time_bucket_agg(read_table(spark, data_dir, "purchase_orders"), "order_date", "quantity", "1 day")


DAILY_ORDER_QUANTITIES_SQL = r"""
WITH t AS (SELECT quantity, CASE WHEN regexp_full_match(trim(order_date), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z)?')
             THEN CAST(TRY_CAST(trim(order_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) END AS day FROM purchase_orders)
SELECT CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' AS period_start,
  (CAST(day AS TIMESTAMP) + INTERVAL 1 DAY) AT TIME ZONE 'UTC' AS period_end, CAST(sum(quantity) AS BIGINT) AS quantity_sum,
  avg(quantity) AS quantity_avg, min(quantity) AS quantity_min, max(quantity) AS quantity_max, count(*) AS count
FROM t WHERE day IS NOT NULL GROUP BY day
"""

PAYMENT_METHODS = ["Credit", "Debit", "Cash", "Mobile"]


def median_sale_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sale per category, one column per payment method."""
    return agg.pivot_agg(_txns(spark, data_dir), "product_category", "payment_method", "sales_amount", "median",
                         PAYMENT_METHODS)


MEDIAN_SALE_BY_METHOD_SQL = "SELECT product_category, " + ", ".join(
    f"median(sales_amount) FILTER (payment_method = '{m}' AND NOT isnan(sales_amount)) AS {m}" for m in PAYMENT_METHODS
) + " FROM retail_txns GROUP BY product_category"
