"""Retail reporting jobs that join and reshape the sales, customer, product and order tables.

Sales jobs work on *current* transactions: for each txn_id the delivery with the greatest
loaded_at (a re-delivery with a changed amount is a correction; exact repeats count once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import hour_start, month_label, nan_to_null, net_amount, title_label
from tablelens.operators import stats, windows
from tablelens.operators.dedup import latest_per_key
from tablelens.session import read_table, use_utc
from tablelens.sources.orders import CLEAN_ORDERS_SQL, clean_orders


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def current_transactions(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest delivery of every transaction id, keeping ``columns`` (default: all). Naming the
    columns a job needs keeps the scan and the shuffle narrow."""
    if columns is not None:
        txns = txns.select("txn_id", "loaded_at", *[c for c in columns if c not in ("txn_id", "loaded_at")])
    return latest_per_key(txns, "txn_id", "loaded_at")


# Current transactions, for the reference SQL below.
CURRENT_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS rn
                            FROM retail_txns) WHERE rn = 1)
"""

_TITLE_SQL = "upper(substr(trim({c}), 1, 1)) || lower(substr(trim({c}), 2))"


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: current transactions, net spend, first and last purchase, and country."""
    cur = current_transactions(_table(spark, data_dir, "retail_txns"),
                               ["customer_id", "sales_amount", "discount_percent", "sold_at"])
    per_customer = (cur.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("txns"), F.sum(nan_to_null(net_amount())).alias("net_spend"),
                         F.min("sold_at").alias("first_purchase"), F.max("sold_at").alias("last_purchase")))
    shoppers = _table(spark, data_dir, "shoppers").select("customer_id", "country")
    return (per_customer.join(shoppers, "customer_id", "left")
            .select("customer_id", "country", "txns", "net_spend", "first_purchase", "last_purchase"))


CUSTOMER_SPEND_PROFILE_SQL = CURRENT_SQL + """
SELECT c.customer_id, s.country, c.txns, c.net_spend, c.first_purchase, c.last_purchase FROM
 (SELECT customer_id, count(*) AS txns, sum(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount * (1.0 - discount_percent / 100.0) END) AS net_spend,
         min(sold_at) AS first_purchase, max(sold_at) AS last_purchase
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id) c
LEFT JOIN shoppers s ON s.customer_id = c.customer_id
"""


def region_category_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube of net sales over normalised region, normalised category and UTC month."""
    cur = current_transactions(_table(spark, data_dir, "retail_txns"),
                               ["store_region", "product_category", "sold_at", "sales_amount", "discount_percent"])
    shaped = cur.select(title_label(F.col("store_region")).alias("region"),
                        title_label(F.col("product_category")).alias("category"),
                        month_label(F.col("sold_at")).alias("month"),
                        nan_to_null(net_amount()).alias("net"))
    return (shaped.cube("region", "category", "month")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.sum("net").alias("net_sales"),
                 F.count(F.lit(1)).alias("txns")))


REGION_CATEGORY_MONTH_CUBE_SQL = CURRENT_SQL + f"""
SELECT region, category, month, CAST(grouping(region, category, month) AS INTEGER) AS grouping_id,
  sum(CASE WHEN isnan(net) THEN NULL ELSE net END) AS net_sales, count(*) AS txns
FROM (SELECT {_TITLE_SQL.format(c='store_region')} AS region, {_TITLE_SQL.format(c='product_category')} AS category,
        strftime(sold_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
        sales_amount * (1.0 - discount_percent / 100.0) AS net FROM cur)
GROUP BY CUBE (region, category, month)
"""


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales totals with |z| > 3 flags against the mean and spread of all days."""
    cur = current_transactions(_table(spark, data_dir, "retail_txns"), ["sold_at", "sales_amount"])
    daily = (cur.groupBy(F.to_date("sold_at").alias("day"))
             .agg(F.coalesce(F.sum(nan_to_null(F.col("sales_amount"))), F.lit(0.0)).alias("total"),
                  F.count(F.lit(1)).alias("txns")))
    flagged = stats.anomaly_zscore(daily, "total", 3.0)
    return flagged.select("day", "total", "txns", "z_score", "is_anomaly")


DAILY_SALES_ANOMALIES_SQL = CURRENT_SQL + """
, d AS (SELECT CAST(sold_at AT TIME ZONE 'UTC' AS DATE) AS day,
          coalesce(sum(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END), 0.0) AS total,
          count(*) AS txns FROM cur GROUP BY 1),
 s AS (SELECT avg(total) AS m, stddev_samp(total) AS sd FROM d)
SELECT day, total, txns, CASE WHEN sd = 0 THEN NULL ELSE abs(total - m) / sd END AS z_score,
  CASE WHEN sd = 0 THEN NULL ELSE abs(total - m) / sd > 3 END AS is_anomaly FROM d, s
"""


def top_products_by_region(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five products with the largest net revenue per normalised region, with names."""
    cur = current_transactions(_table(spark, data_dir, "retail_txns"),
                               ["store_region", "product_id", "sales_amount", "discount_percent"])
    revenue = (cur.select(title_label(F.col("store_region")).alias("region"), "product_id",
                          nan_to_null(net_amount()).alias("net"))
               .where(F.col("region").isNotNull() & F.col("product_id").isNotNull())
               .groupBy("region", "product_id").agg(F.sum("net").alias("net_revenue")))
    w = Window.partitionBy("region").orderBy(F.col("net_revenue").desc_nulls_last(), F.col("product_id"))
    ranked = revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = _table(spark, data_dir, "product_catalog").select("product_id",
                                                              F.trim("product_name").alias("product_name"))
    return (ranked.join(names, "product_id", "left")
            .select("region", F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "net_revenue"))


TOP_PRODUCTS_BY_REGION_SQL = CURRENT_SQL + f"""
, r AS (SELECT {_TITLE_SQL.format(c='store_region')} AS region, product_id,
          sum(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount * (1.0 - discount_percent / 100.0) END) AS net_revenue
        FROM cur WHERE store_region IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
 k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY net_revenue DESC NULLS LAST, product_id) AS rank FROM r)
SELECT k.region, CAST(k.rank AS INTEGER) AS rank, k.product_id, trim(p.product_name) AS product_name, k.net_revenue
FROM k LEFT JOIN product_catalog p ON p.product_id = k.product_id WHERE k.rank <= 5
"""


def order_value_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly value of clean orders (priced by the catalogue) per customer country."""
    orders = clean_orders(_table(spark, data_dir, "purchase_orders"))
    prices = _table(spark, data_dir, "product_catalog").where(F.col("price").isNotNull()) \
        .select("product_id", "price")
    countries = _table(spark, data_dir, "shoppers").select("customer_id", "country")
    priced = orders.join(prices, "product_id").join(countries, "customer_id", "left")
    return (priced.groupBy("country", F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
                 F.sum(F.col("quantity") * F.col("price")).alias("order_value")))


def hourly_sales_decomposition(spark: SparkSession, data_dir: str, period: int = 24) -> DataFrame:
    """Trend, daily seasonal and residual parts of the hourly sales series (hours without sales
    count as 0). The series has one row per hour of the covered time span, so its single ordered
    window is bounded by the span, not by the number of transactions."""
    cur = current_transactions(_table(spark, data_dir, "retail_txns"), ["sold_at", "sales_amount"])
    hourly = (cur.groupBy(hour_start(F.col("sold_at")).alias("hour_start"))
              .agg(F.sum(nan_to_null(F.col("sales_amount"))).alias("value")))
    span = hourly.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    series = (hours.join(hourly, "hour_start", "left")
              .select("hour_start", F.coalesce("value", F.lit(0.0)).alias("value")))
    out = windows.seasonal_decompose(series, [], [F.col("hour_start")], "value", period)
    return out.select("hour_start", "value", "trend", "seasonal", "residual")


HOURLY_SALES_DECOMPOSITION_SQL = CURRENT_SQL + """
, h AS (SELECT date_trunc('hour', sold_at AT TIME ZONE 'UTC') AS hr,
          sum(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END) AS v FROM cur GROUP BY 1),
 g AS (SELECT unnest(generate_series((SELECT min(hr) FROM h), (SELECT max(hr) FROM h), INTERVAL 1 HOUR)) AS hr),
 s AS (SELECT g.hr, coalesce(h.v, 0.0) AS value, row_number() OVER (ORDER BY g.hr) - 1 AS i
       FROM g LEFT JOIN h ON g.hr = h.hr),
 t AS (SELECT *, avg(value) OVER (ORDER BY i ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS trend FROM s),
 d AS (SELECT *, avg(value - trend) OVER (PARTITION BY i % 24) AS seasonal FROM t)
SELECT hr AT TIME ZONE 'UTC' AS hour_start, value, trend, seasonal, value - trend - seasonal AS residual FROM d
"""


def sensor_anomaly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose temperature is more than three standard deviations from their own sensor's
    mean (null, NaN and -999 are missing). Per-sensor statistics are one grouped aggregation joined
    back on sensor_id, so a sensor with many readings is never a single window task."""
    readings = _table(spark, data_dir, "sensor_readings").dropDuplicates()
    t = F.col("temperature")
    temp = F.when(~F.isnan(t) & (t != -999), t)
    staged = readings.select("reading_id", "sensor_id", "read_at", "temperature", temp.alias("__t"))
    per_sensor = staged.groupBy("sensor_id").agg(F.avg("__t").alias("__m"), F.stddev_samp("__t").alias("__s"))
    z = F.when(F.col("__s") != 0, F.abs(F.col("__t") - F.col("__m")) / F.col("__s"))
    return (staged.join(per_sensor, "sensor_id")
            .select("reading_id", "sensor_id", "read_at", "temperature", z.alias("z_score"))
            .withColumn("is_anomaly", F.col("z_score") > 3))


SENSOR_ANOMALY_SCAN_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
 t AS (SELECT *, CASE WHEN isnan(temperature) OR temperature = -999 THEN NULL ELSE temperature END AS x FROM r),
 s AS (SELECT sensor_id, avg(x) AS m, stddev_samp(x) AS sd FROM t GROUP BY sensor_id)
SELECT reading_id, t.sensor_id, read_at, temperature,
  CASE WHEN sd = 0 THEN NULL ELSE abs(x - m) / sd END AS z_score,
  CASE WHEN sd = 0 THEN NULL ELSE abs(x - m) / sd > 3 END AS is_anomaly
FROM t JOIN s ON t.sensor_id = s.sensor_id
"""


ORDER_VALUE_BY_COUNTRY_SQL = CLEAN_ORDERS_SQL + """
SELECT s.country, strftime(c.order_date, '%Y-%m') AS month, count(*) AS orders, CAST(sum(c.quantity) AS BIGINT) AS units,
  sum(c.quantity * p.price) AS order_value
FROM clean c JOIN product_catalog p ON p.product_id = c.product_id AND p.price IS NOT NULL
LEFT JOIN shoppers s ON s.customer_id = c.customer_id
GROUP BY 1, 2
"""


def hourly_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales per normalised region over the whole table (the batch form of the stream)."""
    txns = _table(spark, data_dir, "retail_txns").dropDuplicates(["txn_id", "loaded_at"])
    amount = nan_to_null(F.col("sales_amount"))
    return (txns.groupBy(hour_start(F.col("sold_at")).alias("hour_start"), title_label(F.col("store_region")).alias("region"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(amount).alias("amount_sum")))


HOURLY_REGION_TOTALS_SQL = f"""
SELECT date_trunc('hour', sold_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
  {_TITLE_SQL.format(c='store_region')} AS region, count(*) AS txn_count,
  sum(CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END) AS amount_sum
FROM (SELECT DISTINCT ON (txn_id, loaded_at) * FROM retail_txns) GROUP BY 1, 2
"""


def sensor_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor hourly temperature and humidity summaries over the whole table (batch form)."""
    readings = _table(spark, data_dir, "sensor_readings").dropDuplicates(["reading_id"])
    t = F.col("temperature")
    temp = F.when(~F.isnan(t) & (t != -999), t)
    hum = nan_to_null(F.col("humidity"))
    return (readings.groupBy("sensor_id", hour_start(F.col("read_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(temp).alias("temp_avg"), F.min(temp).alias("temp_min"),
                 F.max(temp).alias("temp_max"), F.avg(hum).alias("hum_avg")))


SENSOR_HOURLY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings),
 t AS (SELECT *, CASE WHEN isnan(temperature) OR temperature = -999 THEN NULL ELSE temperature END AS x,
          CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS h FROM r)
SELECT sensor_id, date_trunc('hour', read_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS readings,
  avg(x) AS temp_avg, min(x) AS temp_min, max(x) AS temp_max, avg(h) AS hum_avg
FROM t GROUP BY 1, 2
"""


LATEST_TRANSACTIONS_SQL = CURRENT_SQL + "SELECT * EXCLUDE (rn) FROM cur"
