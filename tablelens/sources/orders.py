"""Order records as received (JSON Lines with a text order date): typing, validation, dedup and
quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_SCHEMA = ("order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity BIGINT, "
                "order_date STRING, status STRING")

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
DAY_FIRST_DATE = r"^\d{2}/\d{2}/\d{4}$"
ISO_UTC_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"


def parse_order_date(text: Column) -> Column:
    """A real calendar date from yyyy-MM-dd, dd/MM/yyyy or an ISO-8601 UTC date-time (its date
    part), after trimming; null for anything else, including impossible dates."""
    t = F.trim(text)
    iso_dt = F.try_to_timestamp(F.regexp_replace(t, r"(\.\d+)?Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return (F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
            .when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, "dd/MM/yyyy"))
            .when(t.rlike(ISO_UTC_DATETIME), F.to_date(iso_dt)))


def reject_reason(df: DataFrame) -> Column:
    """Why a received order is not clean (null when it is)."""
    return (F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
            .when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
            .when(F.col("product_id").isNull(), F.lit("missing product_id"))
            .when(F.col("quantity").isNull(), F.lit("missing quantity"))
            .when(F.col("quantity") <= 0, F.lit("quantity not positive"))
            .when(parse_order_date(F.col("order_date")).isNull(), F.lit("unparsable order_date")))


def _typed(df: DataFrame) -> DataFrame:
    return df.select("order_id", "customer_id", "product_id", "quantity",
                     parse_order_date(F.col("order_date")).alias("order_date"),
                     F.lower(F.trim("status")).alias("status"))


def clean_orders(received: DataFrame) -> DataFrame:
    """Distinct clean orders, typed: order_date a date, status trimmed and lower-cased."""
    distinct = received.select("order_id", "customer_id", "product_id", "quantity", "order_date", "status") \
        .dropDuplicates()
    return _typed(distinct.where(reject_reason(distinct).isNull()))


def rejected_orders(received: DataFrame) -> DataFrame:
    """Distinct unclean orders as received, with ``reason``."""
    distinct = received.dropDuplicates()
    return distinct.withColumn("reason", reject_reason(distinct)).where(F.col("reason").isNotNull())


def ingest_orders_json(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read JSON Lines orders with the declared schema, write the clean table as Parquet and the
    rejected records (with a reason) as a quarantine, and return the clean table as written."""
    received = spark.read.schema(ORDER_SCHEMA).json(source)
    clean_orders(received).write.mode("overwrite").parquet(clean_path)
    rejected_orders(received).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path)


# The clean orders as a SQL prefix (a WITH clause defining `clean`) over the received table.
CLEAN_ORDERS_SQL = r"""
WITH o AS (SELECT DISTINCT order_id, customer_id, product_id, quantity, trim(order_date) AS t, status
           FROM purchase_orders),
 p AS (SELECT *, CASE
     WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
     WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
     WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
       THEN CAST(try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) END AS d FROM o),
 clean AS (SELECT order_id, customer_id, product_id, quantity, d AS order_date, lower(trim(status)) AS status FROM p
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
             AND quantity IS NOT NULL AND quantity > 0 AND d IS NOT NULL)
"""
