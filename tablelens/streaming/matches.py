"""Orders matched with the store sales that follow them, both arriving as streams.

Spark keeps orders and sales as join state and lets go of them by event time: an order once no sale can
match it any more, which is also when it is reported as unmatched, and a sale once no order for it can
come. Both streams must bring their rows in order: orders by order date, sales by loading time. Repeats of
an order or a sale are dropped within the same bounds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.orders import parse_order_date, reject_reason

MATCH_DAYS = 30
LATE_DAYS = 7

_MATCH = "order_id long, customer_id long, product_id long, order_date date, txn_id long, sold_at timestamp"


def _read(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _too_late(late_days: int):
    return F.col("loaded_at") > F.col("sold_at") + F.expr(f"INTERVAL {late_days} DAYS")


def match_orders_stream(spark: SparkSession, orders: str, sales: str, checkpoint: str, target: str, late_target: str,
                        match_days: int = MATCH_DAYS, late_days: int = LATE_DAYS, files_per_batch: int | None = 4) -> None:
    """Match what has arrived in the folders ``orders`` and ``sales`` since the last run.

    A sale follows an order if customer and product are equal and it was sold from the day of the order up
    to ``match_days`` days later. Sales loaded more than ``late_days`` days after they were sold match nothing
    and are written to ``late_target``. Without ``files_per_batch`` all that has arrived is one batch. Call :func:`read_order_matches` for the result."""
    received = _read(spark, orders, files_per_batch)
    clean = (received.where(reject_reason(received).isNull())
             .select("order_id", "customer_id", "product_id", parse_order_date(F.col("order_date")).alias("order_date"))
             .withColumn("ordered_at", F.col("order_date").cast("timestamp"))
             .withWatermark("ordered_at", "1 day").dropDuplicatesWithinWatermark(["order_id"]))
    loaded = _read(spark, sales, files_per_batch).select("txn_id", "customer_id", "product_id", "sold_at", "loaded_at")
    # sales arrive by loading time, so those in time are never older than this behind the newest one
    in_time = (loaded.where(~_too_late(late_days)).select("txn_id", F.col("customer_id").alias("buyer"), F.col("product_id").alias("bought"), "sold_at")
               .withWatermark("sold_at", f"{late_days} days").dropDuplicatesWithinWatermark(["txn_id"]))
    follows = F.expr(f"customer_id = buyer AND product_id = bought AND sold_at >= ordered_at AND sold_at < ordered_at + INTERVAL {match_days} DAYS")
    matches = clean.join(in_time, follows, "left").select(*[c.split()[0] for c in _MATCH.split(", ")])

    def writer(path: str):
        return lambda batch, batch_id: batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    for name, rows, path in (("matches", matches, target), ("late", loaded.where(_too_late(late_days)), late_target)):
        (rows.writeStream.foreachBatch(writer(path)).option("checkpointLocation", os.path.join(checkpoint, name))
         .trigger(availableNow=True).start().awaitTermination())


def read_order_matches(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """One row per order and matching sale so far, and one with nulls per order without any. Of the clean
    ``orders``, those that still wait for a sale count as unmatched."""
    written = spark.read.schema(_MATCH).parquet(target).drop("batch_id")
    waiting = orders.select("order_id", "customer_id", "product_id", "order_date").join(written.select("order_id"), "order_id", "left_anti")
    return written.unionByName(waiting, allowMissingColumns=True)


def late_sales(spark: SparkSession, late_target: str) -> DataFrame:
    """The sales set aside because they were loaded too late."""
    return spark.read.schema("txn_id long, customer_id long, product_id long, sold_at timestamp, loaded_at timestamp").parquet(late_target).drop("batch_id")
