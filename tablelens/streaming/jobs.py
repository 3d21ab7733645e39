"""Structured Streaming jobs over folders of arriving Parquet files.

Every job reads its source folder as a stream with a checkpoint, so a restart resumes after the
last committed micro-batch. Output goes through ``foreachBatch`` into folders named by the batch id
and written with overwrite, so a batch replayed after a crash replaces its own earlier output.

Hourly tables hold one row per key and can be read directly. What a micro-batch contributes is kept
beside the table, in ``{target}-received``, divided by period and batch. After each batch only the
periods it touches are listed, read and computed anew, from all that was received for them. So rows of
any age count in their hour, repeats count once however far apart they arrive, no streaming state is
needed, and a batch costs the same however many came before it in other periods. A period is one UTC day;
longer ones (``period_days``) suit backfills, whose batches touch many days at once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.functions.accesslog import PARSED_COLUMNS, parse_access_log
from tablelens.functions.columns import hour_start, nan_to_null, title_label


def _stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> StreamingQuery:
    query = (df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _hourly_writer(target: str, received: Callable[[DataFrame], DataFrame], totals: Callable[[DataFrame], DataFrame],
                   period_days: int) -> Callable[[DataFrame, int], None]:
    """Keep the table at ``target`` up to date: ``received`` shapes a micro-batch into the rows to keep,
    and ``totals`` turns all kept rows of a period into its table rows. Both have ``hour_start``."""
    period = F.coalesce(F.floor(F.unix_seconds("hour_start") / (86400 * period_days)), F.lit(-1)).cast("int")
    kept = f"{target}-received"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = received(batch).withColumns({"period": period, "batch_id": F.lit(batch_id)}).persist()
        try:
            touched = [r["period"] for r in rows.select("period").distinct().collect()]
            # a batch has one folder in every period it touches, which a replay replaces
            (rows.hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("period", "batch_id").parquet(kept))
        finally:
            rows.unpersist()
        if touched:
            folders = [os.path.join(kept, f"period={p}") for p in touched]
            everything = spark.read.schema(rows.schema).option("basePath", kept).parquet(*folders).where(F.col("batch_id") <= batch_id)
            (totals(everything).withColumn("period", period).hint("rebalance", "period")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(target))
    return handle


def _read_hourly(spark: SparkSession, target: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(target).drop("period")


# --- access log: hourly requests ---------------------------------------------------------------

LOG_HOURLY_SCHEMA = "hour_start timestamp, requests long"


def log_hourly_traffic_stream(spark: SparkSession, source: str, checkpoint: str, target: str,
                              files_per_batch: int | None = None, period_days: int = 1) -> StreamingQuery:
    """Count valid requests per UTC hour as log lines arrive (late lines land in their hour)."""
    def counts(batch: DataFrame) -> DataFrame:
        parsed = parse_access_log(batch, "value").where("valid")
        return parsed.groupBy(hour_start(F.col("ts")).alias("hour_start")).agg(F.count(F.lit(1)).alias("requests"))

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour_start").agg(F.sum("requests").alias("requests"))
    return _run(_stream(spark, source, files_per_batch), checkpoint, _hourly_writer(target, counts, totals, period_days))


def read_log_hourly_traffic(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table: requests per UTC hour."""
    return _read_hourly(spark, target, LOG_HOURLY_SCHEMA)


# --- access log: parsed request table and quarantine --------------------------------------------

def access_log_ingest_stream(spark: SparkSession, source: str, checkpoint: str, requests_path: str,
                             quarantine_path: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Parse arriving log lines into the request table and the quarantine, exactly once per line."""
    keep = ("line_id", "source_file")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_log(batch, "value", keep).persist()
        try:
            (parsed.where("valid").select(*keep, *PARSED_COLUMNS).write.mode("overwrite")
             .parquet(os.path.join(requests_path, f"batch_id={batch_id}")))
            (parsed.where(~F.col("valid")).select("line_id", F.col("__line").alias("raw")).write.mode("overwrite")
             .parquet(os.path.join(quarantine_path, f"batch_id={batch_id}")))
        finally:
            parsed.unpersist()

    return _run(_stream(spark, source, files_per_batch), checkpoint, handle)


REQUEST_SCHEMA = ("line_id long, source_file string, ip string, ts timestamp, method string, url string, "
                  "protocol string, status int, size long")


def read_ingested_requests(spark: SparkSession, requests_path: str) -> DataFrame:
    """The request table written so far (one folder per micro-batch)."""
    names = [f.split()[0] for f in REQUEST_SCHEMA.split(", ")]
    return spark.read.schema(REQUEST_SCHEMA).parquet(requests_path).select(*names)


# --- sales: hourly totals per region -------------------------------------------------------------

TXN_HOURLY_SCHEMA = "hour_start timestamp, region string, txn_count long, amount_sum double"


def txn_hourly_totals_stream(spark: SparkSession, source: str, checkpoint: str, target: str,
                             files_per_batch: int | None = None, period_days: int = 1) -> StreamingQuery:
    """Hourly sales per normalised store region. Exact repeats (same txn_id and loaded_at) count once;
    sales land in their sold_at hour, however late they arrive."""
    def sales(batch: DataFrame) -> DataFrame:
        return batch.select("txn_id", "loaded_at", hour_start(F.col("sold_at")).alias("hour_start"),
                            title_label(F.col("store_region")).alias("region"),
                            nan_to_null(F.col("sales_amount")).alias("amount"))

    def totals(rows: DataFrame) -> DataFrame:
        return (rows.dropDuplicates(["txn_id", "loaded_at"]).groupBy("hour_start", "region")
                .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount_sum")))
    return _run(_stream(spark, source, files_per_batch), checkpoint, _hourly_writer(target, sales, totals, period_days))


def read_txn_hourly_totals(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table: hour_start, region, txn_count, amount_sum (null when no amount)."""
    return _read_hourly(spark, target, TXN_HOURLY_SCHEMA)


# --- sensors: hourly summaries per sensor --------------------------------------------------------

SENSOR_HOURLY_SCHEMA = ("sensor_id string, hour_start timestamp, readings long, temp_avg double, temp_min double, "
                        "temp_max double, hum_avg double")


def sensor_hourly_stream(spark: SparkSession, source: str, checkpoint: str, target: str,
                         files_per_batch: int | None = None, period_days: int = 1) -> StreamingQuery:
    """Per-sensor hourly temperature and humidity summaries. Exact repeats (same reading_id) count once;
    -999, null and NaN temperatures are missing; readings land in their read_at hour, however late."""
    def readings(batch: DataFrame) -> DataFrame:
        t = F.col("temperature")
        return batch.select("reading_id", "sensor_id", hour_start(F.col("read_at")).alias("hour_start"),
                            F.when(~F.isnan(t) & (t != -999), t).alias("temp"),
                            nan_to_null(F.col("humidity")).alias("hum"))

    def totals(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["reading_id"]).groupBy("sensor_id", "hour_start").agg(
            F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("temp_avg"), F.min("temp").alias("temp_min"),
            F.max("temp").alias("temp_max"), F.avg("hum").alias("hum_avg"))
    return _run(_stream(spark, source, files_per_batch), checkpoint, _hourly_writer(target, readings, totals, period_days))


def read_sensor_hourly(spark: SparkSession, target: str) -> DataFrame:
    """The maintained table: sensor_id, hour_start, readings, temp_avg/min/max, hum_avg."""
    return _read_hourly(spark, target, SENSOR_HOURLY_SCHEMA)
