"""Web visits kept up to date from a stream of access log lines.

Requests are kept by period beside the table, as for the hourly tables, and a batch computes the visits of
the periods it touches anew. So a late line can lengthen a visit, open one or join two, an address costs no
more than its requests, and the cost of a batch does not grow with the log. A visit that goes on into the
next period is stored as a part in each; readers put the parts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.functions.accesslog import valid_requests
from tablelens.functions.columns import hour_start
from tablelens.operators.weblogs import with_visit_start
from tablelens.streaming.jobs import _hourly_writer, _run, _stream

IDLE_MINUTES = 30

_PART = ("ip string, visit_start timestamp, visit_end timestamp, requests long, pages array<string>, entry_page string, "
         "errors long, bytes long")


def web_visits_stream(spark: SparkSession, source: str, checkpoint: str, target: str, files_per_batch: int | None = None,
                      idle_minutes: int = IDLE_MINUTES, period_days: int = 1) -> StreamingQuery:
    """Read the log lines that arrived in ``source`` since the last run and bring the visits at ``target`` up
    to date. Lines may come in any order and however late; a stop and restart changes nothing."""
    def hits(batch: DataFrame) -> DataFrame:
        page = F.split_part("url", F.lit("?"), F.lit(1))
        return valid_requests(batch, keep=("line_id",)).groupBy("ip", "ts", page.alias("page")).agg(
            F.count("*").alias("requests"), F.min("line_id").alias("line_id"),
            F.count_if(F.col("status").between(400, 599)).alias("errors"), F.sum("size").alias("bytes")
        ).withColumn("hour_start", hour_start(F.col("ts")))

    def parts(rows: DataFrame) -> DataFrame:
        return with_visit_start(rows, ["ip", "period"], idle_minutes).groupBy("ip", "period", "visit_start").agg(
            F.max("ts").alias("visit_end"), F.sum("requests").alias("requests"), F.collect_set("page").alias("pages"),
            F.min_by("page", F.struct("ts", "line_id")).alias("entry_page"), F.sum("errors").alias("errors"),
            F.sum("bytes").alias("bytes")).withColumn("hour_start", hour_start(F.col("visit_start")))
    return _run(_stream(spark, source, files_per_batch), checkpoint, _hourly_writer(target, hits, parts, period_days))


def read_web_visits(spark: SparkSession, target: str, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """The visits as they stand after all batches. ``idle_minutes`` must be that of the stream."""
    parts = spark.read.schema(_PART).parquet(target).drop("period")
    own = Window.partitionBy("ip").orderBy("visit_start")
    idle = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(own)) > idle_minutes * 60_000_000
    opened = parts.withColumn("opens", F.when(F.coalesce(idle, F.lit(True)), F.col("visit_start")))
    return (opened.withColumn("first_start", F.last("opens", ignorenulls=True).over(own)).groupBy("ip", "first_start")
            .agg(F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).cast("long").alias("pages"),
                 F.min_by("entry_page", "visit_start").alias("entry_page"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes"))
            .withColumnRenamed("first_start", "visit_start"))
