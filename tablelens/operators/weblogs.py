"""Web traffic summaries over parsed access-log requests (see :mod:`tablelens.functions.accesslog`).

All of them are single grouped aggregations with map-side partial counts; the landing page that
dominates the traffic costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import hour_start
from tablelens.session import materialize


def top_urls(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs as written (query string kept): ``url``, ``requests``."""
    return (requests.groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
            .orderBy(F.col("requests").desc(), F.col("url")).limit(k))


def status_counts(requests: DataFrame) -> DataFrame:
    """Requests per HTTP status."""
    return requests.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests per UTC hour, in time order."""
    return (requests.groupBy(hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests")).orderBy("hour_start"))


def error_rate_hourly(requests: DataFrame) -> DataFrame:
    """Per UTC hour: requests, server errors (status 500–599), their share and bytes sent."""
    server = F.col("status").between(500, 599)
    return (requests.groupBy(hour_start(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(server).alias("server_errors"),
                 F.sum("size").alias("bytes"))
            .select("hour_start", "requests", "server_errors",
                    (F.col("server_errors") / F.col("requests")).alias("error_rate"), "bytes"))


def with_visit_start(hits: DataFrame, keys: list[str], idle_minutes: int = 30) -> DataFrame:
    """``hits`` with ``visit_start``, the ``ts`` at which the visit of each one began among those of equal ``keys``."""
    own = Window.partitionBy(*keys).orderBy("ts")
    idle = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(own)) > idle_minutes * 60_000_000
    starts = (hits.select(*keys, "ts").distinct()
              .withColumn("opens", F.when(F.coalesce(idle, F.lit(True)), F.col("ts")))
              .select(*keys, "ts", F.last("opens", ignorenulls=True).over(own).alias("visit_start")))
    return hits.join(starts, [*keys, "ts"])


def visits(requests: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Requests grouped into visits per address; a visit ends after ``idle_minutes`` without a request.

    Visits are told apart on the distinct request times of an address, at most one a second, so a busy
    address stays small in the ordered window; its requests join them by address and time."""
    path = F.split_part(F.col("url"), F.lit("?"), F.lit(1))
    hits = materialize(requests.groupBy("ip", "ts", path.alias("path")).agg(
        F.count("*").alias("requests"), F.min("line_id").alias("line_id"),
        F.count_if(F.col("status").between(400, 599)).alias("errors"), F.sum("size").alias("bytes")))
    return (with_visit_start(hits, ["ip"], idle_minutes).groupBy("ip", "visit_start")
            .agg(F.max("ts").alias("visit_end"), F.sum("requests").alias("requests"),
                 F.count_distinct("path").alias("pages"), F.min_by("path", F.struct("ts", "line_id")).alias("entry_page"),
                 F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes")))


def url_status_pivot(requests: DataFrame) -> DataFrame:
    """Requests per URL path (the url before any '?') by status class: ``s2xx`` … ``s5xx`` and the
    ``total`` of all statuses."""
    path = F.split_part(F.col("url"), F.lit("?"), F.lit(1))

    def klass(lo: int) -> F.Column:
        return F.count_if(F.col("status").between(lo, lo + 99))

    return requests.groupBy(path.alias("path")).agg(
        klass(200).alias("s2xx"), klass(300).alias("s3xx"), klass(400).alias("s4xx"), klass(500).alias("s5xx"),
        F.count(F.lit(1)).alias("total"))


def web_log_report(requests: DataFrame, k: int = 10) -> DataFrame:
    """Long form ``section``, ``item``, ``requests``: the top ``k`` URLs, every status, and every
    UTC hour (as 'yyyy-MM-dd HH:00'). All three are counted in one pass over the requests."""
    keyed = requests.select("url", F.col("status").cast("string").alias("status"),
                            F.date_format(hour_start(F.col("ts")), "yyyy-MM-dd HH:00").alias("hour"))
    counted = materialize(
        keyed.select(F.inline(F.array(*[F.struct(F.lit(section).alias("section"), F.col(c).alias("item"))
                                        for section, c in (("top_url", "url"), ("status", "status"), ("hour", "hour"))])))
        .groupBy("section", "item").agg(F.count("*").alias("requests")))
    top = counted.where("section = 'top_url'").orderBy(F.col("requests").desc(), "item").limit(k)
    return top.unionByName(counted.where("section <> 'top_url'"))
