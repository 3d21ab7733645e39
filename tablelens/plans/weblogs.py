"""Jobs over the raw web server access log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.accesslog import valid_requests
from tablelens.operators import weblogs
from tablelens.session import read_table, use_utc


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return valid_requests(read_table(spark, data_dir, "access_log_lines"), "value", ("line_id", "source_file"))


# The valid requests of the log, for the reference SQL below.
VALID_REQUESTS_SQL = r"""
WITH m AS (
  SELECT line_id, source_file, regexp_extract(value,
    '^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}) - - \[([^\]]*)\] "(\S+) (\S+)(?: (\S+))?" (\d+) (\d+|-)(?:\s.*)?$',
    ['ip', 'ts', 'method', 'url', 'protocol', 'status', 'size']) AS g
  FROM access_log_lines
  WHERE regexp_full_match(value,
    '(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}) - - \[([^\]]*)\] "(\S+) (\S+)(?: (\S+))?" (\d+) (\d+|-)(?:\s.*)?')
), valid AS (
  SELECT line_id, source_file, g.ip AS ip, try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') AS ts, g.method AS method,
    g.url AS url, nullif(g.protocol, '') AS protocol, CAST(g.status AS INTEGER) AS status,
    CASE WHEN g.size = '-' THEN 0 ELSE TRY_CAST(g.size AS BIGINT) END AS size
  FROM m
)
"""


def web_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten URLs, requests per status and requests per UTC hour, in long form."""
    return weblogs.web_log_report(_requests(spark, data_dir), 10)


WEB_LOG_REPORT_SQL = VALID_REQUESTS_SQL + """
SELECT * FROM (SELECT 'top_url' AS section, url AS item, count(*) AS requests FROM valid WHERE ts IS NOT NULL
               GROUP BY url ORDER BY requests DESC, url LIMIT 10)
UNION ALL
SELECT 'status', CAST(status AS VARCHAR), count(*) FROM valid WHERE ts IS NOT NULL GROUP BY status
UNION ALL
SELECT 'hour', strftime(date_trunc('hour', ts AT TIME ZONE 'UTC'), '%Y-%m-%d %H:00'), count(*) FROM valid
WHERE ts IS NOT NULL GROUP BY 2
"""


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors, error share and bytes per UTC hour."""
    return weblogs.error_rate_hourly(_requests(spark, data_dir))


HOURLY_ERROR_RATE_SQL = VALID_REQUESTS_SQL + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_rate, CAST(sum(size) AS BIGINT) AS bytes
FROM valid WHERE ts IS NOT NULL GROUP BY 1
"""


def path_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per URL path by status class."""
    return weblogs.url_status_pivot(_requests(spark, data_dir))


PATH_STATUS_PIVOT_SQL = VALID_REQUESTS_SQL + """
SELECT split_part(url, '?', 1) AS path,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS s2xx, count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS s3xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS s4xx, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS s5xx,
  count(*) AS total
FROM valid WHERE ts IS NOT NULL GROUP BY 1
"""


def hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC hour over the whole log (the batch form of the streaming job)."""
    return weblogs.hourly_traffic(_requests(spark, data_dir))


HOURLY_REQUESTS_SQL = VALID_REQUESTS_SQL + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS requests
FROM valid WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PARSED_REQUESTS_SQL = VALID_REQUESTS_SQL + """
SELECT line_id, source_file, ip, ts, method, url, protocol, status, size FROM valid WHERE ts IS NOT NULL
"""


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log lines into the typed request table and a quarantine of unparsed lines,
    both written under the shared work folder; returns the request table."""
    use_utc(spark)
    from tablelens.session import scratch_path
    from tablelens.sources.ingest import ingest_access_log
    root = scratch_path(spark, "access-log-ingest")
    lines = read_table(spark, data_dir, "access_log_lines")
    return ingest_access_log(lines, f"{root}/requests", f"{root}/quarantine")


def top_requested_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested URLs as written."""
    return weblogs.top_urls(_requests(spark, data_dir), 10)


TOP_REQUESTED_URLS_SQL = VALID_REQUESTS_SQL + """
SELECT url, count(*) AS requests FROM valid WHERE ts IS NOT NULL GROUP BY url ORDER BY requests DESC, url LIMIT 10
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per HTTP status."""
    return weblogs.status_counts(_requests(spark, data_dir))


STATUS_COUNTS_SQL = VALID_REQUESTS_SQL + """
SELECT status, count(*) AS requests FROM valid WHERE ts IS NOT NULL GROUP BY status
"""


def web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client address, a visit ending after 30 minutes without a request."""
    return weblogs.visits(_requests(spark, data_dir))


WEB_VISITS_SQL = VALID_REQUESTS_SQL + """
, r AS (SELECT *, split_part(url, '?', 1) AS path, lag(ts) OVER (PARTITION BY ip ORDER BY ts, line_id) AS before FROM valid
        WHERE ts IS NOT NULL),
 v AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY ip ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS visit FROM r)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS requests, count(DISTINCT path) AS pages,
  arg_min(path, (ts, line_id)) AS entry_page, count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
  CAST(sum(size) AS BIGINT) AS bytes FROM v GROUP BY ip, visit
"""
