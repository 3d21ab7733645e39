"""Parsing of web server access log lines in common log format.

A valid line starts with an IPv4 address, then `` - - [``, a timestamp
``dd/MMM/yyyy:HH:mm:ss ±hhmm``, ``] "``, the request (method, url and an optional protocol), ``" ``,
the status digits and the size (digits, or ``-`` meaning 0). Anything after the size, such as a
quoted referrer and user agent, is ignored. Parsing is done with JVM regular expressions and
``try_to_timestamp``; a timestamp that is not a real date makes the line invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import col

# Groups: 1 ip, 2 timestamp, 3 method, 4 url, 5 protocol (optional), 6 status, 7 size.
LINE_PATTERN = (r'^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}) - - \[([^\]]*)\] '
                r'"(\S+) (\S+)(?: (\S+))?" (\d+) (\d+|-)(?:\s.*)?$')
TIMESTAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

PARSED_COLUMNS = ["ip", "ts", "method", "url", "protocol", "status", "size"]


def parse_access_log(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """All lines with their typed fields and ``valid`` (the pattern matched, the timestamp is a real
    instant and the numbers fit). ``keep`` names input columns carried along.

    Each line is matched once: the match is replaced by its groups, one to a line, the timestamp last
    because only it may hold a line break. ``explode`` keeps filters on the fields from being moved
    before the match, which would repeat it."""
    line = col(value)
    groups = F.regexp_replace(line, LINE_PATTERN + r"[\r\n]*", "$1\n$3\n$4\n$5\n$6\n$7\n$2")
    found = F.when(groups != line, F.split(groups, "\n", 7))
    staged = lines.select(*[col(k) for k in keep], line.alias("__line"), F.explode(F.array(found)).alias("__f"))
    part = [F.col("__f")[i] for i in range(7)]
    typed = staged.select(
        *keep, "__line", part[0].alias("ip"), F.try_to_timestamp(part[6], F.lit(TIMESTAMP_FORMAT)).alias("ts"),
        part[1].alias("method"), part[2].alias("url"), F.when(part[3] != "", part[3]).alias("protocol"),
        part[4].try_cast("int").alias("status"),
        F.when(part[5] == "-", F.lit(0).cast("long")).otherwise(part[5].try_cast("long")).alias("size"))
    return typed.withColumn("valid", F.col("ts").isNotNull() & F.col("status").isNotNull() & F.col("size").isNotNull())


def valid_requests(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the valid requests, with ``keep`` columns and the parsed fields."""
    parsed = parse_access_log(lines, value, keep)
    return parsed.where("valid").select(*keep, *PARSED_COLUMNS)


def rejected_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that do not parse, with ``keep`` columns and the raw text as ``raw``."""
    parsed = parse_access_log(lines, value, keep)
    return parsed.where(~F.col("valid")).select(*keep, F.col("__line").alias("raw"))
