"""Ingest jobs: raw access-log lines and the customer CSV into typed Parquet tables.

Each writes its outputs with overwrite semantics, so a rerun after a failure gives the same
folders, and returns the written table read back (which also cuts the lineage).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.accesslog import PARSED_COLUMNS, parse_access_log
from tablelens.sources.files import scan_csv

REQUEST_COLUMNS = ["line_id", "source_file", *PARSED_COLUMNS]


def ingest_access_log(lines: DataFrame, parsed_path: str, quarantine_path: str, value: str = "value",
                      keep: Sequence[str] = ("line_id", "source_file")) -> DataFrame:
    """Parse raw log lines once, write the valid requests and the quarantine of lines that do not
    parse (``line_id`` and the raw text), and return the request table as written."""
    from pyspark import StorageLevel

    spark = lines.sparkSession
    # Both outputs come from one parse: the parsed lines are kept (spilling to disk) for the two writes.
    parsed = parse_access_log(lines, value, tuple(keep)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where("valid").select(*keep, *PARSED_COLUMNS).write.mode("overwrite").parquet(parsed_path)
        (parsed.where(~F.col("valid")).select(*[k for k in keep if k == "line_id"], F.col("__line").alias("raw"))
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        parsed.unpersist()
    return spark.read.parquet(parsed_path)


SHOPPER_REQUIRED = ["customer_id", "full_name", "registration_date"]
SHOPPER_TYPES = {"customer_id": "bigint", "full_name": "string", "city": "string", "country": "string",
                 "registration_date": "date", "email": "string"}


def _outer_trim(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def ingest_shoppers_csv(spark: SparkSession, source: str, target: str,
                        required: Sequence[str] = tuple(SHOPPER_REQUIRED)) -> DataFrame:
    """Read the customer CSV (header row, every field as text), check it has rows and the required
    columns (else ``ValueError`` and nothing is written), type the columns (``registration_date``
    as a date, unparsable text null), trim ``full_name`` and ``city``, write Parquet and return it."""
    raw = scan_csv(spark, source, schema=None, header=True).limit(0)
    header = raw.columns
    missing_cols = [c for c in required if c not in header]
    if missing_cols:
        raise ValueError(f"missing required columns: {missing_cols}")
    text_schema = ", ".join(f"`{c}` STRING" for c in header)
    rows = scan_csv(spark, source, schema=text_schema, header=True)
    if rows.isEmpty():
        raise ValueError(f"no rows in {source}")
    typed = []
    for c in header:
        v = F.col(f"`{c}`")
        target_type = SHOPPER_TYPES.get(c, "string")
        if c in ("full_name", "city"):
            v = _outer_trim(v)
        if target_type == "date":
            v = F.try_to_date(v, "yyyy-MM-dd")
        elif target_type != "string":
            v = v.try_cast(target_type)
        typed.append(v.alias(c))
    rows.select(*typed).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
