"""Run a user's SQL statement over named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_query(spark: SparkSession, tables: Mapping[str, DataFrame], query: str,
              args: Mapping[str, object] | None = None) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``query`` (named
    parameters such as ``:threshold`` are bound from ``args``, never pasted into the text).
    Catalyst plans the statement like any DataFrame program: filters and column pruning reach the
    scans, and join strategies are chosen from runtime sizes."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args) if args else None)
