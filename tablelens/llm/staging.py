"""Intermediate tables of the corpus operators, written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelens.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared work folder and return a reader of
    it. The copy outlives lost executors, cuts the lineage, and gives adaptive execution true sizes
    and plain shuffles that it can split where a key is hot."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
