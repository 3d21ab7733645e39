"""Checks that the ids in one table exist in the table they point to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import col
from tablelens.session import read_table, use_utc

#: (pointing table, column, table pointed to); the column has the same name on both sides
LINKS = [("retail_txns", "customer_id", "shoppers"), ("purchase_orders", "customer_id", "shoppers"),
         ("retail_txns", "product_id", "product_catalog"), ("purchase_orders", "product_id", "product_catalog"),
         ("error_entries", "run_id", "stage_timings")]


def dangling_ids(df: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """One row: row_count, null_rows, orphan_rows and orphan_ids of ``column`` against ``target``.

    Rows are counted per id before the join, so a frequent id costs one row."""
    ids = df.groupBy(col(column).alias("id")).agg(F.count("*").alias("n"))
    known = target.select(col(column).alias("known")).where("known IS NOT NULL").distinct()
    orphan = F.col("id").isNotNull() & F.col("known").isNull()

    def rows(which):
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return ids.join(known, F.col("id") == F.col("known"), "left").agg(
        rows(F.lit(True)).alias("row_count"), rows(F.col("id").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_ids"))


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and ids that point nowhere, one row per link between the tables."""
    use_utc(spark)
    parts = [dangling_ids(read_table(spark, data_dir, table), read_table(spark, data_dir, target), column).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target"), "*")
        for table, column, target in LINKS]
    return reduce(DataFrame.unionByName, parts)


REFERENCE_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{o}' AS target, count(*) AS row_count, "
    f"count(*) FILTER ({c} IS NULL) AS null_rows, count(*) FILTER (orphan) AS orphan_rows, "
    f"count(DISTINCT {c}) FILTER (orphan) AS orphan_ids FROM (SELECT {c}, {c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {o} o WHERE o.{c} = s.{c}) AS orphan FROM {t} s)" for t, c, o in LINKS)
