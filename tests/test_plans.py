"""Physical-plan properties: pushdown and pruning reach the scan, partial aggregation runs map
side, top-k is planned as a per-task limit, and no Python runs over input rows outside the
user-function operators."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tablelens.operators import aggregate, ordering, stats, windows
from tablelens.plans import aggregations, rankings, table_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_partial_aggregation(spark, sf_dir):
    plan = plan_of(aggregations.sales_by_region_and_method(spark, sf_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "payment_method", "profit_margin", "sales_amount", "store_region"]
    assert "partial_sum" in plan and "partial_stddev_samp" in plan


def test_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_of(table_jobs.large_sales_by_category(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(sales_amount,100", plan)


def test_top_k_plans(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_of(rankings.top_amounts(spark, sf_dir))
    assert "WindowGroupLimit" in plan_of(rankings.category_top_amounts(spark, sf_dir))


def test_profile_scans_once_whatever_the_column_count(spark, sf_dir):
    txns = spark.read.parquet(f"{sf_dir}/retail_txns.parquet")
    for df in (stats.describe_numeric(txns), stats.column_stats(txns, ["sales_amount", "quantity"]),
               stats.column_stats(txns)):
        assert plan_of(df).count("FileScan parquet") == 1


def test_no_python_over_input_rows(spark, sf_dir):
    txns = spark.read.parquet(f"{sf_dir}/retail_txns.parquet")
    jobs = [aggregate.cube_agg(txns, ["store_region"], {"sales_amount": "sum"}),
            aggregate.time_bucket_agg(txns, "sold_at", "sales_amount"),
            stats.correlation_matrix(txns, ["sales_amount", "quantity"]),
            stats.histogram_all(txns, ["sales_amount"]),
            windows.window_rank(txns, "store_region", "sales_amount", "rank")]
    for df in jobs:
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_skew_safe_window_works_per_partition_slice(spark, sf_dir):
    txns = spark.read.parquet(f"{sf_dir}/retail_txns.parquet")
    out = windows.running_total(txns.select("customer_id", "sold_at", "txn_id", "sales_amount"), "customer_id",
                                [F.col("sold_at"), F.col("txn_id")], "sales_amount")
    plan = plan_of(out)
    # The per-row window is keyed by physical partition and key, never by the key alone.
    assert re.search(r"windowspecdefinition\(__p#\d+, __kn0", plan)
    assert "Scan ExistingRDD" in plan


def test_row_index_over_large_input_numbers_partitions_not_rows(spark):
    df = spark.range(10000).withColumn("x", F.col("id") % 97)
    plan = plan_of(ordering.with_row_index(df, [F.col("x"), F.col("id")], "i"))
    assert "Scan ExistingRDD" in plan and "row_number()" not in plan


def test_no_cross_joins_in_statistics_jobs(spark, sf_dir):
    from tablelens.plans import profiling, retail
    for job in (profiling.temperature_iqr_flags, profiling.temperature_zscores, profiling.txn_descriptive_stats,
                profiling.amount_frequency, retail.daily_sales_anomalies, rankings.txn_preview):
        plan = plan_of(job(spark, sf_dir))
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, job.__name__
