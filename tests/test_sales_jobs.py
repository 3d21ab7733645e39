"""Sales jobs, streams and exact ranks on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablelens.operators import aggregate
from tablelens.operators.quantiles import RankTarget, exact_order_statistics
from tablelens.plans import reports, sales
from tablelens.streaming import jobs

T0 = dt.datetime(2025, 5, 1, 10, 15)


def test_exact_rank_survives_a_bracket_that_misses_it(spark):
    df = spark.range(100_000).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    top = RankTarget("top", 0.1, lambda n: n)  # the bracket lies around the first tenth, the rank at the end
    low = RankTarget("low", 0.9, lambda n: F.lit(1))
    got = {r.g: (r.n, r.top, r.low) for r in exact_order_statistics(df, ["g"], "v", [top, low]).collect()}
    assert got == {0: (33334, 99999.0, 0.0), 1: (33333, 99997.0, 1.0), 2: (33333, 99998.0, 2.0)}


def test_exact_ranks_of_a_table_without_values(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_order_statistics(df, [], "v", [RankTarget("m", 0.5, lambda n: n)]).collect() == [(0, None)]


def test_late_sale_counts_and_table_has_one_row_per_key(spark, tmp_path):
    src, ck, out = (str(tmp_path / x) for x in ("src", "ck", "out"))
    schema = "txn_id long, sold_at timestamp, loaded_at timestamp, store_region string, sales_amount double"
    early = (1, T0, T0, "west", 10.0)
    deliveries = [[early], [(2, T0 + dt.timedelta(days=9), T0 + dt.timedelta(days=9), "west", 1.0)],
                  [early, (3, T0, T0 + dt.timedelta(days=3), "West", 5.0)]]  # loaded behind the delivery before
    for rows in deliveries:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        jobs.txn_hourly_totals_stream(spark, src, ck, out)
    got = sorted((r.hour_start, r.region, r.txn_count, r.amount_sum) for r in spark.read.parquet(out).collect())
    assert got == [(dt.datetime(2025, 5, 1, 10), "West", 2, 15.0), (dt.datetime(2025, 5, 10, 10), "West", 1, 1.0)]


def test_full_analysis_saves_totals_without_nan(spark, tmp_path):
    source = str(tmp_path / "in.parquet")
    spark.createDataFrame([("a", 1.0, 1), ("a", float("nan"), 2), ("b", 3.0, 3)], "k string, x double, y long").write.parquet(source)
    out = reports.run_analysis(spark, source, str(tmp_path / "out"))
    saved = spark.read.option("header", True).csv(os.path.join(tmp_path, "out", "aggregation"))
    assert sorted((r.k, float(r.x_sum), int(r.x_count)) for r in saved.collect()) == [("a", 1.0, 1), ("b", 3.0, 1)]
    report = {(r.section, r.group_value, r.subject, r.metric): r.value for r in out["report"].collect()}
    assert report["aggregation", "a", "x", "sum"] == 1.0
    assert report["correlation", None, "all", "row_count"] == 3.0


def test_pivot_takes_any_aggregate_by_name(spark):
    df = spark.createDataFrame([("a", "p", 1.0), ("a", "p", 4.0), ("a", "p", float("nan")), ("b", "q", 2.0)], "i string, p string, v double")
    median = aggregate.pivot_agg(df, "i", "p", "v", "median", ["p"])
    assert sorted(median.collect()) == [("a", 2.5), ("b", None)]
    assert aggregate.pivot_agg(df.where("not isnan(v)"), "i", "p", "v", "stddev_pop", ["p"]).where("i = 'a'").first()["p"] == 1.5
    with pytest.raises(ValueError):
        aggregate.pivot_agg(df, "i", "p", "v", "no_such_aggregate", ["p"])


def test_restatement_of_a_correction_after_month_end(spark):
    june = dt.datetime(2025, 6, 1)
    rows = [(1, T0, T0, 10.0), (1, T0, june, 8.0), (2, T0, june + dt.timedelta(days=2), 5.0), (3, T0, T0, float("nan")), (3, T0, T0, float("nan"))]
    df = spark.createDataFrame(rows, "txn_id long, sold_at timestamp, loaded_at timestamp, sales_amount double")
    assert [tuple(r) for r in sales.monthly_restatements(df).collect()] == [("2025-05", 2, 10.0, 3, 13.0, 3.0)]


def test_forecast_repeats_a_weekly_pattern(spark):
    start = dt.date(2025, 1, 6)
    rows = [(None, start + dt.timedelta(days=i), float(i % 7)) for i in range(70)]
    out = sales.forecast_daily(spark.createDataFrame(rows, "region string, day date, total double")).collect()
    assert len(out) == 56 and {r.part for r in out} == {"backtest", "future"}
    assert all(r.forecast == (r.day - start).days % 7 for r in out)
    assert all((r.actual is None) == (r.part == "future") for r in out)
    empty = spark.createDataFrame([], "region string, day date, total double")
    assert sales.forecast_daily(empty).collect() == []


def test_sales_table_is_the_same_after_a_rerun(spark, tmp_path, odd_dir):
    txns, products, shoppers = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("retail_txns", "product_catalog", "shoppers"))
    paths = [str(tmp_path / "sales"), str(tmp_path / "quarantine")]
    first = sorted(sales.build_sales_mart(txns, products, shoppers, *paths).select("txn_id").collect())
    again = sorted(sales.build_sales_mart(txns, products, shoppers, *paths).select("txn_id").collect())
    held = spark.read.parquet(paths[1]).select("txn_id").collect()
    assert first == again
    assert sorted(first + held, key=str) == sorted(txns.select("txn_id").distinct().collect(), key=str)
